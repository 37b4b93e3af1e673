"""Compare sliced windows, ranks and medians with pure-Python reference implementations."""

import random
from itertools import groupby
from statistics import median

import pytest

from tests.support import make_df
from weirlake.operators.ordered import (
    OrderedGroups,
    count_before,
    next_value,
    max_before,
    previous_non_null,
    sum_before,
)
from weirlake.operators.ranks import exact_median

SCHEMA = "key string, at bigint, id bigint, value bigint"


@pytest.fixture(params=["spark", "huge"])
def session(request):
    return request.getfixturevalue(request.param)


def make_edge_case_rows(count=400):
    choice = random.Random(3).choice
    keys = ["hot"] * 6 + [None] * 3 + ['q"\\é', ""]
    rows = [
        (
            choice(keys),
            choice([None, *range(-5, 30)]),
            row_id,
            choice([None, None, *range(-3, 4)]),
        )
        for row_id in range(count)
    ]
    return [*rows, ("alone", 1, count, None)]


def sort_and_group_rows(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row[0]), row[1] is not None, row[1] or 0, row[2])
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_scans_match_python_reference(session):
    expected = {}
    for group in sort_and_group_rows(make_edge_case_rows()):
        for index, row in enumerate(group):
            prior_values = [
                prior_row[3] for prior_row in group[:index] if prior_row[3] is not None
            ]
            next_id = group[index + 1][2] if index + 1 < len(group) else None
            last_value = prior_values[-1] if prior_values else None
            expected[row[2]] = (
                last_value,
                next_id,
                sum(prior_values),
                max(prior_values, default=None),
                index,
            )

    scans = {
        "last": previous_non_null("value"),
        "next_id": next_value("id"),
        "total": sum_before("value"),
        "top": max_before("value"),
        "place": count_before(),
    }
    groups = OrderedGroups.of(
        make_df(session, make_edge_case_rows(), SCHEMA), ["key"], ["at", "id"]
    )
    scanned_df = groups.scan(**scans).rows.select("id", *scans)
    assert {row[0]: row[1:] for row in scanned_df.collect()} == expected


def test_deduplication_and_filter_between_scans(session):
    rows = make_edge_case_rows()
    expected = {}
    for group in sort_and_group_rows([row for row in rows if row[3] == 3]):
        expected |= {row[2]: index for index, row in enumerate(group)}

    duplicated_df = make_df(session, rows + rows[:50] + rows[:1] * 200, SCHEMA)
    groups = OrderedGroups.of(duplicated_df, ["key"], ["at", "id"], distinct=True)
    scanned = (
        groups.scan(unused=count_before()).where("value = 3").scan(place=count_before())
    )
    assert sorted(scanned.rows.select("id", "place").collect()) == sorted(
        expected.items()
    )


def test_scan_without_partition_keys(session):
    numbered = OrderedGroups.of(session.range(300), [], ["id"]).scan(
        place=count_before()
    )
    assert sorted(numbered.rows.collect()) == [(n, n) for n in range(300)]


@pytest.mark.parametrize("partitions", [2, 3, 4, 8])
def test_skewed_group_is_split_into_small_slices(huge, partitions):
    skewed_df = huge.range(0, 20_000, 1, partitions).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    slice_sizes = (
        OrderedGroups.of(skewed_df, ["key"], ["id"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes.selectExpr("max(count)").first()[0] < 20_000 / 16


def test_exact_median(session):
    rows = [row for row in make_edge_case_rows() if row[0] is not None]
    expected = {
        group[0][0]: median(row[1] for row in group if row[1] is not None)
        for group in sort_and_group_rows(rows)
    }
    assert (
        dict(exact_median(make_df(session, rows, SCHEMA), ["key"], "at").collect())
        == expected
    )
