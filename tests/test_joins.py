"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, make_df, get_query_plan, collect_sorted_rows
from weirlake.operators.joins import (
    HotKeys,
    join_children,
    join_many_to_many,
    join_parent,
    deduplicate_hot_rows,
    null_safe_join,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

# Keys 1, 9 and null are hot. Key 9 has no parent, and parent 3 has no children.
CHILD_ROWS = list(enumerate([1] * 300 + [9] * 20 + [None] * 20 + [2, 2, 8]))
PARENT_ROWS = [(1, "hot"), (2, "cold"), (3, "childless"), (None, "keyless")]


def make_join_inputs(spark):
    children_df = make_df(spark, CHILD_ROWS, "id bigint, key bigint")
    return children_df, make_df(spark, PARENT_ROWS, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_parent_matches_unsalted_join(huge, how):
    children_df, parents_df = make_join_inputs(huge)
    joined_df = join_parent(children_df, parents_df, "key", how, spread_by="id")
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, children_df.join(parents_df, "key", how))


def test_join_children_keeps_each_unmatched_parent_once(huge):
    children_df, parents_df = make_join_inputs(huge)
    subset_df = children_df.where("id > 290")
    joined_df = join_children(parents_df, subset_df, "key", spread_by="id")
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, parents_df.join(subset_df, "key", "left"))


def test_join_many_to_many_handles_skew_on_either_side(huge):
    left_df = make_df(
        huge, enumerate([1] * 20 + [2] * 20 + [3, 4]), "a bigint, key bigint"
    )
    right_df = make_df(
        huge, enumerate([1] * 20 + [3] * 20 + [2, 4]), "b bigint, key bigint"
    )
    joined_df = join_many_to_many(left_df, right_df, ["key"], "a", "b")
    assert "_row" in get_query_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_hot_key_limit_is_at_least_the_partition_count(huge):
    session = huge.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    counts_df = session.range(3000).selectExpr("id", "1000000 AS rows")
    assert len(HotKeys.of_counts(counts_df, "id", "rows").hashes) == 3000


def test_hot_key_is_distributed_across_partitions(huge):
    session = huge.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    hot_keys = HotKeys.of(make_join_inputs(huge)[0], "key")
    joined_df = join_parent(
        *make_join_inputs(session), "key", spread_by="id", hot=hot_keys
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert (
        max(count for _, count in partition_counts_df.collect()) < len(CHILD_ROWS) / 3
    )


def test_small_input_is_joined_without_salting(spark):
    assert "_salt" not in get_query_plan(
        join_parent(*make_join_inputs(spark), "key", spread_by="id")
    )


def test_null_safe_join_matches_null_keys(spark):
    children_df, parents_df = make_join_inputs(spark)
    assert collect_sorted_rows(
        null_safe_join(parents_df, children_df, ["key"], "anti")
    ) == [(3, "childless")]


def test_deduplicates_only_when_hot_keys_are_present(huge):
    unskewed_df, skewed_df = (
        make_df(huge, [(1,)] * n + [(2,)], "id bigint") for n in (2, 50)
    )
    assert deduplicate_hot_rows(unskewed_df, "id").count() == 3
    assert deduplicate_hot_rows(skewed_df, "id").count() == 2
