"""Tests for URL rules and prefix joins. All hosts and URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import CONFLICTING_COLUMNS, connect_duckdb
from tests.support import assert_same_rows, make_df
from weirlake.llm.duckdb_sql import PAGE_VERDICTS
from weirlake.llm.prefix_join import join_prefixes
from weirlake.llm.queries import page_verdicts
from weirlake.llm.urls import apply_url_rules

pytestmark = pytest.mark.usefixtures("side_by_side")

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus", "empty_corpus"])
def test_verdicts_match_sql(vast, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = connect_duckdb(data_dir).sql(PAGE_VERDICTS).to_arrow_table()
    assert_same_rows(page_verdicts(vast, data_dir), expected)


def test_prefix_join_is_exact_and_splits_hot_key_across_partitions(vast):
    rng = random.Random(3)
    keys = ["".join(rng.choices("a\0é😀￿", k=rng.randint(0, 5))) for _ in range(400)]
    prefixes, keys = sorted(set(keys[:80]), key=len), keys + ["aé"] * 800
    joined_df = join_prefixes(
        make_df(vast, enumerate(keys), "id long, key string"),
        make_df(vast, zip(prefixes, prefixes), "key string, value string"),
    )
    rows = sorted(joined_df.withColumn("task", spark_partition_id()).collect())
    assert [row.matches for row in rows] == [
        list(filter(k.startswith, prefixes)) for k in keys
    ]
    assert len({row.task for row in rows if row.key == "aé"}) > 1


def test_url_rules_handle_ties_nulls_and_dirty_pages(spark):
    rules = [
        ("A.test", "/x", "allow"),
        ("test", "/xyz", "block"),
        ("test", "/long/path", "allow"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    urls = ["a.test/xyz", "a.test/xy", "b.test", "b.test/long/path", "c.test/"]
    pages_df = make_df(
        spark,
        [(n or None, f"https://{url}") for n, url in enumerate(urls)] * 2,
        PAGE_SCHEMA,
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "host"], lit("mine"))
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULE_SCHEMA), default="block"
    ).orderBy("page_id")
    assert verdicts_df.select("rule", "verdict").collect() == [
        ("test/xyz", "block"),
        ("a.test/x", "allow"),
        ("b.test", "block"),
        ("test/long/path", "allow"),
        (None, "block"),
    ]


def test_very_long_url_is_allowed_when_rules_are_empty(spark):
    pages_df = make_df(
        spark, [(1, f"https://{'a.' * 100_000}test/{'b' * 100_000}")], PAGE_SCHEMA
    )
    verdicts_df = apply_url_rules(pages_df, make_df(spark, [], RULE_SCHEMA))
    assert verdicts_df.selectExpr("length(host)", "verdict").collect() == [
        (200_004, "allow")
    ]
