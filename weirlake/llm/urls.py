"""Filter URLs against allowlists and blocklists of any size using a sort-merge range join.

Reversing the labels turns ``www.example.org`` into ``org.example.www.``, so a host and all its
subdomains form a key range with a common prefix. A first prefix join finds the rule hosts that
match each URL. A second, on rule host and path, finds the matching path rules under each of them.
Each join holds at most one chain of nested rules, even if URLs or rules are skewed to one host.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    try_element_at,
)

from weirlake.llm.cluster import checkpoint
from weirlake.llm.prefix_join import join_prefixes
from weirlake.llm.words import sanitize_text
from weirlake.storage.scratch import discard

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` per distinct ``page_id`` and ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules_df`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence;
    ties prefer block, then the longer host. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A rule without a path matches every path, and one without a host or verdict is
    ignored. A null ``page_id`` is treated as a regular id. Other columns in both inputs are ignored.
    """
    rules_df = _normalise_rules(rules_df)
    urls_df = checkpoint(pages_df.select("page_id", "url").distinct())
    hosts_df = rules_df.select(
        col("host_key").alias("key"), col("host_key").alias("value")
    )
    host_matches_df = checkpoint(
        join_prefixes(
            urls_df.withColumn("key", _key(_extract_host())), hosts_df.distinct()
        )
    )
    discard(urls_df)

    candidates_df = host_matches_df.select(
        "page_id", "url", explode("matches").alias("host_key")
    )
    path_matches_df = join_prefixes(
        candidates_df.select("page_id", "url", _path_key(_path()).alias("key")),
        rules_df.select(_path_key(col("path")).alias("key"), "value"),
    )
    longest_matches_df = path_matches_df.select(
        "page_id", "url", try_element_at("matches", lit(-1)).alias("fit")
    )
    unmatched_df = host_matches_df.where(size("matches") == 0).select("page_id", "url")
    return (
        longest_matches_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy("page_id", "url")
        .agg(F.max("fit").alias("best"))
        .select(
            "page_id",
            "url",
            _extract_host().alias("host"),
            _path().alias("path"),
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _normalise_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, with a ``value`` that sorts by ascending precedence."""
    rule_name = concat("host", "path")
    precedence = struct(
        length(rule_name).alias("length"),
        "verdict",
        length("host").alias("host_length"),
        rule_name.alias("rule"),
    )
    return checkpoint(
        rules_df.where(isnotnull("host") & col("verdict").isin("allow", "block"))
        .groupBy(
            _ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(col("host")).alias("host_key"), "path", precedence.alias("value"))
    )


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 1))


def _path() -> Column:
    return regexp_extract(sanitize_text("url"), _HOST_AND_PATH, 2)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(path: Column) -> Column:
    """Build the host and path join key. ``?`` is a safe delimiter as hosts never contain it."""
    return concat_ws("?", "host_key", path)
