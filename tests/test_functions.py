"""Tests for decoding monetary amounts and timestamps."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import expr

from tests.support import encode_cents, make_df, collect_sorted_rows, make_silver_df
from weirlake.functions.money import decode_money, is_undecodable
from weirlake.functions.rows import decoded_columns, differing_fields
from weirlake.functions.text import is_cancelled, label, decode_utf8
from weirlake.functions.times import (
    micros_to_date,
    epoch_micros,
    floor_div,
    micros_to_month,
    millis_to_timestamp,
)
from weirlake.tables import ORDERS


def decode_amounts(spark, encoded, **precision_and_scale):
    df = make_df(spark, [(text,) for text in encoded], "text string")
    return dict(
        df.select("text", decode_money("text", **precision_and_scale)).collect()
    )


def test_decodes_known_amounts(spark):
    expected = {
        "B88=": Decimal("19.99"),
        "/w==": Decimal("-0.01"),
        "AA==": 0,
        None: None,
    }
    assert decode_amounts(spark, expected) == expected


def test_money_round_trips_at_every_byte_width(spark):
    rng = random.Random(1)
    boundaries = [
        sign * 2**bits + delta
        for bits in range(49)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    samples = [
        rng.randrange(-(10**n) + 1, 10**n) for n in range(1, 16) for _ in range(300)
    ]
    amounts = [*boundaries, *samples, 10**15 - 1, 1 - 10**15]
    expected = {encode_cents(cents): Decimal(cents).scaleb(-2) for cents in amounts}
    assert decode_amounts(spark, expected) == expected


def test_redundant_sign_bytes_are_accepted(spark):
    expected = {"AAAAAAAAB88=": Decimal("19.99"), "//////////8=": Decimal("-0.01")}
    assert decode_amounts(spark, expected) == expected


def test_custom_precision_and_scale(spark):
    encoded = [encode_cents(10**18 - 1), encode_cents(10**18)]
    amounts = decode_amounts(spark, encoded, precision=18, scale=4)
    assert [amounts[text] for text in encoded] == [Decimal("99999999999999.9999"), None]


def test_invalid_money_is_nulled_and_flagged_but_null_input_is_not_flagged(spark):
    # These values are intentionally malformed.
    malformed = [
        "",
        "19.99",
        "19999",
        "B88",
        "B88=\n",
        " B88=",
        "B8 8=",
        "====",
        "A===",
        "B-8_",
    ]
    out_of_range = [
        encode_cents(cents) for cents in (10**15, -(10**15), -(2**63), 2**63, 2**70)
    ]
    invalid = [*malformed, *out_of_range, "AAAAAAAAAAAB"]
    assert decode_amounts(spark, invalid) == dict.fromkeys(invalid)

    df = make_df(
        spark,
        [(text,) for text in [*invalid, None, encode_cents(10**15 - 1)]],
        "t string",
    )
    assert collect_sorted_rows(df.where(is_undecodable("t"))) == sorted(
        (text,) for text in invalid
    )
    assert df.where(~is_undecodable("t")).count() == 2


def test_timestamps_keep_microsecond_precision_in_any_year(spark):
    rng = random.Random(2)
    micros = [rng.randrange(-(4 * 10**15), 8 * 10**15) for _ in range(2000)]
    orders_df = make_silver_df(
        spark, ORDERS, [{"order_date": value} for value in micros]
    )
    decoded_df = orders_df.select(decoded_columns(ORDERS)).select("order_date")
    expected = [
        (datetime(1970, 1, 1) + timedelta(microseconds=value),) for value in micros
    ]
    assert collect_sorted_rows(decoded_df) == sorted(expected)


def test_date_conversion_uses_utc_and_rounds_down_before_epoch(spark):
    df = make_df(
        spark, [(-1,), (epoch_micros("2024-02-29T23:59:59.999999"),)], "at bigint"
    )
    assert collect_sorted_rows(
        df.select(micros_to_date("at"), micros_to_month("at"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 1)),
        (date(2024, 2, 29), date(2024, 2, 1)),
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    numbers = [-(2**63), -1001, -1000, -1, 999, 2**62 + 999]
    quotients_df = make_df(spark, [(n,) for n in numbers], "n bigint").select(
        floor_div("n", 1000)
    )
    assert collect_sorted_rows(quotients_df) == [(n // 1000,) for n in numbers]


def test_out_of_range_event_time_returns_null(spark):
    assert collect_sorted_rows(
        make_df(spark, [(2**62,)], "ms bigint").select(millis_to_timestamp("ms"))
    ) == [(None,)]


def test_epoch_micros_with_and_without_timezone():
    assert epoch_micros("1970-01-01T01:00:00.000001+01:00") == 1
    assert epoch_micros(datetime(1970, 1, 2)) == 86_400_000_000


def test_label_lowercases_and_trims_only_spaces(spark):
    statuses_df = make_df(
        spark, [(" Cancelled ",), ("\tcancelled",), (None,)], "status string"
    )
    assert collect_sorted_rows(statuses_df.select(label("status"), is_cancelled())) == [
        (None, False),
        ("\tcancelled", False),
        ("cancelled", True),
    ]


def test_invalid_utf8_is_replaced(spark):
    keys_df = make_df(spark, [(b"a\xffb",)], "key binary")
    assert collect_sorted_rows(keys_df.select(decode_utf8("key"))) == [("a\ufffdb",)]


def test_differing_fields_treats_nulls_as_equal(spark):
    df = spark.range(1).select(
        expr("named_struct('a', int(NULL), 'b', 1, 'c', 'x') AS old"),
        expr("named_struct('a', int(NULL), 'b', int(NULL), 'c', 'X') AS new"),
    )
    assert collect_sorted_rows(df.select(differing_fields("old", "new", "abc"))) == [
        (("b", "c"),)
    ]
