"""Decode connector-encoded decimals."""

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    conv,
    isnotnull,
    isnull,
    lit,
    octet_length,
    rlike,
    unbase64,
    when,
)

from weirlake.functions.columns import as_column

# In JVM regexes, an explicit character list matches about twice as fast as character ranges.
_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)


def decode_money(encoded: Column | str, precision: int = 15, scale: int = 2) -> Column:
    """Decode a base64-encoded, big-endian two's-complement unscaled value to an exact decimal.

    Returns null for malformed input or values that overflow ``decimal(precision, scale)``.
    Decoding is deliberately strict: lenient decoding would turn the plain text ``19.99`` into a
    wrong amount. ``precision`` must be at most 18, the most that fits in eight bytes.
    """
    raw_bytes = unbase64(when(_is_base64(encoded), as_column(encoded)))
    bits = conv(F.hex(raw_bytes), 16, -10).cast("bigint")
    shift = 64 - 8 * octet_length(raw_bytes)
    # Sign-extend by shifting the bytes to the top of a 64-bit word and back.
    unscaled = call_function(
        "shiftright", call_function("shiftleft", bits, shift), shift
    )
    valid_unscaled = when(
        unscaled.between(1 - 10**precision, 10**precision - 1), unscaled
    )
    amount = valid_unscaled.cast(f"decimal({precision},0)") * lit(
        Decimal(1).scaleb(-scale)
    )
    return amount.cast(f"decimal({precision},{scale})")


def is_undecodable(encoded: Column | str) -> Column:
    """Check whether a non-null amount decodes to null."""
    # Eight characters encode six bytes, which can't overflow, so nearly all amounts skip decoding.
    overflows = (octet_length(encoded) > 8) & isnull(decode_money(encoded))
    return isnotnull(encoded) & (~_is_base64(encoded) | overflows)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def money_or_zero(total: Column | str) -> Column:
    """Cast a monetary total to the decimal type used by all reports, replacing null with 0."""
    return coalesce(total, lit(0)).cast("decimal(25,2)")


def _is_base64(encoded: Column | str) -> Column:
    """Check whether a string is the standard padded base64 encoding of one to eight bytes."""
    is_well_formed = rlike(encoded, lit(rf"\A[{_BASE64_ALPHABET}]{{2,11}}+=?=?\z"))
    return is_well_formed & (octet_length(encoded) % 4 == 0)
