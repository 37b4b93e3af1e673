"""String normalisation helpers shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, make_valid_utf8, trim


def label(column: Column | str) -> Column:
    """Trim and lowercase a status, category or email for comparison."""
    return lower(trim(column))


def is_cancelled(status: Column | str = "status") -> Column:
    """Return whether the order status is cancelled. A null status evaluates to false."""
    return label(status).eqNullSafe("cancelled")


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences for Parquet reader compatibility."""
    return make_valid_utf8(col(column).cast("string"))
