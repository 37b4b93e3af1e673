"""Read stored tables and their version history."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weirlake.reporting import create_report_df
from weirlake.sources.parquet import is_stream_sink
from weirlake.storage.keyed import open_table

_HISTORY_SCHEMA = (
    "version bigint, action string, committed_at timestamp, rows_written bigint,"
    " upserts bigint, deletes bigint, stored_rows bigint, folders array<string>"
)


def read_table(spark: SparkSession, path: str, version: int = 0) -> DataFrame:
    """Read a stored table as of the given version, defaulting to the latest.

    Streaming file sinks, such as bronze, are unversioned and are read directly.
    """
    table = open_table(spark, path)
    if not version and is_stream_sink(table.folder):
        return spark.read.parquet(path)
    return table.read(table.version(version) if version else None)


def table_history(spark: SparkSession, path: str, last: int = 20) -> DataFrame:
    """List a table's most recent versions with their write metrics and Parquet folders."""
    table = open_table(spark, path)
    history_rows = [
        (
            version.number,
            version.action,
            datetime.fromtimestamp(version.committed_at, timezone.utc),
            *map(version.metrics.get, ("rows", "upserts", "deletes")),
            version.stored_rows,
            list(map(table.folder.child, version.segments)),
        )
        for version in table.history(first=max(1, table.latest().number - last + 1))
    ]
    return create_report_df(spark, history_rows, _HISTORY_SCHEMA)
