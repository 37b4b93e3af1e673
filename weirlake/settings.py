"""Temporary overrides of Spark session configuration."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCK = threading.Lock()

# Stack of previous values for each session and config key, with one entry per active override.
_OVERRIDDEN_VALUES: dict[tuple[SparkSession, str], list[str]] = {}


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a setting. If threads overlap, the last to exit restores the original."""
    with _LOCK:
        previous_values = _OVERRIDDEN_VALUES.setdefault((spark, name), [])
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(name, previous_values.pop())
            if not previous_values:
                del _OVERRIDDEN_VALUES[spark, name]
