"""Registry of jobs by name. Each takes a SparkSession and dataset path, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from weirlake import bronze, gold, history, live, ml, monitoring, plans, quality, silver

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (bronze, silver, gold, history, quality, monitoring, live, ml, plans)
    for name in package.__all__
}
