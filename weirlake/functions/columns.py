"""Accept either a Column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
