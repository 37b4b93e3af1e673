"""Decode connector-encoded values in silver tables to decimal and timestamp types."""

from pyspark.sql import DataFrame, SparkSession

from weirlake.functions.money import is_undecodable
from weirlake.functions.rows import decoded_columns
from weirlake.sources.dataset import open_dataset
from weirlake.storage.versioned import publish_all
from weirlake.tables import PRODUCTS, FieldKind, TableSpec


def decode_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a table, flagging undecodable money values to distinguish them from nulls."""
    flags = [
        is_undecodable(name).alias(f"{name}_undecodable")
        for name in spec.columns_of(FieldKind.MONEY)
    ]
    return df.select(*decoded_columns(spec), *flags)


def find_undecodable_amounts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key, column name and raw text of every amount that can't be decoded."""
    amounts = df.unpivot(
        spec.key, spec.columns_of(FieldKind.MONEY), "column_name", "raw_text"
    )
    return amounts.where(is_undecodable("raw_text"))


def silver_typed_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the decoded products table and quarantine undecodable prices."""
    products = open_dataset(spark, data_dir).silver(PRODUCTS)
    published_tables = publish_all(
        output_dir,
        typed_products=decode_rows(products, PRODUCTS),
        undecodable_prices=find_undecodable_amounts(products, PRODUCTS),
    )
    return published_tables["typed_products"]
