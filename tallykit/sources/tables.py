"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale rows: one wide row per sale of an item at an outlet."""
    return read_table(spark, data_dir, "item_outlet_sales")


def outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlets")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export rows, all text, one per data line of an exported CSV file."""
    return read_table(spark, data_dir, "sales_feed")


# The 15 columns of the raw sales export, as stored in the parsed feed.
EXPORT_COLUMNS = [
    "item_identifier", "item_fat_content", "item_type", "item_visibility", "item_weight",
    "item_mrp", "outlet_identifier", "outlet_establishment_year", "outlet_size",
    "outlet_location_type", "outlet_type", "sale_date", "sales", "rating", "notes",
]
