"""Record versioning, daily-load merging and checks of sales against master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import records
from tallykit.operators.merge import VersionedTable
from tallykit.session import new_run_dir
from tallykit.sources.tables import outlets, products, sales

# Attributes of an outlet that sale rows carry as copies of the master.
OUTLET_ATTRIBUTES = ["outlet_type", "outlet_location_type", "outlet_size", "establishment_year"]


def current_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every sale record: its row with the latest arrival."""
    return records.latest_versions(sales(spark, data_dir), "record_id", "ingested_at")


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales changed after it closed, as late sales and corrections came in."""
    return records.monthly_restatement(sales(spark, data_dir), "record_id", "ingested_at", "sold_at", "sales")


def sales_record_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each sale record with its period of validity, saved as a table for look-ups and audits."""
    path = f"{output_dir or new_run_dir(spark, 'sales_record_history')}/history"
    history = records.version_history(sales(spark, data_dir), "record_id", "ingested_at", ignored=["load_batch"])
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item catalogue with exact repeated rows removed."""
    return records.distinct_rows(products(spark, data_dir))


def sales_reference_check(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split sale rows into checked rows and a quarantine of rows naming unknown items or outlets.

    One pass writes both tables (partitioned by check status) under
    ``output_dir``; the quarantined rows, with their reason, are returned.
    """
    output_dir = output_dir or new_run_dir(spark, "sales_reference_check")
    flagged = records.flag_unknown_references(sales(spark, data_dir), [
        ("item_id", products(spark, data_dir), "item_id", "unknown_item"),
        ("outlet_id", outlets(spark, data_dir), "outlet_id", "unknown_outlet"),
    ])
    status = F.when(F.col("reason").isNull(), "checked").otherwise("quarantine")
    checked = flagged.withColumn("check_status", status)
    checked.write.partitionBy("check_status").parquet(f"{output_dir}/sales")
    quarantine = spark.read.schema(checked.schema).parquet(f"{output_dir}/sales").filter(F.col("check_status") == "quarantine")
    return quarantine.select("record_id", "ingested_at", "item_id", "outlet_id", "reason")


def outlet_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets whose attributes in sale rows disagree with the outlet master, with row counts."""
    return records.attribute_drift(sales(spark, data_dir), outlets(spark, data_dir), "outlet_id",
                                   OUTLET_ATTRIBUTES)


def item_weight_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with missing item weights filled from the item catalogue."""
    facts = sales(spark, data_dir).select("record_id", "ingested_at", "item_id", "item_weight")
    filled = records.fill_from_catalogue(facts, products(spark, data_dir), "item_id", "item_weight")
    return filled.select("record_id", "ingested_at", "item_id", "item_weight", "filled")


def merge_daily_loads(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the sales rows, daily load by daily load, into a table keyed by record id.

    One scan lands the rows in a folder per load, so each merge reads only its
    own. Loads are then merged and committed one by one in ascending order. On
    a target that has loads already, only those not yet committed are merged,
    late ones included. Rows without a load number form a load of their own.
    Returns the final target, one row per record id.
    """
    target_dir = target_dir or new_run_dir(spark, "merge_daily_loads")
    df = sales(spark, data_dir)
    landing = f"{target_dir}/landing"
    (df.withColumn("daily_load", F.coalesce(F.col("load_batch").cast("bigint"), F.lit(-1)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("daily_load").parquet(landing))
    table = VersionedTable(spark, f"{target_dir}/target", key="record_id", version="ingested_at", schema=df.schema)
    table.merge_landed_loads(landing, "daily_load", df.schema)
    return table.current()
