"""Data-quality profiles and statistics of the sales table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import profile
from tallykit.operators.profile_history import ProfileHistory
from tallykit.session import new_run_dir
from tallykit.sources.tables import sales


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the sales table."""
    return profile.table_shape(sales(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, nulls, null percent and distinct values."""
    return profile.column_profile(sales(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an identical earlier row."""
    return profile.duplicate_count(sales(spark, data_dir))


def key_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows against distinct record ids."""
    return profile.key_overview(sales(spark, data_dir), "record_id")


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and null percent of every column, most incomplete first."""
    return profile.missing_values(sales(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, deviation, extremes and exact quartiles of the sale amounts."""
    return profile.summary_stats(sales(spark, data_dir), "sales")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nulls and estimated distinct values per column, in one pass."""
    return profile.approx_column_profile(sales(spark, data_dir))


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the sale amounts with sketched quartiles."""
    return profile.approx_summary_stats(sales(spark, data_dir), "sales")


def approx_top_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most sold items by rows.

    Counted exactly in one pass: the partial aggregate keeps one counter per
    item per task, so the shuffle carries distinct items, not rows; an exact
    count is within any error bound.
    """
    counts = (sales(spark, data_dir).filter(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("est_rows")))
    return counts.orderBy(F.col("est_rows").desc(), F.col("item_id")).limit(k)


def approx_distinct_items_per_outlet(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per outlet: exact rows and an estimate of distinct items sold (HyperLogLog++)."""
    df = sales(spark, data_dir).filter(F.col("outlet_id").isNotNull())
    return df.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.approx_count_distinct("item_id", rsd).alias("approx_items"))


def column_profile_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The column profile of the sales table after each daily load.

    With the ``output_dir`` of an earlier run, only loads that have come since
    are profiled. The history is saved under a name of its own for each run.
    """
    output_dir = output_dir or new_run_dir(spark, "column_profile_history")
    stored = ProfileHistory(spark, output_dir)
    stored.update(sales(spark, data_dir), "load_batch")
    history = stored.history().withColumnRenamed("load", "load_batch")
    path = f"{output_dir}/history/{uuid.uuid4().hex}"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
