"""Which items matter, and which of them an outlet lacks, from the current sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators.ranking import missing_best_sellers, value_classes
from tallykit.plans.records import current_sales_records
from tallykit.session import new_run_dir
from tallykit.sources.catalog import load_bucketed_table
from tallykit.sources.tables import outlets, products


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that bring the first 80% of sales (A), those up to 95% (B) and the rest (C)."""
    total = F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("total_sales")
    totals = current_sales_records(spark, data_dir).groupBy("item_id").agg(total)
    classed = value_classes(totals, "item_id", "total_sales", {"A": 80, "B": 95})
    return classed.withColumnsRenamed({"rank": "sales_rank", "class": "abc_class"})


def outlet_assortment_gaps(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The best-selling items of its outlet type that each open outlet has never sold."""
    gaps = missing_best_sellers(current_sales_records(spark, data_dir), outlets(spark, data_dir), "outlet_id", "outlet_type", "item_id",
                                "sales", wanted=F.col("closed_on").isNull(), top=top)
    return gaps.select("outlet_id", "item_id", F.col("rank").alias("type_rank"), F.col("total").cast("decimal(22,2)").alias("type_sales"))


def item_overview(sold: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per item in either table: catalogue details, sale records, outlets, total, first and last sale, best outlet.

    Sales are summed per item and outlet first. Every step groups by or joins on the
    item, so sales that are laid out by item stay where they are.
    """
    per_outlet = sold.groupBy("item_id", "outlet_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales"), F.lit(0)).alias("total"),
        F.min("sold_at").alias("first"), F.max("sold_at").alias("last"))
    per_item = per_outlet.groupBy("item_id").agg(
        F.sum("n").alias("records"), F.count("outlet_id").alias("outlets"), F.sum("total").alias("total_sales"),
        F.min("first").alias("first_sold_at"), F.max("last").alias("last_sold_at"),
        F.min_by("outlet_id", F.struct(-F.col("total"), "outlet_id")).alias("best_outlet_id"))
    details = catalogue.groupBy("item_id").agg(F.first("item_name").alias("item_name"), F.first("brand").alias("brand"))
    none = F.lit(0).cast("bigint")
    return per_item.join(details, "item_id", "full").select(
        "item_id", "item_name", "brand", F.coalesce("records", none).alias("records"), F.coalesce("outlets", none).alias("outlets"),
        F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)").alias("total_sales"), "first_sold_at", "last_sold_at", "best_outlet_id")


def item_sales_overview(spark: SparkSession, data_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Save the current sales as a table laid out by item, and give each item's overview from it.

    ``table`` is replaced if it exists; without a name, the run gets a table of its own.
    """
    location = location or new_run_dir(spark, "item_sales_overview")
    table = table or f"sales_by_item_{location.rpartition('-')[2]}"
    stored = load_bucketed_table(spark, current_sales_records(spark, data_dir), table, location, "item_id")
    return item_overview(stored, products(spark, data_dir))
