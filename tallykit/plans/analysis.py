"""The analysis templates run over the sales table.

Each job takes a session and the folder holding the Parquet tables and returns
a lazy DataFrame. The category is ``item_type``, the amount ``sales`` (decimal
rupees) and the date ``sold_at``; every row counts as stored, repeats and
corrections included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallykit.operators import analytics
from tallykit.sources.tables import outlets, sales


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, total and mean sale per item category, largest total first."""
    return analytics.category_summary(sales(spark, data_dir), "item_type", "sales")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total sales per calendar month of the sale time."""
    return analytics.monthly_trend(sales(spark, data_dir), "sold_at", "sales")


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with the cumulative total; undated rows form a last, null month."""
    return analytics.running_total(sales(spark, data_dir), "sold_at", "sales")


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, the previous month's total and the percentage change."""
    return analytics.month_over_month(sales(spark, data_dir), "sold_at", "sales")


def rank_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows ranked in the top ten by amount over the whole table; ties share a rank."""
    return analytics.rank_top(sales(spark, data_dir), "item_type", "sales", n=10)


def rank_top_sales_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows ranked in the top ten by amount within their item category."""
    return analytics.rank_top(sales(spark, data_dir), "item_type", "sales", n=10, per_category=True)


def top_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten whole sale rows with the largest amounts, in a total order."""
    return analytics.top_records(sales(spark, data_dir), "sales", 10, tie_break=("record_id", "ingested_at"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten sale rows by record id and arrival time."""
    return analytics.preview_rows(sales(spark, data_dir), 10, order_by=("record_id", "ingested_at"))


def sales_since_with_outlet(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Sales from ``since`` on with their outlet's city, unknown outlets kept, by sale time."""
    return analytics.left_join_since(
        sales(spark, data_dir), outlets(spark, data_dir), "outlet_id",
        ["outlet_id", "record_id", "sales"], ["city"], "sold_at", since,
        tie_break=("record_id", "ingested_at"))


def monthly_trend_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total sales per outlet type and calendar month."""
    return analytics.monthly_trend(sales(spark, data_dir), "sold_at", "sales", keys=["outlet_type"])


def running_total_per_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet, monthly sales and the outlet's cumulative sales to each month."""
    return analytics.running_total(sales(spark, data_dir), "sold_at", "sales",
                                   keys=["outlet_id"], keep_null_month=False)


def growth_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sales growth within each item category."""
    return analytics.month_over_month(sales(spark, data_dir), "sold_at", "sales", keys=["item_type"],
                                      keep_null_month=False, prev_name="prev_total",
                                      growth_name="growth_pct")

