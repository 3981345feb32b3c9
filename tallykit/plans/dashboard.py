"""Dashboard and report figures over the sales table.

These follow the chart conventions: null categories are left out, a group
whose measure is all null totals 0, and ties at a cut go to the smaller label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import summaries
from tallykit.session import new_run_dir, write_all
from tallykit.sources.tables import products, sales


def kpi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct outlets, total and mean sale."""
    return summaries.kpi_numeric(sales(spark, data_dir), "outlet_id", "sales")


def kpi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct outlet sizes and rows per size, for a text measure."""
    return summaries.kpi_categorical(sales(spark, data_dir), "outlet_size")


def top_groups_by_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 items with the largest sales totals."""
    return summaries.top_groups_by_sum(sales(spark, data_dir), "item_id", "sales", 20, "total")


def top_groups_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet types by number of rows with a known outlet size."""
    return summaries.top_groups_by_count(sales(spark, data_dir), "outlet_type", "outlet_size", 20)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per known outlet size, most frequent first."""
    return summaries.value_counts(sales(spark, data_dir), "outlet_size")


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading item categories and each one's share of their combined sales."""
    groups = summaries.top_groups_by_sum(sales(spark, data_dir), "item_type", "sales", None, "total")
    return summaries.top_share(groups, "item_type", "total", 10)


def monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales over every month from the first to the last sale, gaps as 0."""
    return summaries.monthly_resample(sales(spark, data_dir), "sold_at", "sales")


def auto_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-filled monthly sales series over the detected date column."""
    return summaries.auto_time_series(sales(spark, data_dir), "sales")


def _deliver(spark: SparkSession, summary: summaries.Summary, output_dir: str, preview_name: str) -> DataFrame:
    write_all([lambda: summary.figures.write.mode("errorifexists").parquet(f"{output_dir}/figures"),
               lambda: summary.preview.write.mode("errorifexists").parquet(f"{output_dir}/{preview_name}")])
    summary.release()
    return spark.read.parquet(f"{output_dir}/figures")


def dashboard_refresh(spark: SparkSession, data_dir: str, x: str = "item_type", y: str = "sales",
                      output_dir: str | None = None) -> DataFrame:
    """Everything one dashboard refresh shows, over the whole table.

    The figures (kpi, bar, pie, monthly) and a 10-row preview are written
    together under ``output_dir``; the figures are returned.
    """
    output_dir = output_dir or new_run_dir(spark, "dashboard_refresh")
    summary = summaries.dashboard_dataset(sales(spark, data_dir), x, y)
    return _deliver(spark, summary, output_dir, "preview")


def report_build(spark: SparkSession, data_dir: str, x: str = "outlet_type", y: str = "sales",
                 output_dir: str | None = None) -> DataFrame:
    """The static report's tables: KPIs, top-15 groups, top-8 shares and a 10-row sample.

    Each section is saved as its own table under ``output_dir``, beside the
    sample; the figures are returned as (section, label, value) rows.
    """
    output_dir = output_dir or new_run_dir(spark, "report_build")
    summary = summaries.report_dataset(sales(spark, data_dir), x, y)
    summary.figures.write.mode("errorifexists").parquet(f"{output_dir}/figures")
    summary.release()
    figures = spark.read.parquet(f"{output_dir}/figures")
    writes = [lambda s=section: figures.filter(F.col("section") == s).write.mode("errorifexists")
              .parquet(f"{output_dir}/{s}") for section in ("kpi", "top", "share")]
    writes.append(lambda: summary.preview.write.mode("errorifexists").parquet(f"{output_dir}/sample"))
    write_all(writes)
    return figures


def catalogue_brand_report(spark: SparkSession, data_dir: str, x: str = "brand", y: str = "item_fat_content",
                           output_dir: str | None = None) -> DataFrame:
    """Dashboard and report figures of the item catalogue by brand for a text measure, counted instead of summed.

    Both pages are saved under ``output_dir`` with a 10-row sample each, and
    returned together as (page, section, label, value) rows.
    """
    output_dir = output_dir or new_run_dir(spark, "catalogue_brand_report")
    items = products(spark, data_dir)
    pages = {"dashboard": summaries.dashboard_dataset(items, x, y), "report": summaries.report_dataset(items, x, y)}
    # A text measure's total and average are row counts here.
    label = F.when(F.col("label") == "total", "total_y").when(F.col("label") == "average", "avg_y").otherwise(F.col("label"))
    shown = [_deliver(spark, summary, f"{output_dir}/{page}", "sample").select(
        F.lit(page).alias("page"), "section", F.when(F.col("section") == "kpi", label).otherwise(F.col("label")).alias("label"), "value")
        for page, summary in pages.items()]
    return shown[0].unionByName(shown[1])
