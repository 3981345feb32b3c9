"""The published retail breakdowns, headline figures and outlet views.

Values compare exactly as stored (case and spaces matter) unless a job says
otherwise; a null category is a group of its own; totals sum non-null sales
and are null when there are none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.functions.numeric import mean_rounded
from tallykit.functions.text import harmonize_fat_content
from tallykit.operators import analytics
from tallykit.operators.cube import category_cube
from tallykit.session import materialize, new_run_dir, write_all
from tallykit.sources.tables import outlets, sales

# Location tiers laid out as matrix columns: stored value and column name.
TIERS = [("Tier 1", "tier_1"), ("Tier 2", "tier_2"), ("Tier 3", "tier_3")]


def _by(keys, with_avg: bool = False):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        out = analytics.group_totals(sales(spark, data_dir), keys, "sales", "total_items", "total_sales",
                                     "avg_sales" if with_avg else None)
        return out.orderBy(F.col("total_sales").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    return job


def sales_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold, total and mean sale per outlet type, best first."""
    return _by(["outlet_type"], with_avg=True)(spark, data_dir)


def sales_by_location_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and total sales per outlet location tier, best first."""
    return _by(["outlet_location_type"])(spark, data_dir)


def sales_by_fat_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and total sales per fat-content label as recorded."""
    return _by(["item_fat_content"])(spark, data_dir)


def sales_by_outlet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and total sales per outlet size; unknown sizes form one null group."""
    return _by(["outlet_size"])(spark, data_dir)


def sales_by_fat_content_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold and total sales per fat-content class after folding the spellings."""
    df = sales(spark, data_dir).withColumn("fat_content", harmonize_fat_content("item_fat_content"))
    out = analytics.group_totals(df, ["fat_content"], "sales", "total_items", "total_sales")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("fat_content").asc_nulls_first())


def top_item_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` item categories with the highest total sales, ties by name."""
    totals = analytics.group_totals(sales(spark, data_dir), ["item_type"], "sales", None, "total_sales")
    return analytics.top_groups(totals, ["item_type"], "total_sales", n)


def best_outlet_location_combo(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` best (outlet type, location tier) pairs by total sales."""
    keys = ["outlet_type", "outlet_location_type"]
    totals = analytics.group_totals(sales(spark, data_dir), keys, "sales", None, "total_sales")
    return analytics.top_groups(totals, keys, "total_sales", n)


def outlet_type_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales with one row per outlet type and one column per location tier.

    One aggregate of conditional sums: a single scan and a single shuffle of
    one partial row per outlet type per task.
    """
    df = sales(spark, data_dir)
    cells = [F.sum(F.when(F.col("outlet_location_type") == tier, F.col("sales"))).alias(name)
             for tier, name in TIERS]
    return df.groupBy("outlet_type").agg(*cells, F.sum("sales").alias("all_tiers")).orderBy("outlet_type")


def _per_outlet(df: DataFrame) -> DataFrame:
    """Sales rows reduced to one row per outlet id before any join."""
    return df.groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sales").alias("total_sales"),
        F.count("sales").alias("n_sales"),
        F.sum(F.col("rating").cast("decimal(18,6)")).alias("rating_sum"),
        F.count("rating").alias("n_rating"))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold, outlets with sales and total sales per outlet city.

    Sales are reduced to one row per outlet before the join, so the join sees
    outlet-count rows on both sides; sales of unknown outlets form a null city.
    """
    per_outlet = _per_outlet(sales(spark, data_dir))
    joined = per_outlet.join(outlets(spark, data_dir).select("outlet_id", "city"), "outlet_id", "left")
    # Summing the per-outlet sums gives the direct sum; keep the direct sum's type.
    total_type = per_outlet.schema["total_sales"].dataType
    out = joined.groupBy("city").agg(F.count("outlet_id").alias("outlets_with_sales"),
                                     F.sum("items").alias("total_items"),
                                     F.sum("total_sales").cast(total_type).alias("total_sales"))
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("city").asc_nulls_first())


def retail_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales, mean sale, items sold and mean rating, means rounded to cents."""
    df = sales(spark, data_dir)
    k = df.agg(F.sum("sales").alias("total_sales"), F.count("sales").alias("n_sales"),
               F.count(F.lit(1)).alias("total_items"),
               F.sum(F.col("rating").cast("decimal(18,6)")).alias("rating_sum"),
               F.count("rating").alias("n_rating"))
    return k.select("total_sales", mean_rounded("total_sales", "n_sales").alias("avg_sales"),
                    "total_items", mean_rounded("rating_sum", "n_rating").alias("avg_rating"))


def outlet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet of the master: items, sales, mean sale, mean rating and share of all sales.

    The share's denominator is the sum over every sale row, unknown outlets
    included; it is taken over the per-outlet aggregate, never the raw rows.
    """
    per_outlet = _per_outlet(sales(spark, data_dir))
    grand = F.sum("total_sales").over(Window.partitionBy())
    with_share = per_outlet.withColumn("grand_total", grand)
    master = outlets(spark, data_dir).select("outlet_id", "outlet_type", "city")
    joined = master.join(with_share, "outlet_id", "left")
    return joined.select(
        "outlet_id", "outlet_type", "city",
        F.coalesce(F.col("items"), F.lit(0).cast("bigint")).alias("items"),
        "total_sales",
        mean_rounded("total_sales", "n_sales").alias("avg_sales"),
        mean_rounded("rating_sum", "n_rating").alias("avg_rating"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("grand_total").cast("double")).alias("sales_share"),
    ).orderBy("outlet_id")


# The six published breakdowns: name, grouping columns and how many of the
# largest groups to keep (None keeps all).
SUITE = [
    ("outlet_type", ["outlet_type"], None),
    ("location_tier", ["outlet_location_type"], None),
    ("top_item_types", ["item_type"], 10),
    ("fat_content", ["item_fat_content"], None),
    ("outlet_size", ["outlet_size"], None),
    ("type_tier", ["outlet_type", "outlet_location_type"], 4),
]


def suite_groups(df: DataFrame) -> DataFrame:
    """All six groupings in one scan: a grouping-sets aggregate tagged by grouping id.

    Rows are first summed per combination of the five columns, so that only
    combinations, not rows, are repeated for each grouping.
    """
    cols = list(dict.fromkeys(c for _, keys, _ in SUITE for c in keys))
    sets = [[F.col(c) for c in keys] for _, keys, _ in SUITE]
    combos = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("items"), F.sum("sales").alias("amount"))
    return (combos.groupingSets(sets, *cols)
                  .agg(F.sum("items").alias("total_items"),
                       F.sum("amount").cast(combos.schema["amount"].dataType).alias("total_sales"),
                       F.grouping_id(*cols).alias("gid")))


def split_suite(grouped: DataFrame) -> dict[str, DataFrame]:
    """Cut each analysis out of :func:`suite_groups`' rows.

    Each result has (analysis, group_1, group_2, total_items, total_sales).
    """
    cols = list(dict.fromkeys(c for _, keys, _ in SUITE for c in keys))
    out = {}
    for name, keys, n in SUITE:
        # grouping_id sets a bit (most significant first) for each column not grouped.
        bits = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        part = grouped.filter(F.col("gid") == bits).select(
            F.lit(name).alias("analysis"), F.col(keys[0]).alias("group_1"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("group_2"),
            "total_items", "total_sales")
        if n is not None:
            part = part.orderBy(F.col("total_sales").desc_nulls_last(), F.col("group_1").asc_nulls_first(),
                                F.col("group_2").asc_nulls_first()).limit(n)
        out[name] = part
    return out


def retail_analysis_suite(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the six breakdowns in one job, save each as its own table, return them together.

    The grouped rows (one per group of any breakdown, a small table) come
    from one scan and are persisted while each analysis is cut from them and
    saved under ``output_dir`` (a fresh run folder by default); the six small
    writes run as concurrent jobs.
    """
    output_dir = output_dir or new_run_dir(spark, "retail_analysis_suite")
    grouped = suite_groups(sales(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = split_suite(grouped)
    try:
        grouped.count()
        write_all([lambda part=part, name=name: part.write.mode("errorifexists").parquet(f"{output_dir}/{name}")
                   for name, part in parts.items()])
    finally:
        grouped.unpersist()
    result = None
    for name in parts:
        saved = spark.read.parquet(f"{output_dir}/{name}")
        result = saved if result is None else result.unionByName(saved)
    return result


# The categories of the published breakdowns.
CUBE_CATEGORIES = ["outlet_type", "outlet_location_type", "outlet_size", "item_type", "item_fat_content"]


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales for every combination of the published categories, saved as a table that answers any breakdown or filter."""
    return materialize(category_cube(sales(spark, data_dir), CUBE_CATEGORIES, "item_id", "sales"), "sales_cube")
