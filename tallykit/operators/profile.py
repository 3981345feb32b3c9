"""Data-quality profiles: shape, per-column nulls and distinct values, duplicates, statistics.

Profiles return one row per column and collect nothing to the driver. Exact
distinct counts turn the table into long form, one (column, value as text)
row per cell, which collapses map-side to distinct pairs per task before one
shuffle; the shuffled rows stay two fields wide whatever the table's width. The
``approx_`` variants keep one fixed-size sketch per column instead, so their
shuffle does not grow with the distinct values at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallykit.functions.numeric import mean_rounded, percent_of
from tallykit.functions.text import column
from tallykit.session import materialize


def _type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def _reshape(row: DataFrame, items: list[list[Column]], names: list[str]) -> DataFrame:
    """Turn one aggregate row into one row per column via ``inline(array(struct))``."""
    structs = [F.struct(*[v.alias(n) for v, n in zip(vals, names)]) for vals in items]
    return row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: total ``rows`` and per column ``n<i>`` nulls, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(column(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    return df.agg(*aggs)


def _value_text(df: DataFrame, c: str) -> Column:
    """An exact text key for a value: equal values give equal text, different values different text.

    Floating zero is normalised (-0.0 equals 0.0, as in Spark's grouping);
    nested values are written as JSON.
    """
    dt = df.schema[c].dataType
    col = column(c)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def _cells(df: DataFrame, weight: Column) -> list[Column]:
    return [F.struct(F.lit(i).alias("i"), _value_text(df, c).alias("v"), weight.alias("w"))
            for i, c in enumerate(df.columns)]


def _count_pairs(long: DataFrame) -> DataFrame:
    """Per column index: rows, nulls and distinct non-null values of (i, v, w) cells."""
    pairs = long.groupBy("i", "v").agg(F.sum("w").alias("n"))
    return pairs.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("v").alias("distinct"))


def per_column_counts(df: DataFrame) -> DataFrame:
    """Per column index ``i``: ``rows``, ``nulls`` and ``distinct`` non-null values.

    One long form, a (column, value-as-text) row per cell, whose pairs
    collapse map-side to distinct pairs per task before one shuffle; each
    column's pairs are then counted. The shuffled rows stay two fields wide
    whatever the table's width.
    """
    long = df.select(F.inline(F.array(*_cells(df, F.lit(1).cast("bigint")))))
    return _count_pairs(long)


def _with_names(df: DataFrame, counts: DataFrame) -> DataFrame:
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c, _type_name(df, c)) for i, c in enumerate(df.columns)],
                                  "i int, column_name string, data_type string")
    return names.join(counts, "i", "left")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark SQL type, nulls, null percent (one place, half to even), distinct values."""
    out = _with_names(df, per_column_counts(df))
    return out.select(
        "column_name", "data_type",
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("null_count"),
        percent_of(F.col("nulls"), F.col("rows"), 1, half_even=True).alias("null_pct"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_count")).orderBy("i")


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: nulls and null percent (one place, half away from zero), most incomplete first."""
    row = null_counts(df)
    items = [[F.lit(c), F.col(f"n{i}"), percent_of(F.col(f"n{i}"), F.col("rows"), 1)]
             for i, c in enumerate(df.columns)]
    out = _reshape(row, items, ["column_name", "null_count", "null_pct"])
    return out.orderBy(F.col("null_pct").desc(), F.col("column_name"))


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact nulls and a HyperLogLog estimate of distinct non-null values.

    One aggregate over the rows keeps a sketch per column, sized for the wanted
    relative error; only one sketch per column per task is shuffled.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    aggs = [a for i, c in enumerate(df.columns) for a in (
        F.count_if(column(c).isNull()).alias(f"n{i}"),
        F.hll_sketch_estimate(F.hll_sketch_agg(
            F.when(column(c).isNotNull(), F.xxhash64(column(c))), registers)).alias(f"d{i}"))]
    items = [[F.lit(i), F.lit(c), F.col(f"n{i}").cast("bigint"), F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint")]
             for i, c in enumerate(df.columns)]
    rows = _reshape(df.agg(*aggs), items, ["i", "column_name", "null_count", "approx_distinct"])
    return rows.orderBy("i").select("column_name", "null_count", "approx_distinct")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (nulls equal).

    A grouped count over all columns: copies collapse map-side, so even a group
    of copies holding a large share of the table moves one row per task.
    """
    groups = df.groupBy(*map(column, df.columns)).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def key_overview(df: DataFrame, key: str) -> DataFrame:
    """All rows against distinct non-null key values."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("unique_records"))


def _sum_for_mean(df: DataFrame, col: str) -> Column:
    """The column's sum, exact for decimals and integers, in double for floating columns."""
    dt = df.schema[col].dataType
    if isinstance(dt, T.DecimalType):
        return F.sum(F.col(col))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.sum(F.col(col).cast("decimal(38,0)"))
    return F.sum(F.col(col).cast("double"))


def _rounded_mean(df: DataFrame, col: str) -> Column:
    """Mean from ``s`` and ``count``, two places, half away from zero (exact unless floating)."""
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        return F.round(F.try_divide(F.col("s"), F.col("count")), 2)
    return mean_rounded("s", "count")


def value_ranges(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values ``v`` with their count ``c`` and sum ``s``, written once in ranges ``pid``."""
    values = df.select(F.col(col).cast("double").alias("v"), F.col(col).alias("x")).filter(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"), _sum_for_mean(values, "x").alias("s"))
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return materialize(counts.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()), "quantiles")


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles with linear interpolation, without gathering unbounded values in one task.

    For fraction q the result is the value at position q * (n - 1) of the
    ascending non-null values (from 0), interpolated between neighbours.
    """
    return range_quantiles(value_ranges(df, col), probs)


def range_quantiles(ranged: DataFrame, probs: list[float]) -> list[float | None]:
    """Exact quantiles from :func:`value_ranges`.

    One small job counts each range, and a second reads the few values at the
    wanted positions from within their ranges, so memory per task follows the
    distinct values of one range.
    """
    sizes = sorted((r.pid, r.n) for r in ranged.groupBy("pid").agg(F.sum("c").alias("n")).collect())
    n = sum(size for _, size in sizes)
    if n == 0:
        return [None for _ in probs]
    wanted = set()
    for q in probs:
        pos = q * (n - 1)
        wanted.update({int(pos // 1), min(n - 1, int(pos // 1) + 1)})
    offsets, start = {}, 0
    for pid, size in sizes:
        offsets[pid] = start
        start += size
    # The range holding each wanted position.
    home = {p: next(pid for pid, size in sizes if offsets[pid] <= p < offsets[pid] + size) for p in wanted}
    in_range = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (ranged.filter(F.col("pid").isin(sorted(set(home.values()))))
                 .withColumn("end", F.sum("c").over(in_range)))
    hits = None
    for p, pid in home.items():
        local = p - offsets[pid]
        cond = (F.col("pid") == pid) & (F.col("end") - F.col("c") <= local) & (F.col("end") > local)
        hits = cond if hits is None else (hits | cond)
    found = cum.filter(hits).select("pid", "v", "c", "end").collect()
    value_at = {p: r.v for p, pid in home.items() for r in found
                if r.pid == pid and r.end - r.c <= p - offsets[pid] < r.end}
    out = []
    for q in probs:
        pos = q * (n - 1)
        lo = int(pos // 1)
        hi = min(n - 1, lo + 1)
        frac = pos - lo
        out.append(value_at[lo] + (value_at[hi] - value_at[lo]) * frac)
    return out


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """count, mean, std_dev (sample), min, exact interpolated quartiles and max of a numeric column.

    Mean and deviation are rounded to two places (the mean exactly, half away
    from zero). The table is scanned once: every figure comes from its distinct
    values and their counts, which lie in range partitions instead of one buffer.
    """
    ranged = value_ranges(df, col)
    p25, median, p75 = range_quantiles(ranged, [0.25, 0.5, 0.75])
    centre = ranged.agg(F.sum(F.col("v") * F.col("c")) / F.sum("c")).first()[0]
    squares = F.sum(F.col("c") * F.pow(F.col("v") - F.lit(centre).cast("double"), 2))
    k = ranged.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("count"),
                   F.sum("s").cast(ranged.schema["s"].dataType).alias("s"),
                   F.when(F.sum("c") > 1, F.sqrt(squares / (F.sum("c") - 1))).alias("sd"),
                   F.min("v").alias("min"), F.max("v").alias("max"))
    return k.select("count", _rounded_mean(df, col).alias("mean"),
                    F.round("sd", 2).alias("std_dev"), "min",
                    F.lit(p25).cast("double").alias("p25"), F.lit(median).cast("double").alias("median"),
                    F.lit(p75).cast("double").alias("p75"), "max")


def approx_summary_stats(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """As :func:`summary_stats` with Greenwald-Khanna quartiles (rank error about 1/accuracy).

    The sketch is fixed-size per task, so this holds for tables whose distinct
    values do not fit one buffer.
    """
    c = F.col(col)
    k = df.agg(F.count(c).alias("count"), _sum_for_mean(df, col).alias("s"),
               F.stddev_samp(c.cast("double")).alias("sd"),
               F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
               F.percentile_approx(c.cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    return k.select("count", _rounded_mean(df, col).alias("mean"),
                    F.round("sd", 2).alias("std_dev"), "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"),
                    "max")


def _grouped_counts(df: DataFrame) -> DataFrame:
    """Per column: nulls and distinct values, with the table's rows and duplicate rows on every row.

    Identical rows are first grouped with their copy counts (copies collapse
    map-side); the long form of those distinct rows, weighted by copies,
    gives every column's counts. Two extra index values carry the table's
    row count (-1) and distinct-row count (-2); a window over the few result
    rows spreads them onto every column's row.
    """
    copies = "__copies"
    grouped = df.groupBy(*map(column, df.columns)).agg(F.count(F.lit(1)).alias(copies))
    cells = _cells(df, F.col(copies))
    cells += [F.struct(F.lit(-1).alias("i"), F.lit("").alias("v"), F.col(copies).alias("w")),
              F.struct(F.lit(-2).alias("i"), F.lit("").alias("v"), F.lit(1).cast("bigint").alias("w"))]
    counts = _count_pairs(grouped.select(F.inline(F.array(*cells))))
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("i") == -1, F.col("rows"))).over(everything)
    distinct_rows = F.max(F.when(F.col("i") == -2, F.col("rows"))).over(everything)
    spread = counts.select("i", "nulls", "distinct", F.coalesce(total, F.lit(0)).cast("bigint").alias("total_rows"),
                           F.coalesce(total - distinct_rows, F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return _with_names(df, spread.filter(F.col("i") >= 0))


def stage_profile(df: DataFrame, stage: str) -> DataFrame:
    """The cleaning audit's profile of one stage.

    Per column: type, nulls, distinct values; and on every row the stage's
    total rows and duplicate rows, all from one grouped pass.
    """
    out = _grouped_counts(df)
    return out.select(F.lit(stage).alias("stage"), "column_name", "data_type",
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("null_count"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_count"),
                      F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                      F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows")).orderBy("i")


def inspect_profile(df: DataFrame) -> DataFrame:
    """The inspect report: per column type, nulls, null percent (half to even) and distinct
    values, with the table's rows, columns and duplicate rows on every row."""
    out = _grouped_counts(df)
    return out.select("column_name", "data_type",
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("null_count"),
                      percent_of(F.col("nulls"), F.col("total_rows"), 1, half_even=True).alias("null_pct"),
                      F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_count"),
                      F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                      F.lit(len(df.columns)).cast("bigint").alias("total_columns"),
                      F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows")).orderBy("i")
