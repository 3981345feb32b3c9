"""Dimension-and-measure summaries: KPIs, top groups, shares and monthly series.

These follow the dashboard and report conventions, which differ from the SQL
breakdowns in ``analytics``: a null category is dropped, a group whose measure
is all null sums to 0, and boolean measures count as numbers (cast to int).

Scale notes: every summary starts from one aggregate per category (and per
month), computed with map-side partial aggregation, so only a row per group
per task crosses the network whatever the skew. Windows and sorts then run on
those group rows, never on raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import StorageLevel

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType, T.BooleanType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Name fragments that mark a column as a date when picking a time axis
# (case-sensitive substring test).
TIME_AXIS_HINTS = ("date", "time", "dt", "month", "year")


def is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NUMERIC_TYPES)


def _measure(df: DataFrame, y: str) -> Column:
    c = F.col(y)
    return c.cast("int") if isinstance(df.schema[y].dataType, T.BooleanType) else c


def _zero_like(df: DataFrame, y: str) -> Column:
    """A zero of the type ``sum(y)`` has, so that filled totals keep their type."""
    dt = df.schema[y].dataType
    if isinstance(dt, T.DecimalType):
        return F.lit(0).cast(T.DecimalType(min(38, dt.precision + 10), dt.scale))
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.lit(0.0)
    return F.lit(0).cast("bigint")


def kpi_numeric(df: DataFrame, x: str, y: str) -> DataFrame:
    """Total rows, distinct non-null ``x``, total of ``y`` (0 if none) and its mean (null if none)."""
    m = _measure(df, y)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(x)).alias("unique_x"),
        F.coalesce(F.sum(m), _zero_like(df, y)).alias("total_y"),
        F.try_divide(F.sum(m).cast("double"), F.count(m)).alias("avg_y"),
    )


def kpi_categorical(df: DataFrame, x: str) -> DataFrame:
    """Rows as the total, distinct non-null ``x``, and rows per distinct ``x`` (null if none)."""
    out = df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct(F.col(x)).alias("unique_x"))
    return out.withColumn("average", F.when(F.col("unique_x") != 0,
                                            F.col("total").cast("double") / F.col("unique_x")))


def _ordered_top(df: DataFrame, x: str, value: str, n: int | None) -> DataFrame:
    out = df.orderBy(F.col(value).desc(), F.col(x).asc())
    return out.limit(n) if n is not None else out


def top_groups_by_sum(df: DataFrame, x: str, y: str, n: int = 20, value_name: str = "total") -> DataFrame:
    """Sum of ``y`` per non-null ``x`` (0 when all null), the ``n`` largest, ties by ``x``."""
    grouped = (df.filter(F.col(x).isNotNull()).groupBy(x)
                 .agg(F.coalesce(F.sum(_measure(df, y)), _zero_like(df, y)).alias(value_name)))
    return _ordered_top(grouped, x, value_name, n)


def top_groups_by_count(df: DataFrame, x: str, y: str, n: int = 20,
                        value_name: str = "value_count") -> DataFrame:
    """Non-null ``y`` values per non-null ``x``, the ``n`` largest, ties by ``x``."""
    grouped = df.filter(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.col(y)).alias(value_name))
    return _ordered_top(grouped, x, value_name, n)


def value_counts(df: DataFrame, x: str, n: int | None = None, value_name: str = "row_count") -> DataFrame:
    """Rows per non-null ``x``, most frequent first, ties by ``x``."""
    grouped = df.filter(F.col(x).isNotNull()).groupBy(x).agg(F.count(F.lit(1)).alias(value_name))
    return _ordered_top(grouped, x, value_name, n)


def top_share(groups: DataFrame, x: str, value: str, n: int, share_name: str = "share") -> DataFrame:
    """Keep the ``n`` largest groups and give each its share of their combined total.

    The share is of the leading groups only, not of the grand total; null when
    that combined total is 0. The window runs over at most ``n`` rows.
    """
    top = _ordered_top(groups, x, value, n)
    combined = F.sum(value).over(Window.partitionBy())
    share = F.when(combined != 0, F.col(value).cast("double") / combined.cast("double"))
    return top.withColumn(share_name, share).orderBy(F.col(value).desc(), F.col(x).asc())


def _monthly_filled(monthly: DataFrame, total: str, zero: Column) -> DataFrame:
    """Fill a (month, total) frame to a continuous month range with zeros."""
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, "month", "left")
    return filled.select(F.last_day("month").alias("month_end"),
                         F.coalesce(F.col(total), zero).alias(total))


def monthly_resample(df: DataFrame, date_col: str, y: str, total_name: str = "total") -> DataFrame:
    """Sum of ``y`` per calendar month over a gap-free month range, labelled by month end.

    Null dates are dropped; months without rows (or only null measures) are 0.
    """
    monthly = (df.filter(F.col(date_col).isNotNull())
                 .groupBy(F.trunc(F.col(date_col).cast("date"), "month").alias("month"))
                 .agg(F.sum(_measure(df, y)).alias(total_name)))
    return _monthly_filled(monthly, total_name, _zero_like(df, y)).orderBy("month_end")


def pick_time_axis(df: DataFrame) -> str | None:
    """The first non-numeric column that has a date type or a date-like name."""
    for field in df.schema.fields:
        if isinstance(field.dataType, NUMERIC_TYPES):
            continue
        if isinstance(field.dataType, DATE_TYPES) or any(h in field.name for h in TIME_AXIS_HINTS):
            return field.name
    return None


def auto_time_series(df: DataFrame, y: str, total_name: str = "total") -> DataFrame:
    """The monthly series of ``y`` over the table's detected date column.

    Text date columns are parsed with the format that fits most of their
    values. Empty when there is no date column or ``y`` is not numeric.
    """
    from tallykit.operators.clean import parse_dates_best_format

    date_col = pick_time_axis(df)
    if date_col is None or not is_numeric(df, y):
        schema = T.StructType([T.StructField("date_column", T.StringType()),
                               T.StructField("month_end", T.DateType()),
                               T.StructField(total_name, T.DoubleType())])
        return df.sparkSession.createDataFrame([], schema)
    src = df.select(date_col, y)
    if isinstance(src.schema[date_col].dataType, T.StringType):
        src = parse_dates_best_format(src, [date_col])
    out = monthly_resample(src, date_col, y, total_name)
    return out.select(F.lit(date_col).alias("date_column"), "month_end", total_name)


@dataclass
class Summary:
    """Figures as (section, label, value) rows plus a preview of stored rows.

    ``release()`` frees the persisted group rows behind the figures once they
    have been written or collected.
    """

    figures: DataFrame
    preview: DataFrame
    groups: DataFrame | None = None

    def release(self) -> None:
        if self.groups is not None:
            self.groups.unpersist()


def _figure(section: str, label: Column, value: Column) -> list[Column]:
    return [F.lit(section).alias("section"), label.cast("string").alias("label"),
            value.cast("double").alias("value")]


def _kpi_rows(per_x: DataFrame, numeric: bool, categorical_average: bool) -> DataFrame:
    """KPI rows from the per-category aggregate (one row per x, null x included)."""
    aggs = [F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"), F.count("x").alias("unique_x")]
    if numeric:
        aggs += [F.sum("sum_y").alias("sum_y"), F.sum("n_y").alias("n_y")]
    k = per_x.agg(*aggs)
    items = [("total_rows", F.col("total_rows")), ("unique_x", F.col("unique_x"))]
    if numeric:
        items += [("total_y", F.coalesce(F.col("sum_y").cast("double"), F.lit(0.0))),
                  ("avg_y", F.try_divide(F.col("sum_y").cast("double"), F.col("n_y")))]
    elif categorical_average:
        items += [("total", F.col("total_rows")),
                  ("average", F.when(F.col("unique_x") != 0,
                                     F.col("total_rows").cast("double") / F.col("unique_x")))]
    packed = F.array(*[F.struct(F.lit(n).alias("label"), v.cast("double").alias("value")) for n, v in items])
    return k.select(F.inline(packed)).select(*_figure("kpi", F.col("label"), F.col("value")))


def _summary_groups(df: DataFrame, x: str, y: str, numeric: bool, count_rows: bool,
                    date_col: str | None = None) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """The per-category aggregate and, with ``date_col``, the per-month one, from one scan.

    Rows are summed per category and month once, and both groupings come from
    these sums. Their small result (a row per category and a row per month) is
    persisted; every figure is then cut from it, so the source is scanned once
    however many sections use it. Per
    category (null included): rows, and the sum and count of a numeric
    measure or the non-null count of a text one, plus the bar value. Returns
    the persisted frame too, for :meth:`Summary.release`.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if numeric:
        m = _measure(df, y)
        aggs += [F.sum(m).alias("sum_y"), F.count(m).alias("n_y")]
    else:
        aggs += [F.count(F.col(y)).alias("n_y")]
    if date_col is None:
        grouped = df.groupBy(F.col(x).alias("x")).agg(*aggs).withColumn("gid", F.lit(1))
    else:
        sums = df.groupBy(F.col(x).alias("x"), F.trunc(F.col(date_col).cast("date"), "month").alias("month")).agg(*aggs)
        totals = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums.schema.fields[2:]]
        grouped = (sums.groupingSets([[F.col("x")], [F.col("month")]], "x", "month")
                       .agg(*totals, F.grouping_id("x", "month").alias("gid")))
    grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    per_x = grouped.filter(F.col("gid") == 1)
    if numeric:
        per_x = per_x.withColumn("bar", F.coalesce(F.col("sum_y").cast("double"), F.lit(0.0)))
    else:
        per_x = per_x.withColumn("bar", (F.col("rows") if count_rows else F.col("n_y")).cast("double"))
    monthly = None
    if date_col is not None and numeric:
        monthly = (grouped.filter((F.col("gid") == 2) & F.col("month").isNotNull())
                          .select("month", F.col("sum_y").alias("total")))
    return per_x, monthly, grouped


def _top_and_share(per_x: DataFrame, top_n: int, share_n: int, top_section: str,
                   share_section: str) -> tuple[DataFrame, DataFrame]:
    groups = per_x.filter(F.col("x").isNotNull()).select(F.col("x").cast("string").alias("label"), "bar")
    top = groups.orderBy(F.col("bar").desc(), F.col("label").asc()).limit(top_n)
    share = top_share(top, "label", "bar", share_n, "share")
    return (top.select(*_figure(top_section, F.col("label"), F.col("bar"))),
            share.select(*_figure(share_section, F.col("label"), F.col("share"))))


def dashboard_dataset(df: DataFrame, x: str | None = None, y: str | None = None,
                      bar_n: int = 20, pie_n: int = 10,
                      preview_n: int = 10) -> Summary:
    """Everything the dashboard shows for one category ``x`` and measure ``y``.

    Sections: ``kpi`` (total_rows, unique_x, and for a numeric measure avg_y and
    total_y), ``bar`` (top groups by sum, or by non-null count for a text
    measure), ``pie`` (shares of the first ``pie_n`` bars) and ``monthly`` (the
    gap-filled series over the detected date column, labelled by month end).
    The table is scanned once; the grouped rows behind all sections are persisted (small).
    """
    x = x or df.columns[0]
    y = y or (df.columns[1] if len(df.columns) > 1 else df.columns[0])
    numeric = is_numeric(df, y)
    date_col = pick_time_axis(df) if numeric else None
    if date_col is not None and isinstance(df.schema[date_col].dataType, T.StringType):
        from tallykit.operators.clean import parse_dates_best_format
        df = parse_dates_best_format(df, [date_col])
    per_x, monthly, grouped = _summary_groups(df, x, y, numeric, count_rows=False, date_col=date_col)
    kpi = _kpi_rows(per_x, numeric, categorical_average=False)
    bar, pie = _top_and_share(per_x, bar_n, pie_n, "bar", "pie")
    parts = [kpi, bar, pie]
    if monthly is not None:
        series = _monthly_filled(monthly, "total", _zero_like(df, y))
        parts.append(series.select(*_figure("monthly", F.date_format("month_end", "yyyy-MM-dd"),
                                            F.col("total"))))
    figures = parts[0]
    for p in parts[1:]:
        figures = figures.unionByName(p)
    return Summary(figures, df.limit(preview_n), grouped)


def report_dataset(df: DataFrame, x: str, y: str, top_n: int = 15, share_n: int = 8,
                   sample_n: int = 10) -> Summary:
    """The static report's figures for category ``x`` and measure ``y``.

    Sections: ``kpi`` (total_rows, unique_x, total_y, avg_y for a numeric
    measure; total_rows, unique_x, total, average for a text one), ``top``
    (largest sums, or row counts per category for a text measure) and
    ``share`` (each of the first ``share_n`` top rows over their sum).
    """
    numeric = is_numeric(df, y)
    per_x, _, grouped = _summary_groups(df, x, y, numeric, count_rows=True)
    kpi = _kpi_rows(per_x, numeric, categorical_average=not numeric)
    top, share = _top_and_share(per_x, top_n, share_n, "top", "share")
    return Summary(kpi.unionByName(top).unionByName(share), df.limit(sample_n), grouped)
