"""Breakdowns, monthly series, windows, rankings, top-k and the dated left join.

All operators take column names as arguments and return lazy DataFrames. Group
keys compare exactly and a null key is a group of its own, as in SQL
``GROUP BY``. Sums of money stay decimal so totals are exact; an all-null
group sums to null.

Scale notes: every aggregate is a hash aggregate with a map-side partial step,
so a hot key (one outlet or category holding a large share of rows) collapses
to one row per map task before the shuffle. Windows over months run after the
monthly aggregate, so they see one row per month (and key), never raw rows.
Rank filters use Spark's window group limit, which prunes each map partition
to its local top rows before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.functions.numeric import mean_rounded, percent_change


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def month_of(date_col: str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.col(date_col).cast("date"), "month")


def group_totals(df: DataFrame, keys, amount: str, count_name: str | None = "total_items",
                 total_name: str = "total_sales", avg_name: str | None = None,
                 avg_places: int = 2) -> DataFrame:
    """Rows, sum and (optionally) rounded mean of ``amount`` per group.

    ``count_name`` counts rows; the total sums non-null amounts (null if none);
    the mean is the total over the number of non-null amounts, rounded half
    away from zero. Unordered; callers sort.
    """
    keys = _keys(keys)
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.sum(amount).alias(total_name))
    if avg_name:
        aggs.append(F.count(amount).alias("__n"))
    out = df.groupBy(*keys).agg(*aggs)
    if avg_name:
        out = out.withColumn(avg_name, mean_rounded(total_name, "__n", avg_places)).drop("__n")
    return out


def category_summary(df: DataFrame, keys, amount: str, count_name: str = "record_count",
                     total_name: str = "total_amount", avg_name: str | None = "avg_amount") -> DataFrame:
    """Row count, total and mean amount per category, largest total first."""
    out = group_totals(df, keys, amount, count_name, total_name, avg_name)
    return out.orderBy(F.col(total_name).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in _keys(keys)])


def top_groups(df: DataFrame, keys, value: str, n: int) -> DataFrame:
    """The ``n`` groups of an aggregated frame with the largest ``value``; ties by key ascending."""
    order = [F.col(value).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in _keys(keys)]
    return df.orderBy(*order).limit(n)


def monthly_trend(df: DataFrame, date_col: str, amount: str, keys: Sequence[str] = (),
                  records_name: str = "records", total_name: str = "total") -> DataFrame:
    """Rows and total amount per calendar month (and optional keys); null dates dropped.

    Months without rows are absent; ``month`` is the first day.
    """
    keys = _keys(keys)
    out = (df.filter(F.col(date_col).isNotNull())
             .groupBy(*keys, month_of(date_col).alias("month"))
             .agg(F.count(F.lit(1)).alias(records_name), F.sum(amount).alias(total_name)))
    return out.orderBy(*keys, "month")


def _monthly_sums(df: DataFrame, date_col: str, amount: str, keys: list[str],
                  keep_null_month: bool, total_name: str) -> DataFrame:
    src = df if keep_null_month else df.filter(F.col(date_col).isNotNull())
    return src.groupBy(*keys, month_of(date_col).alias("month")).agg(F.sum(amount).alias(total_name))


def running_total(df: DataFrame, date_col: str, amount: str, keys: Sequence[str] = (),
                  keep_null_month: bool = True) -> DataFrame:
    """Monthly totals with a cumulative total in month order (per key, if given).

    With ``keep_null_month`` rows without a date form a null month that sorts
    last, so its running total is the grand total. Null monthly totals are
    skipped by the running sum.
    """
    keys = _keys(keys)
    monthly = _monthly_sums(df, date_col, amount, keys, keep_null_month, "monthly_total")
    w = (Window.partitionBy(*keys).orderBy(F.col("month").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A running sum of sums is the same amount as a direct sum; keep the direct sum's type.
    total_type = monthly.schema["monthly_total"].dataType
    out = monthly.withColumn("running_total", F.sum("monthly_total").over(w).cast(total_type))
    return out.orderBy(*keys, F.col("month").asc_nulls_last())


def month_over_month(df: DataFrame, date_col: str, amount: str, keys: Sequence[str] = (),
                     keep_null_month: bool = True, total_name: str = "total",
                     prev_name: str = "prev_month", growth_name: str = "mom_growth_pct") -> DataFrame:
    """Monthly totals, the previous month's total and the percentage change.

    The previous month is the preceding row in month order, i.e. the previous
    month that has rows; growth is null when that total is null or 0.
    """
    keys = _keys(keys)
    monthly = _monthly_sums(df, date_col, amount, keys, keep_null_month, total_name)
    w = Window.partitionBy(*keys).orderBy(F.col("month").asc_nulls_last())
    out = (monthly.withColumn(prev_name, F.lag(total_name).over(w))
                  .withColumn(growth_name, percent_change(total_name, prev_name, 1)))
    return out.orderBy(*keys, F.col("month").asc_nulls_last())


def rank_top(df: DataFrame, category: str, amount: str, n: int = 10,
             per_category: bool = False) -> DataFrame:
    """Rows whose rank by ``amount`` (descending, nulls last) is at most ``n``.

    Ties share a rank and leave gaps, so more than ``n`` rows can come back.
    The ranking is global unless ``per_category``. Spark inserts a partial
    rank limit before the exchange, so only each task's local top rows move.
    """
    order = F.col(amount).desc_nulls_last()
    w = Window.partitionBy(category).orderBy(order) if per_category else Window.orderBy(order)
    return (df.select(category, amount)
              .withColumn("rank", F.rank().over(w))
              .filter(F.col("rank") <= n))


def top_records(df: DataFrame, amount: str, n: int = 10, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``n`` whole rows with the largest amounts (nulls last), ties by ``tie_break``."""
    return df.orderBy(F.col(amount).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]).limit(n)


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-k, not a full sort)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def left_join_since(left: DataFrame, right: DataFrame, key: str, left_cols: Sequence[str],
                    right_cols: Sequence[str], date_col: str, since: str,
                    tie_break: Sequence[str] = ()) -> DataFrame:
    """Left rows dated on or after ``since`` with the matching right rows, by date.

    The filter compares the bare column so it reaches the Parquet scan. Null
    dates drop out, null keys never match, repeated right keys multiply rows.
    Spark picks the join strategy from size statistics (a small right side is
    broadcast; a large one is shuffled, and AQE splits skewed key partitions).
    The global sort range-partitions on the date and then ``tie_break``
    columns, so many rows sharing one date still spread over several tasks.
    """
    kept = left.filter(F.col(date_col) >= F.lit(since).cast(left.schema[date_col].dataType))
    lcols = [c for c in dict.fromkeys([key, *left_cols, date_col, *tie_break])]
    rcols = [c for c in dict.fromkeys([key, *right_cols])]
    joined = kept.select(*lcols).join(right.select(*rcols), on=key, how="left")
    order = [F.col(date_col).asc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return joined.orderBy(*order).select(*left_cols, *right_cols)
