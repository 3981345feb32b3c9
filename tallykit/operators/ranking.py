"""Positions, running sums and classes over a whole ordered table, and the best-sellers that a group lacks.

A window over the whole table would run in one task. Here rows are dealt out in
ranges of the order, each range is scanned by itself, and the sums of the ranges
before it are added: two passes, spread over all tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.functions.text import column
from tallykit.session import materialize


def running_position(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """Add ``position`` (from 1) and ``before``, the sum of ``value`` over all earlier rows, in a global order without ties.

    Only one row for each range of the order comes to the driver.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sums = sorted(ranges.groupBy("range").agg(F.count("*").alias("rows"), F.sum(value).alias("sum")).collect())
    rows, total = ([0, *accumulate((r[i] or 0) for r in sums)] for i in (1, 2))
    width = ranges.select(F.sum(value).alias("s")).schema["s"].dataType.simpleString()
    starts = df.sparkSession.createDataFrame([(r.range, rows[i], str(total[i])) for i, r in enumerate(sums)], "range int, rows long, sum string")
    in_range = Window.partitionBy("range").orderBy(*order)
    earlier = F.coalesce(F.sum(value).over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranges.join(F.broadcast(starts), "range")
    return placed.select(*[column(c) for c in df.columns], (F.row_number().over(in_range) + F.col("rows")).alias("position"),
                         (earlier + F.col("sum").cast(width)).cast(width).alias("before"))


def value_classes(totals: DataFrame, key: str, total: str, limits: dict[str, int], last: str = "C") -> DataFrame:
    """Class keys by their part in the sum of all positive totals, largest first: key, total, rank, cumulative_share and class.

    ``limits`` gives for each class, in order, the percentage of that sum that
    must not be reached before a key for it to belong there. All else, and keys
    without a positive total, are of the ``last`` class. Limits are compared on
    exact decimals.
    """
    positive = F.greatest(F.col(total), F.lit(0)).cast(totals.schema[total].dataType)
    ranked = materialize(running_position(totals.withColumn("positive", positive), [F.desc(total), F.asc(key)], "positive"), "ranked")
    whole = ranked.agg(F.sum("positive")).first()[0] or 0
    found = F.lit(last)
    for name, percent in reversed(limits.items()):
        found = F.when(F.col("before") * 100 < F.lit(whole * percent), name).otherwise(found)
    sold = F.col(total) > 0
    share = (F.col("before") + F.col("positive")).cast("double") / F.lit(float(whole))
    return ranked.select(key, total, F.col("position").cast("long").alias("rank"), F.when(sold, share).alias("cumulative_share"),
                         F.when(sold, found).otherwise(last).alias("class"))


def missing_best_sellers(sales: DataFrame, members: DataFrame, member: str, group: str, item: str, amount: str, wanted: Column, top: int = 20) -> DataFrame:
    """The items that sell best in a member's group and that the member never sold: member, item, rank and total in the group.

    ``members`` states each member's group; ``wanted`` picks the members to
    report on. Items are ranked by their sum over all members of the group, ties
    by name; those without an amount have no rank. Sales are summed per member
    and item once, which serves both the ranking and the look-up.
    """
    pairs = materialize(sales.groupBy(member, item).agg(F.sum(amount).alias("total")), "member_items")
    groups = members.select(member, group, wanted.alias("wanted"))
    totals = pairs.join(groups, member).groupBy(group, item).agg(F.sum("total").alias("total")).filter("total is not null")
    order = Window.partitionBy(group).orderBy(F.desc("total"), item)
    best = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    expected = groups.filter("wanted").join(best, group)
    return expected.join(pairs.select(member, item), [member, item], "left_anti").select(member, item, "rank", "total")
