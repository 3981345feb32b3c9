"""Totals for every combination of some categories, subtotals included."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def items_per_combination(df: DataFrame, categories: Sequence[str], item: str, subsets: Sequence[Sequence[str]]) -> DataFrame:
    """Distinct items (grouped_by, categories, items) for each subset of the categories, as partial counts to be added up.

    All combinations of an item lie in one row, so a task counts some thousand
    items at a time and never holds more than these for all subsets.
    """
    keys = {c: f"c{i}" for i, c in enumerate(categories)}
    found = df.filter(F.col(item).isNotNull()).select(F.col(item).alias("item"), *[F.col(c).alias(k) for c, k in keys.items()]).distinct()
    per_item = found.groupBy("item").agg(F.collect_list(F.struct(*keys.values())).alias("found")).select("found")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table([pc.list_parent_indices(batch.column(0)), *pc.list_flatten(batch.column(0)).flatten()], names=["item", *keys.values()])
            for subset in subsets:
                chosen = [keys[c] for c in subset]
                items = rows.group_by(["item", *chosen], use_threads=False).aggregate([])
                counts = items.group_by(chosen, use_threads=False).aggregate([([], "count_all")])
                columns = [counts[k] if k in chosen else pa.nulls(len(counts), rows[k].type) for k in keys.values()]
                yield from pa.table([pa.array([",".join(subset)] * len(counts), pa.string()), *columns, counts["count_all"]],
                                    names=["grouped_by", *keys.values(), "items"]).to_batches()

    types = ", ".join(f"{k} {found.schema[k].dataType.simpleString()}" for k in keys.values())
    return per_item.mapInArrow(count, f"grouped_by string, {types}, items long").toDF("grouped_by", *categories, "items")


def category_cube(df: DataFrame, categories: Sequence[str], item: str, amount: str) -> DataFrame:
    """Rows, distinct items, total and mean amount for each subset of the categories and each combination in it.

    ``grouped_by`` names the subset; other categories are null, while a null
    within it is a value of its own. Rows are first summed per combination, so
    what is repeated for each subset grows neither with the rows nor the items.
    """
    sums = df.groupBy(*categories).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total"), F.count(amount).alias("known"))
    subsets = [list(chosen) for size in range(len(categories) + 1) for chosen in combinations(categories, size)]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in categories])
    totals = sums.groupingSets([[F.col(c) for c in chosen] for chosen in subsets], *categories).agg(
        names.alias("grouped_by"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("known").alias("known"))
    both = totals.unionByName(items_per_combination(df, categories, item, subsets), allowMissingColumns=True)
    total, known = F.sum("total"), F.sum("known")
    return both.groupBy("grouped_by", *categories).agg(
        F.sum("n").alias("total_items"), F.coalesce(F.sum("items"), F.lit(0)).alias("distinct_items"),
        total.cast("decimal(22,2)").alias("total_sales"), F.when(known > 0, total.cast("double") / known).alias("avg_sales"))
