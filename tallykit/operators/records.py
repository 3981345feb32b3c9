"""Record versions, reference checks against master tables, and catalogue fills.

Latest-version selection is an aggregate (``max_by`` over the ordering
column), not a window: it has a map-side partial step, so a record with many
copies or corrections costs one row per task in the shuffle. Checks against
master tables reduce the large side to its distinct attribute combinations
before joining wherever the output allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.functions.text import column


def latest_versions(df: DataFrame, key, order_by: str) -> DataFrame:
    """One row per ``key`` value (a column or list of columns): the row with the greatest ``order_by``.

    Rows sharing key and ordering value must be identical (copies), which
    makes the choice fixed. A null key is a group of its own; an empty key
    list keeps the single latest row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    packed = F.max_by(F.struct(*[column(c) for c in cols]), F.col(order_by)).alias("v")
    grouped = df.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(packed)
    return grouped.select(*[F.col(f"v.{c}").alias(c) for c in cols])


def monthly_restatement(df: DataFrame, key: str, version: str, dated: str, amount: str) -> DataFrame:
    """Per month of ``dated``: records and amounts as known when the month closed, as known now, and the difference.

    The table as known at a moment holds each key's latest version from before
    it. A version is that from its own ``version`` time until the next one comes,
    so comparing both times with the close of its month tells whether it counted
    then. One window over the versions of each key does it for all months; of
    copies, only the last has a successor that isn't immediate.
    """
    until = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    month = F.trunc(F.col(dated).cast("date"), "month")
    closed = F.add_months("month", 1).cast("timestamp_ntz")
    versions = df.select(month.alias("month"), F.col(version).alias("since"), until.alias("until"), F.col(amount).alias("amount"))
    at_close = (F.col("since") < closed) & (F.col("until").isNull() | (F.col("until") >= closed))
    now = F.col("until").isNull()

    def total(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")

    sums = versions.filter("month is not null").groupBy("month").agg(
        F.count_if(at_close).alias("records_at_close"), total(at_close).alias("sales_at_close"),
        F.count_if(now).alias("records_now"), total(now).alias("sales_now"))
    changed = (F.col("sales_now") - F.col("sales_at_close")).cast("decimal(22,2)")
    return sums.filter("records_now > 0").withColumn("restated", changed).orderBy("month")


def version_history(df: DataFrame, key: str, version: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Every version of each record with its number, its period of validity and the columns that it changed.

    A row that equals the one before it, but for ``version`` and the ``ignored``
    columns, is no new version; copies drop out the same way. All windows share
    one partitioning and order, so rows are shuffled and sorted once.
    """
    compared = [c for c in df.columns if c not in {version, *ignored}]
    order = Window.partitionBy(key).orderBy(version)
    state = F.struct(*[column(c) for c in compared])
    rows = df.select(*compared, F.col(version).alias("valid_from"), F.lag(state).over(order).alias("__before"))
    differs = [F.when(~column(c).eqNullSafe(F.col("__before").getField(c)), F.lit(c)) for c in compared]
    first = F.col("__before").isNull()
    rows = rows.withColumn("changed", F.when(first, F.lit("")).otherwise(F.concat_ws(",", *differs)))
    kept = Window.partitionBy(key).orderBy("valid_from")
    return rows.filter(first | (F.col("changed") != "")).select(
        key, F.row_number().over(kept).alias("version"), "valid_from", F.lead("valid_from").over(kept).alias("valid_to"), "changed",
        *[column(c) for c in compared if c != key])


def known_at(history: DataFrame, moment) -> DataFrame:
    """The rows of a version history that were valid at a moment: the records as known then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per group of identical rows (nulls equal)."""
    return df.dropDuplicates()


def flag_unknown_references(facts: DataFrame, refs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Add a ``reason`` naming the references each fact row fails, null when all are known.

    ``refs`` holds (fact column, master table, master column, reason label).
    A null id is unknown. Each master is reduced to its distinct ids first.
    Adaptive execution measures that reduced side at run time and broadcasts
    it when it is below the broadcast threshold; otherwise the join is
    shuffled and skewed key partitions (a best-selling item) are split.
    """
    out = facts
    flags = []
    for i, (col, master, master_col, label) in enumerate(refs):
        flag, idc = f"__known_{i}", f"__id_{i}"
        ids = master.select(F.col(master_col).alias(idc)).where(F.col(idc).isNotNull()).distinct()
        ids = ids.withColumn(flag, F.lit(True))
        out = out.join(ids, F.col(col) == F.col(idc), "left").drop(idc)
        flags.append((flag, label))
    unknown = [F.col(flag).isNull() for flag, _ in flags]
    n_unknown = sum(u.cast("int") for u in unknown)
    reason = F.when(n_unknown > 1, F.lit("both"))
    for u, (_, label) in zip(unknown, flags):
        reason = reason.when(u, F.lit(label))
    return out.withColumn("reason", reason).drop(*[flag for flag, _ in flags])


def attribute_drift(facts: DataFrame, master: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Per key: fact rows whose copied attributes disagree with the master, and all fact rows.

    Null against a value disagrees, null against null agrees. Facts are first
    reduced to counts per distinct (key, attributes) combination, so the join
    sees combinations, not rows. Keys absent from the master are ignored;
    only keys with at least one disagreeing row are returned.
    """
    combos = facts.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__rows"))
    m = master.select(key, *[F.col(a).alias(f"__m_{a}") for a in attributes])
    joined = combos.join(m, key, "inner")
    differs = None
    for a in attributes:
        d = ~F.col(a).eqNullSafe(F.col(f"__m_{a}"))
        differs = d if differs is None else (differs | d)
    out = joined.groupBy(key).agg(F.sum(F.when(differs, F.col("__rows")).otherwise(0)).alias("mismatched_rows"),
                                  F.sum("__rows").alias("total_rows"))
    return out.filter(F.col("mismatched_rows") > 0).orderBy(key)


def fill_from_catalogue(facts: DataFrame, catalogue: DataFrame, key: str, column: str,
                        filled_name: str = "filled") -> DataFrame:
    """Fill null ``column`` values of facts from the catalogue row of the same key.

    Catalogue rows per key must agree; the first non-null value per key is
    used. ``filled_name`` is true exactly where a catalogue value was used.
    The catalogue is reduced to one row per key first; adaptive execution
    broadcasts it when its measured size allows.
    """
    ref = catalogue.groupBy(key).agg(F.first(column, ignorenulls=True).alias("__ref"))
    joined = facts.join(ref, key, "left")
    return (joined.withColumn(filled_name, F.col(column).isNull() & F.col("__ref").isNotNull())
                  .withColumn(column, F.coalesce(F.col(column), F.col("__ref")))
                  .drop("__ref"))
