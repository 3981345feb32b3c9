"""A column profile kept up to date as loads arrive.

Each load is profiled once, by itself: its rows, and per column its nulls and a
sketch of its distinct values. These profiles are a few kilobytes a column whatever
the size of the load, and they merge, so the profile of the table after any load
comes from stored profiles alone and no earlier row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.functions.text import column
from tallykit.operators.profile import _value_text

# Sketches have 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14


def load_profiles(df: DataFrame, load_col: str) -> DataFrame:
    """Per load and column: position, name, rows, nulls and a sketch of the distinct values, from one aggregate.

    Rows without a load number belong to no load and are left out.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(column(c).isNull()).alias(f"n{i}"), F.hll_sketch_agg(_value_text(df, c), F.lit(SKETCH_BITS)).alias(f"s{i}")]
    wide = df.filter(column(load_col).isNotNull()).groupBy(column(load_col).alias("profiled_load")).agg(*aggs)
    cells = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
                      F.col(f"s{i}").alias("sketch")) for i, c in enumerate(df.columns)]
    return wide.select("profiled_load", F.inline(F.array(*cells)))


class ProfileHistory:
    """Profiles of single loads under ``path``, a folder for each load."""

    SCHEMA = "position int, column_name string, rows bigint, nulls bigint, sketch binary, profiled_load int"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path.rstrip('/')}/loads"

    def profiles(self) -> DataFrame:
        """The stored profiles of all loads; none before the first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def update(self, df: DataFrame, load_col: str, again: bool = False) -> None:
        """Profile the loads in ``df`` that have no profile yet, or all of them ``again``.

        A load's profile replaces an earlier one, so no row counts twice. A load
        must be whole when it is profiled.
        """
        done = [] if again else [row[0] for row in self.profiles().select("profiled_load").distinct().collect()]
        new = df.filter(~column(load_col).isin(done)) if done else df
        (load_profiles(new, load_col).repartition("profiled_load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("profiled_load").parquet(self.path))

    def history(self) -> DataFrame:
        """After each load and for each column: total_rows, null_count and approx_distinct of all rows so far."""
        so_far = Window.partitionBy("position", "column_name").orderBy("profiled_load").rowsBetween(Window.unboundedPreceding, 0)
        return self.profiles().select(
            F.col("profiled_load").alias("load"), "column_name", F.sum("rows").over(so_far).alias("total_rows"),
            F.sum("nulls").over(so_far).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_distinct"))
