"""Incremental sales jobs with Structured Streaming.

Sources are folders that receive Parquet files of sale rows (``sales_stream``).
Every job writes what it keeps current to a table under its output folder and
keeps its progress in a checkpoint folder beside it, so a stopped job resumes
where it left off:

- Running aggregates use Spark's state store (update mode) and hand each
  micro-batch's changed rows to a change log keyed by the micro-batch id.
  Writing a batch again replaces its own folder, so a replayed batch after a
  restart is neither lost nor counted twice; the current result is the
  latest change per key.
- Aggregates keyed by sale time keep no watermark by default, so no late row
  is dropped; their state holds one entry per key (month, or outlet and day).
  Pass ``lateness`` to bound the state and drop rows later than that.
- De-duplication checks each micro-batch against the rows already written
  for the same arrival days, so it keeps no unbounded state and drops no row
  for arriving out of order.
- The latest-version table is maintained by merging each micro-batch into a
  versioned change log (see ``tallykit.operators.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tallykit.functions.numeric import mean_rounded
from tallykit.operators.merge import VersionedTable

BATCH = "_batch"


def sales_stream(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale rows arriving as Parquet files in ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _change_log(spark: SparkSession, out_dir: str, keys: list[str]) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/results", key=keys, version=BATCH)


def _merge_batch(table: VersionedTable, batch: DataFrame, batch_id: int, compact_every: int) -> None:
    """Merge a micro-batch as a load of its own, and compact the table now and then."""
    table.merge(batch_id, batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")))
    if compact_every and batch_id and batch_id % compact_every == 0:
        table.compact()


def start_upserting(aggregated: DataFrame, keys: list[str], out_dir: str, available_now: bool = True,
                    compact_every: int = 100) -> StreamingQuery:
    """Run a streaming aggregate in update mode, merging each batch's changed rows by ``keys``.

    Every ``compact_every`` batches the results are compacted into a snapshot,
    so reads do not grow with the number of batches.
    """
    spark = aggregated.sparkSession
    log = _change_log(spark, out_dir, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(log, batch, batch_id, compact_every)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_results(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest row per key written by :func:`start_upserting`."""
    return _change_log(spark, out_dir, keys).current().drop(BATCH)


def monthly_sales(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Rows and sales per calendar month of sale time; undated rows left out."""
    dated = stream.filter(F.col("sold_at").isNotNull())
    if lateness:
        dated = dated.withWatermark("sold_at", lateness)
    return (dated.groupBy(F.trunc(F.col("sold_at").cast("date"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("records"), F.sum("sales").alias("total")))


def sales_kpi_sums(stream: DataFrame) -> DataFrame:
    """The running sums behind the headline figures (one row)."""
    return stream.agg(F.sum("sales").alias("total_sales"), F.count("sales").alias("n_sales"),
                      F.count(F.lit(1)).alias("total_items"),
                      F.sum(F.col("rating").cast("decimal(18,6)")).alias("rating_sum"),
                      F.count("rating").alias("n_rating"))


def sales_kpis_from_sums(sums: DataFrame) -> DataFrame:
    """Headline figures from :func:`sales_kpi_sums`: averages rounded to cents."""
    return sums.select("total_sales", mean_rounded("total_sales", "n_sales").alias("avg_sales"),
                       "total_items", mean_rounded("rating_sum", "n_rating").alias("avg_rating"))


def outlet_daily_sales(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Rows and sales per outlet and calendar day of sale time (one-day tumbling windows)."""
    dated = stream.filter(F.col("sold_at").isNotNull())
    if lateness:
        dated = dated.withWatermark("sold_at", lateness)
    windowed = dated.groupBy("outlet_id", F.window(F.col("sold_at"), "1 day"))
    out = windowed.agg(F.count(F.lit(1)).alias("records"), F.sum("sales").alias("total"))
    return out.select("outlet_id", F.col("window.start").cast("date").alias("day"), "records", "total")


def late_arrivals(stream: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per load: rows, rows arriving more than ``late_after_hours`` after the sale, and the largest delay."""
    delay_h = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("ingested_at")) / F.lit(3_600_000_000.0)
    return stream.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sold_at").isNotNull() & (delay_h > late_after_hours)).alias("late_rows"),
        F.max(delay_h).alias("max_delay_hours"))


def start_dedup(stream: DataFrame, out_dir: str, keys: tuple[str, ...] = ("record_id", "ingested_at"),
                partition_col: str = "load_batch", available_now: bool = True) -> StreamingQuery:
    """Append each arriving row once, dropping re-deliveries (rows repeating ``keys``).

    Each micro-batch is de-duplicated on its own, then anti-joined with the
    keys already written with the same ``partition_col`` values (copies are
    identical rows, so they share every column's value; use the daily load).
    Output files cover few loads each, so the Parquet min/max statistics on
    that column let the lookup skip the files of other loads. No state grows
    without bound and no row is dropped for arriving late.
    Corrections carry a later arrival time and pass as new rows. A replayed
    batch rewrites only its own folders, so a restart writes no row twice.
    """
    spark = stream.sparkSession
    rows_path = f"{out_dir}/rows"
    keys = list(keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(keys)
        parts = [r[0] for r in fresh.select(partition_col).distinct().collect()]
        if not parts:
            return
        try:
            seen = (spark.read.parquet(rows_path)
                    .filter(F.col(partition_col).isin(parts) & (F.col(BATCH) != batch_id))
                    .select(*keys))
            fresh = fresh.join(seen, keys, "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # nothing is written yet
                raise
        (fresh.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(BATCH).parquet(rows_path))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def deduplicated_rows(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """The rows written by :func:`start_dedup`; with their ``schema``, a table that has none yet is empty."""
    try:
        return spark.read.parquet(f"{out_dir}/rows").drop(BATCH)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def start_latest_records(stream: DataFrame, out_dir: str, key: str = "record_id",
                         version: str = "ingested_at", available_now: bool = True,
                         compact_every: int = 100) -> StreamingQuery:
    """Upsert each micro-batch into a table holding the latest version per key.

    Every ``compact_every`` batches the table is compacted into a snapshot,
    so reads do not grow with the number of batches.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{out_dir}/target", key=key, version=version)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(table, batch, batch_id, compact_every)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_records(spark: SparkSession, out_dir: str, key: str = "record_id",
                   version: str = "ingested_at") -> DataFrame:
    """The table kept by :func:`start_latest_records`."""
    return VersionedTable(spark, f"{out_dir}/target", key=key, version=version).current().drop(BATCH)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query to process everything available, then stop it."""
    query.processAllAvailable()
    query.stop()
    if query.exception():
        raise query.exception()
