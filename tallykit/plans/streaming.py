"""Streaming jobs over the sales table and raw exports, replayed as files arriving in a folder.

One scan of the table writes its rows in ranges of daily loads, and the stream
takes a few of these files at a time. What the jobs keep current does not depend
on the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallykit.session import new_run_dir
from tallykit.sources.tables import EXPORT_COLUMNS, read_table, sales
from tallykit.streaming import files as file_jobs
from tallykit.streaming import sales as stream_jobs


def _stream(spark: SparkSession, data_dir: str, job: str, files_per_batch: int = 2) -> tuple[str, DataFrame]:
    """A fresh run folder, and the sales rows as a stream of files landed in it."""
    run_dir = new_run_dir(spark, job)
    df = sales(spark, data_dir)
    df.repartitionByRange("load_batch").write.parquet(f"{run_dir}/landing")
    return run_dir, stream_jobs.sales_stream(spark, f"{run_dir}/landing", df.schema, files_per_batch)


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sales per month, kept up to date as rows arrive."""
    run_dir, stream = _stream(spark, data_dir, "streaming_monthly_sales")
    stream_jobs.run_until_idle(stream_jobs.start_upserting(stream_jobs.monthly_sales(stream), ["month"], run_dir))
    return stream_jobs.current_results(spark, run_dir, ["month"]).select("month", "records", "total")


def streaming_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures, kept up to date as rows arrive."""
    run_dir, stream = _stream(spark, data_dir, "streaming_sales_kpis")
    stream_jobs.run_until_idle(stream_jobs.start_upserting(stream_jobs.sales_kpi_sums(stream), [], run_dir))
    return stream_jobs.sales_kpis_from_sums(stream_jobs.current_results(spark, run_dir, []))


def streaming_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale row once, however often it is delivered."""
    run_dir, stream = _stream(spark, data_dir, "streaming_dedup_sales")
    stream_jobs.run_until_idle(stream_jobs.start_dedup(stream, run_dir))
    return stream_jobs.deduplicated_rows(spark, run_dir, stream.schema).select(*sales(spark, data_dir).columns)


def streaming_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every sale record, upserted as rows and corrections arrive."""
    run_dir, stream = _stream(spark, data_dir, "streaming_latest_records")
    stream_jobs.run_until_idle(stream_jobs.start_latest_records(stream, run_dir))
    return stream_jobs.latest_records(spark, run_dir).select(*sales(spark, data_dir).columns)


def streaming_outlet_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sales per outlet and day, kept up to date as rows arrive."""
    run_dir, stream = _stream(spark, data_dir, "streaming_outlet_daily_sales")
    query = stream_jobs.start_upserting(stream_jobs.outlet_daily_sales(stream), ["outlet_id", "day"], run_dir)
    stream_jobs.run_until_idle(query)
    return stream_jobs.current_results(spark, run_dir, ["outlet_id", "day"]).select(
        "outlet_id", "day", "records", "total")


def streaming_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and the largest delay of each daily load."""
    run_dir, stream = _stream(spark, data_dir, "streaming_late_arrivals")
    stream_jobs.run_until_idle(stream_jobs.start_upserting(stream_jobs.late_arrivals(stream), ["load_batch"], run_dir))
    return stream_jobs.current_results(spark, run_dir, ["load_batch"]).select(
        "load_batch", "rows", "late_rows", "max_delay_hours")


def streaming_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """One growing table of the records in all landed CSV exports, each record once."""
    run_dir = new_run_dir(spark, "streaming_file_intake")
    exports = read_table(spark, data_dir, "feed_files")
    exports.repartitionByRange("modified_at").write.parquet(f"{run_dir}/landing")
    files = stream_jobs.sales_stream(spark, f"{run_dir}/landing", exports.schema, max_files_per_trigger=2)
    records = file_jobs.record_stream(files, EXPORT_COLUMNS, "sale_date")
    stream_jobs.run_until_idle(file_jobs.start_file_intake(records, run_dir))
    return file_jobs.taken_in(spark, run_dir, records.schema)
