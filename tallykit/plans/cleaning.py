"""Cleaning jobs over the raw sales export.

The raw export arrives three ways: as parsed text rows (``sales_feed``), as
whole CSV files (``feed_files``) and as spreadsheet workbooks
(``workbook_files``). Each job here runs one cleaning step, or the whole
cleaning pass, on one of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import clean as steps
from tallykit.operators.profile import inspect_profile, stage_profile
from tallykit.operators.recover import recover
from tallykit.session import new_run_dir, write_all
from tallykit.sources.csv_files import parse_csv_files
from tallykit.sources.excel import read_workbooks
from tallykit.sources.sinks import write_csv
from tallykit.sources.tables import EXPORT_COLUMNS, read_table, sales, sales_feed


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 export columns of the parsed feed, values as stored."""
    return sales_feed(spark, data_dir).select(*EXPORT_COLUMNS)


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, original, normalized) for each column of the parsed feed."""
    return steps.column_name_map(spark, sales_feed(spark, data_dir).columns)


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with at least one export value; file name and line are not judged."""
    return steps.drop_empty_rows(sales_feed(spark, data_dir), subset=EXPORT_COLUMNS)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without the columns that are null in every row."""
    return steps.drop_empty_columns(sales_feed(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with one copy of each group of identical rows."""
    return steps.drop_duplicate_rows(sales(spark, data_dir))


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with outer Unicode whitespace stripped from every text value."""
    return steps.trim_strings(sales_feed(spark, data_dir))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with date-named text columns parsed under their best format."""
    return steps.parse_date_columns(sales_feed(spark, data_dir))


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with mostly-numeric text columns converted to numbers."""
    return steps.coerce_numeric_columns(sales_feed(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven cleaning steps over the export columns, values as stored."""
    return steps.clean_table(_export(spark, data_dir))


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning repeated on its own output until a pass changes nothing."""
    return steps.clean_until_stable(_export(spark, data_dir))


@dataclass
class CleaningRun:
    """What one end-to-end cleaning run produced."""

    cleaned: DataFrame
    profile_before: DataFrame
    profile_after: DataFrame
    duplicates_removed: int
    output_path: str


def run_cleaning(raw: DataFrame, output_dir: str, materialize_raw: bool = False) -> CleaningRun:
    """Profile raw rows, null the missing tokens, clean, write CSV, profile again.

    Both profiles and a report of the rows kept and the duplicates removed are
    saved as Parquet next to the cleaned CSV folder. With
    ``materialize_raw`` the raw rows (parsed from files, say) are written once
    first, so that parsing is not repeated by the profile and the cleaning.
    """
    spark = raw.sparkSession
    if materialize_raw:
        raw.write.mode("errorifexists").parquet(f"{output_dir}/raw")
        raw = spark.read.parquet(f"{output_dir}/raw")
    # The raw profile and the cleaning are independent jobs, as are the CSV
    # write and the cleaned profile; each pair runs concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        before = pool.submit(lambda: inspect_profile(raw).write.mode("errorifexists")
                             .parquet(f"{output_dir}/profile_before"))
        result = pool.submit(lambda: steps.clean(steps.null_missing_tokens(raw))).result()
        before.result()
    csv_path = f"{output_dir}/cleaned_csv"
    write_all([lambda: write_csv(result.table, csv_path),
               lambda: inspect_profile(result.table).write.mode("errorifexists")
               .parquet(f"{output_dir}/profile_after")])
    report = spark.createDataFrame([(result.rows_out + result.duplicates_removed, result.rows_out, result.duplicates_removed)],
                                   "rows_with_values long, rows_after long, duplicates_removed long")
    report.coalesce(1).write.mode("errorifexists").parquet(f"{output_dir}/report")
    return CleaningRun(result.table, spark.read.parquet(f"{output_dir}/profile_before"),
                       spark.read.parquet(f"{output_dir}/profile_after"),
                       result.duplicates_removed or 0, csv_path)


def clean_sales_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The end-to-end cleaning job on the parsed feed; returns the cleaned rows."""
    output_dir = output_dir or new_run_dir(spark, "clean_sales_feed")
    return run_cleaning(_export(spark, data_dir), output_dir).cleaned


def inspect_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspect-only profile of the raw export rows; nothing is cleaned or written."""
    return inspect_profile(_export(spark, data_dir))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the export before and after the cleaning job, side by side."""
    raw = _export(spark, data_dir)
    cleaned = steps.clean(steps.null_missing_tokens(raw)).table
    return stage_profile(raw, "before").unionByName(stage_profile(cleaned, "after"))


def clean_feed_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning job fed by whole CSV files: parse each, clean the union, write CSV."""
    output_dir = output_dir or new_run_dir(spark, "clean_feed_files")
    files = read_table(spark, data_dir, "feed_files")
    records = parse_csv_files(files, "file_name", "content")
    raw = steps.normalize_column_names(records.drop("_file", "_record"))
    return run_cleaning(raw, output_dir, materialize_raw=True).cleaned


def clean_workbook_folder(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The cleaning job fed by spreadsheet workbooks: decode each first sheet, clean the union."""
    output_dir = output_dir or new_run_dir(spark, "clean_workbook_folder")
    books = read_table(spark, data_dir, "workbook_files")
    rows = read_workbooks(books, "path", "content")
    raw = steps.normalize_column_names(rows.drop("_file", "_row"))
    return run_cleaning(raw, output_dir, materialize_raw=True).cleaned


def recover_sales_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sale date and amount of every raw export row with a value, whichever way its export wrote them.

    Rows that can be read are saved as the table ``sales``. Those with a stated
    date or amount that can't go to ``quarantine``, with their text as stored.
    """
    output_dir = output_dir or new_run_dir(spark, "recover_sales_feed")
    rows = steps.drop_empty_rows(sales_feed(spark, data_dir), subset=EXPORT_COLUMNS).select("source_file", "line_no", "sale_date", "sales")
    found = recover(rows, "sale_date", "sales")
    good = found.filter("problem is null").select("source_file", "line_no", "sold_at", "amount")
    bad = found.filter("problem is not null")
    write_all([lambda: good.write.parquet(f"{output_dir}/sales"), lambda: bad.write.parquet(f"{output_dir}/quarantine")])
    columns = ["source_file", "line_no", "sold_at", "amount", "problem"]
    saved = spark.read.schema(good.schema).parquet(f"{output_dir}/sales").withColumn("problem", F.lit(None).cast("string"))
    return saved.select(*columns).unionByName(spark.read.schema(bad.schema).parquet(f"{output_dir}/quarantine").select(*columns))


def file_cleaning_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean every landed CSV file by itself: rows before and after, duplicates removed and columns made numeric.

    Each file's cleaned rows go to a CSV folder of their own, and the log is
    saved as a table. Files without records have a row, too.
    """
    output_dir = output_dir or new_run_dir(spark, "file_cleaning_log")
    files = read_table(spark, data_dir, "feed_files")
    records = steps.normalize_column_names(parse_csv_files(files, "file_name", "content").drop("_record").withColumnRenamed("_file", "file_name"))
    rows, found = steps.clean_groups(records, "file_name")
    # A file's rows lie together, so that each has few parts.
    log = files.select("file_name").join(found, "file_name", "left").na.fill(0).na.fill("")
    write_all([lambda: write_csv(rows.repartition("file_name"), f"{output_dir}/cleaned_csv", by=["file_name"]),
               lambda: log.write.parquet(f"{output_dir}/log")])
    return spark.read.schema(log.schema).parquet(f"{output_dir}/log")
