"""Pick a reader by file extension."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.sources.csv_files import csv_record_counts, infer_types, read_csv
from tallykit.sources.excel import read_workbooks, workbook_record_counts

# Lower-cased extensions and the reader each one names.
READERS = {".csv": "csv", ".xlsx": "excel", ".xls": "excel"}


def reader_for(path: str) -> str:
    """The reader a path's lower-cased extension names; any other extension raises ValueError."""
    ext = posixpath.splitext(path)[1].lower()
    if ext not in READERS:
        raise ValueError(f"unsupported file type: {ext or '(none)'} in {path}")
    return READERS[ext]


def read_excel(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read the first sheet of each workbook at ``path`` (a file, folder or glob)."""
    books = spark.read.format("binaryFile").load(path)
    rows = read_workbooks(books, "path", "content").drop("_file", "_row")
    return infer_types(rows) if typed else rows


def read_auto(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or workbook, choosing the reader by extension."""
    return read_csv(spark, path) if reader_for(path) == "csv" else read_excel(spark, path)


def _extension(col: str):
    return F.lower(F.regexp_extract(F.col(col), r"(\.[^./]*)$", 1))


def route_landed_files(csv_files: DataFrame, workbooks: DataFrame,
                       csv_name: str = "file_name", csv_content: str = "content",
                       book_name: str = "path", book_content: str = "content") -> DataFrame:
    """(path, reader, records) for every landed file, each parsed by the reader its extension names.

    Text files are routed to the CSV reader and binary files to the workbook
    reader; a name whose lower-cased extension names no reader, or the other
    reader, fails the job with ValueError before any file is parsed.
    """
    text_readers = csv_files.select(F.col(csv_name).alias("path"), _extension(csv_name).alias("ext"))
    book_readers = workbooks.select(F.col(book_name).alias("path"), _extension(book_name).alias("ext"))
    csv_exts = [e for e, r in READERS.items() if r == "csv"]
    book_exts = [e for e, r in READERS.items() if r == "excel"]
    bad = (text_readers.filter(~F.col("ext").isin(csv_exts))
           .unionByName(book_readers.filter(~F.col("ext").isin(book_exts)))
           .select("path").limit(5).collect())
    if bad:
        raise ValueError(f"no reader for these files: {[r['path'] for r in bad]}")
    counts_csv = csv_record_counts(csv_files, csv_name, csv_content).withColumn("reader", F.lit("csv"))
    counts_books = workbook_record_counts(workbooks, book_name, book_content).withColumn("reader", F.lit("excel"))
    return counts_csv.unionByName(counts_books).select("path", "reader", "records")
