"""CSV text: whole files held in a table column, and CSV files on storage.

``parse_csv_files`` parses a table of (file name, file text) rows, one file per
task inside ``mapInPandas``: each file gets its own separator (comma,
semicolon, tab or pipe, whichever its header line uses most), a leading
byte-order mark is dropped, CRLF and LF line ends both work, and quoted fields
keep doubled quotes, separators and line breaks. Fields that are exactly a
missing-value token become null.

``read_csv`` reads CSV files from storage with Spark's reader and then types
the columns from one aggregate over the whole table.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallykit.functions.numeric import DECIMAL_NUMERAL, INTEGER_NUMERAL
from tallykit.functions.text import MISSING_TOKENS, column, null_if_missing

# Separators a file may use, in tie-break order.
SEPARATORS = [",", ";", "\t", "|"]

csv.field_size_limit(1 << 30)


def detect_separator(header_line: str) -> str:
    """The separator the header line uses most; comma on a tie."""
    counts = [(header_line.count(s), -i, s) for i, s in enumerate(SEPARATORS)]
    return max(counts)[2]


# Rows that a file reader hands on at a time.
ROWS_PER_BATCH = 10_000


def spread_files(files: DataFrame, name_col: str) -> DataFrame:
    """Deal whole files out over as many tasks as shuffles have, however few splits they are stored in."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, F.col(name_col))


def split_csv_text(text: str) -> tuple[list[str], list[list[str]]]:
    """(header, records) of one file's text; blank lines are skipped."""
    if text.startswith("\ufeff"):
        text = text[1:]
    first_line = text.split("\n", 1)[0].rstrip("\r")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=detect_separator(first_line),
                        quotechar='"', doublequote=True)
    header: list[str] | None = None
    records = []
    for record in reader:
        if not record:
            continue
        if header is None:
            header = record
        else:
            records.append(record)
    return header or [], records


def _header_of(text: str) -> list[str]:
    if text.startswith("\ufeff"):
        text = text[1:]
    end = text.find("\n")
    first = text if end < 0 else text[:end]
    return split_csv_text(first.rstrip("\r"))[0]


def csv_headers(files: DataFrame, name_col: str, content_col: str) -> DataFrame:
    """(path, header) of each file, reading only its first line."""
    first_lines = files.select(F.col(name_col).alias("path"),
                               F.substring_index(F.col(content_col), "\n", 1).alias("line"))

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "header": [_header_of(t) for t in pdf["line"]]})
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])
    return first_lines.mapInPandas(heads, schema)


def common_header(headers: DataFrame) -> list[str]:
    """The first file's header (by path); every other file must carry the same names.

    One job: headers are grouped by their sorted names, so only the distinct
    header variants (with their first path) reach the driver.
    """
    variants = (headers.groupBy(F.array_sort("header").alias("names"))
                       .agg(F.min_by("header", "path").alias("header"), F.min("path").alias("path"))
                       .orderBy("path").limit(6).collect())
    if not variants:
        return []
    if len(variants) > 1:
        raise ValueError(f"files with another header than {variants[0]['path']}: "
                         f"{[r['path'] for r in variants[1:]]}")
    return list(variants[0]["header"])


def parse_csv_files(files: DataFrame, name_col: str = "file_name", content_col: str = "content",
                    tokens=MISSING_TOKENS, header: list[str] | None = None, rename: Callable[[list[str]], list[str]] | None = None) -> DataFrame:
    """Records of every file, as text under the common header.

    Output columns: ``_file``, ``_record`` (1 for the first record after the
    header) and one string column per header name, matched by name. Fields
    equal to a missing token become null; short records are padded with null.
    With a ``header`` given, no file is looked at beforehand, so ``files`` may be
    a stream; ``rename`` turns each file's own names into those of the header.
    """
    names = header if header is not None else common_header(csv_headers(files, name_col, content_col))
    missing = set(tokens)
    schema = T.StructType([T.StructField("_file", T.StringType()), T.StructField("_record", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in names])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, text in zip(pdf[name_col], pdf[content_col]):
                own, records = split_csv_text(text)
                own = rename(own) if rename else own
                where = [own.index(n) if n in own else None for n in names]
                for part in batched(enumerate(records, start=1), ROWS_PER_BATCH):
                    yield pd.DataFrame([[path, k] + [None if i is None or i >= len(rec) or rec[i] in missing else rec[i]
                                                     for i in where] for k, rec in part], columns=["_file", "_record"] + names)

    return spread_files(files.select(name_col, content_col), name_col).mapInPandas(parse, schema)


def csv_record_counts(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """(path, records): data records after the header of each file."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf[name_col],
                                "records": [len(split_csv_text(t)[1]) for t in pdf[content_col]]})
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("records", T.LongType())])
    return spread_files(files.select(name_col, content_col), name_col).mapInPandas(count, schema)


def infer_types(df: DataFrame) -> DataFrame:
    """Type text columns from the whole table, in one aggregate.

    A column whose non-null values are all integer numerals that fit becomes
    bigint, all decimal numerals double, all ``true``/``false`` (any case)
    boolean; anything else stays text. All-null columns stay text.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df
    aggs = []
    for i, c in enumerate(text):
        v = column(c)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.rlike(INTEGER_NUMERAL) & v.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                 F.count_if(v.rlike(DECIMAL_NUMERAL)).alias(f"d{i}"),
                 F.count_if(F.lower(v).isin("true", "false")).alias(f"b{i}")]
    row = df.agg(*aggs).first()
    exprs = []
    for c in df.columns:
        if c not in text:
            exprs.append(column(c))
            continue
        i = text.index(c)
        n = row[f"n{i}"]
        if n and row[f"i{i}"] == n:
            exprs.append(column(c).try_cast("bigint").alias(c))
        elif n and row[f"d{i}"] == n:
            exprs.append(column(c).try_cast("double").alias(c))
        elif n and row[f"b{i}"] == n:
            exprs.append((F.lower(column(c)) == "true").alias(c))
        else:
            exprs.append(column(c))
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True,
             tokens=MISSING_TOKENS, typed: bool = True) -> DataFrame:
    """Read CSV files with a header; missing tokens become null; columns are typed.

    ``multi_line`` keeps quoted line breaks inside their field (each file is
    then read by one task); turn it off for splittable single-line files.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    cleaned = raw.select(*[null_if_missing(column(c), tokens).alias(c) for c in raw.columns])
    return infer_types(cleaned) if typed else cleaned
