"""Named tables in the Spark catalog, and SQL over them.

Tables are Parquet tables in the session catalog (the cluster's metastore when
there is one). Loading writes the new rows to a fresh folder first and only
then points the table at them, so a failed load never loses the old table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


# Quoted text, comments, and any other sign of a SQL script.
_TOKEN = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\S""", re.S)


class TableExistsError(RuntimeError):
    """Raised when a load without replace meets an existing table."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def load_table(spark: SparkSession, df: DataFrame, name: str, location: str,
               replace: bool = True) -> DataFrame:
    """Load ``df`` into catalog table ``name`` and return (table_name, row_count).

    The rows go to a new folder under ``location`` first; the table is created
    (or replaced) over that folder only after the write has finished, so the
    source has been read in full before anything is replaced. With
    ``replace=False`` an existing table makes the load fail and stays intact;
    a load never appends. Only tables over their own folder (external
    tables, as loads create) are replaced: dropping one removes its catalog
    entry and leaves its files. A managed table, whose files a drop would
    delete, makes the load fail instead.
    """
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        raise TableExistsError(f"table {name} exists and replace is off")
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise TableExistsError(f"table {name} is a managed table; replacing it would delete its files")
    folder = f"{location.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    if exists:
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    return table_row_count(spark, name)


def load_bucketed_table(spark: SparkSession, df: DataFrame, name: str, location: str, key: str, buckets: int | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name``, hashed and sorted by ``key``, and return the table.

    Joins and aggregates on the key then read each bucket in place, without
    shuffling the table again. All rows of a key lie in one bucket, which is read as
    a stream. Files are written before an existing table is replaced; as in
    :func:`load_table`, a managed one is refused. By default there are as many
    buckets as shuffle partitions.
    """
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise TableExistsError(f"table {name} is a managed table; replacing it would delete its files")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = uuid.uuid4().hex[:12]
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
       .option("path", f"{location.rstrip('/')}/{name.replace('.', '/')}/v-{version}").saveAsTable(f"{name}_{version}"))
    if exists:
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"ALTER TABLE {_quote(f'{name}_{version}')} RENAME TO {_quote(name)}")
    return spark.table(name)


def load_csv(spark: SparkSession, path: str, name: str, location: str, replace: bool = True,
             sep: str | None = None) -> DataFrame:
    """Load CSV files into catalog table ``name``; returns (table_name, row_count).

    Without ``sep`` each file has its own separator (comma, semicolon, tab or
    pipe), the one its first line uses most; the rest follows :func:`load_table`.
    """
    from tallykit.sources.csv_files import infer_types, parse_csv_files, read_csv

    if sep is not None:
        return load_table(spark, read_csv(spark, path, sep=sep), name, location, replace)
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), F.col("value").alias("content"))
    return load_table(spark, infer_types(parse_csv_files(files).drop("_file", "_record")), name, location, replace)


def table_row_count(spark: SparkSession, name: str) -> DataFrame:
    """(table_name, row_count) of a catalog table."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a named table with its stored names, order and types."""
    return spark.table(name)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Names (lower case) of the tables in ``database``; no rows when it does not exist.

    Temporary views, which Spark lists alongside every database, are left out.
    """
    empty = spark.createDataFrame([], "name string")
    if database is not None and not spark.catalog.databaseExists(database):
        return empty
    target = f" IN {_quote(database)}" if database else ""
    try:
        shown = spark.sql(f"SHOW TABLES{target}")
    except AnalysisException:
        return empty
    return shown.filter(~F.col("isTemporary")).select(F.lower("tableName").alias("name"))


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """(ordinal, column_name, column_type, nullable) of a table's columns, in table order."""
    fields = spark.table(name).schema.fields
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, column_type string, nullable boolean")


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one Spark SQL statement (named ``:parameters`` bound from ``args``)."""
    return spark.sql(sql, args) if args else spark.sql(sql)


def run_sql_script(spark: SparkSession, script: str) -> DataFrame:
    """Run a script of statements as one SQL compound block and return the last result.

    Comments and temporary views work inside the block; the last statement
    gets its closing semicolon when it lacks one, also before a comment.
    """
    last = [token for token in _TOKEN.findall(script) if not token.startswith(("--", "/*"))][-1:]
    return spark.sql(f"BEGIN\n{script}\n{'' if last == [';'] else ';'}\nEND")


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Run the statements in a SQL file (read through Spark, so any shared storage works)."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return run_sql_script(spark, text)
