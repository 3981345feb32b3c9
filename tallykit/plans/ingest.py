"""Landing raw files, writing CSV, and the table catalog with SQL over it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.plans.cleaning import clean_feed_files
from tallykit.sources import catalog
from tallykit.sources.csv_files import parse_csv_files
from tallykit.sources.excel import read_workbooks
from tallykit.sources.router import route_landed_files
from tallykit.sources.sinks import read_csv_like, write_csv
from tallykit.sources.tables import read_table, sales
from tallykit.session import new_run_dir

# The tables the SQL jobs load, under their own names.
SALES_TABLES = ["outlets", "products", "item_outlet_sales"]


def read_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first sheet of every workbook, as text under the first workbook's header."""
    return read_workbooks(read_table(spark, data_dir, "workbook_files"), "path", "content")


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every landed CSV file as text under the common header, missing tokens null."""
    records = parse_csv_files(read_table(spark, data_dir, "feed_files"), "file_name", "content")
    return records.withColumnRenamed("_file", "file_name").withColumnRenamed("_record", "record_no")


def read_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, reader, records) of every landed CSV file and workbook."""
    return route_landed_files(read_table(spark, data_dir, "feed_files"),
                              read_table(spark, data_dir, "workbook_files"))


def write_sales_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the sales table as a CSV folder (replacing earlier output there) and read it back typed.

    The export goes to ``<output_dir>/exports/item_outlet_sales``; parent
    folders are created, and an earlier export at that path is replaced.
    """
    output_dir = output_dir or new_run_dir(spark, "write_sales_csv")
    df = sales(spark, data_dir)
    path = f"{output_dir}/exports/item_outlet_sales"
    write_csv(df, path, replace=True)
    return read_csv_like(spark, path, df)


@contextmanager
def _database(spark: SparkSession, job: str) -> Iterator[tuple[str, str]]:
    """A database for one run, stored under the run folder and taken out of the catalog at the end.

    Its tables lie over folders of their own, so what was read from them stays readable.
    """
    location = new_run_dir(spark, job)
    name = f"tallykit_{location.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}/db'")
    previous = spark.catalog.currentDatabase()
    try:
        yield name, location
    finally:
        spark.catalog.setCurrentDatabase(previous)
        spark.sql(f"DROP DATABASE {name} CASCADE")


def load_sales_tables(spark: SparkSession, data_dir: str, database: str, location: str) -> None:
    """Load outlets, products and sales as tables of ``database``, with their files under ``location``."""
    for name in SALES_TABLES:
        catalog.load_table(spark, read_table(spark, data_dir, name), f"{database}.{name}", f"{location}/tables")


def load_sales_table(spark: SparkSession, data_dir: str, table: str = "retail_sales", database: str | None = None,
                     replace: bool = True) -> DataFrame:
    """Load the sales rows into a named table of ``database`` (by default the current one), and report its rows.

    An earlier table of that name is replaced once the new rows are written.
    Without ``replace`` it stays as it is and the job fails.
    """
    database = database or spark.catalog.currentDatabase()
    location = new_run_dir(spark, "load_sales_table")
    out = catalog.load_table(spark, sales(spark, data_dir), f"{database}.{table}", location, replace)
    return out.select(F.lit(table).alias("table_name"), "row_count")


def scan_loaded_table(spark: SparkSession, data_dir: str, table: str = "retail_sales") -> DataFrame:
    """Load the sales rows as a named table and read the whole table back."""
    with _database(spark, "scan_loaded_table") as (database, location):
        catalog.load_table(spark, sales(spark, data_dir), f"{database}.{table}", f"{location}/tables")
        return catalog.scan_table(spark, f"{database}.{table}")


def list_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outlets, products and sales into an empty database and list its tables."""
    with _database(spark, "list_loaded_tables") as (database, location):
        load_sales_tables(spark, data_dir, database, location)
        return catalog.list_tables(spark, database)


def describe_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales rows as a table and describe its columns in table order."""
    with _database(spark, "describe_loaded_table") as (database, location):
        catalog.load_table(spark, sales(spark, data_dir), f"{database}.item_outlet_sales", f"{location}/tables")
        return catalog.describe_table(spark, f"{database}.item_outlet_sales")


# Items and sales per outlet type in a table of cleaned sales rows.
CLEAN_SALES_BREAKDOWN = """
SELECT outlet_type, count(*) AS total_items, round(sum(CAST(sales AS DOUBLE)), 2) AS total_sales,
       round(avg(CAST(sales AS DOUBLE)), 2) AS avg_sales
FROM sales_clean
GROUP BY outlet_type
ORDER BY total_sales DESC NULLS LAST
"""


def raw_files_to_sales_breakdown(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """From raw CSV exports to an answer: clean them, load them as ``sales_clean``, and query sales per outlet type.

    The table goes to ``database`` (by default the current one) and replaces an
    earlier one. Text that trimming left empty is null in it.
    """
    previous = spark.catalog.currentDatabase()
    location = new_run_dir(spark, "raw_files_to_sales_breakdown")
    cleaned = clean_feed_files(spark, data_dir, location)
    filled = cleaned.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in cleaned.dtypes])
    catalog.load_table(spark, filled, f"{database or previous}.sales_clean", f"{location}/tables")
    spark.catalog.setCurrentDatabase(database or previous)
    try:
        return catalog.run_sql(spark, CLEAN_SALES_BREAKDOWN)
    finally:
        spark.catalog.setCurrentDatabase(previous)


# An example of a user's free-form statement: sales and outlets per city and
# outlet type, with the catalogue's item count, over the loaded tables.
EXAMPLE_STATEMENT = """
SELECT o.city, s.outlet_type, count(*) AS sale_rows, count(DISTINCT s.outlet_id) AS outlets,
       sum(s.sales) AS total_sales, count(DISTINCT p.item_id) AS catalogue_items
FROM item_outlet_sales s
JOIN outlets o ON s.outlet_id = o.outlet_id
LEFT JOIN products p ON s.item_id = p.item_id
GROUP BY o.city, s.outlet_type
"""


def run_sql_statement(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_STATEMENT) -> DataFrame:
    """Load the three tables into a run database and run a free-form statement against it."""
    with _database(spark, "run_sql_statement") as (database, location):
        load_sales_tables(spark, data_dir, database, location)
        spark.catalog.setCurrentDatabase(database)
        return catalog.run_sql(spark, sql)


def run_sql_script(spark: SparkSession, data_dir: str, script: str | None = None) -> DataFrame:
    """Load the three tables and run a script of statements; the last statement's rows come back.

    Without ``script`` the shipped monthly outlet-type report is run.
    """
    text = script or resources.files("tallykit.plans").joinpath("scripts/outlet_type_report.sql").read_text()
    with _database(spark, "run_sql_script") as (database, location):
        load_sales_tables(spark, data_dir, database, location)
        spark.catalog.setCurrentDatabase(database)
        return catalog.run_sql_script(spark, text)
