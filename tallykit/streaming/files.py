"""Take in raw CSV exports as they land, and keep each distinct record once.

Records are equal if all their values are, so equal ones share their sale month.
Each micro-batch is compared with the stored records of its own months only, by a
digest of all values. Nothing is kept in memory between batches, the table does not
depend on the order of arrival, and a batch that is run again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallykit.functions.dates import parse_any_format
from tallykit.functions.text import column, normalize_names, trim_unicode
from tallykit.sources.csv_files import parse_csv_files
from tallykit.streaming.sales import deduplicated_rows, start_dedup


def record_stream(files: DataFrame, columns: list[str], date_col: str, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """The records of a stream of CSV files as text under cleaned names, with a digest of all values and the month of the sale.

    Records without any value are left out.
    """
    parsed = parse_csv_files(files, name_col, content_col, header=columns, rename=normalize_names).drop("_file", "_record").na.drop(how="all")
    # Null fields are left out of the JSON text, so it differs from that of every other record.
    digest = F.sha2(F.to_json(F.struct(*map(column, columns))), 256)
    month = F.coalesce(F.date_format(parse_any_format(trim_unicode(date_col)), "yyyy-MM"), F.lit("none"))
    return parsed.withColumns({"_digest": digest, "_month": month})


def start_file_intake(records: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of :func:`record_stream` that the table in ``out_dir`` does not have yet."""
    return start_dedup(records, out_dir, keys=("_digest",), partition_col="_month", available_now=available_now)


def taken_in(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The table kept by :func:`start_file_intake`, given the schema of its records."""
    return deduplicated_rows(spark, out_dir, schema).drop("_digest", "_month")
