"""Writing tables out as CSV folders that read back unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps (with or without zone) are written to the microsecond, so that a
# read-back equals the input.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    # Spark's writer trims values unless told not to; keep text as it is.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, replace: bool = False, by: Sequence[str] = ()) -> None:
    """Write ``df`` as a folder of CSV parts with a header.

    Parent folders are created. An existing ``path`` makes the write fail
    unless the caller asks to ``replace`` the earlier output there. A null
    field is written empty and an empty string as ``""``, so the two stay
    apart. Each value of the columns ``by`` has a folder of its own.
    """
    (df.write.mode("overwrite" if replace else "errorifexists")
       .options(**_CSV_OPTIONS).partitionBy(*by).csv(path))


def read_csv_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a folder written by :func:`write_csv`, cast back to the schema of ``like``."""
    # Spark nulls any field equal to nullValue, the quoted "" included, unless
    # nullValue is a string that never occurs; unquoted empty fields stay null.
    raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
           .option("nullValue", "\u0000").option("inferSchema", "false").csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])
