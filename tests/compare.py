"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import re
from pathlib import Path

import duckdb


# Types that count as the same in both engines.
FAMILIES = {"tinyint": "whole", "smallint": "whole", "int": "whole", "integer": "whole", "bigint": "whole",
            "hugeint": "whole", "float": "floating", "double": "floating", "decimal": "decimal",
            "string": "text", "varchar": "text", "timestamp": "time", "timestamp_ntz": "time"}


def family(type_name: str) -> str:
    """The kind of a column type, without its width or precision."""
    base = re.match("[a-z_]+", type_name.lower())[0]
    return FAMILIES.get(base, base)


def states_order(sql: str) -> bool:
    """Whether the outermost statement ends in an ORDER BY."""
    return bool(re.search(r"\border\s+by\b[^()]*(\([^()]*\)[^()]*)*$", sql.strip().rstrip(";"), re.I)) and \
        sql.lower().rindex("order by") > sql.lower().rindex("from")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Names and type families of the columns, and the rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    columns = [(d[0], family(str(d[1]))) for d in con.execute(f"DESCRIBE {sql}").fetchall()]
    return columns, con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool | None = None) -> None:
    """Same columns, types and rows; by default in the same order if the statement gives one."""
    columns, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    found = [(f.name, family(f.dataType.simpleString())) for f in spark_df.schema]
    assert found == columns, [pair for pair in zip(found, columns) if pair[0] != pair[1]] or (found, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    g = [tuple(_norm(v) for v in row) for row in got]
    e = [tuple(_norm(v) for v in row) for row in expected]
    if not (states_order(sql) if ordered is None else ordered):
        g, e = sorted(g, key=repr), sorted(e, key=repr)
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b) for a, b in zip(x, y)), (i, x, y)
