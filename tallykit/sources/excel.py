"""Spreadsheet workbooks (Office Open XML ``.xlsx``) decoded on the executors.

No spreadsheet library is needed: a workbook is a zip of XML parts, and the
first sheet's cells are read with ``zipfile`` and ``xml.etree``. Each workbook
is decoded by one task inside ``mapInPandas``, so the work spreads over the
cluster one file at a time; only the header rows are looked at on the driver.

Cells come out as text: shared and inline strings as written, booleans as
``True``/``False``, numbers in their shortest form (``2010`` rather than
``2010.0``), and numbers with a date style as ISO dates
(``yyyy-MM-dd``, with `` HH:mm:ss`` when there is a time of day).
"""

from __future__ import annotations

import datetime
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallykit.sources.csv_files import ROWS_PER_BATCH, spread_files

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % NS["m"]

# Built-in number formats that show dates or times (ids from the Office Open
# XML standard).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_DATE_CODE = re.compile(r"[dmyhs]", re.IGNORECASE)
_EXCEL_EPOCH = datetime.datetime(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get("{%s}id" % NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook names no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall("m:si", NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.findall("m:numFmts/m:numFmt", NS)}
    out = set()
    xfs = root.find("m:cellXfs", NS)
    for i, xf in enumerate(xfs.findall("m:xf", NS) if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, ""))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _DATE_CODE.search(code)):
            out.add(i)
    return out


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 2 ** 53:
        return str(int(value))
    return repr(value)


def _date_text(raw: str) -> str:
    moment = _EXCEL_EPOCH + datetime.timedelta(days=float(raw))
    moment = moment.replace(microsecond=0) if moment.microsecond < 500_000 else \
        (moment + datetime.timedelta(seconds=1)).replace(microsecond=0)
    if moment.time() == datetime.time(0, 0):
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c: ET.Element, shared: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find("m:is", NS)
        return "".join(t.text or "" for t in node.iter(f"{_M}t")) if node is not None else None
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "d"):
        return v.text
    if kind == "b":
        return "True" if v.text.strip() == "1" else "False"
    if kind == "e":
        return None
    if int(c.get("s", "0")) in date_styles:
        return _date_text(v.text)
    return _number_text(v.text)


def decode_first_sheet(data: bytes, max_rows: int | None = None) -> list[tuple[int, dict[int, str]]]:
    """(row number, {column index: text}) for every row element of the first sheet, from the first with a value on.

    ``max_rows`` stops after that many such rows (the header needs one).
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared, date_styles = _shared_strings(z), _date_styles(z)
        rows = []
        with z.open(_first_sheet_path(z)) as sheet:
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != f"{_M}row":
                    continue
                cells = {}
                for c in elem.findall("m:c", NS):
                    text = _cell_text(c, shared, date_styles)
                    if text is not None:
                        cells[_column_index(c.get("r"))] = text
                if cells or rows:
                    rows.append((int(elem.get("r")), cells))
                elem.clear()
                if max_rows is not None and len(rows) >= max_rows:
                    break
    return rows


def _header(rows: list[tuple[int, dict[int, str]]]) -> list[str]:
    if not rows:
        return []
    cells = rows[0][1]
    return [cells.get(i, "") for i in range(max(cells) + 1)] if cells else []


def workbook_headers(books: DataFrame, path_col: str, content_col: str) -> DataFrame:
    """(path, header) of each workbook: the first non-empty row of its first sheet."""
    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf[path_col],
                                "header": [_header(decode_first_sheet(b, max_rows=1)) for b in pdf[content_col]]})
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])
    return spread_files(books.select(path_col, content_col), path_col).mapInPandas(heads, schema)


def canonical_header(headers: DataFrame) -> list[str]:
    """The first workbook's header (by path); every other workbook must carry the same names.

    One job: headers are grouped by their sorted names, so only the distinct
    header variants (with their first path) reach the driver.
    """
    variants = (headers.groupBy(F.array_sort("header").alias("names"))
                       .agg(F.min_by("header", "path").alias("header"), F.min("path").alias("path"))
                       .orderBy("path").limit(6).collect())
    if not variants:
        return []
    if len(variants) > 1:
        raise ValueError(f"workbooks with another header than {variants[0]['path']}: "
                         f"{[r['path'] for r in variants[1:]]}")
    return list(variants[0]["header"])


def read_workbooks(books: DataFrame, path_col: str = "path", content_col: str = "content",
                   header: list[str] | None = None) -> DataFrame:
    """Rows of the first sheet of every workbook, as text under the common header.

    Output columns: ``_file`` (the workbook), ``_row`` (sheet row number) and
    one string column per header name. Every sheet row after the header up to
    the last row of the sheet comes out, blank rows included (all null).
    Columns are matched by header name, so workbooks may order them
    differently.
    """
    names = header if header is not None else canonical_header(workbook_headers(books, path_col, content_col))
    schema = T.StructType([T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in names])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, data in zip(pdf[path_col], pdf[content_col]):
                rows = decode_first_sheet(data)
                if not rows:
                    continue
                own = _header(rows)
                where = {n: own.index(n) for n in names if n in own}
                by_number = dict(rows[1:])
                for part in batched(range(rows[0][0] + 1, rows[-1][0] + 1), ROWS_PER_BATCH):
                    yield pd.DataFrame([[path, number] + [by_number.get(number, {}).get(where[n]) if n in where else None for n in names]
                                        for number in part], columns=["_file", "_row"] + names)

    return spread_files(books.select(path_col, content_col), path_col).mapInPandas(decode, schema)


def workbook_record_counts(books: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """(path, records): sheet rows after the header, blank ones included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = []
            for data in pdf[content_col]:
                rows = decode_first_sheet(data)
                counts.append(rows[-1][0] - rows[0][0] if rows else 0)
            yield pd.DataFrame({"path": pdf[path_col], "records": counts})
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("records", T.LongType())])
    return spread_files(books.select(path_col, content_col), path_col).mapInPandas(count, schema)
