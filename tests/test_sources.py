"""Readers, writers and the catalog on small files and tables built here."""

import datetime as dt
import io
import os
import tempfile
import uuid
import zipfile
from decimal import Decimal

import pytest

from tallykit.sources import catalog
from tallykit.sources.csv_files import csv_record_counts, parse_csv_files, read_csv, split_csv_text
from tallykit.sources.excel import decode_first_sheet, read_workbooks, workbook_record_counts
from tallykit.sources.router import reader_for, read_auto
from tallykit.sources.sinks import read_csv_like, write_csv


def scratch() -> str:
    return tempfile.mkdtemp(prefix="tallykit-test-", dir="/tmp")


# Made-up export files for the tests: a semicolon file with a byte-order mark,
# CRLF line ends, a quoted line break and doubled quotes, and a comma file.
FILE_A = ("\ufeffItem Type;Sales;Notes\r\n"
          "\"Dairy\nEggs\";\"12,5\";NA\r\n"
          "\"say \"\"hi\"\"\";7;\r\n"
          "\r\n")
FILE_B = "Sales,Item Type,Notes\n3,Snacks,x\n"


def test_split_csv_text_handles_quotes_and_bom():
    header, records = split_csv_text(FILE_A)
    assert header == ["Item Type", "Sales", "Notes"]
    assert records == [["Dairy\nEggs", "12,5", "NA"], ['say "hi"', "7", ""]]


def test_parse_csv_files_by_header_name(spark):
    files = spark.createDataFrame([("a.csv", FILE_A), ("b.CSV", FILE_B)], "file_name string, content string")
    rows = parse_csv_files(files).orderBy("_file", "_record").collect()
    assert [(r["Item Type"], r["Sales"], r["Notes"]) for r in rows] == [
        ("Dairy\nEggs", "12,5", None), ('say "hi"', "7", None), ("Snacks", "3", "x")]
    counts = {r.path: r.records for r in csv_record_counts(files).collect()}
    assert counts == {"a.csv": 2, "b.CSV": 1}


def test_read_csv_types_columns(spark):
    folder = scratch()
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write('n,s,b\n1,"x ""q"", y",true\nNA,z,false\n3,,TRUE\n')
    df = read_csv(spark, os.path.join(folder, "t.csv"))
    assert dict(df.dtypes) == {"n": "bigint", "s": "string", "b": "boolean"}
    assert [tuple(r) for r in df.collect()] == [(1, 'x "q", y', True), (None, "z", False), (3, None, True)]


def test_reader_for_extension():
    assert reader_for("x/a.CSV") == "csv"
    assert reader_for("b.xlsx") == "excel"
    with pytest.raises(ValueError):
        reader_for("a.txt")


def _workbook(rows_xml: str, shared: list[str] | None = None) -> bytes:
    """A minimal made-up workbook with one sheet; style 1 is a date format."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/>'
                   '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


BOOK = _workbook(
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Sale Date</t></is></c>'
    '<c r="C1" t="inlineStr"><is><t>Flag</t></is></c></row>'
    '<row r="2"><c r="A2"><v>2010</v></c><c r="B2" s="1"><v>45617</v></c><c r="C2" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="A4"><v>0.5</v></c><c r="C4" t="inlineStr"><is><t> x </t></is></c></row>',
    shared=["Amount"])


def test_decode_first_sheet():
    rows = decode_first_sheet(BOOK)
    assert rows == [(1, {0: "Amount", 1: "Sale Date", 2: "Flag"}),
                    (2, {0: "2010", 1: "2024-11-21", 2: "True"}),
                    (4, {0: "0.5", 2: " x "})]


def test_read_workbooks_keeps_blank_rows(spark):
    books = spark.createDataFrame([("w/a.xlsx", bytearray(BOOK))], "path string, content binary")
    rows = read_workbooks(books).orderBy("_row").collect()
    assert [(r._row, r.Amount, r["Sale Date"], r.Flag) for r in rows] == [
        (2, "2010", "2024-11-21", "True"), (3, None, None, None), (4, "0.5", None, " x ")]
    assert workbook_record_counts(books).first().records == 3


def test_workbook_jobs(spark):
    """Two made-up workbooks, read as text and then cleaned to typed columns."""
    from tallykit.plans import cleaning, ingest

    folder = scratch()
    spark.createDataFrame([("w/a.xlsx", bytearray(BOOK)), ("w/b.xlsx", bytearray(BOOK))], "path string, content binary") \
        .write.parquet(f"{folder}/workbook_files.parquet")
    read = ingest.read_sales_workbooks(spark, folder)
    rows = sorted((r.Amount or "", r["Sale Date"] or "", r.Flag or "") for r in read.collect())
    assert rows == sorted(2 * [("2010", "2024-11-21", "True"), ("", "", ""), ("0.5", "", " x ")])
    cleaned = cleaning.clean_workbook_folder(spark, folder)
    assert dict(cleaned.dtypes) == {"amount": "double", "sale_date": "timestamp_ntz", "flag": "string"}
    assert sorted(map(tuple, cleaned.collect())) == [(0.5, None, "x"), (2010.0, dt.datetime(2024, 11, 21), "True")]


def test_read_auto_reads_workbook_folder(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(BOOK)
    df = read_auto(spark, os.path.join(folder, "a.xlsx"))
    assert dict(df.dtypes)["Amount"] == "double"
    assert df.count() == 3


def test_csv_round_trip_keeps_values(spark):
    rows = [(1, " padded ", "", Decimal("12.34"), dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "line\nbreak"),
            (2, None, None, None, None, 'quote "x", comma')]
    df = spark.createDataFrame(rows, "id bigint, s string, e string, m decimal(12,2), t timestamp_ntz, q string")
    path = os.path.join(scratch(), "out", "nested")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, replace=True)
    back = read_csv_like(spark, path, df)
    assert sorted(back.collect()) == sorted(df.collect())


def test_load_table_replace_rules(spark):
    location = scratch()
    df = spark.createDataFrame([(1,), (2,)], "v int")
    name = "default.tallykit_test_load"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert catalog.load_table(spark, df, name, location).first().row_count == 2
    with pytest.raises(catalog.TableExistsError):
        catalog.load_table(spark, df.union(df), name, location, replace=False)
    assert spark.table(name).count() == 2
    assert catalog.load_table(spark, df.union(df), name, location).first().row_count == 4
    assert [tuple(r) for r in catalog.describe_table(spark, name).collect()] == [(1, "v", "int", True)]
    spark.sql(f"DROP TABLE {name}")


def test_list_tables_of_missing_database_is_empty(spark):
    assert catalog.list_tables(spark, "tallykit_no_such_db").count() == 0


def test_run_sql_script_returns_last_result(spark):
    spark.range(4).createOrReplaceTempView("tallykit_numbers")
    script = ("-- made-up script for the test\n"
              "CREATE OR REPLACE TEMPORARY VIEW tallykit_doubled AS SELECT id * 2 AS x FROM tallykit_numbers;\n"
              "SELECT sum(x) AS s FROM tallykit_doubled")
    assert catalog.run_sql_script(spark, script).first().s == 12


def test_route_landed_files_counts_and_rejects(spark):
    from tallykit.sources.router import route_landed_files
    files = spark.createDataFrame([("a.csv", FILE_A), ("b.CSV", FILE_B)], "file_name string, content string")
    books = spark.createDataFrame([("w/a.xlsx", bytearray(BOOK))], "path string, content binary")
    got = {(r.path, r.reader, r.records) for r in route_landed_files(files, books).collect()}
    assert got == {("a.csv", "csv", 2), ("b.CSV", "csv", 1), ("w/a.xlsx", "excel", 3)}
    odd = spark.createDataFrame([("notes.txt", "x")], "file_name string, content string")
    with pytest.raises(ValueError):
        route_landed_files(odd, books)


def test_load_csv_sniffs_separator(spark):
    folder = scratch()
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("a;b\n1;x\n2;y\n")
    name = "default.tallykit_test_csv"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert catalog.load_csv(spark, os.path.join(folder, "t.csv"), name, scratch()).first().row_count == 2
    assert dict(spark.table(name).dtypes) == {"a": "bigint", "b": "string"}
    spark.sql(f"DROP TABLE {name}")


def _pandas_records(data_dir):
    """Every landed CSV file parsed by pandas: {file name: list of records as text}."""
    import pandas as pd
    from tallykit.sources.csv_files import detect_separator
    files = pd.read_parquet(os.path.join(data_dir, "feed_files.parquet"))
    out = {}
    for name, content in zip(files.file_name, files.content):
        text = content[1:] if content.startswith("\ufeff") else content
        sep = detect_separator(text.split("\n", 1)[0])
        frame = pd.read_csv(io.StringIO(text), sep=sep, dtype=str, keep_default_na=True, skip_blank_lines=True)
        out[name] = [[None if v != v else v for v in row] for row in frame.itertuples(index=False)]
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_read_feed_csv_matches_pandas(spark, which):
    from tallykit.plans.ingest import read_by_extension, read_feed_csv
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = _pandas_records(data_dir)
    got = read_feed_csv(spark, data_dir).orderBy("file_name", "record_no").collect()
    rebuilt = {}
    for r in got:
        rebuilt.setdefault(r.file_name, []).append(list(r)[2:])
    assert rebuilt == expected
    counts = {r.path: r.records for r in read_by_extension(spark, data_dir).filter("reader = 'csv'").collect()}
    assert counts == {name: len(rows) for name, rows in expected.items()}


def _pandas_cleaned(data_dir):
    """The cleaning rules applied with pandas to every landed CSV file: the brute-force version."""
    import re as _re

    import pandas as pd
    from tallykit.functions.text import UNICODE_WHITESPACE
    from tallykit.functions.numeric import DECIMAL_NUMERAL
    from tallykit.functions.text import normalize_names
    from tallykit.sources.csv_files import detect_separator
    files = pd.read_parquet(os.path.join(data_dir, "feed_files.parquet"))
    frames = []
    for content in files.content:
        text = content[1:] if content.startswith("\ufeff") else content
        sep = detect_separator(text.split("\n", 1)[0])
        frames.append(pd.read_csv(io.StringIO(text), sep=sep, dtype=str, keep_default_na=True))
    df = pd.concat(frames, ignore_index=True)
    df.columns = normalize_names(list(df.columns))
    df = df.dropna(how="all").dropna(axis=1, how="all").drop_duplicates()
    df = df.apply(lambda c: c.map(lambda v: v.strip(UNICODE_WHITESPACE) if isinstance(v, str) else v))

    def iso(v):
        if not isinstance(v, str):
            return None
        for shape, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
            if _re.fullmatch(shape, v):
                try:
                    return dt.datetime.strptime(v, fmt)
                except ValueError:
                    return None
        return None
    df["sale_date"] = df["sale_date"].map(iso)
    rows = len(df)
    for c in [c for c in df.columns if c != "sale_date"]:
        stripped = df[c].map(lambda v: _re.sub("[$,€£%]", "", v) if isinstance(v, str) else v)
        ok = stripped.map(lambda v: isinstance(v, str) and _re.fullmatch(DECIMAL_NUMERAL[1:-1], v) is not None)
        if ok.sum() * 5 > rows * 4:
            ints = stripped[ok].map(lambda v: _re.fullmatch(r"[+-]?\d+", v) is not None).all()
            df[c] = [(int(v) if ints else float(v)) if k else None for v, k in zip(stripped, ok)]
    return df


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_clean_feed_files_matches_pandas_rules(spark, which):
    from tallykit.plans.cleaning import clean_feed_files
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    expected = _pandas_cleaned(data_dir)
    got = clean_feed_files(spark, data_dir, output_dir=os.path.join(scratch(), "out"))
    assert got.columns == list(expected.columns)

    import pandas as pd

    def norm(v):
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            return None
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime()
        return v
    rows_got = sorted((tuple(norm(v) for v in r) for r in got.collect()), key=repr)
    rows_exp = sorted((tuple(norm(v) for v in r) for r in expected.itertuples(index=False)), key=repr)
    assert rows_got == rows_exp


def test_script_may_end_in_a_comment(spark):
    for script in ("SELECT 1 AS a -- done", "SELECT 1 AS a; -- done", "SELECT 1 AS a; /* ; */", "SELECT 1 AS a", "SELECT 1 AS a, '--;' AS b"):
        assert catalog.run_sql_script(spark, script).first().a == 1


def test_sales_table_is_replaced_or_kept(spark, odd_dir, data_dir):
    from tallykit.plans.ingest import load_sales_table, scan_loaded_table

    name, databases = f"retail_{uuid.uuid4().hex[:8]}", spark.sql("SHOW DATABASES").count()
    load_sales_table(spark, data_dir, name)
    first = load_sales_table(spark, odd_dir, name).first().row_count
    assert spark.table(name).count() == first == spark.read.parquet(f"{odd_dir}/item_outlet_sales.parquet").count()
    with pytest.raises(catalog.TableExistsError):
        load_sales_table(spark, data_dir, name, replace=False)
    assert spark.table(name).count() == first
    assert scan_loaded_table(spark, odd_dir).count() == first  # its run database is gone by now
    assert spark.sql("SHOW DATABASES").count() == databases


def test_csv_files_load_with_their_own_separators(spark):
    folder = scratch()
    os.makedirs(folder, exist_ok=True)
    for file, text in (("a.csv", "Item No.,n\nx,1\n"), ("b.csv", "Item No.;n\ny;2\n")):
        with open(os.path.join(folder, file), "w") as out:
            out.write(text)
    name = f"landed_{uuid.uuid4().hex[:8]}"
    catalog.load_csv(spark, folder, name, scratch())
    assert sorted(map(tuple, spark.table(name).collect())) == [("x", 1), ("y", 2)]


def test_raw_files_give_the_breakdown_of_the_cleaned_rows(spark, data_dir, tmp_path_factory):
    from tallykit.plans.cleaning import clean_feed_files
    from tallykit.plans.ingest import raw_files_to_sales_breakdown

    got = raw_files_to_sales_breakdown(spark, data_dir).collect()
    out = str(tmp_path_factory.mktemp("files"))
    rows = clean_feed_files(spark, data_dir, f"{out}/run").select("outlet_type", "sales").toPandas()
    rows["outlet_type"] = rows["outlet_type"].replace("", None)
    want = {(k if isinstance(k, str) else None): (len(g), round(float(g.sum()), 2)) for k, g in rows.groupby("outlet_type", dropna=False)["sales"]}
    assert {r.outlet_type: r.total_items for r in got} == {k: n for k, (n, _) in want.items()}
    assert all(abs(r.total_sales - want[r.outlet_type][1]) < 0.02 for r in got if r.total_sales is not None)
    report = spark.read.parquet(f"{out}/run/report").first()
    assert report.rows_after == len(rows) and report.rows_with_values == report.rows_after + report.duplicates_removed
