"""Raw exports row by row and file by file: hand-worked cases, and plain versions over the whole feed."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallykit.operators.recover import recover
from tallykit.operators import clean as steps
from tallykit.plans.cleaning import file_cleaning_log, recover_sales_feed
from tallykit.sources.csv_files import parse_csv_files
from tallykit.sources.tables import EXPORT_COLUMNS

DAY = dt.datetime(2024, 3, 5)
DATES = {
    "2024-03-05": DAY, "2024-3-5": DAY, "3/5/2024": DAY, "03/05/2024": DAY, "05-03-2024": DAY, "5-3-2024": DAY, "05 Mar 2024": DAY,
    "5 MAR 2024": DAY, "5 mar 2024": DAY, "\u00a0 3/5/2024\t": DAY, "2024-03-05 14:02:11": dt.datetime(2024, 3, 5, 14, 2, 11),
    "2024-03-05T14:02:11.250": dt.datetime(2024, 3, 5, 14, 2, 11, 250_000), "5 Mar 2024 00:00:01": dt.datetime(2024, 3, 5, 0, 0, 1),
    "3/5/2024T23:59:59": dt.datetime(2024, 3, 5, 23, 59, 59), "2024-02-29": dt.datetime(2024, 2, 29),
    "2024-02-30": None, "2023-02-29": None, "31-04-2024": None, "13/1/2024": None, "0000-00-00": None, "2024-03-05 24:00:00": None, "2024-03-05 14:02": None,
    "2024-03-05 12:60:00": None, "2024": None, "24-03-05": None, "2024/03/05": None, "5 March 2024": None, "5 Foo 2024": None, "2024-003-05": None,
    "unknown": None, "x 2024-03-05": None, "2024-03-05  14:02:11": None,
}
AMOUNTS = {"12": 12.0, "1,234.50": 1234.5, "$1,000": 1000.0, "₹ 7.5": 7.5, "€-3": -3.0, "£.5": 0.5, " 1e3 ": 1000.0, "-2.25": -2.25,
           "12%": None, "1.2.3": None, "abc": None, "NaN5": None, "1d": None, "$": None, "0x1": None}


def test_shapes_and_impossible_values(spark):
    rows = [(d, a) for d in DATES for a in ("12", "abc")] + [("3/5/2024", a) for a in AMOUNTS]
    missing = [None, "", " ", "-", "NA", " n/a ", "NULL", "#N/A"]
    got = recover(spark.createDataFrame(rows + [(m, m) for m in missing], "day string, money string"), "day", "money").collect()
    for row in got[len(rows):]:
        assert (row.sold_at, row.amount, row.problem) == (None, None, None), row
    for row in got[:len(rows)]:
        day, amount = DATES[row.day], AMOUNTS[row.money]
        assert (row.sold_at, row.amount) == (day, amount), row
        assert row.problem == {(0, 0): "both", (0, 1): "date", (1, 0): "amount", (1, 1): None}[day is not None, amount is not None], row


def plainly(day: str | None, money: str | None):
    gone = {"", "-", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    day, money = ((v or "").strip() for v in (day, money))
    moment = amount = None
    for form in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d-%m-%Y", "%d %b %Y"):
        try:
            moment = moment or dt.datetime.strptime(day, form)
        except ValueError:
            pass
    bare = re.sub("[$€£₹,]", "", money)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", bare):
        amount = float(bare)
    bad = [name for name, text, value in (("date", day, moment), ("amount", money, amount)) if text not in gone and value is None]
    return moment, amount, "both" if len(bad) == 2 else (bad or [None])[0]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_whole_feed(spark, folder, request):
    path = request.getfixturevalue(folder)
    feed = spark.read.parquet(f"{path}/sales_feed.parquet").collect()
    want = sorted((r.source_file, r.line_no, *map(repr, plainly(r.sale_date, r.sales))) for r in feed if any(r[c] is not None for c in EXPORT_COLUMNS))
    got = recover_sales_feed(spark, path)
    assert [kind for _, kind in got.dtypes] == ["string", "bigint", "timestamp_ntz", "double", "string"]
    assert sorted((r.source_file, r.line_no, repr(r.sold_at), repr(r.amount), repr(r.problem)) for r in got.collect()) == want


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_every_file_is_cleaned_as_if_alone(spark, folder, request, tmp_path_factory):
    path, out = request.getfixturevalue(folder), str(tmp_path_factory.mktemp("log"))
    files = spark.read.parquet(f"{path}/feed_files.parquet")
    log = file_cleaning_log(spark, path, out)
    assert log.dtypes == [("file_name", "string"), ("rows_before", "bigint"), ("duplicates_removed", "bigint"), ("rows_after", "bigint"), ("numeric_columns", "string")]
    got, written = {r.file_name: r for r in log.collect()}, spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/cleaned_csv")
    assert len(got) == files.count()
    for name in got:
        records = parse_csv_files(files.filter(files.file_name == name)).drop("_file", "_record")
        alone = steps.clean(records)
        numbers = sorted(c for c, kind in alone.table.dtypes if kind in ("bigint", "double"))
        row = got[name]
        assert (row.rows_before, row.duplicates_removed, row.rows_after) == (records.count(), alone.duplicates_removed, alone.rows_out)
        assert row.numeric_columns == ",".join(numbers)
        want = alone.table.select(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in alone.table.columns])
        saved = written.filter(written.file_name == name).select(*alone.table.columns)
        assert sorted(map(repr, map(tuple, saved.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_files_without_records_or_with_other_types(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("files"))
    # Made-up files: the second holds text where the first holds numbers, and the last two have no records or no values.
    files = [("a", "Part No,Sale Date\n1,2024-03-05\n2,2024-03-06\n2,2024-03-06\n 2,2024-03-06\n"), ("b", "Part No,Sale Date\nx,5\ny,6\n"),
             ("c", "Part No,Sale Date\n"), ("d", "Part No,Sale Date\nNA,\nNA,\n")]
    spark.createDataFrame(files, "file_name string, content string").write.parquet(f"{root}/feed_files.parquet")
    got = file_cleaning_log(spark, root, f"{root}/out").orderBy("file_name").collect()
    assert [tuple(r) for r in got] == [("a", 4, 1, 3, "part_no"), ("b", 2, 0, 2, "sale_date"), ("c", 0, 0, 0, ""), ("d", 2, 0, 0, "")]
