"""Edge cases of the operators on small tables built here, checked against hand-worked results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallykit.functions.text import normalize_names
from tallykit.operators import analytics, clean, profile, summaries
from tallykit.operators.cube import category_cube


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [(d("2024-01-15"), 100.0), (d("2024-03-01"), 150.0), (d("2024-04-30"), 0.0),
            (d("2024-05-02"), 50.0), (None, 7.0)]
    return spark.createDataFrame(rows, "d date, amount double")


@pytest.fixture(scope="module")
def null_groups(spark):
    rows = [("a", 1.0, "p"), ("a", 2.0, None), ("b", None, None), (None, 4.0, "q")]
    return spark.createDataFrame(rows, "x string, y double, tag string")


def test_normalize_names_unique_and_stable():
    names = ["Item Type", "Price ($)", "A & B", "OrderDate", "item-type", "  ", "Größe/Menge"]
    out = normalize_names(names)
    assert out == ["item_type", "price_", "a__b", "orderdate", "item_type_2", "col_6", "größe_menge"]
    assert normalize_names(out) == out


def test_monthly_trend_drops_null_dates(monthly):
    got = analytics.monthly_trend(monthly, "d", "amount").collect()
    assert [(r.month, r.total) for r in got] == [
        (d("2024-01-01"), 100.0), (d("2024-03-01"), 150.0), (d("2024-04-01"), 0.0), (d("2024-05-01"), 50.0)]


def test_running_total_null_month_last(monthly):
    got = analytics.running_total(monthly, "d", "amount").collect()
    assert [r.running_total for r in got] == [100.0, 250.0, 250.0, 300.0, 307.0]
    assert got[-1].month is None


def test_month_over_month_growth(monthly):
    got = analytics.month_over_month(monthly, "d", "amount").collect()
    assert [r.mom_growth_pct for r in got] == [None, 50.0, -100.0, None, -86.0]


def test_monthly_resample_fills_gaps(monthly):
    got = summaries.monthly_resample(monthly, "d", "amount").collect()
    assert [(r.month_end, r.total) for r in got] == [
        (d("2024-01-31"), 100.0), (d("2024-02-29"), 0.0), (d("2024-03-31"), 150.0),
        (d("2024-04-30"), 0.0), (d("2024-05-31"), 50.0)]


def test_category_summary_null_group(null_groups):
    got = {r.x: r.total_amount for r in analytics.category_summary(null_groups, "x", "y").collect()}
    assert got == {None: 4.0, "a": 3.0, "b": None}


def test_dashboard_kpis_and_groups(null_groups):
    k = summaries.kpi_numeric(null_groups, "x", "y").first()
    assert (k.total_rows, k.unique_x, k.total_y) == (4, 2, 7.0)
    assert k.avg_y == pytest.approx(7 / 3)
    c = summaries.kpi_categorical(null_groups, "x").first()
    assert (c.total, c.average) == (4, 2.0)
    assert [(r.x, r.total) for r in summaries.top_groups_by_sum(null_groups, "x", "y", 20).collect()] == [
        ("a", 3.0), ("b", 0.0)]
    assert [(r.x, r.value_count) for r in summaries.top_groups_by_count(null_groups, "x", "tag").collect()] == [
        ("a", 1), ("b", 0)]
    assert [(r.x, r.row_count) for r in summaries.value_counts(null_groups, "x").collect()] == [("a", 2), ("b", 1)]


def _figures(summary):
    found = {(r.section, r.label): r.value for r in summary.figures.collect()}
    summary.release()
    return found


def test_report_of_a_text_measure_counts_rows(spark, null_groups):
    assert _figures(summaries.report_dataset(null_groups, "x", "tag")) == {
        ("kpi", "total_rows"): 4, ("kpi", "unique_x"): 2, ("kpi", "total"): 4, ("kpi", "average"): 2,
        ("top", "a"): 2, ("top", "b"): 1, ("share", "a"): pytest.approx(2 / 3), ("share", "b"): pytest.approx(1 / 3)}


def test_dashboard_of_a_text_measure_counts_its_values(spark, null_groups):
    assert _figures(summaries.dashboard_dataset(null_groups, "x", "tag")) == {
        ("kpi", "total_rows"): 4, ("kpi", "unique_x"): 2, ("bar", "a"): 1, ("bar", "b"): 0, ("pie", "a"): 1, ("pie", "b"): 0}


def test_dashboard_of_dated_rows(spark):
    df = spark.createDataFrame([("a", 1.0, d("2024-01-05")), ("a", 2.0, d("2024-03-01")), ("b", None, d("2024-03-09")),
                                (None, 4.0, None)], "x string, y double, sold_date date")
    assert _figures(summaries.dashboard_dataset(df, "x", "y")) == {
        ("kpi", "total_rows"): 4, ("kpi", "unique_x"): 2, ("kpi", "total_y"): 7, ("kpi", "avg_y"): pytest.approx(7 / 3),
        ("bar", "a"): 3, ("bar", "b"): 0, ("pie", "a"): 1, ("pie", "b"): 0,
        ("monthly", "2024-01-31"): 1, ("monthly", "2024-02-29"): 0, ("monthly", "2024-03-31"): 2}


def test_top_share_of_leading_groups(spark):
    groups = spark.createDataFrame([("a", 6.0), ("b", 2.0), ("c", 2.0)], "k string, v double")
    got = [(r.k, r.share) for r in summaries.top_share(groups, "k", "v", 2).collect()]
    assert got == [("a", 0.75), ("b", 0.25)]


def test_rank_ties_share_rank(spark):
    df = spark.createDataFrame([("t", 9.0), ("t", 7.0), ("t", 7.0), ("t", 5.0), ("t", None)], "c string, a double")
    got = sorted((r.a, r["rank"]) for r in analytics.rank_top(df, "c", "a", 2).collect())
    assert got == [(7.0, 2), (7.0, 2), (9.0, 1)]


def test_left_join_since(spark):
    left = spark.createDataFrame([(1, "x", d("2024-01-01")), (2, "y", d("2024-01-01")),
                                  (None, "z", d("2024-01-01")), (1, "old", d("2023-12-31"))],
                                 "k int, c1 string, dt date")
    right = spark.createDataFrame([(1, "r1"), (1, "r2"), (None, "rn")], "k int, c2 string")
    got = analytics.left_join_since(left, right, "k", ["k", "c1"], ["c2"], "dt", "2024-01-01").collect()
    assert len(got) == 4
    assert sum(r.c2 is None for r in got) == 2


def test_profiles_round_differently(spark):
    df = spark.createDataFrame([(None,)] + [(i,) for i in range(15)], "v int")
    assert profile.column_profile(df).first().null_pct == 6.2
    assert profile.missing_values(df).first().null_pct == 6.3


def test_duplicate_count_nulls_equal(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, "b")], "a int, b string")
    assert profile.duplicate_count(df).first().duplicate_rows == 2


def test_summary_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = profile.summary_stats(df, "v").first()
    assert (r["count"], r.mean, r.std_dev, r.p25, r.median, r.p75) == (4, 2.5, 1.29, 1.75, 2.5, 3.25)
    assert tuple(profile.summary_stats(df.filter("v = 1"), "v").first()) == (1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert tuple(profile.summary_stats(df.filter("v is null"), "v").first()) == (0, *[None] * 7)


def test_clean_keeps_trim_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a ",), (" ",), (None,)], "v string")
    assert sorted(r.v for r in clean.clean_table(df).collect()) == ["", "a", "a"]
    assert sorted(r.v for r in clean.clean_until_stable(df).collect()) == ["", "a"]


def test_parse_dates(spark):
    df = spark.createDataFrame([("2024-01-31", "03/04/2024", 2012, "ops"),
                                ("2024-02-30", "25/04/2024", 2012, "ops"),
                                ("junk", None, 2012, "ops")],
                               "order_date string, ship_date string, opening_year int, updated_by string")
    out = clean.parse_date_columns(df)
    assert dict(out.dtypes)["order_date"] == "timestamp_ntz"
    assert dict(out.dtypes)["opening_year"] == "int" and dict(out.dtypes)["updated_by"] == "string"
    rows = out.collect()
    assert [r.order_date for r in rows] == [dt.datetime(2024, 1, 31), None, None]
    assert [r.ship_date for r in rows] == [dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 25), None]


def test_parse_dates_with_time_and_iso_tie(spark):
    df = spark.createDataFrame([("2024-03-05 14:02:11",), ("05-03-2024",), ("2024-03-06",)], "sale_date string")
    rows = clean.parse_date_columns(df).collect()
    assert [r.sale_date for r in rows] == [dt.datetime(2024, 3, 5, 14, 2, 11), None, dt.datetime(2024, 3, 6)]


def test_parse_dates_in_formats_of_the_caller(spark):
    from tallykit.functions.dates import DateFormat

    values = ["2024-03-05T14:02:11", "2024-03-05T14:02:11.250", "2024-02-30T00:00:00", "2024-03-05", None]
    df = spark.createDataFrame([(v,) for v in values], "at string")
    seconds = clean.parse_dates_best_format(df, ["at"], [DateFormat("iso_t", "yyyy-MM-dd'T'HH:mm:ss")])
    assert [r["at"] for r in seconds.collect()] == [dt.datetime(2024, 3, 5, 14, 2, 11), None, None, None, None]
    fractions = clean.parse_dates_best_format(df, ["at"], [DateFormat("millis", "yyyy-MM-dd'T'HH:mm:ss.SSS")])
    assert [r["at"] for r in fractions.collect()] == [None, dt.datetime(2024, 3, 5, 14, 2, 11, 250_000), None, None, None]
    with pytest.raises(ValueError):
        DateFormat("weekday", "EEE yyyy")


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("$1,200.50",), ("12%",), ("€3",), ("£4",), ("5",), ("1d",)], "v string")
    out = clean.coerce_numeric_columns(df)
    assert dict(out.dtypes)["v"] == "double"
    assert [r.v for r in out.collect()] == [1200.5, 12.0, 3.0, 4.0, 5.0, None]


def test_coerce_numeric_needs_more_than_threshold(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), (None,)], "v string")
    assert dict(clean.coerce_numeric_columns(df).dtypes)["v"] == "string"
    ints = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("5",)], "v string")
    assert dict(clean.coerce_numeric_columns(ints).dtypes)["v"] == "bigint"


def test_drop_empty_columns_keeps_schema_of_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert clean.drop_empty_columns(empty).columns == ["a", "b"]
    df = spark.createDataFrame([("x", None), ("", None)], "a string, b string")
    assert clean.drop_empty_columns(df).columns == ["a"]


def test_missing_tokens_become_null(spark):
    df = spark.createDataFrame([("NA",), ("#N/A",), ("-",), ("",), ("x",)], "v string")
    assert [r.v for r in clean.null_missing_tokens(df).collect()] == [None, None, "-", None, "x"]


def test_headers_with_dots_and_backticks(spark):
    df = spark.createDataFrame([(" a ", None, "1"), (" a ", None, "1"), ("b", None, "2")], "`Item No.` string, `x.y` string, `q``t` string")
    assert [tuple(r) for r in profile.column_profile(df).select("column_name", "null_count", "distinct_count").collect()] == [
        ("Item No.", 0, 2), ("x.y", 3, 0), ("q`t", 0, 2)]
    assert profile.missing_values(df).first().column_name == "x.y"
    assert profile.duplicate_count(df).first().duplicate_rows == 1
    assert clean.trim_strings(df).first()[0] == "a"
    assert clean.drop_empty_columns(df).columns == ["Item No.", "q`t"]
    assert clean.null_missing_tokens(df).columns == df.columns
    assert profile.approx_column_profile(df).first().approx_distinct == 2


def test_report_of_a_table_without_rows_counts_zero(spark):
    from tallykit.operators.summaries import report_dataset

    empty = spark.createDataFrame([], "kind string, sales double")
    assert report_dataset(empty, "kind", "sales").figures.filter("label = 'total_rows'").first().value == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from tallykit.sources.tables import sales
    df = sales(spark, data_dir)
    a = analytics.category_summary(df, "item_type", "sales").collect()
    b = analytics.category_summary(df.repartition(13, "record_id"), "item_type", "sales").collect()
    assert a == b


def test_breakdowns_add_up(spark, data_dir):
    from tallykit.plans import analysis, retail
    rows = spark.read.parquet(f"{data_dir}/item_outlet_sales.parquet").count()
    assert sum(r.total_items for r in retail.sales_by_outlet_size(spark, data_dir).collect()) == rows
    rt = analysis.running_total(spark, data_dir).collect()
    grand = spark.read.parquet(f"{data_dir}/item_outlet_sales.parquet").agg(F.sum("sales")).first()[0]
    assert rt[-1].running_total == grand
    share = sum(r.share for r in summaries.top_share(
        summaries.top_groups_by_sum(spark.read.parquet(f"{data_dir}/item_outlet_sales.parquet"),
                                    "item_type", "sales", None, "total"), "item_type", "total", 10).collect())
    assert share == pytest.approx(1.0)


def test_clean_reports_removed_duplicates(spark, data_dir):
    from tallykit.sources.tables import EXPORT_COLUMNS
    raw = spark.read.parquet(f"{data_dir}/sales_feed.parquet").select(*EXPORT_COLUMNS)
    result = clean.clean(raw)
    dups = profile.duplicate_count(raw.na.drop(how="all")).first().duplicate_rows
    assert result.duplicates_removed == dups
    assert result.dropped_columns == ["notes"]
    assert result.date_formats == {"sale_date": "yyyy-MM-dd"}


def test_exact_money_sums(spark):
    df = spark.createDataFrame([("a", Decimal("0.10")), ("a", Decimal("0.20")), ("a", Decimal("0.05"))],
                               "k string, s decimal(12,2)")
    r = analytics.category_summary(df, "k", "s").first()
    assert r.total_amount == Decimal("0.35") and r.avg_amount == 0.12


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    values = [3.5, 1.0, 1.0, 7.25, 2.0, 2.0, 2.0, 10.0, -4.0, 0.0, 5.5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    expected = list(np.quantile(values, probs))
    # One buffer (few distinct values) and the range-partitioned way (forced).
    assert profile.exact_quantiles(df, "v", probs) == pytest.approx(expected)
    assert profile.exact_quantiles(df, "v", probs) == pytest.approx(expected)
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.exact_quantiles(empty, "v", [0.5]) == [None]
    assert profile.exact_quantiles(empty, "v", [0.5]) == [None]


@pytest.mark.parametrize("build", [
    lambda df: profile.column_profile(df),
    lambda df: profile.duplicate_count(df),
    lambda df: analytics.running_total(df, "sold_at", "sales"),
    lambda df: summaries.monthly_resample(df, "sold_at", "sales"),
])
def test_more_results_do_not_depend_on_partitioning(spark, odd_dir, build):
    from tallykit.sources.tables import sales
    df = sales(spark, odd_dir)
    a = sorted(build(df).collect(), key=repr)
    b = sorted(build(df.repartition(11, "outlet_id")).collect(), key=repr)
    assert a == b


def test_latest_versions_do_not_depend_on_partitioning(spark, odd_dir):
    from tallykit.operators.records import latest_versions
    from tallykit.sources.tables import sales
    df = sales(spark, odd_dir)
    a = sorted(latest_versions(df, "record_id", "ingested_at").collect(), key=repr)
    b = sorted(latest_versions(df.repartition(7), "record_id", "ingested_at").collect(), key=repr)
    assert a == b


def test_cleaning_twice_keeps_types_and_trims(spark, odd_dir):
    from tallykit.sources.tables import EXPORT_COLUMNS
    raw = spark.read.parquet(f"{odd_dir}/sales_feed.parquet").select(*EXPORT_COLUMNS)
    once = clean.clean_table(raw)
    twice = clean.clean_table(once)
    assert once.schema == twice.schema
    assert once.filter(F.col("item_type") != F.trim(F.col("item_type"))).count() == 0


def test_means_over_no_values_are_null(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "x string, y double")
    assert summaries.kpi_numeric(df, "x", "y").first().avg_y is None
    assert profile.summary_stats(df, "y").first().mean is None
    figures = {(r.section, r.label): r.value for r in summaries.report_dataset(df, "x", "y").figures.collect()}
    assert figures[("kpi", "avg_y")] is None and figures[("kpi", "total_y")] == 0.0


def test_category_cube_repeats_no_items(spark):
    """Null items count as rows only; what is repeated for each subset of the categories holds no items."""
    rows = [("a", "x", 1, 1.0), ("a", "x", 1, 2.0), ("a", None, 1, None), ("a", None, None, 4.0), ("b", "x", 1, None), (None, "x", 2, 8.0)]
    got = category_cube(spark.createDataFrame(rows, "kind string, size string, thing int, paid double"), ["kind", "size"], "thing", "paid")
    assert {tuple(r)[:5] + (r.total_sales and float(r.total_sales), r.avg_sales) for r in got.collect()} == {
        ("", None, None, 6, 2, 15.0, 3.75),
        ("kind", "a", None, 4, 1, 7.0, 7 / 3), ("kind", "b", None, 1, 1, None, None), ("kind", None, None, 1, 1, 8.0, 8.0),
        ("size", None, "x", 4, 2, 11.0, 11 / 3), ("size", None, None, 2, 1, 4.0, 4.0),
        ("kind,size", "a", "x", 2, 1, 3.0, 1.5), ("kind,size", "a", None, 2, 1, 4.0, 4.0),
        ("kind,size", "b", "x", 1, 1, None, None), ("kind,size", None, "x", 1, 1, 8.0, 8.0)}
    expands = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expands and not any("thing" in line for line in expands)
