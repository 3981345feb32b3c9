"""Approximate profiles, models and load merging checked against brute force and held-out data."""

import pytest
from pyspark.sql import functions as F

from tallykit.operators.merge import VersionedTable
from tallykit.plans import models, profiling
from tallykit.sources.tables import sales


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, data_dir, odd_dir):
    return data_dir if request.param == "sf0.01" else odd_dir


def test_approx_column_profile_within_bound(spark, any_dir):
    data_dir = any_dir
    df = sales(spark, data_dir)
    got = {r.column_name: r for r in profiling.approx_column_profile(spark, data_dir).collect()}
    for c in df.columns:
        exact = df.agg(F.count_distinct(c)).first()[0]
        assert abs(got[c].approx_distinct - exact) <= 0.05 * exact
        assert got[c].null_count == df.filter(F.col(c).isNull()).count()


def test_approx_quartiles_within_rank_bound(spark, any_dir):
    data_dir = any_dir
    values = sorted(float(r.sales) for r in sales(spark, data_dir).filter("sales IS NOT NULL").collect())
    n = len(values)
    r = profiling.approx_summary_statistics(spark, data_dir).first()
    assert r["count"] == n
    for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
        positions = [i for i, x in enumerate(values) if x == v]
        assert positions, v
        target = q * (n - 1)
        assert min(abs(i - target) for i in positions) <= 0.01 * n


def test_top_items_and_distinct_items(spark, any_dir):
    data_dir = any_dir
    df = sales(spark, data_dir).filter(F.col("item_id").isNotNull())
    n = df.count()
    exact = {r.item_id: r["count"] for r in df.groupBy("item_id").count().collect()}
    top = profiling.approx_top_items(spark, data_dir).collect()
    assert len(top) == 20 and len({r.item_id for r in top}) == 20
    assert all(abs(r.est_rows - exact[r.item_id]) <= 0.001 * n for r in top)
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {k for k, v in exact.items() if v > twentieth + 0.002 * n}
    assert must <= {r.item_id for r in top}
    per = {r.outlet_id: r for r in profiling.approx_distinct_items_per_outlet(spark, data_dir).collect()}
    truth = sales(spark, data_dir).filter("outlet_id IS NOT NULL").groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("item_id").alias("items")).collect()
    for t in truth:
        assert per[t.outlet_id].rows == t.rows
        assert abs(per[t.outlet_id].approx_items - t.items) <= 0.05 * t.items


def test_sales_model_beats_category_mean(spark, data_dir):
    df = sales(spark, data_dir)
    pred = models.sales_amount_model(spark, data_dir)
    held = df.filter("load_batch >= 600")
    assert pred.count() == held.count()
    assert pred.filter("predicted_sales IS NULL").count() == 0
    train = df.filter("load_batch < 600 AND sales IS NOT NULL")
    means = train.groupBy("item_type").agg(F.avg(F.col("sales").cast("double")).alias("m"))
    overall = train.agg(F.avg(F.col("sales").cast("double"))).first()[0]
    truth = held.filter("sales IS NOT NULL").join(means, "item_type", "left")
    base = truth.agg(F.avg(F.abs(F.col("sales").cast("double") - F.coalesce("m", F.lit(overall))))).first()[0]
    joined = truth.join(pred, ["record_id", "ingested_at"])
    mae = joined.agg(F.avg(F.abs(F.col("sales").cast("double") - F.col("predicted_sales")))).first()[0]
    assert mae <= 0.85 * base, (mae, base)


def test_outlet_size_imputation_fills_every_unknown(spark, data_dir):
    out = models.outlet_size_imputation(spark, data_dir)
    outlets = spark.read.parquet(f"{data_dir}/outlets.parquet")
    assert out.count() == outlets.count()
    assert out.filter("outlet_size IS NULL").count() == 0
    assert out.filter("imputed").count() == outlets.filter("outlet_size IS NULL").count()
    assert out.filter("NOT imputed AND outlet_size <> recorded_size").count() == 0


def test_forecast_three_months_per_type(spark, data_dir):
    out = models.monthly_sales_forecast(spark, data_dir).collect()
    types = {r.outlet_type for r in sales(spark, data_dir).filter("outlet_type IS NOT NULL")
             .select("outlet_type").distinct().collect()}
    assert {r.outlet_type for r in out} == types
    assert len(out) == 3 * len(types)
    assert all(r.forecast_total is not None for r in out)


def test_versioned_table_merges_idempotently(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("versioned"))
    rows = [(1, "a", 1, 0), (1, "b", 2, 1), (2, "c", 1, 1), (1, "old", 0, 2)]
    df = spark.createDataFrame(rows, "k int, v string, version int, load int")
    table = VersionedTable(spark, path, key="k", version="version")
    table.merge(0, df.filter("load = 0"))
    table.merge(1, df.filter("load = 1"))
    table.merge(1, df.filter("load = 1"))
    table.merge(2, df.filter("load = 2"))
    got = sorted((r.k, r.v) for r in table.current().collect())
    assert got == [(1, "b"), (2, "c")]
    assert table.committed_loads() == [0, 1, 2]
    table.compact()
    table.merge(3, spark.createDataFrame([(2, "d", 5, 3)], "k int, v string, version int, load int"))
    assert sorted((r.k, r.v) for r in table.current().collect()) == [(1, "b"), (2, "d")]


def test_size_method_at_least_majority_on_held_out(spark, data_dir):
    from tallykit.operators import models as ops
    feats = ops.outlet_features(spark.read.parquet(f"{data_dir}/outlets.parquet"), sales(spark, data_dir), 2025)
    known = feats.filter("outlet_size IS NOT NULL")
    method, accuracy = ops.choose_size_method(known, seed=5)
    train, test = known.randomSplit([0.75, 0.25], seed=5)
    majority = train.groupBy("outlet_size").count().orderBy(F.desc("count"), "outlet_size").first()[0]
    base = test.select(F.avg((F.col("outlet_size") == majority).cast("double"))).first()[0]
    assert method in ops.SIZE_METHODS
    assert accuracy >= base


def test_size_accuracy_of_each_method(spark):
    from tallykit.operators import models as ops
    kinds = {"Grocery": "Small", "Market": "Medium", "Mall": "High"}
    rows = [(f"O{i}", kind, "Tier 1", 2000, 10.0, 5, None if i % 10 == 0 else size)
            for i in range(60) for kind, size in [list(kinds.items())[i % 3]]]
    table = spark.createDataFrame(rows, "outlet_id string, outlet_type string, outlet_location_type string, "
                                        "establishment_year int, total double, items int, outlet_size string")
    known = table.filter("outlet_size is not null")
    assert ops.size_accuracy("type_majority", known, known) == 1
    assert ops.size_accuracy("overall_majority", known, known) < 0.5
    assert ops.size_accuracy("type_majority", known, known.limit(0)) == 0


def test_forecast_of_short_series_follows_the_trend(spark):
    import datetime
    from tallykit.operators import models as ops
    rows = [("long", datetime.date(2024, m, 1), 10.0 * m) for m in range(1, 7)] + [("one", datetime.date(2024, 6, 1), 5.0)]
    out = ops.forecast_monthly(spark.createDataFrame(rows, "k string, month date, total double"), "k", 2).collect()
    got = {(r.k, r.month.month): (round(r.forecast_total, 6), r.method) for r in out}
    assert got == {("long", 7): (70, "trend"), ("long", 8): (80, "trend"), ("one", 7): (5, "trend"), ("one", 8): (5, "trend")}


def test_forecast_beats_last_month_on_held_out_months(spark):
    import os
    from tallykit.operators import models as ops
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    monthly = (sales(spark, data_dir).filter("sold_at IS NOT NULL")
               .groupBy("outlet_type", F.trunc(F.col("sold_at").cast("date"), "month").alias("month"))
               .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("total")))
    history = monthly.filter("month < DATE'2024-10-01'")
    actual = monthly.filter("month >= DATE'2024-10-01'")
    last = history.filter("month = DATE'2024-09-01'").select("outlet_type", F.col("total").alias("last"))
    joined = ops.forecast_monthly(history, "outlet_type", 3).join(actual, ["outlet_type", "month"]).join(last, "outlet_type")
    err = joined.select(F.avg(F.abs(F.col("forecast_total") - F.col("total"))).alias("model"),
                        F.avg(F.abs(F.col("last") - F.col("total"))).alias("naive")).first()
    assert joined.count() == 12
    assert err.model <= err.naive, err
