"""Profiles and versions kept over time, sales laid out by item, and learned outlet sizes."""

import datetime

import duckdb
from pyspark.sql import functions as F

from tallykit.operators.profile_history import ProfileHistory
from tallykit.operators.records import known_at, latest_versions, version_history
from tallykit.plans import assortment, models, profiling
from tallykit.session import new_run_dir
from tallykit.sources.catalog import load_bucketed_table
from tallykit.sources.tables import products, sales

from test_plans import plan_text


def _assert_profiles_match(found, data_dir):
    """Exact figures equal, and distinct values within 5% (or one), those of all rows up to each load."""
    table = f"read_parquet('{data_dir}/item_outlet_sales.parquet')"
    names = [d[0] for d in duckdb.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()]
    loads = sorted({row.load_batch for row in found})
    assert loads == [r[0] for r in duckdb.execute(f"SELECT DISTINCT load_batch FROM {table} ORDER BY 1").fetchall()]
    got = {(row.load_batch, row.column_name): row for row in found}
    assert len(found) == len(got) == len(loads) * len(names)
    for load in [*loads[::97], loads[-1]]:
        exact = duckdb.execute("SELECT count(*), " + ", ".join(f"count({c}), count(DISTINCT {c})" for c in names)
                               + f" FROM {table} WHERE load_batch <= {load}").fetchone()
        for i, name in enumerate(names):
            row, distinct = got[load, name], exact[2 + 2 * i]
            assert (row.total_rows, row.null_count) == (exact[0], exact[0] - exact[1 + 2 * i])
            assert abs(row.approx_distinct - distinct) <= max(1, 0.05 * distinct), (load, name)


def test_profile_history_matches_exact_counts(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        _assert_profiles_match(profiling.column_profile_history(spark, folder).collect(), folder)


def test_profiling_in_steps_or_again_changes_nothing(spark, odd_dir):
    df = sales(spark, odd_dir)
    middle = df.agg(F.expr("int(percentile(load_batch, 0.5))")).first()[0]
    stored = ProfileHistory(spark, new_run_dir(spark, "profile-test"))
    assert stored.profiles().count() == 0
    stored.update(df.filter(F.col("load_batch") <= middle), "load_batch")
    stored.update(df, "load_batch")
    stored.update(df.filter(F.col("load_batch") == middle), "load_batch", again=True)
    stored.update(df, "load_batch")
    _assert_profiles_match(stored.history().withColumnRenamed("load", "load_batch").collect(), odd_dir)


def test_versions_of_a_record(spark):
    day = lambda d: datetime.datetime(2024, 1, d)
    rows = [(1, day(1), 1, "a", 1.0), (1, day(1), 1, "a", 1.0), (1, day(2), 2, "a", 1.0), (1, day(3), 3, None, 2.0),
            (1, day(4), 4, None, 2.0), (1, day(5), 5, "a", 2.0), (2, day(3), 3, None, None)]
    df = spark.createDataFrame(rows, "id long, seen timestamp_ntz, load int, name string, price double")
    history = version_history(df, "id", "seen", ignored=["load"])
    assert sorted(tuple(r) for r in history.collect() if r.id == 1) == [
        (1, 1, day(1), day(3), "", "a", 1.0), (1, 2, day(3), day(5), "name,price", None, 2.0), (1, 3, day(5), None, "name", "a", 2.0)]
    assert [r.version for r in known_at(history, day(3)).orderBy("id").collect()] == [2, 1]
    assert known_at(history, datetime.datetime(2023, 1, 1)).count() == 0


def test_history_holds_the_current_state(spark, odd_dir):
    df = sales(spark, odd_dir)
    now = known_at(version_history(df, "record_id", "ingested_at", ignored=["load_batch"]), datetime.datetime(2100, 1, 1))
    columns = [c for c in df.columns if c not in ("ingested_at", "load_batch")]
    current = latest_versions(df, "record_id", "ingested_at").select(columns)
    assert now.count() == current.count() and now.select(columns).exceptAll(current).count() == 0


def test_item_totals_do_not_move_stored_sales(spark, odd_dir):
    name = "stored_by_item"
    for _ in range(2):  # the second run replaces the table
        stored = load_bucketed_table(spark, sales(spark, odd_dir), name, new_run_dir(spark, "bucket-test"), "item_id")
    assert stored.count() == sales(spark, odd_dir).count()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(assortment.item_overview(stored, products(spark, odd_dir))).split("\n\n")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert tree.count("Exchange") == 1  # of the catalogue only
    assert tree.index("stored_by_item") < tree.index("Exchange")


def test_learned_sizes_beat_the_most_common_one(spark, data_dir):
    rows = models.surveyed_outlet_size_model(spark, data_dir).toPandas()
    survey = duckdb.execute(f"SELECT survey_id, outlet_size, surveyed_on < DATE '2024-07-01' AND outlet_size IS NOT NULL AS learned "
                            f"FROM read_parquet('{data_dir}/outlet_survey.parquet')").df()
    assert sorted(rows.survey_id) == sorted(survey[~survey.learned].survey_id)
    assert set(rows.predicted_size) <= {"Small", "Medium", "High"}
    known = rows.merge(survey[survey.outlet_size.notna()], on="survey_id")
    common = survey[survey.learned].outlet_size.mode()[0]
    right, guessed = (known.predicted_size == known.outlet_size).mean(), (known.outlet_size == common).mean()
    assert right >= guessed + 0.25, (right, guessed)


def test_model_report_against_category_means(spark, data_dir):
    found = {r.outlet_type: r for r in models.sales_model_report(spark, data_dir).collect()}
    want = duckdb.execute(f"""
        WITH s AS (SELECT * FROM read_parquet('{data_dir}/item_outlet_sales.parquet') WHERE sales IS NOT NULL),
        m AS (SELECT item_type, avg(sales) AS mean FROM s WHERE load_batch < 600 GROUP BY item_type)
        SELECT outlet_type, count(*), avg(abs(sales - coalesce(mean, (SELECT avg(sales) FROM s WHERE load_batch < 600))))
        FROM s LEFT JOIN m USING (item_type) WHERE load_batch >= 600 GROUP BY outlet_type""").fetchall()
    assert len(found) == len(want)
    for kind, rows, baseline in want:
        assert found[kind].judged_rows == rows and abs(found[kind].baseline_mae - baseline) < 1e-6 * baseline
    assert sum(r.model_mae * r.judged_rows for r in found.values()) <= 0.85 * sum(r.baseline_mae * r.judged_rows for r in found.values())
