"""Streaming jobs resume after a stop without losing or double-counting rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallykit.operators.merge import VersionedTable
from tallykit.plans.assortment import item_abc_classes, outlet_assortment_gaps
from tallykit.plans.records import monthly_sales_restatement, sales_reference_check
from tallykit.plans.streaming import streaming_dedup_sales, streaming_file_intake
from tallykit.sources.csv_files import parse_csv_files
from tallykit.sources.tables import EXPORT_COLUMNS
from tallykit.streaming import sales as jobs
from tallykit.streaming.files import record_stream, start_file_intake, taken_in

SCHEMA = ("record_id bigint, outlet_id string, sales decimal(12,2), rating double, "
          "sold_at timestamp_ntz, ingested_at timestamp_ntz, load_batch int")


def _rows(day, n, base_id):
    start = dt.datetime(2024, 1, day, 8)
    out = []
    for k in range(n):
        sold = start if k % 4 else None
        out.append((base_id + k, f"O{k % 3}", Decimal(k) + Decimal("0.25"), float(k % 5),
                    sold, start + dt.timedelta(hours=30 * (k % 2)), day))
    # A re-delivery of the first row and a correction of the second, for the test.
    out.append(out[0])
    corrected = list(out[1])
    corrected[2], corrected[5] = Decimal("99.99"), corrected[5] + dt.timedelta(days=1)
    out.append(tuple(corrected))
    return out


def _land(spark, folder, day, n, base_id):
    spark.createDataFrame(_rows(day, n, base_id), SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_monthly_sales_resume_after_stop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream_monthly"))
    landing, out = f"{root}/landing", f"{root}/out"
    _land(spark, landing, 1, 10, 0)
    _land(spark, landing, 2, 10, 100)
    schema = spark.read.parquet(landing).schema
    jobs.run_until_idle(jobs.start_upserting(jobs.monthly_sales(jobs.sales_stream(spark, landing, schema, 1)),
                                             ["month"], out))
    _land(spark, landing, 3, 10, 200)
    jobs.run_until_idle(jobs.start_upserting(jobs.monthly_sales(jobs.sales_stream(spark, landing, schema, 1)),
                                             ["month"], out))
    got = jobs.current_results(spark, out, ["month"]).collect()
    batch = (spark.read.parquet(landing).filter("sold_at IS NOT NULL")
             .agg(F.count(F.lit(1)).alias("records"), F.sum("sales").alias("total")).first())
    assert [(r.records, r.total) for r in got] == [(batch.records, batch.total)]


def test_dedup_and_latest_resume_after_stop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream_records"))
    landing = f"{root}/landing"
    _land(spark, landing, 1, 6, 0)
    schema = spark.read.parquet(landing).schema
    for _ in range(2):
        jobs.run_until_idle(jobs.start_dedup(jobs.sales_stream(spark, landing, schema, 1), f"{root}/dedup"))
        jobs.run_until_idle(jobs.start_latest_records(jobs.sales_stream(spark, landing, schema, 1),
                                                      f"{root}/latest"))
        _land(spark, landing, 2, 6, 100)
    jobs.run_until_idle(jobs.start_dedup(jobs.sales_stream(spark, landing, schema, 1), f"{root}/dedup"))
    jobs.run_until_idle(jobs.start_latest_records(jobs.sales_stream(spark, landing, schema, 1), f"{root}/latest"))
    table = spark.read.parquet(landing)
    deduped = jobs.deduplicated_rows(spark, f"{root}/dedup").select(*table.columns)
    assert sorted(deduped.collect()) == sorted(table.dropDuplicates().collect())
    latest = jobs.latest_records(spark, f"{root}/latest").select(*table.columns)
    expected = table.groupBy("record_id").agg(F.max_by(F.struct(*table.columns), "ingested_at").alias("v"))
    assert sorted(latest.collect()) == sorted(expected.select("v.*").collect())


def _landed(rows, landing, loads):
    part = rows.filter(F.col("load_batch").isin(loads)).withColumn("daily_load", F.col("load_batch").cast("bigint"))
    part.write.mode("append").partitionBy("daily_load").parquet(landing)


def _latest(rows):
    packed = rows.groupBy("record_id").agg(F.max_by(F.struct(*rows.columns), "ingested_at").alias("v"))
    return sorted(packed.select("v.*").collect())


def test_merging_takes_late_and_unfinished_loads(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("loads"))
    rows = spark.createDataFrame(_rows(1, 8, 0) + _rows(2, 8, 100) + _rows(3, 8, 0) + _rows(4, 8, 4), SCHEMA)
    landing = f"{root}/landing"
    table = VersionedTable(spark, f"{root}/target", key="record_id", version="ingested_at", schema=rows.schema)
    assert table.current().count() == 0
    _landed(rows, landing, [1, 4])
    assert table.merge_landed_loads(landing, "daily_load", rows.schema) == [1, 4]
    table.compact()
    _landed(rows, landing, [2, 3])  # both lower than what is committed, and than what the snapshot covers
    table._write_changes(2, rows.filter("load_batch = 2").limit(1))  # stopped before its commit
    assert table.committed_loads() == [1, 4]
    assert table.merge_landed_loads(landing, "daily_load", rows.schema) == [2, 3]
    assert table.merge_landed_loads(landing, "daily_load", rows.schema) == []
    assert sorted(table.current().collect()) == _latest(rows)
    table.merge(3, rows.filter("load_batch = 3"))  # again
    assert sorted(table.current().collect()) == _latest(rows)


def test_compaction_survives_a_stop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("compaction"))
    rows = spark.createDataFrame(_rows(1, 8, 0) + _rows(2, 8, 0), SCHEMA)
    table = VersionedTable(spark, f"{root}/target", key="record_id", version="ingested_at")
    table.merge(1, rows.filter("load_batch = 1"))
    # A snapshot whose list of loads is missing was stopped half-way and doesn't count.
    rows.limit(0).write.parquet(f"{root}/target/snapshots/stopped/rows")
    table.compact()
    table.merge(2, rows.filter("load_batch = 2"))
    assert table._snapshot()[1] == {1}
    table.compact()
    assert table._snapshot()[1] == {1, 2}
    assert sorted(table.current().collect()) == _latest(rows)


def test_daily_merge_runs_again_on_its_target(spark, odd_dir, tmp_path_factory):
    from tallykit.plans.records import current_sales_records, merge_daily_loads

    root = str(tmp_path_factory.mktemp("daily"))
    small = spark.read.parquet(f"{odd_dir}/item_outlet_sales.parquet").filter("load_batch < 40 or load_batch is null")
    small.write.parquet(f"{root}/data/item_outlet_sales.parquet")
    want = current_sales_records(spark, f"{root}/data").count()
    for _ in range(2):
        assert merge_daily_loads(spark, f"{root}/data", f"{root}/out").count() == want


# Made-up exports: separators, a byte-order mark, records that come again, and one without values.
EXPORTS = [
    ("a.csv", "Item Type,Sale Date,Sales\nDairy,2024-03-05,1\nDairy,2024-03-05,1\n,NA,\nSnacks,tbd,2\n"),
    ("b.CSV", "\ufeffSales;Item Type;Sale Date\r\n1;Dairy;2024-03-05\r\n1;dairy;2024-03-05\r\n3;\"Dairy\nEggs\";5 Mar 2024\r\n"),
    ("c.csv", "Item Type|Sale Date|Sales\nSnacks|tbd|2\nSnacks |tbd|2\nTea||\n"),
    ("d.csv", "Item Type,Sale Date,Sales\n"),
]
RECORDS = {("Dairy", "2024-03-05", "1"), ("Snacks", "tbd", "2"), ("dairy", "2024-03-05", "1"), ("Dairy\nEggs", "5 Mar 2024", "3"),
           ("Snacks ", "tbd", "2"), ("Tea", None, None)}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]])
def test_file_intake_keeps_each_record_once_in_any_order(spark, tmp_path_factory, order):
    root = str(tmp_path_factory.mktemp("intake"))
    schema, columns = "file_name string, content string", ["item_type", "sale_date", "sales"]
    for at, place in enumerate(order):
        spark.createDataFrame([EXPORTS[place]], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        if at % 2:  # stop, and start again when more has landed
            files = jobs.sales_stream(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema, 1)
            records = record_stream(files, columns, "sale_date")
            jobs.run_until_idle(start_file_intake(records, f"{root}/out"))
    rows = taken_in(spark, f"{root}/out", records.schema)
    assert rows.columns == columns
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, RECORDS))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_file_intake_of_all_exports(spark, folder, request):
    path = request.getfixturevalue(folder)
    batch = parse_csv_files(spark.read.parquet(f"{path}/feed_files.parquet")).drop("_file", "_record").na.drop(how="all").distinct()
    got = streaming_file_intake(spark, path)
    assert got.columns == EXPORT_COLUMNS
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, batch.collect())))


def test_sales_tables_without_rows(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no_sales"))
    for name in ("item_outlet_sales", "feed_files"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for name in ("products", "outlets"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for job in (streaming_dedup_sales, streaming_file_intake, sales_reference_check, monthly_sales_restatement, item_abc_classes, outlet_assortment_gaps):
        assert job(spark, folder).count() == 0, job
