"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from tallykit.plans import analysis, dashboard, profiling, records, retail


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_dated_join_filters_at_the_scan(spark, data_dir):
    text = plan_text(analysis.sales_since_with_outlet(spark, data_dir))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at,2024-01-01T00:00)]" in text
    assert ("ReadSchema: struct<record_id:bigint,outlet_id:string,sales:decimal(12,2),sold_at:timestamp_ntz,"
            "ingested_at:timestamp_ntz>") in text


def test_global_rank_limits_before_single_partition(spark, data_dir):
    text = plan_text(analysis.rank_top_sales(spark, data_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.index("Exchange") < text.rindex("WindowGroupLimit")


def test_per_type_rank_limits_before_shuffle(spark, data_dir):
    text = plan_text(analysis.rank_top_sales_per_type(spark, data_dir))
    assert text.count("WindowGroupLimit") >= 2


def test_city_breakdown_aggregates_before_join(spark, data_dir):
    text = plan_text(retail.sales_by_city(spark, data_dir))
    join = text.index("HashJoin")
    assert "partial_count(1)" in text[join:]


def test_breakdowns_use_partial_aggregation(spark, data_dir):
    for df in (analysis.category_summary(spark, data_dir), retail.outlet_type_tier_matrix(spark, data_dir),
               dashboard.top_groups_by_sum(spark, data_dir)):
        assert "partial_sum" in plan_text(df)


def test_latest_version_reduces_map_side(spark, data_dir):
    assert "partial_max_by" in plan_text(records.current_sales_records(spark, data_dir))


def test_distinct_counts_shuffle_narrow_pairs(spark, data_dir):
    text = plan_text(profiling.column_profile(spark, data_dir))
    assert "Expand" not in text
    assert "hashpartitioning(i#" in text


def test_suite_scans_sales_once(spark, data_dir):
    from tallykit.plans.retail import suite_groups
    from tallykit.sources.tables import sales
    tree = plan_text(suite_groups(sales(spark, data_dir))).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    # Rows are summed below the step that repeats them for each grouping.
    assert tree[tree.index("Expand"):].count("HashAggregate") == 2
