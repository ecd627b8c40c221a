"""Physical plans: lookups are broadcast, trips are never shuffled for a
join, filters and column pruning reach the scan, and no Python runs per row."""

from __future__ import annotations

import pytest

from tripwx.plans import analytics, checks, core, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_is_one_stage_over_trips(spark, sf001):
    plan = _plan(core.enrich_trips(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The only exchanges build the small weather aggregates, never the trips.
    trip_scan = [line for line in plan.split("\n") if "trip_records" in line]
    assert trip_scan and all("Exchange" not in line for line in trip_scan)
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = _formatted(reports.demand_by_borough(spark, sf001))
    block = next(b for b in text.split("\n\n") if "Scan parquet" in b and "trip_records" in b)
    pushed = next(line for line in block.split("\n") if line.startswith("PushedFilters"))
    schema = next(line for line in block.split("\n") if line.startswith("ReadSchema"))
    assert "GreaterThan(trip_distance,0.0)" in pushed and "GreaterThan(fare_amount,0.0)" in pushed
    assert "IsNotNull(tpep_pickup_datetime)" in pushed
    # Columns the report never reads are not read from the file.
    for unused in ("tip_amount", "total_amount", "payment_type", "store_and_fwd_flag"):
        assert unused not in schema


def test_reports_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(reports.zone_hour_demand(spark, sf001))
    assert "partial_count" in plan
    assert "SortMergeJoin" not in plan


def test_cleaning_filter_converts_each_time_once(spark, sf001):
    text = _formatted(core.clean_trips(spark, sf001))
    block = next(b for b in text.split("\n\n") if ") Filter" in b and "tpep_dropoff_datetime" in b)
    condition = next(line for line in block.split("\n") if line.startswith("Condition"))
    # One zone conversion per trip end, and no per-row rounding in the filter.
    assert condition.count("to_utc_timestamp") == 2
    assert "round(" not in condition


@pytest.mark.parametrize(
    "job", [analytics.approx_top_pickup_zones, checks.join_fanout_counts, reports.monthly_zone_trend, reports.demand_temperature_correlation]
)
def test_trips_are_scanned_once(spark, sf001, job):
    scans = [b for b in _formatted(job(spark, sf001)).split("\n\n") if "Scan parquet" in b and "trip_records" in b]
    assert len(scans) == 1
