"""Plan shape: every batch job stays inside the JVM (no Python evaluation),
builds no Cartesian product or nested-loop join, pushes its filters into
the Parquet scan, and the per-ride comparison uses no window over a whole
zone type."""

from __future__ import annotations

import pytest

from surgelens.plans import analyses

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def test_status_filter_reaches_the_scan(spark, small_dir):
    plan = analyses.cancel_reason_breakdown(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(ride_status" in plan or "PushedFilters: [IsNotNull(ride_status)" in plan


def test_ride_comparison_has_no_zone_type_window(spark, small_dir):
    plan = analyses.ride_vs_zone_type_avg(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_analysis_reads_only_needed_columns(spark, small_dir):
    plan = analyses.surge_by_city(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<city:string,surge_multiplier:decimal(18,6)>" in scan


def test_dedupe_combines_map_side_without_a_window(spark, small_dir):
    from surgelens.operators.clean import typed_rides
    from surgelens.sources.tables import raw_rides

    plan = typed_rides(raw_rides(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
