"""The reporting suites produce every result, and written results read back whole."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from surgelens.operators import analysis, cells, measures
from surgelens.plans import reports
from surgelens.plans.inputs import clean_rides_of
from surgelens.schemas import FACT_SCHEMA

BY_RIDE = {
    "surge_by_zone_type": analysis.surge_by_zone_type,
    "surge_by_hour_zone_type": analysis.surge_by_hour,
    "dsr_by_hour_day_type": analysis.dsr_by_day_type,
    "surge_by_city": analysis.surge_by_city,
    "cancel_rate_by_surge_band": analysis.cancel_rate_by_band,
    "revenue_lift_by_zone_type": analysis.revenue_lift,
    "cancel_reason_breakdown": analysis.cancel_reasons,
    "zone_type_scorecard": analysis.zone_scorecard,
    "current_surge_by_zone_type": analysis.current_surge,
    "zone_type_band_matrix": analysis.zone_band_matrix,
}


def row_counts(figures):
    return {r.result: r.rows for r in figures.groupBy("result", "measure").agg(F.count("*").alias("rows")).collect()}


def test_analysis_suite_returns_the_figures(spark, tiny_dir):
    found = reports.surge_analysis_suite(spark, tiny_dir).where("result = 'surge_by_zone_type'").collect()
    expected = analysis.surge_by_zone_type(clean_rides_of(spark, tiny_dir)).collect()
    measures = ["avg_surge", "avg_fare", "total_rides"]
    assert {(r.group, r.measure, r.value) for r in found} == {(f'{{"zone_type":"{r.zone_type}"}}', m, float(r[m])) for r in expected for m in measures}


def test_analysis_suite_manifest(spark, small_dir):
    rows = row_counts(reports.surge_analysis_suite(spark, small_dir))
    assert set(reports.ANALYSES) <= set(rows)
    assert rows["churn_risk_share"] == 1
    assert all(n > 0 for n in rows.values())


def test_no_rides_give_empty_reports(spark):
    none = spark.createDataFrame([], FACT_SCHEMA)
    assert tuple(cells.headline_kpis(cells.ride_cells(none)).first()) == tuple(measures.headline_kpis(none).first())
    assert cells.measures_cube(cells.ride_cells(none), none).where("rides > 0").count() == 0


def test_reports_read_the_rides_at_most_three_times(spark, small_dir):
    for job, scans in ((reports.surge_analysis_suite, 3), (reports.dashboard_measures_refresh, 0)):
        df = job(spark, small_dir)
        df.collect()
        # A subtree that Spark computes once and reads again is not another scan.
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # Cells have sums and counts, supply snapshots a time.
        others = re.compile("_sum#|rides#|snapshot_time#")
        reads = [line for line in plan.splitlines() if "FileScan parquet" in line and not others.search(line)]
        assert len(reads) == scans, reads


def test_riders_of_the_cube_are_not_multiplied_before_they_meet(spark, small_dir):
    from surgelens.operators.cells import measures_cube, ride_cells
    from surgelens.plans.inputs import clean_rides_of

    rides = clean_rides_of(spark, small_dir)
    plan = measures_cube(ride_cells(rides), rides)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand [") == 1
