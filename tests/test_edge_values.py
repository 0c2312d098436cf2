"""Rare values that once gave wrong figures."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from surgelens.operators import analysis, approx, clean, measures, profile
from surgelens.schemas import RAW_SCHEMA


def test_bounds_are_null_without_values(spark):
    rides = spark.createDataFrame([(None,), (None,)], "driver_eta_min decimal(10,2)")
    assert set(clean.iqr_bounds(rides, ["driver_eta_min"]).first()) == {None}
    assert set(approx.approx_iqr_bounds(rides, ["driver_eta_min"]).first()[1:]) == {None}


def test_quartiles_come_from_value_counts(spark):
    rides = spark.createDataFrame([(Decimal(v),) for v in (1, 1, 1, 2, 7)], "driver_eta_min decimal(10,2)")
    bounds = clean.iqr_bounds(rides, ["driver_eta_min"])
    row = bounds.first()
    assert (row.driver_eta_min_q1, row.driver_eta_min_q3, row.driver_eta_min_lower) == (1, 2, 0)
    plan = bounds._jdf.queryExecution().optimizedPlan().toString()
    assert "_value" in plan.split("percentile")[-1] and "count(1)" in plan


def test_lift_uses_the_unrounded_flat_fare(spark):
    row = ("Airport", "Completed", Decimal("66.70"), Decimal("1.0005"))
    rides = spark.createDataFrame([row], "zone_type string, ride_status string, final_fare decimal(12,2), surge_multiplier decimal(8,4)")
    assert analysis.revenue_lift(rides).first().pct_lift == pytest.approx(0.1)


def test_difference_of_means_holds_billions_of_rides(spark):
    n = 4_000_000_000
    row = spark.range(1).select(
        measures._mean_diff(F.lit(Decimal(2 * n)), F.lit(n), F.lit(Decimal(n)), F.lit(n)).alias("d")
    )
    assert row.first().d == 1


def test_long_and_tiny_distances_are_valid(spark):
    def raw(distance):
        return tuple({"ride_id": "R1", "distance_km": distance}.get(f.name) for f in RAW_SCHEMA)

    rows = profile.bad_columns(spark.createDataFrame([raw("9999999999999"), raw("0.0000001"), raw("0.0")], RAW_SCHEMA))
    assert [r.bad_columns for r in rows.collect()] == [[], [], ["distance_km"]]
