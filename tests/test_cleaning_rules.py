"""Edge cases of the validated casts, outlier nulling and imputation, on
small hand-built rows (made-up values, including deliberately malformed ones)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from surgelens.operators import clean, profile
from surgelens.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_row(**values):
    base = {c: None for c in RAW_COLUMNS}
    base.update(
        ride_id="R1",
        zone_type="Airport",
        request_timestamp="2026-03-02 10:00:00",
        duration_min="10.0",
        dsr="1.20",
        base_fare="100.00",
        open_requests_zone="5",
        surge_multiplier="1.50",
        final_fare="150.00",
        distance_km="5.0",
        driver_eta_min="4.0",
    )
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def typed_one(spark, **values):
    df = spark.createDataFrame([raw_row(**values)], RAW_SCHEMA)
    return clean.cast_rides(df).collect()[0]


@pytest.mark.parametrize(
    "text,expected",
    [("1.35", Decimal("1.35")), ("2", Decimal("2")), ("0", Decimal("0")), (" 1.00", None), ("1.5x surge", None),
     ("High", None), ("-1.2", None), (".5", None), ("5.", None), ("1e2", None), ("1.5\n", None), ("", None),
     ("١٢", None)],
)
def test_unsigned_decimal_guard(spark, text, expected):
    row = typed_one(spark, surge_multiplier=text)
    assert row.surge_multiplier == expected


def test_distance_zero_and_negative_become_null(spark):
    assert typed_one(spark, distance_km="0").distance_km is None
    assert typed_one(spark, distance_km="0.0").distance_km is None
    assert typed_one(spark, distance_km="-4.2").distance_km is None
    assert typed_one(spark, distance_km="7.5").distance_km == Decimal("7.5")


def test_drivers_online_digits_only(spark):
    assert typed_one(spark, drivers_online_zone="12").drivers_online_zone == 12
    assert typed_one(spark, drivers_online_zone="12.0").drivers_online_zone is None
    assert typed_one(spark, drivers_online_zone="unavailable").drivers_online_zone is None


@pytest.mark.parametrize("text", ["N/A", "unknown", "NULL", "", "2026-03-02T10:00:00", "02-03-2026 10:00:00",
                                  "2026-3-2 10:00:00", "2026-03-02 10:00:00\n"])
def test_badly_shaped_timestamps_become_null(spark, text):
    assert typed_one(spark, request_timestamp=text).request_timestamp is None


def test_impossible_timestamp_fails(spark):
    with pytest.raises(PySparkException):
        typed_one(spark, request_timestamp="2026-02-30 10:00:00")


@pytest.mark.parametrize("col", ["duration_min", "dsr", "base_fare", "open_requests_zone"])
def test_unguarded_column_with_text_fails(spark, col):
    with pytest.raises(PySparkException):
        typed_one(spark, **{col: "abc"})


def test_unguarded_columns_accept_negatives(spark):
    row = typed_one(spark, duration_min="-3.5", open_requests_zone="-2")
    assert row.duration_min == Decimal("-3.5") and row.open_requests_zone == -2


def test_text_columns_are_copied(spark):
    row = typed_one(spark, city=" Amberlyn", payment_mode="", zone_type="airport ")
    assert (row.city, row.payment_mode, row.zone_type) == (" Amberlyn", "", "airport ")


def test_dedupe_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [raw_row(ride_id="R1", city="B"), raw_row(ride_id="R1", city="A"), raw_row(ride_id="R1", city="A"),
            raw_row(ride_id=None), raw_row(ride_id="R2")]
    out = clean.dedupe_rides(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted((r.ride_id, r.city) for r in out) == [("R1", "A"), ("R2", None)]


def test_outliers_nulled_strictly_outside_bounds(spark):
    fares = ["10.00", "20.00", "30.00", "40.00", "50.00", "500.00"]
    rows = [raw_row(ride_id=f"R{i}", final_fare=f) for i, f in enumerate(fares)]
    stages = clean.CleaningStages(spark.createDataFrame(rows, RAW_SCHEMA))
    b = stages.bounds.collect()[0]
    # q1 = 22.5, q3 = 47.5, iqr = 25: bounds -15 and 85.
    assert b.final_fare_q1 == Decimal("22.5") and b.final_fare_upper == Decimal("85")
    kept = sorted(r.final_fare for r in stages.outliers_nulled.collect() if r.final_fare is not None)
    assert kept == [Decimal(f) for f in fares[:-1]]
    assert stages.outliers_nulled.count() == len(fares)
    assert stages.clean.count() == len(fares) - 1


def test_eta_lower_bound_floored_at_zero(spark):
    etas = ["1.0", "1.0", "1.0", "9.0", "9.0", "9.0"]
    rows = [raw_row(ride_id=f"R{i}", driver_eta_min=e) for i, e in enumerate(etas)]
    b = clean.CleaningStages(spark.createDataFrame(rows, RAW_SCHEMA)).bounds.collect()[0]
    assert b.driver_eta_min_lower == 0


def test_imputation_uses_zone_type_median_and_skips_null_type(spark):
    rows = [
        raw_row(ride_id="R1", zone_type="Airport", distance_km="2.0"),
        raw_row(ride_id="R2", zone_type="Airport", distance_km="4.0"),
        raw_row(ride_id="R3", zone_type="Airport", distance_km=None),
        raw_row(ride_id="R4", zone_type=None, distance_km=None),
        raw_row(ride_id="R5", zone_type=None, distance_km="9.0"),
        raw_row(ride_id="R6", zone_type="airport", distance_km=None),
    ]
    out = {r.ride_id: r.distance_km for r in clean.clean_rides(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert out["R3"] == Decimal("3")
    assert out["R4"] is None
    assert out["R6"] is None


def test_quarantine_lists_failing_columns_in_order(spark):
    rows = [raw_row(ride_id=None, surge_multiplier="High", distance_km="0", request_timestamp="N/A"),
            raw_row(ride_id="R2", final_fare="", driver_eta_min=None),
            raw_row(ride_id="R3", drivers_online_zone="12.0", final_fare="Rs.245.0")]
    bad, good = profile.quarantine(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {r.ride_id: r.bad_columns for r in bad.collect()}
    assert got == {None: ["distance_km", "request_timestamp", "ride_id", "surge_multiplier"],
                   "R3": ["drivers_online_zone", "final_fare"]}
    assert [r.ride_id for r in good.collect()] == ["R2"]


def test_missing_counts_treat_blank_as_present(spark):
    rows = [raw_row(weather_flag=None), raw_row(weather_flag=""), raw_row(weather_flag=" ")]
    out = {r.column_name: r for r in profile.missing_by_column(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert out["weather_flag"].missing == 2 and out["weather_flag"].blank_only == 1 and out["weather_flag"].rows == 3
