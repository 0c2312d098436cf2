"""Edge cases of the return-after-surge-cancel and cap-breach analyses on
small hand-made rides."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from surgelens.operators import insights, measures

SCHEMA = StructType(
    [
        StructField("rider_id", StringType()),
        StructField("request_timestamp", TimestampNTZType()),
        StructField("ride_status", StringType()),
        StructField("cancel_reason", StringType()),
    ]
)
CANCEL = ("Cancelled_By_Rider", "High_Surge_Fare")
DONE = ("Completed", None)


def _rides(spark, rows):
    return spark.createDataFrame([(r, datetime.fromisoformat(t), s, c) for r, t, (s, c) in rows], SCHEMA)


def _returned(spark, rows):
    out = insights.rider_return_after_surge_cancel(_rides(spark, rows)).collect()[0]
    return out.riders_with_surge_cancel, out.riders_returned


def test_ride_exactly_seven_days_later_counts(spark):
    rows = [("a", "2024-01-01 23:00:00", CANCEL), ("a", "2024-01-08 23:00:00", DONE)]
    assert _returned(spark, rows) == (1, 1)


def test_ride_one_second_past_seven_days_does_not_count(spark):
    rows = [("a", "2024-01-01 23:00:00", CANCEL), ("a", "2024-01-08 23:00:01", DONE)]
    assert _returned(spark, rows) == (1, 0)


def test_ride_at_the_same_second_or_before_does_not_count(spark):
    rows = [("a", "2024-01-05 10:00:00", CANCEL), ("a", "2024-01-05 10:00:00", DONE), ("a", "2024-01-04 09:00:00", DONE)]
    assert _returned(spark, rows) == (1, 0)


def test_later_ride_on_the_same_day_counts(spark):
    rows = [("a", "2024-01-05 10:00:00", CANCEL), ("a", "2024-01-05 10:00:01", DONE)]
    assert _returned(spark, rows) == (1, 1)


def test_last_cancellation_of_a_day_reaches_furthest(spark):
    # The 01:00 cancellation alone would miss the ride; the 23:00 one reaches it.
    rows = [("a", "2024-01-01 01:00:00", CANCEL), ("a", "2024-01-01 23:00:00", CANCEL), ("a", "2024-01-08 22:00:00", DONE)]
    assert _returned(spark, rows) == (1, 1)


def test_return_reads_all_rides_once(spark):
    """Beside that only the surge cancellations are read, once for each of their two uses."""
    result = insights.rider_return_after_surge_cancel(_rides(spark, [("a", "2024-01-05 10:00:00", DONE)]))
    plan = result._jdf.queryExecution().sparkPlan().toString()
    assert (plan.count("Scan ExistingRDD"), plan.count("High_Surge_Fare")) == (3, 2)


def test_another_surge_cancellation_counts_as_booking_again(spark):
    rows = [("a", "2024-01-01 08:00:00", CANCEL), ("a", "2024-01-03 08:00:00", CANCEL)]
    assert _returned(spark, rows) == (1, 1)


def test_riders_without_cancellation_or_id_are_not_counted(spark):
    rows = [("b", "2024-01-01 08:00:00", DONE), (None, "2024-01-01 08:00:00", CANCEL), (None, "2024-01-02 08:00:00", DONE)]
    assert _returned(spark, rows) == (0, 0)


def test_many_rides_of_one_rider_far_apart(spark):
    # Monthly cancellations never fall within seven days of one another.
    rows = [("a", f"2024-{m:02d}-01 12:00:00", CANCEL) for m in range(1, 13)]
    rows += [("c", "2024-03-01 12:00:00", CANCEL), ("c", "2024-03-02 00:00:00", DONE)]
    assert _returned(spark, rows) == (2, 1)


def test_cap_breach_is_strictly_above_the_cap(spark):
    schema = StructType(
        [
            StructField("zone_type", StringType()),
            StructField("surge_multiplier", DecimalType(18, 6)),
            StructField("ride_status", StringType()),
            StructField("final_fare", DecimalType(18, 6)),
        ]
    )
    rows = [
        ("Residential", Decimal("1.5"), "Completed", Decimal("100")),
        ("Residential", Decimal("1.6"), "Completed", Decimal("300")),
        ("Residential", Decimal("1.9"), "Cancelled_By_Rider", Decimal("50")),
        ("Unknown", Decimal("3.0"), "Completed", Decimal("10")),
    ]
    out = {r.zone_type: r for r in measures.cap_breach_share(spark.createDataFrame(rows, schema)).collect()}
    res = out["Residential"]
    assert (res.recommended_cap, res.rides, res.rides_above_cap) == (1.5, 3, 2)
    assert (res.pct_rides_above_cap, res.completed_revenue, res.revenue_above_cap) == (66.7, 400.0, 300.0)
    assert res.pct_revenue_above_cap == 75.0
    unknown = out["Unknown"]
    assert unknown.recommended_cap is None and unknown.rides_above_cap is None and unknown.completed_revenue == 10.0


def test_eta_band_edges(spark):
    schema = StructType([StructField("driver_eta_min", DecimalType(18, 6))])
    values = [None, Decimal("0"), Decimal("2.999999"), Decimal("3"), Decimal("9.5"), Decimal("15"), Decimal("42")]
    df = spark.createDataFrame([(v,) for v in values], schema)
    labels = [r.b for r in df.select(insights.eta_band().alias("b")).collect()]
    assert labels == [None, "0-3 min", "0-3 min", "3-6 min", "6-10 min", "15+ min", "15+ min"]


def test_cap_what_if_cuts_fares_above_the_cap(spark):
    schema = StructType(
        [
            StructField("zone_type", StringType()),
            StructField("surge_multiplier", DecimalType(18, 6)),
            StructField("ride_status", StringType()),
            StructField("cancel_reason", StringType()),
            StructField("final_fare", DecimalType(18, 6)),
        ]
    )
    rows = [
        ("Residential", Decimal("1.5"), "Completed", None, Decimal("150")),  # at the cap: kept
        ("Residential", Decimal("2.0"), "Completed", None, Decimal("200")),  # flat 100, capped to 150
        ("Residential", Decimal("1.9"), "Cancelled_By_Rider", "High_Surge_Fare", Decimal("95")),
        ("Residential", Decimal("1.2"), "Cancelled_By_Rider", "High_Surge_Fare", Decimal("60")),
        ("Unknown", Decimal("3.0"), "Completed", None, Decimal("30")),
    ]
    out = {r.zone_type: r for r in measures.cap_what_if(spark.createDataFrame(rows, schema)).collect()}
    res = out["Residential"]
    assert (res.completed_revenue, res.capped_revenue, res.revenue_change_pct) == (350.0, 300.0, -14.3)
    assert res.surge_cancels_above_cap == 1
    unknown = out["Unknown"]
    assert (unknown.completed_revenue, unknown.capped_revenue, unknown.surge_cancels_above_cap) == (30.0, None, None)


def test_city_hour_breach_share_is_null_without_capped_rides(spark):
    schema = StructType(
        [
            StructField("city", StringType()),
            StructField("zone_type", StringType()),
            StructField("request_timestamp", TimestampNTZType()),
            StructField("surge_multiplier", DecimalType(18, 6)),
        ]
    )
    rows = [
        ("A", "Unknown", datetime(2024, 1, 1, 8), Decimal("3.0")),
        ("A", "Airport", datetime(2024, 1, 1, 9), Decimal("2.2")),
        ("A", "Airport", datetime(2024, 1, 1, 9, 30), Decimal("2.3")),
        ("A", "Business", datetime(2024, 1, 1, 9, 45), Decimal("1.0")),
    ]
    out = {r.hour_of_day: r for r in measures.city_hour_cap_breach(spark.createDataFrame(rows, schema)).collect()}
    assert (out[8].rides, out[8].capped_rides, out[8].rides_above_cap, out[8].pct_above_cap) == (1, 0, 0, None)
    assert (out[9].rides, out[9].capped_rides, out[9].rides_above_cap, out[9].pct_above_cap) == (3, 3, 1, 33.3)
