"""Trips, like-for-like comparisons and the latest snapshot, on small made-up
rows against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from surgelens.operators.riders import surge_effect_on_cancellation, trips_lost_after_retries

START = datetime(2026, 3, 1, 22)


def test_attempts_join_into_trips_across_hours_and_days(spark):
    pick = random.Random(5)
    statuses = [("Completed", None), ("Cancelled_By_Rider", "High_Surge_Fare"), ("Cancelled_By_Rider", "Other"), ("No_Driver_Found", None), (None, None)]
    rides = []
    for i in range(900):
        # One rider has half of the rides; many share their minute.
        rider = pick.choice(["A", "A", "A", "B", "C", None])
        status, reason = pick.choice(statuses)
        rides.append((f"R{i:04}", rider, pick.choice(["Z1", "Z2", None]), START + timedelta(minutes=pick.randint(0, 9000)), status, reason, Decimal(pick.randint(1, 999))))
    rides += [(f"S{i}", "D", "Z3", START + timedelta(minutes=30 * i), "Cancelled_By_Rider", "High_Surge_Fare", Decimal(i)) for i in range(12)]
    rides += [("T", "D", "Z4", START + timedelta(minutes=361), "Completed", None, Decimal(5))]
    types = "ride_id string, rider_id string, zone_id string, request_timestamp timestamp_ntz, ride_status string, cancel_reason string, final_fare decimal(18,6)"
    found = {r[0]: tuple(r)[1:] for r in trips_lost_after_retries(spark.createDataFrame(rides, types)).collect()}

    trips, last = [], {}
    for ride in sorted((r for r in rides if r[1]), key=lambda r: (r[1], r[3], r[0])):
        before = last.get(ride[1])
        if before and before[4] != "Completed" and ride[3] - before[3] <= timedelta(minutes=30):
            trips[-1].append(ride)
        else:
            trips.append([ride])
        last[ride[1]] = ride
    expected = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for trip in trips:
        row, lost = expected[trip[0][2]], all(r[4] != "Completed" for r in trip)
        surge = any(r[4:6] == ("Cancelled_By_Rider", "High_Surge_Fare") for r in trip)
        for i, n in enumerate([1, lost, surge, lost and surge, float(trip[-1][6]) if lost and surge else 0]):
            row[i] += n
    assert found == {zone: tuple(row) for zone, row in expected.items()}
    assert found["Z3"] == (1, 1, 1, 1, 11.0) and found["Z4"][:2] == (1, 0)


def effects(spark, rides):
    rows = [(zone, datetime(2026, 3, 1, hour, 5), Decimal(str(x)), status, Decimal(str(eta))) for zone, hour, x, status, eta in rides]
    df = spark.createDataFrame(rows, "zone_id string, request_timestamp timestamp_ntz, surge_multiplier decimal(18,6), ride_status string, driver_eta_min decimal(18,6)")
    df = df.selectExpr("*", "CAST(NULL AS string) AS weather_flag", "'No' AS event_flag", "'wrong' AS zone_type")
    zones = spark.createDataFrame([("Z1", "Airport"), ("Z2", "Airport"), ("Z3", "Business"), ("Z4", None)], "zone_id string, zone_type string")
    return {r[0]: tuple(r)[1:] for r in surge_effect_on_cancellation(df, zones).collect()}


def test_only_alike_rides_are_compared(spark):
    gone, done = "Cancelled_By_Rider", "Completed"
    alike = [("Z1", 8, 1.0, done, 3.0), ("Z1", 8, 2.0, gone, 3.9), ("Z2", 9, 1.0, gone, 3), ("Z2", 9, 2.0, gone, 3)]
    found = effects(spark, alike)
    assert found["Airport"] == (4, pytest.approx(5.0), pytest.approx(5.0))
    # Rides with nothing to compare them with move only the plain slope.
    more = effects(spark, [*alike, ("Z1", 10, 5.0, done, 3), ("Z1", 8, 4.0, done, 4), ("Z1", 8, 9.0, None, 3), ("Z4", 8, 9.0, gone, 3), (None, 8, 9.0, gone, 3)])
    assert more["Airport"][0] == 6 and more["Airport"][1] < 0 and more["Airport"][2] == pytest.approx(5.0)
    assert effects(spark, [("Z3", 8, 1.1, s, 3) for s in (gone, done, done)] * 3) == {"Business": (9, None, None)}
