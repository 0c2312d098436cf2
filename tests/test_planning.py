"""Caps, driver moves and repairs on small made-up rows with ties, empty
groups and malformed values."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from surgelens.operators.planning import driver_deployment_plan, mischarged_rides, recommend_surge_caps
from surgelens.operators.repair import repair_values

ZONES = "zone_id string, zone_name string, city string, zone_type string"


def capped(spark, rides):
    zones = [(z, z, "City", t) for z, t in (("Z1", "Airport"), ("Z2", "Business"), ("Z3", "Nightlife"), ("Z4", None))]
    rows = [(zone, Decimal(str(m)), Decimal(fare), status) for zone, m, fare, status in rides]
    df = spark.createDataFrame(rows, "zone_id string, surge_multiplier decimal(18,6), final_fare decimal(18,6), ride_status string")
    return {r[0]: tuple(r)[1:] for r in recommend_surge_caps(df, spark.createDataFrame(zones, ZONES)).collect()}


def test_cap_is_the_lowest_of_equally_good_multipliers(spark):
    rides = [
        ("Z1", 1.0, 100, "Completed"), ("Z1", 1.2, 100, "Completed"), ("Z1", 1.5, 5, "Cancelled_By_Rider"),
        ("Z1", 1.4, 0, "Completed"), ("Z1", 1.3, 1, None),
        ("Z2", 1.0, 100, "Completed"), ("Z3", 1.0, 100, "No_Driver_Found"), ("Z3", 2.0, 0, "Completed"),
        ("Z4", 1.0, 9, "Completed"), ("Z9", 1.0, 9, "Completed"), (None, 1.0, 9, "Completed"),
    ]
    assert capped(spark, rides) == {"Airport": (5, 1.2, 0.0, 100.0), "Business": (1, None, None, None), "Nightlife": (2, None, None, None)}


def test_cap_where_cancellations_lead_everywhere_is_the_highest_multiplier(spark):
    rides = [("Z1", 1.0, 1, "Cancelled_By_Rider"), ("Z1", 2.0, 10, "Completed")]
    assert capped(spark, rides) == {"Airport": (2, 2.0, 0.0, 0.0)}


def moves(gaps: dict[str, int]) -> Counter:
    """Line up every single driver and place and pair them in turn."""
    order = sorted(gaps, key=lambda z: (-abs(gaps[z]), z))
    drivers = [z for z in order if gaps[z] < 0 for _ in range(-gaps[z])]
    places = [z for z in order if gaps[z] > 0 for _ in range(gaps[z])]
    drivers += [None] * (len(places) - len(drivers))
    return Counter(zip(drivers, places))


def test_each_spare_driver_takes_the_next_place(spark):
    pick = random.Random(3)
    cases = [{f"Z{i}": pick.randint(-9, 9) for i in range(n)} for n in (1, 2, 5, 12, 12, 12, 12, 12)]
    cases += [{"Z1": 4, "Z2": 4, "Z3": -8}, {"Z1": 3, "Z2": -9}, {"Z1": 9}, {"Z1": -9}, {"Z1": 0}]
    rides, zones = [], []
    for hour, gaps in enumerate(cases):
        for zone, gap in gaps.items():
            zones.append((f"{hour}{zone}", "", f"City {hour % 2}{hour}", "Airport"))
            # A mean of gap + 0.5 above zero and gap - 0.5 below rounds to one further from zero.
            shift = (gap > 0) - (gap < 0)
            rides += [(f"{hour}{zone}", f"2026-03-0{1 + 7 * (i % 2)} {hour:02}:10:00", 50 + gap - shift * i, 50) for i in range(2)]
    rides += [("unknown", "2026-03-01 00:00:00", 99, 0), (None, "2026-03-01 00:00:00", 99, 0), ("0Z0", "2026-03-01 00:00:00", None, 0)]
    df = spark.createDataFrame(rides, "zone_id string, t string, open_requests_zone int, drivers_online_zone int").selectExpr(
        "zone_id", "CAST(t AS timestamp_ntz) AS request_timestamp", "open_requests_zone", "drivers_online_zone"
    )
    found = driver_deployment_plan(df, spark.createDataFrame(zones, ZONES)).collect()
    for hour, gaps in enumerate(cases):
        here = [r for r in found if r.hour_of_day == hour]
        assert all(r.day_of_week == 0 and r.city == f"City {hour % 2}{hour}" for r in here)
        assert len(here) == len({(r.from_zone, r.to_zone) for r in here})
        named = lambda z: None if z is None else f"{hour}{z}"
        assert {(r.from_zone, r.to_zone): r.drivers for r in here} == {(named(a), named(b)): n for (a, b), n in moves(gaps).items()}


READABLE = {
    "final_fare": {"Rs.245.0": "245.0", "rs.12": "12", "₹312.40": "312.40", " 99.5 ": "99.5", "  RS.7  ": "7"},
    "surge_multiplier": {"1.35x": "1.35", "1.35x surge": "1.35", " 2X SURGE ": "2", " 1.00": "1.00"},
    "drivers_online_zone": {"12.0": "12", " 7": "7", "007.0 ": "007"},
    "request_timestamp": {
        "2026-03-02T10:05:00": "2026-03-02 10:05:00", "2026/3/2 9:5": "2026-03-02 09:05:00", "02-03-2026 10:05:07": "2026-03-02 10:05:07",
        "2/3/2026t23:59": "2026-03-02 23:59:00", " 2026-03-02 10:05:00 ": "2026-03-02 10:05:00", "2024-2-29 0:0:0": "2024-02-29 00:00:00",
    },
}
LOST = {
    "final_fare": ["245.0", "High", "", "Rs.", "Rs. 5", "5 Rs.", "-5", "$5", "1e3", ".5", "5.", "₹", "5\n", "Rs.₹5"],
    "surge_multiplier": ["1.35", "High", "x", "1.2 x", "1.2x  surge", "1.2xsurge", "+1.2"],
    "drivers_online_zone": ["12", "12.5", "12.00", "unavailable", "-3.0", ".0"],
    "request_timestamp": [
        "2026-03-02 10:05:00", "N/A", "", "2026-02-30 10:00:00 ", "2026-13-01T10:00", "31-04-2026 10:00", "2026-03/02 10:00", "2026-03-02  10:00",
        "2026-03-02 24:00", "2026-03-02 10:60", "2026-03-02", "26-03-02 10:00", "2026-03-02 10", "2026-003-02 10:00", "2026-03-02T10:00Z", "2023-2-29 1:1",
    ],
}


@pytest.mark.parametrize("column", READABLE)
def test_values_are_repaired_only_if_readable(spark, column):
    rows = [(f"R{i % 5}", v) for i, v in enumerate([*READABLE[column], *LOST[column], None])]
    rows += [rows[0], rows[0], (None, next(iter(READABLE[column])))]
    others = [f"CAST(NULL AS string) AS {c}" for c in READABLE if c != column]
    raw = spark.createDataFrame(rows, f"ride_id string, {column} string").selectExpr("*", *others)
    found = [tuple(r) for r in repair_values(raw).collect()]
    expected = {(ride, column, v, READABLE[column][v]) for ride, v in rows if ride and v in READABLE[column]}
    assert len(found) == len(expected) and set(found) == expected


def test_a_cent_is_rounding_and_more_is_not(spark):
    rows = [("exact", 100, "1.5", "150"), ("cent", 100, "1.5", "150.01"), ("over", 100, "1.5", "150.010001"), ("under", 100, "1.5", "149.98"), ("none", None, "1.5", "9")]
    rows = [(i, None if b is None else Decimal(b), Decimal(m), Decimal(f), None, None) for i, b, m, f in rows]
    number = "decimal(18,6)"
    typed = spark.createDataFrame(rows, f"ride_id string, base_fare {number}, surge_multiplier {number}, final_fare {number}, rider_id string, ride_status string")
    found = {r.ride_id: (r.expected_fare, round(r.overcharge, 6)) for r in mischarged_rides(typed).collect()}
    assert found == {"over": (150.0, 0.010001), "under": (150.0, -0.02)}
