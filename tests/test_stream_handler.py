"""The micro-batch handler of the typing stream on hand-made batches:
first copy in arrival order wins, later copies of an admitted ride are
ignored, and each rider is alerted once, at their second surge
cancellation in arrival order, whether it comes in the same batch or a
later one."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from surgelens.schemas import RAW_COLUMNS
from surgelens.streaming.rides import TypedRideStream, churn_alerts, typed_rides_table
from tests.test_cleaning_rules import raw_row

BATCH_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_COLUMNS]
    + [
        StructField("_arrival_time", TimestampType()),
        StructField("_arrival_file", StringType()),
        StructField("_arrival_row", LongType()),
    ]
)
ARRIVED = datetime(2026, 3, 2, 12, 0, 0)


def _cancel(ride_id, rider, ts):
    return dict(ride_id=ride_id, rider_id=rider, request_timestamp=ts,
                ride_status="Cancelled_By_Rider", cancel_reason="High_Surge_Fare")


def _batch(spark, file, rows):
    # Rows listed out of arrival order on purpose: the arrival index decides.
    data = [raw_row(**values) + (ARRIVED, file, index) for index, values in rows]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def test_first_arrival_wins_and_alerts_fire_once(spark):
    out = tempfile.mkdtemp(prefix="run-")
    handler = TypedRideStream(out)
    first = [
        (2, _cancel("C2", "twice_now", "2026-03-02 10:05:00")),
        (1, _cancel("C1", "twice_now", "2026-03-02 10:01:00")),
        (3, _cancel("C3", "twice_now", "2026-03-02 10:09:00")),
        (4, _cancel("D1", "later", "2026-03-02 11:00:00")),
        (6, dict(ride_id="R9", rider_id="x", city="copy")),
        (5, dict(ride_id="R9", rider_id="x", city="first")),
    ]
    handler(_batch(spark, "file-0", first), 0)
    second = [
        (2, _cancel("D3", "later", "2026-03-03 09:00:00")),
        (1, _cancel("D2", "later", "2026-03-03 08:00:00")),
        (3, _cancel("C4", "twice_now", "2026-03-03 10:00:00")),
        (4, dict(ride_id="R9", rider_id="x", city="late copy")),
    ]
    handler(_batch(spark, "file-1", second), 1)

    typed = {r.ride_id: r for r in typed_rides_table(spark, out).collect()}
    assert sorted(typed) == ["C1", "C2", "C3", "C4", "D1", "D2", "D3", "R9"]
    assert typed["R9"].city == "first"
    alerts = sorted((r.rider_id, r.second_ride_id) for r in churn_alerts(spark, out).collect())
    assert alerts == [("later", "D2"), ("twice_now", "C2")]


def test_a_retried_batch_leaves_the_same_result(spark):
    out = tempfile.mkdtemp(prefix="run-")
    handler = TypedRideStream(out)
    rows = [(1, _cancel("E1", "r", "2026-03-02 10:00:00")), (2, _cancel("E2", "r", "2026-03-02 10:30:00"))]
    handler(_batch(spark, "file-0", rows), 0)
    handler(_batch(spark, "file-0", rows), 0)
    assert typed_rides_table(spark, out).count() == 2
    assert [(r.rider_id, r.second_ride_id) for r in churn_alerts(spark, out).collect()] == [("r", "E2")]
