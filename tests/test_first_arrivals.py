"""Arriving files with repeated rides, over several batches and restarts.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from surgelens.schemas import RAW_COLUMNS, SUPPLY_SCHEMA
from surgelens.streaming import rides as streams


def arrive(folder, number, rows):
    """One file of (ride_id, city); files count as one minute apart."""
    path = os.path.join(folder, f"rides-{number}.parquet")
    common = {"request_timestamp": "2026-03-02 10:20:00", "zone_id": "Z1"}
    schema = pa.schema([(c, pa.string()) for c in RAW_COLUMNS])
    pq.write_table(pa.Table.from_pylist([{"ride_id": ride, "city": city, **common} for ride, city in rows], schema), path)
    os.utime(path, (1_775_000_000 + 60 * number,) * 2)


def run(spark, landing, work):
    streams.typed_stream(spark, landing, f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    return {r.ride_id: r.city for r in streams.typed_rides_table(spark, f"{work}/out").collect()}


def test_a_late_copy_is_dropped_after_a_restart(spark):
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    arrive(landing, 1, [("R1", "first"), ("R1", "second"), (None, "no id"), ("R2", "first")])
    arrive(landing, 2, [("R2", "late"), ("R3", "first")] + [("R4", f"copy {i}") for i in range(500)])
    assert run(spark, landing, work) == {"R1": "first", "R2": "first", "R3": "first", "R4": "copy 0"}
    arrive(landing, 3, [("R1", "late"), ("R5", "first"), ("R3", "late")])
    arrive(landing, 4, [("R5", "late")])
    assert run(spark, landing, work) == {"R1": "first", "R2": "first", "R3": "first", "R4": "copy 0", "R5": "first"}
    assert streams.typed_rides_table(spark, f"{work}/out").count() == 5


def test_supply_that_lands_later_is_attached(spark):
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    arrive(landing, 1, [("R1", "x")])
    run(spark, landing, work)
    none = spark.createDataFrame([], SUPPLY_SCHEMA)
    landed = spark.sql("SELECT 'Z1' AS zone_id, TIMESTAMP_NTZ '2026-03-02 10:50:00' AS snapshot_time, 7 AS drivers_online, 1 AS drivers_on_trip, 6 AS drivers_idle")
    attached = lambda supply: streams.rides_with_supply(spark, f"{work}/out", supply).first().drivers_online_hour
    assert attached(none) is None
    assert attached(none.unionByName(landed)) == 7.0


def test_state_is_on_disk_whatever_the_session_says(spark):
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(provider, in_memory)
    try:
        arrive(landing, 1, [("R1", "first"), ("R1", "second")])
        assert run(spark, landing, work) == {"R1": "first"}
        assert spark.conf.get(provider) == in_memory
    finally:
        spark.conf.set(provider, before)
    kept = [name for _, _, files in os.walk(f"{work}/checkpoint/state") for name in files]
    assert any(name.endswith((".zip", ".changelog")) for name in kept)
    assert not any(name.endswith(".delta") for name in kept)


def test_landed_files_are_compressed_well(spark):
    landing, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    arrive(landing, 1, [("R1", "x"), ("R1", "x")])
    streams.land_stream(spark, landing, f"{work}/staging", f"{work}/checkpoint").awaitTermination()
    files = [f"{work}/staging/{name}" for name in os.listdir(f"{work}/staging") if name.endswith(".parquet")]
    assert sum(pq.read_metadata(f).num_rows for f in files) == 2
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_state_leaves_room_beside_the_heap(spark):
    name = "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB"
    with streams.state_on_disk(spark):
        assert int(spark.conf.get(name)) <= 128
