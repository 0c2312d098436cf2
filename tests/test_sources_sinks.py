"""Readers and writers: exact round trips, key enforcement and replacement
on re-run.  Inputs are small made-up rows, including deliberately
malformed ones."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from surgelens.plans import cleaning
from surgelens.schemas import RAW_COLUMNS
from surgelens.sources import writers
from surgelens.sources.tables import read_raw_rides, read_supply
from surgelens.sources.writers import export_fact_csv, read_fact_csv, write_fact, write_table
from tests.conftest import assert_same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_raw_csv_keeps_empty_distinct_from_null(spark):
    path = os.path.join(scratch(), "rides.csv")
    header = ",".join(RAW_COLUMNS)
    # Made-up export rows: a quoted empty field, an absent field, a padded
    # value, a quoted note with a comma and a newline, and a non-ASCII name.
    row1 = ["R1", " Amberlyn", "Z1", "Nørre Heights", "Airport ", "2026-03-02 10:00:00", '""', "",
            "1.0", "3", "4", "1.10", " 1.00", "100.00", "Rs.245.0", "", "Rain", "None", "Completed", '""',
            "U1", "D1", "UPI"]
    row2 = ["R2"] + [""] * 18 + ['"Late pickup, then\nrider left"', "", "", ""]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    rows = {r.ride_id: r for r in read_raw_rides(spark, path, fmt="csv").collect()}
    r1, r2 = rows["R1"], rows["R2"]
    assert r1.vehicle_type == "" and r1.distance_km is None and r1.cancel_reason == ""
    assert r1.city == " Amberlyn" and r1.zone_name == "Nørre Heights" and r1.surge_multiplier == " 1.00"
    assert r2.cancel_reason == "Late pickup, then\nrider left" and r2.city is None


def test_fact_csv_export_round_trip(spark, tiny_dir):
    frame = cleaning.export_fact_for_bi(spark, tiny_dir)
    out = os.path.join(scratch(), "bi")
    export_fact_csv(frame, out)
    export_fact_csv(frame, out)  # a re-run replaces the earlier files
    back = read_fact_csv(spark, out).select(*frame.columns)
    assert_same_rows(back.collect(), frame.collect())
    dates = {d for d in os.listdir(out) if d.startswith("request_date=")}
    assert len(dates) == frame.select("request_date").distinct().count()


def test_reading_the_export_leaves_the_fact_schema_alone(spark, tiny_dir):
    from surgelens.schemas import FACT_SCHEMA

    out = os.path.join(scratch(), "bi")
    export_fact_csv(cleaning.export_fact_for_bi(spark, tiny_dir), out)
    before = list(FACT_SCHEMA.fieldNames())
    read_fact_csv(spark, out)
    read_fact_csv(spark, out)
    assert FACT_SCHEMA.fieldNames() == before


def test_zone_key_is_enforced(spark, tmp_path):
    good = os.path.join(scratch(), "zones_ok")
    rows = [("Z1", "Nørre Heights", "Amberlyn", "Airport"), ("Z2", "Opal Lanes", "Amberlyn", "Nightlife")]
    spark.createDataFrame(rows, "zone_id string, zone_name string, city string, zone_type string").write.parquet(
        f"{good}/zones_dim.parquet"
    )
    assert cleaning.load_zones_dim(spark, good).count() == 2
    bad = os.path.join(scratch(), "zones_bad")
    spark.createDataFrame(rows + [("Z1", "Copy", "Amberlyn", "Airport"), (None, "x", "y", "z")],
                          "zone_id string, zone_name string, city string, zone_type string").write.parquet(
        f"{bad}/zones_dim.parquet"
    )
    with pytest.raises(cleaning.PrimaryKeyViolation):
        cleaning.load_zones_dim(spark, bad)
    got = {r.zone_id: r.n for r in cleaning.zone_key_violations(spark, bad).collect()}
    assert got == {"Z1": 2, None: 1}


def test_supply_csv_fails_on_bad_value_and_keeps_wall_clock(spark):
    path = os.path.join(scratch(), "supply.csv")
    with open(path, "w") as fh:
        fh.write("zone_id,snapshot_time,drivers_online,drivers_on_trip,drivers_idle\n")
        fh.write("Z1,2026-03-08 02:20:00,10,4,6\nZ1,2026-03-08 02:20:00,10,4,6\nZ2,2026-03-08 03:05:00,,1,2\n")
    rows = read_supply(spark, path, fmt="csv").collect()
    assert len(rows) == 3 and rows[0].snapshot_time == datetime(2026, 3, 8, 2, 20) and rows[2].drivers_online is None
    bad = os.path.join(scratch(), "supply_bad.csv")
    with open(bad, "w") as fh:
        fh.write("zone_id,snapshot_time,drivers_online,drivers_on_trip,drivers_idle\nZ1,2026-03-08 02:20:00,many,4,6\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_supply(spark, bad, fmt="csv").collect()


def test_fact_values_survive_parquet_round_trip(spark, tiny_dir):
    fact = cleaning.build_rides_fact(spark, tiny_dir)
    out = os.path.join(scratch(), "fact")
    fact.write.mode("overwrite").parquet(out)
    fact.write.mode("overwrite").parquet(out)
    back = spark.read.parquet(out)
    assert back.schema == fact.schema
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    assert isinstance(back.first().surge_multiplier, Decimal)


def test_fact_written_by_date_round_trips(spark, tiny_dir):
    fact = cleaning.build_rides_fact(spark, tiny_dir)
    out = os.path.join(scratch(), "fact")
    write_fact(fact, out, partition_by_date=True)
    back = spark.read.parquet(out)
    assert_same_rows(back.select(*fact.columns).collect(), fact.collect())
    assert back.where(F.col("request_date") != F.to_date("request_timestamp")).count() == 0


def test_a_write_by_date_shuffles_rides_only_against_small_files(spark, monkeypatch):
    # Made-up rides: four tasks that each have all of five dates.
    day = F.make_interval(days=(F.col("id") % 5).cast("int"))
    rides = spark.range(0, 400, 1, 4).select("id", (F.lit("2026-03-02 10:00:00").cast("timestamp_ntz") + day).alias("request_timestamp"))

    def files(out):
        write_fact(rides, out, partition_by_date=True)
        assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(400))
        return [len([f for f in os.listdir(f"{out}/{d}") if f.endswith(".parquet")]) for d in os.listdir(out) if "=" in d]

    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    assert files(f"{scratch()}/fact") == [4] * 5
    assert spark.conf.get(name) == before
    monkeypatch.setattr(writers, "FEW_FILES", 10)
    assert files(f"{scratch()}/fact") == [1] * 5
