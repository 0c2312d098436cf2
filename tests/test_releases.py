"""Releases: readers see whole ones only, and every landed file counts once.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from surgelens.plans import cleaning
from surgelens.schemas import RAW_COLUMNS
from surgelens.sources.releases import ReleaseConflict, commit, new_folder, publish, published, releases

SCHEMA = "ride_id string"


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-")


def ids(df):
    return sorted(r[0] for r in df.select(df.columns[0]).collect())


def rides(spark, *ride_ids):
    return spark.createDataFrame([(i,) for i in ride_ids], SCHEMA)


def arrive(spark, folder, name, *ride_ids):
    """Put one raw export file with these rides into ``folder``."""
    rows = rides(spark, *ride_ids).select("ride_id", *(F.lit("").alias(c) for c in RAW_COLUMNS[1:]))
    rows.toPandas().to_parquet(os.path.join(folder, name))


def test_a_release_replaces_its_tables_together_and_keeps_others(spark, root):
    publish(spark, root, {"a": rides(spark, "1"), "b": rides(spark, "1")})
    first = releases(spark, root)[-1]
    publish(spark, root, {"b": rides(spark, "2", "3")})
    assert ids(published(spark, root, "a", SCHEMA)) == ["1"]
    assert ids(published(spark, root, "b", SCHEMA)) == ["2", "3"]
    assert ids(published(spark, root, "b", SCHEMA, first)) == ["1"]


def test_a_stopped_job_changes_nothing(spark, root):
    publish(spark, root, {"a": rides(spark, "1")})
    rides(spark, "lost").write.parquet(new_folder(root, "a"))
    with open(os.path.join(root, "_releases", "000000000002.json"), "w") as half:
        half.write('{"number": 2, "tab')
    assert ids(published(spark, root, "a", SCHEMA)) == ["1"]
    assert publish(spark, root, {"a": rides(spark, "2")}).number == 3
    assert ids(published(spark, root, "a", SCHEMA)) == ["2"]


def test_two_jobs_cannot_publish_the_same_release(spark, root, monkeypatch):
    commit(spark, root, {"a": ["x"]})
    monkeypatch.setattr("surgelens.sources.releases._next_number", lambda *_: 1)
    with pytest.raises(ReleaseConflict):
        commit(spark, root, {"a": ["y"]})
    assert releases(spark, root)[-1].tables == {"a": ["x"]}


def test_files_land_once_however_often_the_job_runs(spark, root):
    source = tempfile.mkdtemp(prefix="run-")
    arrive(spark, source, "one.parquet", "1", "1", "2")
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "1", "2"]
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "1", "2"]
    arrive(spark, source, "two.parquet", "2")
    # A run that stopped after writing left a folder that no release names.
    rides(spark, "lost").write.parquet(new_folder(root, "stg_rides_raw"))
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "1", "2", "2"]
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "1", "2", "2"]
    assert len(releases(spark, root)) == 2


def test_a_changed_file_lands_the_table_anew(spark, root):
    source = tempfile.mkdtemp(prefix="run-")
    arrive(spark, source, "one.parquet", "1")
    arrive(spark, source, "two.parquet", "2")
    cleaning.land_raw_files(spark, source, root)
    arrive(spark, source, "one.parquet", "1", "a longer list of rides", "3")
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "2", "3", "a longer list of rides"]
    assert ids(cleaning.land_raw_files(spark, source, root)) == ["1", "2", "3", "a longer list of rides"]


def test_raw_csv_exports_land_too(spark, root):
    source = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(source, "rides.csv"), "w") as out:
        out.write(",".join(RAW_COLUMNS) + '\nR1,"",' + "," * 20 + "\n")
    row = cleaning.land_raw_files(spark, source, root, "csv").first()
    assert (row.ride_id, row.city, row.zone_id) == ("R1", "", None)


def test_publishing_all_tables_again_gives_the_same_counts(spark, tiny_dir):
    first = cleaning.publish_surge_tables(spark, tiny_dir).collect()
    assert len(first) == 4 and sorted(first) == sorted(cleaning.publish_surge_tables(spark, tiny_dir).collect())
    # Landing after a release starts from the files, not from the release.
    raw = spark.read.parquet(f"{tiny_dir}/stg_rides_raw.parquet").count()
    assert cleaning.land_raw_rides(spark, tiny_dir).count() == raw
    assert cleaning.land_raw_rides(spark, tiny_dir).count() == raw


def test_a_repeated_zone_publishes_nothing(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("stg_rides_raw", "driver_supply_snapshot"):
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    zones = spark.read.parquet(f"{tiny_dir}/zones_dim.parquet")
    zones.unionByName(zones.limit(1)).write.parquet(f"{folder}/zones_dim.parquet")
    with pytest.raises(cleaning.PrimaryKeyViolation):
        cleaning.publish_surge_tables(spark, folder)
    from surgelens.plans.inputs import tables_root

    assert releases(spark, tables_root(spark, folder)) == []


def test_a_time_slice_reads_only_its_dates(spark, small_dir):
    from surgelens.plans.dashboard import sliced_kpis

    plan = sliced_kpis(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_date" in plan and "request_date#" in plan.split("PartitionFilters: [")[1].split("]")[0]
