"""The typed and the clean table are each stored when a job first needs them."""

from __future__ import annotations

from surgelens.plans import inputs, planning_jobs
from surgelens.schemas import RAW_SCHEMA, RAW_TABLE
from surgelens.sources.releases import releases
from surgelens.sources.tables import table_path


def test_jobs_on_typed_rides_do_not_build_the_clean_table(spark, tmp_path):
    # Two rides made up for the test; the first one is charged 5 too much.
    fare = {"zone_id": "Z1", "zone_type": "Core", "request_timestamp": "2026-04-01 08:00:00", "surge_multiplier": "1.5", "base_fare": "10"}
    rides = [fare | {"ride_id": "R1", "final_fare": "20"}, fare | {"ride_id": "R2", "final_fare": "15"}]
    rows = [tuple(ride.get(name) for name in RAW_SCHEMA.names) for ride in rides]
    path = table_path(str(tmp_path), RAW_TABLE)
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(path)
    store = f"{inputs.shared_root(spark)}/{inputs.STORE_DIR}/{inputs.fingerprint(spark, path)}"

    found = planning_jobs.mischarged_rides(spark, str(tmp_path)).collect()
    assert [(r.ride_id, r.overcharge) for r in found] == [("R1", 5.0)]
    assert set(releases(spark, store)[-1].tables) == {"typed"}

    assert inputs.clean_rides_of(spark, str(tmp_path)).count() == 2
    assert set(releases(spark, store)[-1].tables) == {"typed", "clean"}
