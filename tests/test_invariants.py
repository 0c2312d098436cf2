"""Laws that tie the jobs together, and jobs that publish their results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from surgelens.operators import analysis
from surgelens.plans import analyses, cleaning, dashboard
from surgelens.plans.inputs import clean_rides_of


def test_band_counts_add_up_and_roll_up(spark, small_dir):
    rides = clean_rides_of(spark, small_dir)
    total = rides.count()
    five = {r.surge_band: r.total_rides for r in analysis.cancel_rate_by_band(rides).collect()}
    six = analysis.zone_band_matrix(rides).groupBy("surge_band").agg(F.sum("total_rides").alias("n")).collect()
    six = {r.surge_band: r.n for r in six}
    assert sum(five.values()) == total == sum(six.values())
    assert five["1.8x+"] == six.get("1.8-2.2x", 0) + six.get("2.2x+", 0)
    for band in ["1.0x", "1.1-1.3x", "1.3-1.5x", "1.5-1.8x"]:
        assert five.get(band, 0) == six.get(band, 0)


def test_cohort_size_matches_share(spark, small_dir):
    n = analyses.churn_risk_riders(spark, small_dir).count()
    assert analyses.churn_risk_share(spark, small_dir).first().at_risk_riders == n


def test_heatmap_cells_match_long_form(spark, small_dir):
    long = {(r.zone_type, r.hour_of_day): r.avg_surge for r in analyses.surge_by_hour_zone_type(spark, small_dir).collect()}
    for row in dashboard.surge_heatmap_wide(spark, small_dir).collect():
        for h in range(24):
            cell = row[f"h{h:02d}"]
            assert cell == long.get((row.zone_type, h))


def test_repartitioned_input_gives_same_clean_rows(spark, small_dir):
    from surgelens.operators.clean import clean_rides
    from surgelens.sources.tables import raw_rides

    raw = raw_rides(spark, small_dir)
    a = clean_rides(raw)
    b = clean_rides(raw.repartition(13, "city"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_ids_unique_and_stage_counts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r.stage: r.row_count for r in cleaning.publish_rides_fact(spark, small_dir, out).collect()}
    assert counts["typed"] == counts["outliers_nulled"] >= counts["clean"]
    fact = spark.read.parquet(f"{out}/rides_fact")
    assert fact.count() == counts["clean"] == fact.select("ride_id").distinct().count()
    assert fact.where(F.col("ride_id").isNull()).count() == 0
    assert spark.read.parquet(f"{out}/iqr_bounds").count() == 3
    again = {r.stage: r.row_count for r in cleaning.publish_rides_fact(spark, small_dir, out).collect()}
    assert again == counts
