"""How riders answer surge: by trying again, by giving up, or not at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgelens.functions.expressions import CANCELLED_BY_RIDER, COMPLETED, hour_start, surge_cancel
from surgelens.operators.sizing import broadcast_if_small


def _join_attempts(attempts: DataFrame, max_gap: Column, *keys: str) -> DataFrame:
    """Number the trips within each of ``keys``: an attempt belongs to the trip
    of the one before if that was not completed and ended at most ``max_gap``
    earlier."""
    line = Window.partitionBy(*keys).orderBy("first.at", "first.ride_id")
    before = F.lag("last").over(line)
    continues = ~before["completed"] & (F.col("first.at") <= before["at"] + max_gap)
    begun = attempts.withColumn("begins", F.when(continues, 0).otherwise(1)).withColumn("ends_piece", F.lead("last").over(line).isNull())
    return begun.withColumn("trip", F.sum("begins").over(line))


def _merged() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.max("surge").alias("surge")]


def trips_lost_after_retries(rides: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Trips per zone of their first attempt, and those lost in spite of
    further attempts; rides without a rider are left out.

    Attempts are joined within each rider's clock hours first.  Only the first
    and the last trip of an hour can reach into another, so no more than two
    rows an hour are then lined up per rider, however many rides the rider has.
    """
    gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    at = F.col("request_timestamp")
    attempts = rides.where("rider_id IS NOT NULL").select(
        "rider_id",
        hour_start(at).alias("hour"),
        F.struct(at.alias("at"), "ride_id", "zone_id").alias("first"),
        F.struct(at.alias("at"), "ride_id", F.coalesce(F.col("ride_status") == COMPLETED, F.lit(False)).alias("completed"), "final_fare").alias("last"),
        F.coalesce(surge_cancel(), F.lit(False)).alias("surge"),
    )
    hourly = _join_attempts(attempts, gap, "rider_id", "hour").groupBy("rider_id", "hour", "trip").agg(*_merged(), F.max("ends_piece").alias("ends"))
    within = F.when((F.col("trip") > 1) & ~F.col("ends"), F.col("hour")).alias("within")
    pieces = hourly.select("rider_id", within, "first", "last", "surge")
    trips = _join_attempts(pieces, gap, "rider_id", "within").groupBy("rider_id", "within", "trip").agg(*_merged())
    lost = ~F.col("last.completed")
    return trips.groupBy("first.zone_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(lost).alias("lost_trips"),
        F.count_if("surge").alias("surge_trips"),
        F.count_if(F.col("surge") & lost).alias("surge_trips_lost"),
        F.coalesce(F.sum(F.when(F.col("surge") & lost, F.col("last.final_fare"))), F.lit(0)).cast("double").alias("surge_lost_fare"),
    )


def surge_effect_on_cancellation(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone type, the percentage points of rider cancellations that come
    with 0.1 more of multiplier: over all rides, and among rides alike in zone,
    hour of day, weather, event and whole minutes of wait.

    Both are least-squares slopes.  The type of a ride is that of its zone in
    ``zones``.  A slope is NULL where the multiplier never varies.
    """
    types = zones.where("zone_type IS NOT NULL").select("zone_id", F.col("zone_type").alias("_type"))
    typed = rides.where("ride_status IS NOT NULL").join(broadcast_if_small(types), "zone_id").select(
        F.col("_type").alias("zone_type"),
        "zone_id",
        F.hour("request_timestamp").alias("hour_of_day"),
        "weather_flag",
        "event_flag",
        F.floor("driver_eta_min").alias("wait"),
        F.col("surge_multiplier").cast("double").alias("x"),
        (F.col("ride_status") == CANCELLED_BY_RIDER).cast("double").alias("y"),
    )
    # Equal values can leave a trace of variance in floating point.
    varies = F.min("x") < F.max("x")
    moments = [F.count(F.lit(1)).alias("rides"), F.when(varies, F.covar_pop("x", "y")).alias("xy"), F.when(varies, F.var_pop("x")).alias("xx")]
    plain = typed.groupBy("zone_type").agg(*moments).select("zone_type", "rides", (10 * F.col("xy") / F.col("xx")).alias("plain_effect"))
    alike = typed.groupBy("zone_type", "zone_id", "hour_of_day", "weather_flag", "event_flag", "wait").agg(*moments)
    like = alike.groupBy("zone_type").agg((10 * F.sum(F.col("xy") * F.col("rides")) / F.sum(F.col("xx") * F.col("rides"))).alias("like_for_like_effect"))
    return plain.join(like, "zone_type")
