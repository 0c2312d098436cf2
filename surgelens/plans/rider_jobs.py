"""Jobs on how riders answer surge, with SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import riders
from surgelens.plans.duck_sql import over_clean
from surgelens.plans.inputs import clean_rides_of, zones_of


def trips_lost_after_retries(spark: SparkSession, tables_dir: str, max_gap_minutes: int = 30) -> DataFrame:
    """Trips and fares that surge loses for good, repeated attempts joined into one trip."""
    return riders.trips_lost_after_retries(clean_rides_of(spark, tables_dir), max_gap_minutes)


TRIPS_LOST_AFTER_RETRIES_SQL = over_clean("""
, steps AS (
    SELECT *, CASE WHEN lag(ride_status) OVER w IS DISTINCT FROM 'Completed'
                    AND request_timestamp - lag(request_timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM clean WHERE rider_id IS NOT NULL WINDOW w AS (PARTITION BY rider_id ORDER BY request_timestamp, ride_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY rider_id ORDER BY request_timestamp, ride_id ROWS UNBOUNDED PRECEDING) AS trip FROM steps),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rider_id, trip ORDER BY request_timestamp, ride_id) AS k,
                  count(*) OVER (PARTITION BY rider_id, trip) AS n FROM numbered),
trips AS (
    SELECT max(zone_id) FILTER (WHERE k = 1) AS zone_id, count(*) FILTER (WHERE ride_status = 'Completed') = 0 AS lost,
           count(*) FILTER (WHERE ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare') > 0 AS surge,
           max(final_fare) FILTER (WHERE k = n) AS fare
    FROM ranked GROUP BY rider_id, trip)
SELECT zone_id, count(*) AS trips, count(*) FILTER (WHERE lost) AS lost_trips, count(*) FILTER (WHERE surge) AS surge_trips,
       count(*) FILTER (WHERE surge AND lost) AS surge_trips_lost,
       CAST(coalesce(sum(fare) FILTER (WHERE surge AND lost), 0) AS DOUBLE) AS surge_lost_fare
FROM trips GROUP BY zone_id""")


def surge_effect_on_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far surge itself makes riders cancel, comparing only rides alike."""
    return riders.surge_effect_on_cancellation(clean_rides_of(spark, tables_dir), zones_of(spark, tables_dir))


# Deviations are kept exact: n * x - sum(x), in millionths, is n times dx.
SURGE_EFFECT_ON_CANCELLATION_SQL = over_clean("""
, r AS (
    SELECT z.zone_type, CAST(surge_multiplier * 1000000 AS HUGEINT) AS x, CAST(ride_status = 'Cancelled_By_Rider' AS INTEGER) AS y,
           dense_rank() OVER (ORDER BY c.zone_id, hour(request_timestamp), weather_flag, event_flag, floor(driver_eta_min)) AS alike
    FROM clean c JOIN zones_dim z ON z.zone_id = c.zone_id WHERE ride_status IS NOT NULL AND z.zone_type IS NOT NULL),
d AS (
    SELECT zone_type, CAST(count(*) OVER t * x - sum(x) OVER t AS DOUBLE) / count(*) OVER t / 1000000 AS tx, y - avg(y) OVER t AS ty,
           CAST(count(*) OVER a * x - sum(x) OVER a AS DOUBLE) / count(*) OVER a / 1000000 AS ax, y - avg(y) OVER a AS ay
    FROM r WINDOW t AS (PARTITION BY zone_type), a AS (PARTITION BY alike))
SELECT zone_type, count(*) AS rides, CASE WHEN sum(tx * tx) > 0 THEN 10 * sum(tx * ty) / sum(tx * tx) END AS plain_effect,
       CASE WHEN sum(ax * ax) > 0 THEN 10 * sum(ax * ay) / sum(ax * ax) END AS like_for_like_effect
FROM d GROUP BY zone_type""")
