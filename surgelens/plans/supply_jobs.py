"""Jobs relating rides to driver supply and to the zone list, with SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import insights, supply
from surgelens.plans.duck_sql import over_clean, rhu, scaled6
from surgelens.plans.inputs import clean_rides_of, supply_of, zones_of

_RIDE_ZH = """ride_zh AS (
    SELECT zone_id, date_trunc('hour', request_timestamp) AS hour_start, {extra}count(*) AS rides,
           sum(surge_multiplier) AS s
    FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL)"""
_SNAP_ZH = """snap_zh AS (
    SELECT zone_id, date_trunc('hour', snapshot_time) AS hour_start, count(*) AS snaps,
           sum(drivers_online) AS osum, count(drivers_online) AS on_n
    FROM driver_supply_snapshot WHERE zone_id IS NOT NULL AND snapshot_time IS NOT NULL GROUP BY ALL)"""


def _with(*ctes: str) -> str:
    return ", " + ", ".join(ctes) + "\n"


def supply_response_by_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean surge beside mean drivers online per zone type, over ride-snapshot pairs."""
    return supply.supply_response(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_RESPONSE_BY_ZONE_TYPE_SQL = over_clean(
    _with(_RIDE_ZH.format(extra="zone_type, "), _SNAP_ZH)
    + f"""SELECT r.zone_type, {rhu(scaled6('sum(r.s * p.snaps)'), 'sum(r.rides * p.snaps) * 1000000', 2)} AS avg_surge,
       {rhu('sum(r.rides * p.osum)', 'sum(r.rides * p.on_n)', 0)} AS avg_drivers_online
FROM ride_zh r JOIN snap_zh p USING (zone_id, hour_start) GROUP BY r.zone_type"""
)


def supply_demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean drivers online against mean ride requests per hour of day."""
    return supply.supply_demand_by_hour(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_DEMAND_BY_HOUR_SQL = over_clean(
    _with(_RIDE_ZH.format(extra=""), _SNAP_ZH)
    + f"""SELECT CAST(hour(p.hour_start) AS BIGINT) AS hour_of_day,
       round(avg(CAST(p.osum AS DOUBLE) / p.on_n), 2) AS avg_drivers_online,
       {rhu('sum(coalesce(r.rides, 0))', 'count(*)', 2)} AS avg_ride_requests
FROM snap_zh p LEFT JOIN ride_zh r USING (zone_id, hour_start) WHERE p.on_n > 0 GROUP BY 1"""
)


def supply_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of log drivers online on log mean surge across zone-hours."""
    return supply.supply_elasticity(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_ELASTICITY_SQL = over_clean(
    _with(_RIDE_ZH.format(extra=""), _SNAP_ZH)
    + """, pts AS (
    SELECT CAST(r.s AS DOUBLE) / r.rides AS x, CAST(p.osum AS DOUBLE) / p.on_n AS y
    FROM ride_zh r JOIN snap_zh p USING (zone_id, hour_start) WHERE p.on_n > 0)
SELECT count(*) AS n_points,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) THEN regr_slope(ln(y), ln(x)) END AS elasticity
FROM pts WHERE x > 0 AND y > 0"""
)


def zone_hour_demand_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride demand and surge beside driver supply per zone and clock hour."""
    return supply.zone_hour_demand_supply(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


ZONE_HOUR_DEMAND_SUPPLY_SQL = over_clean(
    _with(_RIDE_ZH.format(extra=""), _SNAP_ZH)
    + """SELECT zone_id, hour_start, coalesce(r.rides, 0) AS ride_requests,
       CAST(r.s AS DOUBLE) / r.rides AS avg_surge, coalesce(p.snaps, 0) AS snapshots,
       CAST(p.osum AS DOUBLE) / p.on_n AS avg_drivers_online
FROM ride_zh r FULL OUTER JOIN snap_zh p USING (zone_id, hour_start)"""
)


def supply_response_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone-hour's surge beside drivers online then and an hour later."""
    return supply.supply_response_next_hour(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_RESPONSE_NEXT_HOUR_SQL = over_clean(
    _with(_RIDE_ZH.format(extra=""), _SNAP_ZH)
    + """SELECT r.zone_id, r.hour_start, CAST(r.s AS DOUBLE) / r.rides AS avg_surge,
       CAST(a.osum AS DOUBLE) / a.on_n AS drivers_now, CAST(b.osum AS DOUBLE) / b.on_n AS drivers_next
FROM ride_zh r
LEFT JOIN snap_zh a ON a.zone_id = r.zone_id AND a.hour_start = r.hour_start
LEFT JOIN snap_zh b ON b.zone_id = r.zone_id AND b.hour_start = r.hour_start + INTERVAL 1 HOUR"""
)


def rides_without_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides whose zone-hour has no supply snapshot."""
    return supply.rides_without_supply(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


RIDES_WITHOUT_SUPPLY_SQL = over_clean("""
SELECT c.ride_id, c.zone_id, date_trunc('hour', c.request_timestamp) AS hour_start FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM driver_supply_snapshot s
                  WHERE s.zone_id = c.zone_id
                    AND date_trunc('hour', s.snapshot_time) = date_trunc('hour', c.request_timestamp))""")


def supply_missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours for which the supply feed delivered no snapshot."""
    return supply.supply_missing_hours(zones_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_MISSING_HOURS_SQL = """
WITH span AS (SELECT min(date_trunc('hour', snapshot_time)) AS f, max(date_trunc('hour', snapshot_time)) AS l
              FROM driver_supply_snapshot),
grid AS (SELECT z.zone_id, UNNEST(generate_series(span.f, span.l, INTERVAL 1 HOUR)) AS hour_start
         FROM zones_dim z, span WHERE z.zone_id IS NOT NULL AND span.f IS NOT NULL)
SELECT zone_id, hour_start FROM grid
EXCEPT ALL
SELECT g.zone_id, g.hour_start FROM grid g
WHERE EXISTS (SELECT 1 FROM driver_supply_snapshot s
              WHERE s.zone_id = g.zone_id AND date_trunc('hour', s.snapshot_time) = g.hour_start)"""


def zone_dim_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride zone attributes that disagree with the zone list."""
    return insights.zone_dim_conformance(clean_rides_of(spark, tables_dir), zones_of(spark, tables_dir))


ZONE_DIM_CONFORMANCE_SQL = over_clean("""
, g AS (SELECT zone_id, city, zone_name, zone_type, count(*) AS n_rides FROM clean GROUP BY ALL)
SELECT g.zone_id, g.city, g.zone_name, g.zone_type,
       CASE WHEN z.zone_id IS NULL THEN 'unknown_zone' ELSE 'mismatch' END AS issue, g.n_rides
FROM g LEFT JOIN zones_dim z ON g.zone_id = z.zone_id
WHERE z.zone_id IS NULL
   OR NOT (coalesce(g.city = z.city, false) AND coalesce(g.zone_name = z.zone_name, false)
           AND coalesce(g.zone_type = z.zone_type, false))""")


def supply_feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver counts carried on rides against the supply feed, per zone."""
    return supply.feed_agreement(clean_rides_of(spark, tables_dir), supply_of(spark, tables_dir))


SUPPLY_FEED_AGREEMENT_SQL = over_clean("""
, feed AS (SELECT zone_id, snapshot_time, avg(drivers_online) AS f FROM driver_supply_snapshot
           WHERE zone_id IS NOT NULL AND snapshot_time IS NOT NULL AND drivers_online IS NOT NULL GROUP BY ALL),
m AS (SELECT c.zone_id, CAST(c.drivers_online_zone AS DOUBLE) AS r, feed.f
      FROM (SELECT * FROM clean WHERE zone_id IS NOT NULL AND drivers_online_zone IS NOT NULL) c
      ASOF LEFT JOIN feed ON feed.zone_id = c.zone_id AND c.request_timestamp >= feed.snapshot_time)
SELECT zone_id, count(f) AS rides_compared, count(*) - count(f) AS rides_without_feed, avg(r) FILTER (WHERE f IS NOT NULL) AS avg_on_rides,
       avg(f) AS avg_in_feed, avg(abs(r - f)) AS avg_abs_diff,
       CASE WHEN min(r) FILTER (WHERE f IS NOT NULL) < max(r) FILTER (WHERE f IS NOT NULL) AND min(f) < max(f) THEN corr(r, f) END AS correlation
FROM m GROUP BY zone_id""")
