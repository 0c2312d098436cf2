"""Jobs that turn the rides into decisions, and repairs of lost values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import planning, repair
from surgelens.plans.duck_sql import CLEAN_CTES, TIMESTAMP_RE, UNSIGNED_DECIMAL_RE, over_clean, rhu, scaled6
from surgelens.plans.inputs import clean_rides_of, cleaning, zones_of
from surgelens.sources.tables import raw_rides


def recommend_surge_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone type's surge cap, derived from its revenue and cancellations."""
    return planning.recommend_surge_caps(clean_rides_of(spark, tables_dir), zones_of(spark, tables_dir))


RECOMMEND_SURGE_CAPS_SQL = over_clean(f"""
, r AS (SELECT z.zone_type, c.surge_multiplier AS m, c.final_fare AS fare, c.ride_status AS status
        FROM clean c JOIN zones_dim z ON c.zone_id = z.zone_id WHERE z.zone_type IS NOT NULL),
totals AS (SELECT zone_type, count(*) AS rides, coalesce({scaled6("sum(fare) FILTER (WHERE status = 'Completed')")}, 0) AS rev,
                  CAST(count(*) FILTER (WHERE status <> 'Completed') AS HUGEINT) AS can FROM r GROUP BY zone_type),
shares AS (
    SELECT t.zone_type, v.m,
           coalesce({scaled6("sum(r.fare) FILTER (WHERE r.status = 'Completed')")}, 0) AS rev_c,
           CAST(count(*) FILTER (WHERE r.status <> 'Completed') AS HUGEINT) AS can_c
    FROM totals t JOIN (SELECT DISTINCT zone_type, m FROM r) v ON v.zone_type = t.zone_type
    JOIN r ON r.zone_type = t.zone_type AND r.m <= v.m GROUP BY t.zone_type, v.m),
best AS (SELECT s.*, t.rides, t.rev, t.can, t.rev > 0 AND t.can > 0 AS known,
                row_number() OVER (PARTITION BY s.zone_type ORDER BY rev_c * can - can_c * rev DESC, m) AS k
         FROM shares s JOIN totals t ON t.zone_type = s.zone_type)
SELECT zone_type, rides, CASE WHEN known THEN CAST(m AS DOUBLE) END AS recommended_cap,
       CASE WHEN known THEN {rhu('100 * (rev - rev_c)', 'rev', 1)} END AS revenue_above_pct,
       CASE WHEN known THEN {rhu('100 * (can - can_c)', 'can', 1)} END AS cancels_above_pct
FROM best WHERE k = 1""")


def driver_deployment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly plan of which zones send drivers to which before demand peaks."""
    return planning.driver_deployment_plan(clean_rides_of(spark, tables_dir), zones_of(spark, tables_dir))


# Lays both sides out as running totals and joins every pair that overlaps.
DRIVER_DEPLOYMENT_PLAN_SQL = over_clean("""
, gaps AS (
    SELECT z.city, CAST(dayofweek(request_timestamp) AS BIGINT) AS day_of_week, CAST(hour(request_timestamp) AS BIGINT) AS hour_of_day,
           c.zone_id, sum(open_requests_zone - drivers_online_zone) AS s, count(*) AS n
    FROM clean c JOIN zones_dim z ON z.zone_id = c.zone_id
    WHERE open_requests_zone IS NOT NULL AND drivers_online_zone IS NOT NULL AND z.city IS NOT NULL GROUP BY ALL),
sized AS (SELECT *, s > 0 AS lacks, CAST((2 * abs(s) + n) // (2 * n) AS BIGINT) AS size FROM gaps),
laid AS (SELECT *, CAST(sum(size) OVER (PARTITION BY city, day_of_week, hour_of_day, lacks ORDER BY size DESC, zone_id
                                        ROWS UNBOUNDED PRECEDING) AS BIGINT) AS upto FROM sized WHERE size > 0),
moves AS (
    SELECT t.city, t.day_of_week, t.hour_of_day, g.zone_id AS from_zone, t.zone_id AS to_zone,
           least(t.upto, g.upto) - greatest(t.upto - t.size, g.upto - g.size) AS drivers
    FROM laid t JOIN laid g ON g.city = t.city AND g.day_of_week = t.day_of_week AND g.hour_of_day = t.hour_of_day
    WHERE t.lacks AND NOT g.lacks AND least(t.upto, g.upto) > greatest(t.upto - t.size, g.upto - g.size))
SELECT * FROM moves
UNION ALL
SELECT t.city, t.day_of_week, t.hour_of_day, NULL, t.zone_id, t.size - coalesce(m.drivers, 0) FROM laid t
LEFT JOIN (SELECT day_of_week, hour_of_day, to_zone, CAST(sum(drivers) AS BIGINT) AS drivers FROM moves GROUP BY ALL) m
  ON m.to_zone = t.zone_id AND m.day_of_week = t.day_of_week AND m.hour_of_day = t.hour_of_day
WHERE t.lacks AND t.size > coalesce(m.drivers, 0)""")


def repair_malformed_ride_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable fares, multipliers, driver counts and times that cleaning rejects."""
    return repair.repair_values(raw_rides(spark, tables_dir))


def _repair_sql(column: str, accepted: str, form: str) -> str:
    return (
        f"SELECT ride_id, '{column}' AS column_name, {column} AS raw_value, "
        f"regexp_extract(trim(lower({column}), ' '), '^{form}$', 1) AS repaired_value FROM stg_rides_raw "
        f"WHERE ride_id IS NOT NULL AND NOT regexp_full_match({column}, '{accepted}') "
        f"AND regexp_full_match(trim(lower({column}), ' '), '{form}')"
    )


_ISO = r"concat_ws('-', regexp_extract(d, '[0-9]{4}'), regexp_extract(d, '[-/]([0-9]+)[-/]', 1), "
_MOMENTS = f"""
SELECT ride_id, raw_value, try_strptime(
         CASE WHEN regexp_matches(d, '^[0-9]{{4}}') THEN {_ISO} regexp_extract(d, '([0-9]+)$', 1)) ELSE {_ISO} regexp_extract(d, '^[0-9]+')) END
         || ' ' || CASE WHEN len(string_split(t, ':')) = 2 THEN t || ':00' ELSE t END, '%Y-%m-%d %H:%M:%S') AS moment
FROM (SELECT ride_id, request_timestamp AS raw_value, regexp_extract(trim(request_timestamp, ' '), '^([^ tT]+)', 1) AS d,
             regexp_extract(trim(request_timestamp, ' '), '([^ tT]+)$', 1) AS t FROM stg_rides_raw
      WHERE ride_id IS NOT NULL AND NOT regexp_full_match(request_timestamp, '{TIMESTAMP_RE}')
        AND regexp_full_match(trim(request_timestamp, ' '), '([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}|[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})[tT ][0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}})?'))"""

REPAIR_MALFORMED_RIDE_VALUES_SQL = "\nUNION ".join(
    [
        _repair_sql("final_fare", UNSIGNED_DECIMAL_RE, r"(?:rs\.|₹)?([0-9]+(?:\.[0-9]+)?)"),
        _repair_sql("surge_multiplier", UNSIGNED_DECIMAL_RE, r"([0-9]+(?:\.[0-9]+)?)(?:x(?: surge)?)?"),
        _repair_sql("drivers_online_zone", "[0-9]+", r"([0-9]+)(?:\.0)?"),
        "SELECT DISTINCT ride_id, 'request_timestamp', raw_value, strftime(moment, '%Y-%m-%d %H:%M:%S') "
        f"FROM ({_MOMENTS}) WHERE moment IS NOT NULL",
    ]
)


def zone_hour_surge_persistence(spark: SparkSession, tables_dir: str, threshold: float = 1.5) -> DataFrame:
    """How long surge lasts in each zone and how often it recurs at the same hour of the week."""
    return planning.surge_persistence(clean_rides_of(spark, tables_dir), threshold)


ZONE_HOUR_SURGE_PERSISTENCE_SQL = over_clean("""
, hours AS (SELECT zone_id, date_trunc('hour', request_timestamp) AS h, sum(surge_multiplier) > 1.5 * count(*) AS surges
            FROM clean WHERE zone_id IS NOT NULL GROUP BY ALL),
runs AS (SELECT *, date_diff('hour', TIMESTAMP '1970-01-01 00:00:00', h) - row_number() OVER (PARTITION BY zone_id ORDER BY h) AS run
         FROM hours WHERE surges),
lengths AS (SELECT zone_id, h, count(*) OVER (PARTITION BY zone_id, run) AS length FROM runs)
SELECT zone_id, CAST(dayofweek(h) AS BIGINT) AS day_of_week, CAST(hour(h) AS BIGINT) AS hour_of_day, count(*) AS hours_seen,
       count(length) AS hours_surged, 100.0 * count(length) / count(*) AS recurrence_pct, avg(length) AS avg_run_hours,
       max(length) AS max_run_hours
FROM hours LEFT JOIN lengths USING (zone_id, h) GROUP BY ALL HAVING count(length) > 0""")


def frequent_rider_surge_shield(spark: SparkSession, tables_dir: str, min_rides: int = 50, cap: float = 1.3) -> DataFrame:
    """What a surge cap for frequent riders would cost, and which surge cancellations it might prevent."""
    return planning.surge_shield(clean_rides_of(spark, tables_dir), min_rides, cap)


FREQUENT_RIDER_SURGE_SHIELD_SQL = over_clean("""
SELECT rider_id, count(*) AS rides, count(*) FILTER (WHERE ride_status = 'Completed' AND surge_multiplier > 1.3) AS capped_rides,
       coalesce(sum(CAST(final_fare AS DOUBLE)) FILTER (WHERE ride_status = 'Completed'), 0) AS completed_revenue,
       coalesce(sum(CASE WHEN surge_multiplier > 1.3 THEN CAST(final_fare AS DOUBLE) / CAST(surge_multiplier AS DOUBLE) * 1.3
                         ELSE CAST(final_fare AS DOUBLE) END) FILTER (WHERE ride_status = 'Completed'), 0) AS shielded_revenue,
       count(*) FILTER (WHERE ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare' AND surge_multiplier > 1.3)
         AS surge_cancels_above_cap
FROM clean WHERE rider_id IS NOT NULL GROUP BY rider_id HAVING count(*) >= 50""")


def mischarged_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides whose fare is not base fare times surge multiplier."""
    return planning.mischarged_rides(cleaning(spark, tables_dir).typed)


MISCHARGED_RIDES_SQL = CLEAN_CTES + """
, e AS (SELECT *, CAST(base_fare AS DECIMAL(19,6)) * CAST(surge_multiplier AS DECIMAL(19,6)) AS expected FROM typed)
SELECT ride_id, rider_id, ride_status, CAST(expected AS DOUBLE) AS expected_fare, CAST(final_fare AS DOUBLE) AS final_fare,
       CAST(final_fare - expected AS DOUBLE) AS overcharge
FROM e WHERE abs(final_fare - expected) > 0.01"""
