"""Jobs for the dashboard measures, with SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import measures
from surgelens.plans.duck_sql import BAND5, avg_r, dec_r, flat20, over_clean, pct_r, r20, rhu, scaled6, units20
from surgelens.plans.inputs import clean_rides_of, dated_rides_of



def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: rides, mean surge, share surged, surge revenue, mean ratio, mean wait."""
    return measures.headline_kpis(clean_rides_of(spark, tables_dir))


_HEADLINE = f"""count(*) AS rides, {avg_r('surge_multiplier', 2)} AS avg_surge,
       {pct_r('count(*) FILTER (WHERE surge_multiplier > 1)', 'count(*)', 2)} AS pct_rides_surged,
       {r20(f"sum(CASE WHEN ride_status = 'Completed' THEN {units20('final_fare')} - {flat20()} END)", 0)}
         AS total_surge_revenue,
       {avg_r('dsr', 2)} AS avg_dsr, {avg_r('driver_eta_min', 2)} AS avg_wait_min"""

HEADLINE_KPIS_SQL = over_clean(f"SELECT {_HEADLINE} FROM clean")


# Default dashboard slice: airport and nightlife zones, one week.
SLICE_ZONE_TYPES = ["Airport", "Nightlife"]
SLICE_START = "2026-03-09 00:00:00"
SLICE_END = "2026-03-16 00:00:00"


def sliced_kpis(
    spark: SparkSession,
    tables_dir: str,
    cities: list[str] | None = None,
    zone_types: list[str] | None = SLICE_ZONE_TYPES,
    start: str | None = SLICE_START,
    end: str | None = SLICE_END,
) -> DataFrame:
    """Headline figures for a dashboard slice of cities, zone types and time."""
    rides = measures.slice_rides(
        dated_rides_of(spark, tables_dir), zone_types=zone_types, cities=cities, start=start, end=end
    )
    return measures.headline_kpis(rides)


SLICED_KPIS_SQL = over_clean(f"""SELECT {_HEADLINE} FROM clean
WHERE zone_type IN ('Airport', 'Nightlife')
  AND request_timestamp >= TIMESTAMP '{SLICE_START}' AND request_timestamp < TIMESTAMP '{SLICE_END}'""")


def surge_heatmap_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone type by hour-of-day heatmap of the mean multiplier, wide form."""
    return measures.surge_heatmap(clean_rides_of(spark, tables_dir))


SURGE_HEATMAP_WIDE_SQL = over_clean(
    "SELECT zone_type, "
    + ", ".join(
        f"{avg_r(f'CASE WHEN hour(request_timestamp) = {h} THEN surge_multiplier END', 2)} AS h{h:02d}"
        for h in range(24)
    )
    + " FROM clean GROUP BY zone_type"
)


def band_revenue_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share and revenue and cancellation indices per surge band."""
    return measures.band_tradeoff(clean_rides_of(spark, tables_dir))


BAND_REVENUE_TRADEOFF_SQL = over_clean(f"""
, per_band AS (
    SELECT {BAND5} AS surge_band,
           {scaled6("coalesce(sum(final_fare) FILTER (WHERE ride_status = 'Completed'), 0)")} AS rev,
           CAST(count(*) FILTER (WHERE ride_status <> 'Completed') AS HUGEINT) AS c, CAST(count(*) AS HUGEINT) AS n
    FROM clean GROUP BY 1),
tops AS (SELECT sum(rev) AS total, max(rev) AS top FROM per_band),
top_rate AS (SELECT c AS tc, n AS tn FROM per_band ORDER BY c * 1.0 / n DESC LIMIT 1)
SELECT surge_band, {rhu('100 * rev', 'total', 1)} AS revenue_share_pct, {rhu('100 * rev', 'top', 1)} AS revenue_index,
       CASE WHEN tc = 0 THEN NULL ELSE {rhu('100 * c * tn', 'n * tc', 1)} END AS cancel_index
FROM per_band, tops, top_rate""")


def surge_vs_cap(spark: SparkSession, tables_dir: str, caps: dict[str, float] | None = None) -> DataFrame:
    """Current mean multiplier per zone type against its recommended cap."""
    return measures.surge_vs_cap(clean_rides_of(spark, tables_dir), caps)


_CAP = """CASE zone_type WHEN 'Residential' THEN 1.5 WHEN 'Business' THEN 1.6 WHEN 'Tech park' THEN 1.8
    WHEN 'Nightlife' THEN 2.0 WHEN 'Airport' THEN 2.2 END"""

SURGE_VS_CAP_SQL = over_clean(f"""
, m AS (SELECT zone_type, sum(surge_multiplier) AS s, count(*) AS n, CAST({_CAP} AS DECIMAL(18,6)) AS cap
        FROM clean GROUP BY zone_type)
SELECT zone_type, {rhu(scaled6('s'), 'n * 1000000', 2)} AS current_avg_surge, CAST(cap AS DOUBLE) AS recommended_cap,
       {rhu(scaled6('cap * n - s'), 'n * 1000000', 2)} AS headroom
FROM m""")


def surge_cap_breach_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rides and of completed revenue above each zone type's
    recommended cap, to size a cap's impact before setting it."""
    return measures.cap_breach_share(clean_rides_of(spark, tables_dir))


SURGE_CAP_BREACH_SHARE_SQL = over_clean(f"""
, m AS (SELECT zone_type, CAST({_CAP} AS DECIMAL(18,6)) AS cap, count(*) AS n,
               count(*) FILTER (WHERE surge_multiplier > CAST({_CAP} AS DECIMAL(18,6))) AS a,
               coalesce(sum(final_fare) FILTER (WHERE ride_status = 'Completed'), 0) AS rev,
               coalesce(sum(final_fare) FILTER (WHERE ride_status = 'Completed'
                                                  AND surge_multiplier > CAST({_CAP} AS DECIMAL(18,6))), 0) AS rev_a
        FROM clean GROUP BY zone_type)
SELECT zone_type, CAST(cap AS DOUBLE) AS recommended_cap, n AS rides,
       CASE WHEN cap IS NOT NULL THEN a END AS rides_above_cap,
       CASE WHEN cap IS NOT NULL THEN {pct_r('a', 'n', 1)} END AS pct_rides_above_cap,
       {dec_r('rev', 0)} AS completed_revenue,
       CASE WHEN cap IS NOT NULL THEN {dec_r('rev_a', 0)} END AS revenue_above_cap,
       CASE WHEN cap IS NOT NULL THEN {rhu(scaled6('100 * rev_a'), scaled6('rev'), 1)} END AS pct_revenue_above_cap
FROM m""")


def surge_cap_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per zone type with multipliers above the recommended
    cap cut to it, beside the surge cancellations above the cap."""
    return measures.cap_what_if(clean_rides_of(spark, tables_dir))


# The capped part is the summed flat fares (1e-20 units) times the cap
# (1e-6 units), rounded half up to 7 places as a decimal product would be.
_CAPPED7 = "(scaled_below * 10 + (2 * flat_above * cap6 + CAST('10000000000000000000' AS HUGEINT)) // CAST('20000000000000000000' AS HUGEINT))"

SURGE_CAP_WHAT_IF_SQL = over_clean(f"""
, m AS (SELECT zone_type, CAST({_CAP} AS DECIMAL(18,6)) AS cap,
               coalesce(sum(final_fare) FILTER (WHERE ride_status = 'Completed'), 0) AS rev,
               {scaled6("coalesce(sum(final_fare) FILTER (WHERE ride_status = 'Completed' AND NOT (surge_multiplier > CAST(" + _CAP + " AS DECIMAL(18,6)))), 0)")} AS scaled_below,
               coalesce(sum({flat20()}) FILTER (WHERE ride_status = 'Completed'
                                                  AND surge_multiplier > CAST({_CAP} AS DECIMAL(18,6))), 0) AS flat_above,
               count(*) FILTER (WHERE ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare'
                                  AND surge_multiplier > CAST({_CAP} AS DECIMAL(18,6))) AS cancels_above
        FROM clean GROUP BY zone_type),
c AS (SELECT *, {scaled6('cap')} AS cap6 FROM m)
SELECT zone_type, CAST(cap AS DOUBLE) AS recommended_cap, {dec_r('rev', 0)} AS completed_revenue,
       CASE WHEN cap IS NOT NULL THEN {rhu(_CAPPED7, '10000000', 0)} END AS capped_revenue,
       CASE WHEN cap IS NOT NULL THEN {rhu(f"100 * ({_CAPPED7} - {scaled6('rev')} * 10)", f"{scaled6('rev')} * 10", 1)} END
         AS revenue_change_pct,
       CASE WHEN cap IS NOT NULL THEN cancels_above END AS surge_cancels_above_cap
FROM c""")


def city_hour_cap_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides above their zone type's recommended cap per city and hour of
    day, to see whether a cap should vary over the day."""
    return measures.city_hour_cap_breach(clean_rides_of(spark, tables_dir))


CITY_HOUR_CAP_BREACH_SQL = over_clean(f"""
, m AS (SELECT city, CAST(hour(request_timestamp) AS BIGINT) AS hour_of_day, count(*) AS rides,
               count(*) FILTER (WHERE ({_CAP}) IS NOT NULL) AS capped_rides,
               count(*) FILTER (WHERE surge_multiplier > CAST({_CAP} AS DECIMAL(18,6))) AS rides_above_cap
        FROM clean GROUP BY ALL)
SELECT city, hour_of_day, rides, capped_rides, rides_above_cap,
       {pct_r('rides_above_cap', 'capped_rides', 1)} AS pct_above_cap
FROM m""")


def weather_event_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean multiplier of each weather and event value and its uplift over
    clear weather and ordinary days."""
    return measures.context_uplift(clean_rides_of(spark, tables_dir)).drop("rides")


def context_uplift_by_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain and event uplift of the mean multiplier within each zone type."""
    return measures.context_uplift(clean_rides_of(spark, tables_dir), by=["zone_type"])


def _uplift_sql(by: list[str]) -> str:
    keys = "".join(f"{k}, " for k in by)
    join = " AND ".join([f"v.{k} IS NOT DISTINCT FROM b.{k}" for k in by] + ["b.value = v.baseline"])
    parts = []
    for flag, base in measures.CONTEXT_FLAGS.items():
        parts.append(
            f"SELECT {keys}'{flag}' AS flag, {flag} AS value, '{base}' AS baseline, sum(surge_multiplier) AS s, "
            f"count(*) AS n FROM clean WHERE {flag} IS NOT NULL AND {flag} <> '' GROUP BY {keys}{flag}"
        )
    sel_keys = "".join(f"v.{k}, " for k in by)
    return over_clean(f"""
, v AS ({' UNION ALL '.join(parts)})
SELECT {sel_keys}v.flag, v.value, v.n AS rides, {rhu(scaled6('v.s'), 'v.n * 1000000', 2)} AS avg_surge,
       {rhu(scaled6('v.s * b.n - b.s * v.n'), 'v.n * b.n * 1000000', 2)} AS uplift
FROM v LEFT JOIN v AS b ON b.flag = v.flag AND {join}""")


CONTEXT_UPLIFT_BY_ZONE_TYPE_SQL = _uplift_sql(["zone_type"])
WEATHER_EVENT_UPLIFT_SQL = (
    "SELECT flag, value, avg_surge, uplift FROM (" + _uplift_sql([]).replace("\nWITH", "WITH", 1) + ")"
)
