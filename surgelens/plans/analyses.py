"""Jobs for the fourteen surge analyses, each with its SQL restatement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import analysis
from surgelens.plans.duck_sql import BAND5, BAND6, CANCEL_RATE, avg_r, dec_r, flat20, over_clean, pct_r, r20, rhu, scaled6, units20
from surgelens.plans.inputs import clean_rides_of



def surge_by_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean multiplier, mean fare and rides per zone type."""
    return analysis.surge_by_zone_type(clean_rides_of(spark, tables_dir))


SURGE_BY_ZONE_TYPE_SQL = over_clean(f"""
SELECT zone_type, {avg_r('surge_multiplier', 2)} AS avg_surge, {avg_r('final_fare', 0)} AS avg_fare,
       count(*) AS total_rides
FROM clean GROUP BY zone_type""")


def surge_by_hour_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean multiplier per hour of day and zone type (heatmap cells)."""
    return analysis.surge_by_hour(clean_rides_of(spark, tables_dir))


SURGE_BY_HOUR_ZONE_TYPE_SQL = over_clean(f"""
SELECT CAST(hour(request_timestamp) AS BIGINT) AS hour_of_day, zone_type, {avg_r('surge_multiplier', 2)} AS avg_surge
FROM clean GROUP BY 1, 2""")


def dsr_by_hour_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean demand-supply ratio per hour of day, weekday against weekend."""
    return analysis.dsr_by_day_type(clean_rides_of(spark, tables_dir))


DSR_BY_HOUR_DAY_TYPE_SQL = over_clean(f"""
SELECT CAST(hour(request_timestamp) AS BIGINT) AS hour_of_day,
       CASE WHEN isodow(request_timestamp) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       {avg_r('dsr', 2)} AS avg_dsr
FROM clean GROUP BY 1, 2""")


def surge_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean multiplier and rides per city."""
    return analysis.surge_by_city(clean_rides_of(spark, tables_dir))


SURGE_BY_CITY_SQL = over_clean(f"""
SELECT city, {avg_r('surge_multiplier', 2)} AS avg_surge, count(*) AS total_rides FROM clean GROUP BY city""")


def cancel_rate_by_surge_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and cancellation rate per five-level surge band."""
    return analysis.cancel_rate_by_band(clean_rides_of(spark, tables_dir))


CANCEL_RATE_BY_SURGE_BAND_SQL = over_clean(f"""
SELECT {BAND5} AS surge_band, count(*) AS total_rides, {CANCEL_RATE} AS cancel_rate_pct
FROM clean GROUP BY 1""")


def revenue_lift_by_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue surge adds over the flat-fare counterfactual, completed rides."""
    return analysis.revenue_lift(clean_rides_of(spark, tables_dir))


REVENUE_LIFT_BY_ZONE_TYPE_SQL = over_clean(f"""
, sums AS (
    SELECT zone_type, sum(final_fare) AS actual, sum({flat20()}) AS flat
    FROM clean WHERE ride_status = 'Completed' GROUP BY zone_type)
SELECT zone_type, {dec_r('actual', 0)} AS actual_revenue, {r20('flat', 0)} AS flat_fare_revenue,
       {rhu(f"100 * ({units20('actual')} - flat)", 'flat', 1)} AS pct_lift
FROM sums""")


def churn_risk_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders with two or more surge cancellations."""
    return analysis.churn_risk_riders(clean_rides_of(spark, tables_dir))


_SURGE_CANCEL = "ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare'"

CHURN_RISK_RIDERS_SQL = over_clean(f"""
SELECT rider_id, count(*) AS surge_cancels FROM clean WHERE {_SURGE_CANCEL}
GROUP BY rider_id HAVING count(*) >= 2""")


def churn_risk_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the churn-risk cohort and its share of distinct riders."""
    return analysis.churn_risk_share(clean_rides_of(spark, tables_dir))


CHURN_RISK_SHARE_SQL = over_clean(f"""
, cohort AS (SELECT rider_id FROM clean WHERE {_SURGE_CANCEL} GROUP BY rider_id HAVING count(*) >= 2),
riders AS (SELECT count(DISTINCT rider_id) AS n FROM clean)
SELECT (SELECT count(*) FROM cohort) AS at_risk_riders,
       {pct_r('(SELECT count(*) FROM cohort)', 'riders.n', 2)} AS pct_of_all_riders
FROM riders""")


def cancel_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellations per cancel reason."""
    return analysis.cancel_reasons(clean_rides_of(spark, tables_dir))


CANCEL_REASON_BREAKDOWN_SQL = over_clean("""
SELECT cancel_reason, count(*) AS total_cancellations FROM clean
WHERE ride_status IN ('Cancelled_By_Rider', 'No_Driver_Found') GROUP BY cancel_reason""")


def zone_type_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current surge, cancellation rate and surge revenue per zone type."""
    return analysis.zone_scorecard(clean_rides_of(spark, tables_dir))


ZONE_TYPE_SCORECARD_SQL = over_clean(f"""
SELECT zone_type, {avg_r('surge_multiplier', 2)} AS current_avg_surge, {CANCEL_RATE} AS cancel_rate_pct,
       {r20(f"{units20('sum(final_fare)')} - sum({flat20()})", 0)} AS revenue_from_surge
FROM clean WHERE ride_status IS NOT NULL GROUP BY zone_type""")


def current_surge_by_zone_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current mean multiplier per zone type."""
    return analysis.current_surge(clean_rides_of(spark, tables_dir))


CURRENT_SURGE_BY_ZONE_TYPE_SQL = over_clean(f"""
SELECT zone_type, {avg_r('surge_multiplier', 2)} AS current_avg_surge FROM clean GROUP BY zone_type""")


def ride_vs_zone_type_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's multiplier beside its zone type's mean."""
    return analysis.ride_vs_zone_avg(clean_rides_of(spark, tables_dir))


RIDE_VS_ZONE_TYPE_AVG_SQL = over_clean(f"""
, means AS (SELECT zone_type, sum(surge_multiplier) AS s, count(*) AS n FROM clean GROUP BY zone_type)
SELECT c.ride_id, c.rider_id, c.zone_type, c.surge_multiplier,
       {rhu(scaled6('m.s'), 'm.n * 1000000', 2)} AS zone_avg_surge,
       {rhu(scaled6('c.surge_multiplier * m.n - m.s'), 'm.n * 1000000', 2)} AS diff_from_zone_avg
FROM clean c JOIN means m ON c.zone_type IS NOT DISTINCT FROM m.zone_type""")


def zone_type_band_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, cancellation rate and completed revenue per zone type and six-level band."""
    return analysis.zone_band_matrix(clean_rides_of(spark, tables_dir))


ZONE_TYPE_BAND_MATRIX_SQL = over_clean(f"""
SELECT zone_type, {BAND6} AS surge_band, count(*) AS total_rides, {CANCEL_RATE} AS cancel_rate_pct,
       {dec_r("sum(final_fare) FILTER (WHERE ride_status = 'Completed')", 0)} AS revenue_in_band
FROM clean GROUP BY 1, 2""")
