"""The fourteen surge analyses over the clean ride table.

Each takes the clean rides (``rides``) and returns a small aggregate or,
for :func:`ride_vs_zone_avg`, one row per ride.  Group values are exact
text and a NULL group value is a group of its own.  Means, rates and
revenue are computed in decimal arithmetic and rounded half away from zero
from the exact value, then returned as doubles.

All aggregates are partial-then-final hash aggregates: skewed groups (one
zone type or zone can hold a large share of rides) are combined on the
map side before the shuffle, so no task receives a hot group's rows.

``ordered=True`` applies the report ordering; row order is otherwise not
part of a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    BANDS_FIVE,
    BANDS_SIX,
    CANCELLED_BY_RIDER,
    COMPLETED,
    NO_DRIVER_FOUND,
    avg_round,
    band_floor,
    cancel_rate_pct,
    day_type,
    flat_fare,
    mean_exact,
    round_to_double,
    surge_band,
    surge_cancel,
)
from surgelens.operators.sizing import broadcast_if_small

SURGE = "surge_multiplier"
FARE = "final_fare"


def _hour_of_day(ts: str = "request_timestamp"):
    return F.hour(F.col(ts)).cast("bigint")


def surge_by_zone_type(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per zone type: mean multiplier (2 dp), mean fare (0 dp), rides (all statuses)."""
    out = rides.groupBy("zone_type").agg(
        avg_round(SURGE, 2).alias("avg_surge"),
        avg_round(FARE, 0).alias("avg_fare"),
        F.count(F.lit(1)).alias("total_rides"),
    )
    return out.orderBy(F.desc_nulls_first("avg_surge"), F.asc_nulls_last("zone_type")) if ordered else out


def surge_by_hour(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per clock hour of request and zone type: mean multiplier (2 dp).

    Cells without rides have no row.
    """
    out = rides.groupBy(_hour_of_day().alias("hour_of_day"), "zone_type").agg(avg_round(SURGE, 2).alias("avg_surge"))
    return out.orderBy(F.asc_nulls_last("zone_type"), "hour_of_day") if ordered else out


def dsr_by_day_type(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per clock hour and day type (Saturday/Sunday are 'Weekend'): mean demand-supply ratio."""
    out = rides.groupBy(
        _hour_of_day().alias("hour_of_day"), day_type("request_timestamp").alias("day_type")
    ).agg(avg_round("dsr", 2).alias("avg_dsr"))
    return out.orderBy("day_type", "hour_of_day") if ordered else out


def surge_by_city(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per city: mean multiplier (2 dp) and rides."""
    out = rides.groupBy("city").agg(avg_round(SURGE, 2).alias("avg_surge"), F.count(F.lit(1)).alias("total_rides"))
    return out.orderBy(F.desc_nulls_first("avg_surge"), F.asc_nulls_last("city")) if ordered else out


def cancel_rate_by_band(rides: DataFrame, bands=BANDS_FIVE, ordered: bool = False) -> DataFrame:
    """Per surge band: rides and the share not 'Completed' (1 dp).

    ``cancel_rate_pct`` counts every status other than 'Completed' as a
    cancellation, No_Driver_Found included; a NULL status counts in the
    denominator only.
    """
    out = rides.groupBy(surge_band(SURGE, bands).alias("surge_band")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        cancel_rate_pct().alias("cancel_rate_pct"),
    )
    return out.orderBy(band_floor("surge_band", bands)) if ordered else out


def revenue_lift(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Completed rides per zone type: actual revenue, flat-fare revenue and
    the lift surge adds, ``100 * (actual - flat) / flat`` from unrounded sums.

    The flat fare of a ride is ``final_fare / surge_multiplier`` (not
    base_fare); a zero multiplier fails the job.
    """
    done = rides.where(F.col("ride_status") == F.lit(COMPLETED))
    sums = done.groupBy("zone_type").agg(F.sum(FARE).alias("_actual"), F.sum(flat_fare()).alias("_flat"))
    out = sums.select(
        "zone_type",
        round_to_double(F.col("_actual"), 0).alias("actual_revenue"),
        round_to_double(F.col("_flat"), 0).alias("flat_fare_revenue"),
        round_to_double(F.try_divide((F.col("_actual") - F.col("_flat")).cast("decimal(30,12)") * 100, F.col("_flat").cast("decimal(28,12)")), 1).alias(
            "pct_lift"
        ),
    )
    return out.orderBy(F.desc_nulls_first("pct_lift"), F.asc_nulls_last("zone_type")) if ordered else out


def churn_risk_riders(rides: DataFrame, min_cancels: int = 2, ordered: bool = False) -> DataFrame:
    """Riders with at least ``min_cancels`` surge cancellations.

    The filter runs before the grouping, so only surge cancellations are
    shuffled; all NULL rider ids form one group.
    """
    out = (
        rides.where(surge_cancel())
        .groupBy("rider_id")
        .agg(F.count(F.lit(1)).alias("surge_cancels"))
        .where(F.col("surge_cancels") >= min_cancels)
    )
    return out.orderBy(F.desc("surge_cancels"), F.asc_nulls_last("rider_id")) if ordered else out


def churn_risk_share(rides: DataFrame, min_cancels: int = 2) -> DataFrame:
    """One row: the churn-risk cohort's size and its share of distinct riders.

    One shuffle by rider gives both numbers: the cohort counts rider groups
    (the NULL group included) and the denominator counts non-NULL riders.
    """
    per_rider = rides.groupBy("rider_id").agg(F.count_if(surge_cancel()).alias("_n"))
    return per_rider.agg(
        F.count_if(F.col("_n") >= min_cancels).alias("at_risk_riders"),
        round_to_double(
            mean_exact(F.count_if(F.col("_n") >= min_cancels) * 100, F.count("rider_id")), 2
        ).alias("pct_of_all_riders"),
    )


def cancel_reasons(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Rides cancelled by the rider or without a driver, per cancel reason.

    NULL and '' are separate groups; free-text notes are groups as they are.
    """
    out = (
        rides.where(F.col("ride_status").isin(CANCELLED_BY_RIDER, NO_DRIVER_FOUND))
        .groupBy("cancel_reason")
        .agg(F.count(F.lit(1)).alias("total_cancellations"))
    )
    return out.orderBy(F.desc("total_cancellations"), F.asc_nulls_last("cancel_reason")) if ordered else out


def zone_scorecard(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per zone type, rides with a status: mean multiplier, cancel rate and
    ``revenue_from_surge = sum(final_fare) - sum(flat fare)``.

    As in the original report, cancelled rides count towards the revenue
    here, unlike :func:`revenue_lift`.  A zero multiplier fails the job.
    """
    out = (
        rides.where(F.col("ride_status").isNotNull())
        .groupBy("zone_type")
        .agg(
            avg_round(SURGE, 2).alias("current_avg_surge"),
            cancel_rate_pct().alias("cancel_rate_pct"),
            F.sum(FARE).alias("_fare"),
            F.sum(flat_fare()).alias("_flat"),
        )
        .select(
            "zone_type",
            "current_avg_surge",
            "cancel_rate_pct",
            round_to_double(F.col("_fare") - F.col("_flat"), 0).alias("revenue_from_surge"),
        )
    )
    return out.orderBy(F.desc_nulls_first("cancel_rate_pct"), F.asc_nulls_last("zone_type")) if ordered else out


def current_surge(rides: DataFrame, ordered: bool = False) -> DataFrame:
    """Per zone type: current mean multiplier (2 dp), to set against caps."""
    out = rides.groupBy("zone_type").agg(avg_round(SURGE, 2).alias("current_avg_surge"))
    return out.orderBy(F.desc_nulls_first("current_avg_surge"), F.asc_nulls_last("zone_type")) if ordered else out


def zone_type_means(rides: DataFrame, col: str = SURGE, by: str = "zone_type") -> DataFrame:
    """Per group: exact sum and count of ``col`` (``_sum``, ``_n``)."""
    return rides.groupBy(by).agg(F.sum(col).alias("_sum"), F.count(col).alias("_n"))


def ride_vs_zone_avg(rides: DataFrame, ordered: bool = False, means: DataFrame | None = None) -> DataFrame:
    """Each ride's multiplier beside its zone type's mean and the difference.

    Built as an aggregate joined back on the zone type (NULL-safe, so the
    NULL type is its own group) instead of a window over each type: a window
    would send every ride of a type to one task.  The aggregate has one row
    per type and is broadcast behind a row-count check, so the rides are
    never shuffled on a handful of zone-type keys.  ``means`` may hold the
    result of :func:`zone_type_means` where it is known already.
    """
    means = zone_type_means(rides) if means is None else means
    means = broadcast_if_small(means.withColumnRenamed("zone_type", "_zt"))
    joined = rides.join(means, rides["zone_type"].eqNullSafe(means["_zt"]), "left")
    n = F.col("_n").cast("decimal(12,0)")
    diff = F.try_divide((F.col(SURGE) * n - F.col("_sum")).cast("decimal(28,6)"), n)
    out = joined.select(
        "ride_id",
        "rider_id",
        rides["zone_type"],
        SURGE,
        round_to_double(mean_exact(F.col("_sum"), F.col("_n")), 2).alias("zone_avg_surge"),
        round_to_double(diff, 2).alias("diff_from_zone_avg"),
    )
    return out.orderBy(F.asc_nulls_last("zone_type"), F.desc("diff_from_zone_avg")) if ordered else out


def zone_band_matrix(rides: DataFrame, bands=BANDS_SIX, ordered: bool = False) -> DataFrame:
    """Per zone type and six-level surge band: rides, cancel rate and the
    revenue of completed rides (NULL when the cell has none)."""
    out = rides.groupBy("zone_type", surge_band(SURGE, bands).alias("surge_band")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        cancel_rate_pct().alias("cancel_rate_pct"),
        round_to_double(F.sum(F.when(F.col("ride_status") == F.lit(COMPLETED), F.col(FARE))), 0).alias(
            "revenue_in_band"
        ),
    )
    return out.orderBy(F.asc_nulls_last("zone_type"), band_floor("surge_band", bands)) if ordered else out
