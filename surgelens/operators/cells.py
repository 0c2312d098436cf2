"""Ride cells: partial sums that every report can be added up from.

One pass over the rides counts and sums them per zone, hour, surge band,
context, status and cancel reason.  All figures that are means, rates or sums
follow from these few columns, so a refresh of all reports reads the rides once
however many figures it has.  Cells can be added up again, also across runs.

Each report here returns what the operator of the same name returns for the
rides themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    BANDS_FIVE,
    BANDS_SIX,
    CANCELLED_BY_RIDER,
    COMPLETED,
    NO_DRIVER_FOUND,
    day_type,
    decimal_ratio,
    flat_fare,
    hour_start,
    mean_exact,
    round_to_double,
    surge_band,
)
from surgelens.operators.measures import CONTEXT_FLAGS, DEFAULT_CAPS, cap_lookup, context_uplift_of, tradeoff_of

KEYS = ["zone_id", "zone_type", "city", "hour_start", "surge_band", "weather_flag", "event_flag", "ride_status", "cancel_reason"]


def ride_cells(rides: DataFrame) -> DataFrame:
    """The cells of clean rides: ``KEYS``, counts and exact sums."""
    surge = F.col("surge_multiplier")
    done = F.col("ride_status") == F.lit(COMPLETED)
    return rides.withColumns({"hour_start": hour_start("request_timestamp"), "surge_band": surge_band(surge, BANDS_SIX)}).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(surge > 1).alias("surged"),
        F.sum(surge).alias("surge_sum"),
        F.sum("final_fare").alias("fare_sum"),
        # A completed ride without a multiplier has no flat fare and fails the
        # job; for others only a report that asks for it fails.
        F.sum(F.when(done, flat_fare()).otherwise(F.try_divide(F.col("final_fare"), surge))).alias("flat_sum"),
        F.count_if(surge == 0).alias("unpriced"),
        F.sum("dsr").alias("dsr_sum"),
        F.count("dsr").alias("dsr_n"),
        F.sum("driver_eta_min").alias("eta_sum"),
        F.count("driver_eta_min").alias("eta_n"),
    )


def _completed() -> Column:
    return F.col("ride_status") == F.lit(COMPLETED)


def _sum(name: str, condition: Column | None = None) -> Column:
    return F.sum(name if condition is None else F.when(condition, F.col(name)))


def _surge_revenue(condition: Column | None = None) -> Column:
    """Fares less flat fares, with all 20 decimals of the flat fare."""
    return _sum("fare_sum", condition).cast("decimal(23,6)") - _sum("flat_sum", condition).cast("decimal(37,20)")


def _mean(total: str, count: str, dp: int) -> Column:
    return round_to_double(mean_exact(F.sum(total), F.sum(count)), dp)


def _surge(dp: int = 2) -> Column:
    return _mean("surge_sum", "rides", dp)


def _cancel_rate(dp: int = 1) -> Column:
    cancelled = F.coalesce(_sum("rides", ~_completed()), F.lit(0))
    return round_to_double(mean_exact(cancelled * 100, F.sum("rides")), dp)


def _hour() -> Column:
    return F.hour("hour_start").cast("bigint").alias("hour_of_day")


def _five_bands() -> Column:
    """The five-band label: the two highest of six are one there."""
    top = [label for _, label in BANDS_SIX if label not in dict((b, a) for a, b in BANDS_FIVE)]
    return F.when(F.col("surge_band").isin(top), F.lit(BANDS_FIVE[-1][1])).otherwise(F.col("surge_band")).alias("surge_band")


def _revenue_lift(cells: DataFrame) -> DataFrame:
    sums = cells.where(_completed()).groupBy("zone_type").agg(F.sum("fare_sum").alias("fare"), F.sum("flat_sum").alias("flat"), _surge_revenue().alias("surge"))
    lift = F.try_divide(F.col("surge").cast("decimal(30,12)") * 100, F.col("flat").cast("decimal(28,12)"))
    return sums.select(
        "zone_type",
        round_to_double(F.col("fare"), 0).alias("actual_revenue"),
        round_to_double(F.col("flat"), 0).alias("flat_fare_revenue"),
        round_to_double(lift, 1).alias("pct_lift"),
    )


def _zone_scorecard(cells: DataFrame) -> DataFrame:
    unpriced = F.raise_error(F.lit("surge_multiplier is 0; flat fare undefined"))
    from_surge = F.when(F.sum("unpriced") > 0, unpriced).otherwise(_surge_revenue())
    return cells.where("ride_status IS NOT NULL").groupBy("zone_type").agg(
        _surge().alias("current_avg_surge"), _cancel_rate().alias("cancel_rate_pct"), round_to_double(from_surge, 0).alias("revenue_from_surge")
    )


ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "surge_by_zone_type": lambda cells: cells.groupBy("zone_type").agg(
        _surge().alias("avg_surge"), _mean("fare_sum", "rides", 0).alias("avg_fare"), F.sum("rides").alias("total_rides")
    ),
    "surge_by_hour_zone_type": lambda cells: cells.groupBy(_hour(), "zone_type").agg(_surge().alias("avg_surge")),
    "dsr_by_hour_day_type": lambda cells: cells.groupBy(_hour(), day_type("hour_start").alias("day_type")).agg(_mean("dsr_sum", "dsr_n", 2).alias("avg_dsr")),
    "surge_by_city": lambda cells: cells.groupBy("city").agg(_surge().alias("avg_surge"), F.sum("rides").alias("total_rides")),
    "cancel_rate_by_surge_band": lambda cells: cells.groupBy(_five_bands()).agg(F.sum("rides").alias("total_rides"), _cancel_rate().alias("cancel_rate_pct")),
    "revenue_lift_by_zone_type": _revenue_lift,
    "cancel_reason_breakdown": lambda cells: cells.where(F.col("ride_status").isin(CANCELLED_BY_RIDER, NO_DRIVER_FOUND))
    .groupBy("cancel_reason")
    .agg(F.sum("rides").alias("total_cancellations")),
    "zone_type_scorecard": _zone_scorecard,
    "current_surge_by_zone_type": lambda cells: cells.groupBy("zone_type").agg(_surge().alias("current_avg_surge")),
    "zone_type_band_matrix": lambda cells: cells.groupBy("zone_type", "surge_band").agg(
        F.sum("rides").alias("total_rides"),
        _cancel_rate().alias("cancel_rate_pct"),
        round_to_double(_sum("fare_sum", _completed()), 0).alias("revenue_in_band"),
    ),
}


def zone_type_means(cells: DataFrame) -> DataFrame:
    """Per zone type: exact sum and count of the multiplier (``_sum``, ``_n``)."""
    return cells.groupBy("zone_type").agg(F.sum("surge_sum").alias("_sum"), F.sum("rides").alias("_n"))


def headline_kpis(cells: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Headline figures, grouped by ``by`` if given."""
    return cells.groupBy(*by).agg(
        F.coalesce(F.sum("rides"), F.lit(0)).alias("rides"),
        _surge().alias("avg_surge"),
        round_to_double(mean_exact(F.sum("surged") * 100, F.sum("rides")), 2).alias("pct_rides_surged"),
        round_to_double(_surge_revenue(_completed()), 0).alias("total_surge_revenue"),
        _mean("dsr_sum", "dsr_n", 2).alias("avg_dsr"),
        _mean("eta_sum", "eta_n", 2).alias("avg_wait_min"),
    )


def surge_heatmap(cells: DataFrame) -> DataFrame:
    """Mean multiplier per zone type, one column per hour of day."""
    at = lambda h: F.hour("hour_start") == h
    mean = lambda h: round_to_double(mean_exact(_sum("surge_sum", at(h)), _sum("rides", at(h))), 2)
    return cells.groupBy("zone_type").agg(*(mean(h).alias(f"h{h:02d}") for h in range(24)))


def band_tradeoff(cells: DataFrame) -> DataFrame:
    """Revenue share, revenue index and cancellation index per surge band."""
    return tradeoff_of(
        cells.groupBy(_five_bands()).agg(
            F.coalesce(_sum("fare_sum", _completed()), F.lit(0)).cast("decimal(28,6)").alias("rev"),
            F.coalesce(_sum("rides", ~_completed()), F.lit(0)).alias("_cancelled"),
            F.sum("rides").alias("_rides"),
        )
    )


def surge_vs_cap(cells: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Mean multiplier per zone type against its cap, with the headroom."""
    cap = cap_lookup(F.col("zone_type"), DEFAULT_CAPS if caps is None else caps)
    means = cells.groupBy("zone_type").agg(F.sum("surge_sum").alias("_s"), F.sum("rides").alias("_n"))
    n = F.col("_n").cast("decimal(12,0)")
    return means.select(
        "zone_type",
        round_to_double(mean_exact(F.col("_s"), F.col("_n")), 2).alias("current_avg_surge"),
        cap.cast("double").alias("recommended_cap"),
        round_to_double(F.try_divide((cap * n - F.col("_s")).cast("decimal(28,6)"), n), 2).alias("headroom"),
    )


def context_uplift(cells: DataFrame) -> DataFrame:
    """Uplift of the mean multiplier by rain and events."""
    return context_uplift_of(cells.groupBy(*CONTEXT_FLAGS).agg(F.sum("surge_sum").alias("_s"), F.sum("rides").alias("_n")), CONTEXT_FLAGS)


def daily_zone_metrics(cells: DataFrame) -> DataFrame:
    """Daily rides, revenue and surge per zone."""
    money = lambda value: round_to_double(F.coalesce(value, F.lit(0)), 2)
    return cells.groupBy("zone_id", F.to_date("hour_start").alias("request_date")).agg(
        F.sum("rides").alias("rides"),
        F.coalesce(_sum("rides", _completed()), F.lit(0)).alias("completed_rides"),
        _cancel_rate().alias("cancel_rate_pct"),
        money(_sum("fare_sum", _completed())).alias("completed_revenue"),
        money(_surge_revenue(_completed())).alias("surge_revenue"),
        _surge(4).alias("avg_surge"),
    )


SLICERS = ["city", "zone_type", "request_date", "hour_of_day"]


def measures_cube(cells: DataFrame, rides: DataFrame) -> DataFrame:
    """The dashboard's measures for every choice of city, zone type, date and
    hour, totals included, unrounded.

    ``sliced_by`` lists the slicers that a row is for; the others are NULL.
    Sums are added up from the cells.  Distinct riders cannot be, so they are
    counted apart, from one row per rider and full combination of slicers.  These
    rows are brought together by rider once; every choice of slicers is then told
    apart where they are, and only counts are shuffled.
    """
    level = F.grouping_id(*SLICERS)
    sliced = F.array_join(F.array(*(F.when(level.bitwiseAND(8 >> i) == 0, F.lit(s)) for i, s in enumerate(SLICERS))), ",").alias("sliced_by")
    hour = {"request_date": F.to_date("hour_start"), "hour_of_day": F.hour("hour_start").cast("bigint")}
    ratio = lambda a, b: decimal_ratio(a, b).cast("double")
    revenue = F.coalesce(_sum("fare_sum", _completed()), F.lit(0))
    sums = cells.withColumns(hour).cube(*SLICERS).agg(
        sliced,
        F.sum("rides").alias("rides"),
        ratio(F.coalesce(_sum("rides", ~_completed()), F.lit(0)) * 100, F.sum("rides")).alias("cancel_rate_pct"),
        revenue.cast("double").alias("completed_revenue"),
        ratio(F.sum("surge_sum"), F.sum("rides")).alias("avg_surge"),
        ratio(F.sum("surged") * 100, F.sum("rides")).alias("pct_rides_surged"),
        F.coalesce(_surge_revenue(_completed()).cast("double"), F.lit(0.0)).alias("total_surge_revenue"),
        ratio(F.sum("dsr_sum"), F.sum("dsr_n")).alias("avg_dsr"),
        ratio(F.sum("eta_sum"), F.sum("eta_n")).alias("avg_wait_min"),
    )
    seen = rides.where("rider_id IS NOT NULL").withColumn("hour_start", F.col("request_timestamp")).withColumns(hour)
    seen = seen.select(*SLICERS, "rider_id").distinct().repartition("rider_id")
    choices = [[s for i, s in enumerate(SLICERS) if choice & (8 >> i)] for choice in range(16)]
    kept = lambda choice: [F.when(F.lit(s in choice), F.col(s)).alias(s) for s in SLICERS]
    chosen = F.explode(F.array(*(F.struct(F.lit(n).alias("choice"), *kept(choice)) for n, choice in enumerate(choices))))
    seen = seen.select("rider_id", chosen.alias("at")).select("rider_id", "at.*").distinct()
    names = F.array(*(F.lit(",".join(choice)) for choice in choices))
    seen = seen.groupBy("choice", *SLICERS).agg(F.count("*").alias("riders")).withColumn("sliced_by", names[F.col("choice")])
    same = F.lit(True)
    for c in ["sliced_by", *SLICERS]:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
    joined = sums.alias("s").join(seen.alias("r"), same, "left")
    return joined.select(
        *(f"s.{c}" for c in ["sliced_by", *SLICERS, "rides"]),
        F.coalesce("r.riders", F.lit(0)).alias("riders"),
        *(f"s.{c}" for c in ["cancel_rate_pct", "completed_revenue", "avg_surge", "pct_rides_surged", "total_surge_revenue", "avg_dsr", "avg_wait_min"]),
    )
