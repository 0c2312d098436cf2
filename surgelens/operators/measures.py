"""Dashboard measures: headline figures, heatmap, band trade-off, caps,
context uplift and slicers.

The original dashboard's formulas are not published; these definitions are
this library's own, chosen to reproduce the figures it reports (mean surge,
share of rides surged, surge revenue, mean demand-supply ratio, mean wait).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    BANDS_FIVE,
    COMPLETED,
    avg_round,
    decimal_ratio,
    flat_fare,
    hour_start,
    mean_exact,
    round_to_double,
    surge_band,
    surge_cancel,
)

SURGE = "surge_multiplier"

# Recommended surge caps per zone type (multiplier), the defaults of
# ``surge_vs_cap``; callers pass their own.
DEFAULT_CAPS = {"Residential": 1.5, "Business": 1.6, "Tech park": 1.8, "Nightlife": 2.0, "Airport": 2.2}

# Context flags and the value each is compared against.
CONTEXT_FLAGS = {"weather_flag": "Clear", "event_flag": "None"}


def _completed() -> Column:
    return F.col("ride_status") == F.lit(COMPLETED)


def headline_kpis(rides: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rides, mean multiplier, share of rides surged (multiplier above 1),
    surge revenue of completed rides (fare minus flat fare), mean
    demand-supply ratio and mean wait (ETA).  Grouped by ``by`` if given.

    An empty input gives rides 0 and NULL measures.
    """
    aggs = [
        F.count(F.lit(1)).alias("rides"),
        avg_round(SURGE, 2).alias("avg_surge"),
        round_to_double(mean_exact(F.count_if(F.col(SURGE) > 1) * 100, F.count(F.lit(1))), 2).alias(
            "pct_rides_surged"
        ),
        round_to_double(
            F.sum(F.when(_completed(), F.col("final_fare") - flat_fare())), 0
        ).alias("total_surge_revenue"),
        avg_round("dsr", 2).alias("avg_dsr"),
        avg_round("driver_eta_min", 2).alias("avg_wait_min"),
    ]
    return rides.groupBy(*by).agg(*aggs) if by else rides.agg(*aggs)


def surge_heatmap(rides: DataFrame, row: str = "zone_type") -> DataFrame:
    """Wide heatmap: one row per ``row`` value, columns ``h00``..``h23`` with
    the mean multiplier (2 dp) of that hour, NULL for an empty cell.

    The 24 cells are conditional aggregates of one hash aggregate, so no
    pivot job is needed to discover the hour values.
    """
    hour = F.hour("request_timestamp")
    cells = [avg_round(F.when(hour == h, F.col(SURGE)), 2).alias(f"h{h:02d}") for h in range(24)]
    return rides.groupBy(row).agg(*cells)


def band_tradeoff(rides: DataFrame, bands=BANDS_FIVE) -> DataFrame:
    """Per surge band: share of completed revenue, and revenue and
    cancellation indices scaled so the largest band is 100 (1 dp each; NULL
    when the divisor is 0).  Indices come from unrounded values."""
    per_band = rides.groupBy(surge_band(SURGE, bands).alias("surge_band")).agg(
        F.coalesce(F.sum(F.when(_completed(), F.col("final_fare"))), F.lit(0)).cast("decimal(28,6)").alias("rev"),
        F.count_if(F.col("ride_status") != F.lit(COMPLETED)).alias("_cancelled"),
        F.count(F.lit(1)).alias("_rides"),
    )
    return tradeoff_of(per_band)


def tradeoff_of(per_band: DataFrame) -> DataFrame:
    """The shares and indices of :func:`band_tradeoff` from each band's revenue
    (``rev``), cancellations and rides."""
    per_band = per_band.withColumn(
        "rate",
        F.try_divide(F.col("_cancelled").cast("decimal(20,0)"), F.col("_rides").cast("decimal(20,0)")),
    )
    # Totals over the few band rows enter as scalar subqueries (computed once).
    total = per_band.select(F.sum("rev")).scalar()
    top = per_band.select(F.max("rev")).scalar()
    top_rate = per_band.select(F.max("rate")).scalar()
    return per_band.select(
        "surge_band",
        round_to_double(decimal_ratio(F.col("rev") * 100, total), 1).alias("revenue_share_pct"),
        round_to_double(decimal_ratio(F.col("rev") * 100, top), 1).alias("revenue_index"),
        round_to_double(F.try_divide((F.col("rate") * 100).cast("decimal(30,18)"), top_rate.cast("decimal(20,18)")), 1)
        .alias("cancel_index"),
    )


def cap_lookup(key: Column, caps: dict[str, float]) -> Column:
    """The cap whose key equals ``key`` exactly, else NULL."""
    expr = None
    for name, cap in caps.items():
        value = F.lit(str(cap)).cast("decimal(18,6)")
        expr = F.when(key == F.lit(name), value) if expr is None else expr.when(key == F.lit(name), value)
    return expr if expr is not None else F.lit(None).cast("decimal(18,6)")


def surge_vs_cap(rides: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Per zone type: current mean multiplier, its recommended cap and the
    headroom left (cap minus the unrounded mean, 2 dp; NULL without a cap)."""
    caps = DEFAULT_CAPS if caps is None else caps
    means = rides.groupBy("zone_type").agg(F.sum(SURGE).alias("_s"), F.count(F.lit(1)).alias("_n"))
    cap = cap_lookup(F.col("zone_type"), caps)
    n = F.col("_n").cast("decimal(12,0)")
    return means.select(
        "zone_type",
        round_to_double(mean_exact(F.col("_s"), F.col("_n")), 2).alias("current_avg_surge"),
        cap.cast("double").alias("recommended_cap"),
        round_to_double(F.try_divide((cap * n - F.col("_s")).cast("decimal(28,6)"), n), 2).alias("headroom"),
    )


def cap_breach_share(rides: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Per zone type: how many rides, and how much completed revenue, sit
    strictly above the zone type's recommended cap, to size what a cap
    would touch before it is set.

    Columns: ``recommended_cap``, ``rides``, ``rides_above_cap``,
    ``pct_rides_above_cap`` (1 dp), ``completed_revenue`` (0 dp, 0 if none),
    ``revenue_above_cap`` (0 dp) and ``pct_revenue_above_cap`` (1 dp, NULL
    without completed revenue).  A zone type without a cap has NULL breach
    figures.  One aggregate; the cap is a literal CASE on the zone type.
    """
    caps = DEFAULT_CAPS if caps is None else caps
    cap = cap_lookup(F.col("zone_type"), caps)
    above = F.col(SURGE) > cap
    done = _completed()
    per_type = rides.groupBy("zone_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(above).alias("_above"),
        F.coalesce(F.sum(F.when(done, F.col("final_fare"))), F.lit(0)).cast("decimal(28,6)").alias("_rev"),
        F.coalesce(F.sum(F.when(done & above, F.col("final_fare"))), F.lit(0)).cast("decimal(28,6)").alias("_rev_above"),
    )
    has_cap = cap.isNotNull()
    return per_type.select(
        "zone_type",
        cap.cast("double").alias("recommended_cap"),
        "rides",
        F.when(has_cap, F.col("_above")).alias("rides_above_cap"),
        F.when(has_cap, round_to_double(mean_exact(F.col("_above") * 100, F.col("rides")), 1)).alias(
            "pct_rides_above_cap"
        ),
        round_to_double(F.col("_rev"), 0).alias("completed_revenue"),
        F.when(has_cap, round_to_double(F.col("_rev_above"), 0)).alias("revenue_above_cap"),
        F.when(has_cap, round_to_double(decimal_ratio(F.col("_rev_above") * 100, F.col("_rev")), 1)).alias(
            "pct_revenue_above_cap"
        ),
    )


def cap_what_if(rides: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Per zone type: completed revenue as it was and as it would have been
    had every multiplier above the recommended cap been cut to the cap
    (the ride's flat fare times the cap), the change in percent, and the
    surge cancellations at multipliers above the cap that a cap might have
    avoided.  Weighs the revenue a cap gives up against the riders it may
    keep.

    Columns: ``recommended_cap``, ``completed_revenue`` and
    ``capped_revenue`` (0 dp), ``revenue_change_pct`` (1 dp) and
    ``surge_cancels_above_cap``; the last three are NULL without a cap.
    The cap is constant within a zone type, so it multiplies the summed
    flat fares once per zone type rather than once per ride.
    """
    caps = DEFAULT_CAPS if caps is None else caps
    cap = cap_lookup(F.col("zone_type"), caps)
    above = F.col(SURGE) > cap
    done = _completed()
    per = rides.groupBy("zone_type").agg(
        F.coalesce(F.sum(F.when(done, F.col("final_fare"))), F.lit(0)).cast("decimal(28,6)").alias("_rev"),
        F.coalesce(F.sum(F.when(done & ~above, F.col("final_fare"))), F.lit(0)).cast("decimal(30,6)").alias("_below"),
        F.coalesce(F.sum(F.when(done & above, flat_fare())), F.lit(0)).alias("_flat_above"),
        F.count_if(surge_cancel() & above).alias("_cancels_above"),
    )
    capped = (F.col("_below") + (F.col("_flat_above") * cap).cast("decimal(30,7)")).alias("_capped")
    return per.select("zone_type", "_rev", "_cancels_above", cap.alias("_cap"), capped).select(
        "zone_type",
        F.col("_cap").cast("double").alias("recommended_cap"),
        round_to_double(F.col("_rev"), 0).alias("completed_revenue"),
        F.when(F.col("_cap").isNotNull(), round_to_double(F.col("_capped"), 0)).alias("capped_revenue"),
        F.when(
            F.col("_cap").isNotNull(),
            round_to_double(decimal_ratio((F.col("_capped") - F.col("_rev")) * 100, F.col("_rev")), 1),
        ).alias("revenue_change_pct"),
        F.when(F.col("_cap").isNotNull(), F.col("_cancels_above")).alias("surge_cancels_above_cap"),
    )


def city_hour_cap_breach(rides: DataFrame, caps: dict[str, float] | None = None) -> DataFrame:
    """Per city and hour of day: rides, rides of zone types that have a cap,
    rides strictly above their zone type's cap and their share of the capped
    rides (1 dp; NULL without capped rides), to see whether one cap per zone
    type fits every hour or should vary over the day."""
    caps = DEFAULT_CAPS if caps is None else caps
    cap = cap_lookup(F.col("zone_type"), caps)
    per = rides.groupBy("city", F.hour("request_timestamp").cast("bigint").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(cap.isNotNull()).alias("capped_rides"),
        F.count_if(F.col(SURGE) > cap).alias("rides_above_cap"),
    )
    return per.select(
        "city",
        "hour_of_day",
        "rides",
        "capped_rides",
        "rides_above_cap",
        round_to_double(mean_exact(F.col("rides_above_cap") * 100, F.col("capped_rides")), 1).alias(
            "pct_above_cap"
        ),
    )


def _mean_diff(s1: Column, n1: Column, s2: Column, n2: Column) -> Column:
    """``s1/n1 - s2/n2`` as one exact fraction, NULL if either count is 0."""
    num = (s1 * n2.cast("decimal(12,0)") - s2 * n1.cast("decimal(12,0)")).cast("decimal(30,6)")
    den = n1.cast("decimal(12,0)") * n2.cast("decimal(12,0)")
    return F.try_divide(num, den)


def context_uplift(
    rides: DataFrame, flags: dict[str, str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Per flag (``weather_flag``, ``event_flag``) and each of its values that
    is neither NULL nor '': rides, mean multiplier (2 dp) and the uplift over
    the baseline value's mean ('Clear', 'None'), 2 dp; NULL when the
    baseline has no rides.  With ``by`` the comparison is made within each
    group (NULL-safe).

    One aggregate at the grain ``by + flags`` feeds every flag, so the rides
    are read once.
    """
    flags = CONTEXT_FLAGS if flags is None else flags
    base = rides.groupBy(*by, *flags.keys()).agg(F.sum(SURGE).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return context_uplift_of(base, flags, by)


def context_uplift_of(base: DataFrame, flags: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """The comparison of :func:`context_uplift` from multiplier sums and ride
    counts (``_s``, ``_n``) per group and combination of flags."""
    by = list(by)
    parts = []
    for flag, baseline in flags.items():
        per_value = (
            base.where(F.col(flag).isNotNull() & (F.col(flag) != F.lit("")))
            .groupBy(*by, F.col(flag).alias("value"))
            .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        )
        ref = per_value.where(F.col("value") == F.lit(baseline)).select(
            *[F.col(c).alias(f"_ref_{c}") for c in by], F.col("_s").alias("_bs"), F.col("_n").alias("_bn")
        )
        if by:
            cond = None
            for c in by:
                part = per_value[c].eqNullSafe(ref[f"_ref_{c}"])
                cond = part if cond is None else cond & part
            joined = per_value.join(ref, cond, "left")
            base_s, base_n = F.col("_bs"), F.col("_bn")
        else:
            # One baseline row overall: its sums enter as scalar subqueries
            # (NULL when the baseline value never occurs).
            joined = per_value
            base_s, base_n = ref.select("_bs").scalar(), ref.select("_bn").scalar()
        parts.append(
            joined.select(
                *by,
                F.lit(flag).alias("flag"),
                "value",
                F.col("_n").alias("rides"),
                round_to_double(mean_exact(F.col("_s"), F.col("_n")), 2).alias("avg_surge"),
                round_to_double(_mean_diff(F.col("_s"), F.col("_n"), base_s, base_n), 2).alias("uplift"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_rides(
    rides: DataFrame,
    zones: DataFrame | None = None,
    zone_types: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Dashboard slicers: keep rides of the given zone types and cities whose
    request time lies in ``[start, end)``; an omitted slicer does not filter.

    With ``zones`` the type and city slicers apply to the zone list and rides
    are kept by zone id (a semi join against the filtered dimension, which
    adaptive execution broadcasts when small).  Rides that carry their
    ``request_date`` are filtered by it too, so that only the files of these
    dates are read.
    """
    ts = F.col("request_timestamp")
    if "request_date" in rides.columns:
        if start is not None:
            rides = rides.where(F.col("request_date") >= F.lit(start).cast("timestamp_ntz").cast("date"))
        if end is not None:
            rides = rides.where(F.col("request_date") <= F.lit(end).cast("timestamp_ntz").cast("date"))
    if start is not None:
        rides = rides.where(ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rides = rides.where(ts < F.lit(end).cast("timestamp_ntz"))
    if zones is not None:
        dim = zones
        if zone_types is not None:
            dim = dim.where(F.col("zone_type").isin(list(zone_types)))
        if cities is not None:
            dim = dim.where(F.col("city").isin(list(cities)))
        return rides.join(dim.select("zone_id"), "zone_id", "left_semi")
    if zone_types is not None:
        rides = rides.where(F.col("zone_type").isin(list(zone_types)))
    if cities is not None:
        rides = rides.where(F.col("city").isin(list(cities)))
    return rides


def zone_hour(rides: DataFrame) -> DataFrame:
    """Rides with their wall-clock hour, for slicing and heatmaps by hour."""
    return rides.withColumn("hour_start", hour_start("request_timestamp"))
