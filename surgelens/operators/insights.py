"""Further analyses of the clean rides: rankings, episodes, shares,
correlation, variance decomposition and per-entity summaries.

Rankings and run detection run on small aggregates (zone type x hour,
city x zone, zone x hour), never on ride rows, so window partitions stay
bounded by the number of hours or zones rather than by ride counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    BANDS_SIX,
    COMPLETED,
    avg_round,
    cancel_rate_pct,
    flat_fare,
    hour_start,
    mean_exact,
    round_to_double,
    surge_band,
    surge_cancel,
)

SURGE = "surge_multiplier"


def _completed() -> Column:
    return F.col("ride_status") == F.lit(COMPLETED)


def _hour_of_day() -> Column:
    return F.hour("request_timestamp").cast("bigint")


def _mean(s: str = "_s", n: str = "_n") -> Column:
    return mean_exact(F.col(s), F.col(n))


def peak_surge_hours(rides: DataFrame, top: int = 3) -> DataFrame:
    """Per zone type, the ``top`` hours of day with the highest mean
    multiplier (ties to the earlier hour), with rank and the mean (4 dp)."""
    cells = rides.groupBy("zone_type", _hour_of_day().alias("hour_of_day")).agg(
        F.sum(SURGE).alias("_s"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_m", _mean())
    w = Window.partitionBy("zone_type").orderBy(F.desc("_m"), F.asc("hour_of_day"))
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("zone_type", "rank", "hour_of_day", round_to_double(F.col("_m"), 4).alias("avg_surge"))
    )


def top_surge_zones(rides: DataFrame, min_rides: int = 100, top: int = 5) -> DataFrame:
    """Per city, the ``top`` zones by mean multiplier among zones with at
    least ``min_rides`` rides (ties to the smaller zone id)."""
    zones = (
        rides.where(F.col("zone_id").isNotNull())
        .groupBy("city", "zone_id")
        .agg(F.sum(SURGE).alias("_s"), F.count(F.lit(1)).alias("rides"))
        .where(F.col("rides") >= min_rides)
        .withColumn("_m", _mean("_s", "rides"))
    )
    w = Window.partitionBy("city").orderBy(F.desc("_m"), F.asc("zone_id"))
    return (
        zones.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city", "rank", "zone_id", "rides", round_to_double(F.col("_m"), 4).alias("avg_surge"))
    )


def hour_index(ts: Column) -> Column:
    """Whole wall-clock hours since 1970-01-01 00:00, with no time-zone shift."""
    return F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def surge_episodes(rides: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Maximal runs of consecutive clock hours in which a zone's mean
    multiplier is at least ``threshold``.

    Zone-hours are aggregated first; hot hours are numbered per zone and a
    run is a constant ``hour index - row number`` (gaps and islands).
    """
    zh = (
        rides.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id", hour_start("request_timestamp").alias("hour_start"))
        .agg(F.sum(SURGE).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_s") >= F.lit(str(threshold)).cast("decimal(18,6)") * F.col("_n"))
        .withColumn("_m", _mean())
    )
    w = Window.partitionBy("zone_id").orderBy("hour_start")
    runs = zh.withColumn("_run", hour_index(F.col("hour_start")) - F.row_number().over(w))
    return runs.groupBy("zone_id", "_run").agg(
        F.min("hour_start").alias("episode_start"),
        F.max("hour_start").alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("_n").alias("rides"),
        round_to_double(F.max("_m"), 4).alias("peak_avg_surge"),
    ).drop("_run")


def band_share_by_city(rides: DataFrame, bands=BANDS_SIX) -> DataFrame:
    """Per city and six-level band: rides and their share of the city's rides (2 dp)."""
    cells = rides.groupBy("city", surge_band(SURGE, bands).alias("surge_band")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    city_total = F.sum("rides").over(Window.partitionBy("city"))
    return cells.select(
        "city",
        "surge_band",
        "rides",
        round_to_double(mean_exact(F.col("rides") * 100, city_total), 2).alias("share_pct"),
    )


def city_zone_type_surge(rides: DataFrame) -> DataFrame:
    """Per city and zone type: rides, mean multiplier (2 dp), cancel rate (1 dp)."""
    return rides.groupBy("city", "zone_type").agg(
        F.count(F.lit(1)).alias("rides"),
        avg_round(SURGE, 2).alias("avg_surge"),
        cancel_rate_pct().alias("cancel_rate_pct"),
    )


def dsr_surge_correlation(rides: DataFrame, by: str = "zone_type") -> DataFrame:
    """Per group: rides with a demand-supply ratio (``n``) and the Pearson
    correlation of ratio and multiplier over them; NULL for fewer than two
    or a constant variable."""
    x = F.col("dsr").cast("double")
    y = F.when(F.col("dsr").isNotNull(), F.col(SURGE)).cast("double")
    return rides.groupBy(by).agg(
        F.count("dsr").alias("n"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    ).select(
        by,
        "n",
        F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("correlation"),
    )


def wait_time_by_zone_type_hour(rides: DataFrame) -> DataFrame:
    """Per zone type and hour of day: rides, mean and exact median ETA (2 dp).

    Rides are counted per ETA first, so each distinct value is held once.
    """
    eta, n = F.col("driver_eta_min"), F.col("_n")
    values = rides.groupBy("zone_type", _hour_of_day().alias("hour_of_day"), eta).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(eta).alias("_sum")
    )
    median = F.percentile(eta.cast("double"), F.lit(0.5), n)
    return values.groupBy("zone_type", "hour_of_day").agg(
        F.sum(n).alias("rides"),
        round_to_double(mean_exact(F.sum("_sum"), F.sum(F.when(eta.isNotNull(), n))), 2).alias("avg_eta_min"),
        round_to_double(median.cast("decimal(18,6)"), 2).alias("median_eta_min"),
    )


VARIANCE_FACTORS = ["city", "zone_type", "hour_of_day", "vehicle_type"]


def surge_variance_by_factor(rides: DataFrame, factors: Sequence[str] = VARIANCE_FACTORS) -> DataFrame:
    """Share of the multiplier's variance explained by each factor alone
    (eta squared: between-group over total sum of squares).

    One aggregate at the grain of all factors gives counts, sums and sums
    of squares; each factor then re-aggregates that small table, and
    ``SS_between = sum(S_g^2 / n_g) - S^2 / N``, ``SS_total = Q - S^2 / N``
    are evaluated in decimal arithmetic.
    """
    x = F.col(SURGE).cast("decimal(18,6)")
    cols = {f: (_hour_of_day() if f == "hour_of_day" else F.col(f)).alias(f) for f in factors}
    base = rides.groupBy(*cols.values()).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_q")
    )
    total = base.agg(
        F.sum("_n").alias("_N"), F.sum("_s").cast("decimal(18,6)").alias("_S"), F.sum("_q").alias("_Q")
    ).select(
        "_N",
        (F.col("_Q") - F.try_divide(F.col("_S") * F.col("_S"), F.col("_N").cast("decimal(12,0)"))).alias("_sst"),
        F.try_divide(F.col("_S") * F.col("_S"), F.col("_N").cast("decimal(12,0)")).alias("_c"),
    )
    parts = []
    for f in factors:
        g = base.groupBy(f).agg(F.sum("_n").alias("_gn"), F.sum("_s").cast("decimal(18,6)").alias("_gs"))
        g = g.select(F.try_divide(F.col("_gs") * F.col("_gs"), F.col("_gn").cast("decimal(12,0)")).alias("_t"))
        parts.append(g.agg(F.lit(f).alias("factor"), F.count(F.lit(1)).alias("groups"), F.sum("_t").alias("_sg")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    sst, c = total.select("_sst").scalar(), total.select("_c").scalar()
    return out.select(
        "factor",
        "groups",
        F.when(sst != 0, ((F.col("_sg") - c).cast("double") / sst.cast("double"))).alias("eta_squared"),
    )


def vehicle_type_summary(rides: DataFrame) -> DataFrame:
    """Per vehicle type: rides, mean multiplier, cancel rate and completed revenue."""
    return rides.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"),
        avg_round(SURGE, 2).alias("avg_surge"),
        cancel_rate_pct().alias("cancel_rate_pct"),
        round_to_double(F.coalesce(F.sum(F.when(_completed(), F.col("final_fare"))), F.lit(0)), 0).alias(
            "completed_revenue"
        ),
    )


def vehicle_zone_type_summary(rides: DataFrame) -> DataFrame:
    """Per zone type and vehicle type: rides, mean multiplier (2 dp), cancel
    rate (1 dp) and completed revenue (0 dp, 0 if none), to see whether caps
    should differ by vehicle within a zone type."""
    return rides.groupBy("zone_type", "vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"),
        avg_round(SURGE, 2).alias("avg_surge"),
        cancel_rate_pct().alias("cancel_rate_pct"),
        round_to_double(F.coalesce(F.sum(F.when(_completed(), F.col("final_fare"))), F.lit(0)), 0).alias(
            "completed_revenue"
        ),
    )


# Driver ETA bands in minutes: (lower edge, label); each band holds its
# lower edge and stops below the next one.
ETA_BANDS = [(0, "0-3 min"), (3, "3-6 min"), (6, "6-10 min"), (10, "10-15 min"), (15, "15+ min")]


def eta_band(c: str | Column = "driver_eta_min", bands: Sequence[tuple[float, str]] = ETA_BANDS) -> Column:
    """Label of the ETA band holding the value; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for (_, label), (upper, _) in zip(bands[:-1], bands[1:]):
        expr = expr.when(c < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(bands[-1][1]))


def surge_cancel_by_eta_band(rides: DataFrame) -> DataFrame:
    """Per zone type and driver ETA band: rides, mean multiplier (2 dp),
    the share of rides the rider cancelled over a high surge fare and the
    share the rider cancelled for any reason (1 dp each).  If surge
    cancellations stay flat while all rider cancellations climb with the
    wait, the fare is not what drives riders away."""
    rider_cancel = F.col("ride_status") == F.lit("Cancelled_By_Rider")
    per = rides.groupBy("zone_type", eta_band().alias("eta_band")).agg(
        F.count(F.lit(1)).alias("rides"),
        avg_round(SURGE, 2).alias("avg_surge"),
        F.count_if(surge_cancel()).alias("_surge_cancels"),
        F.count_if(rider_cancel).alias("_rider_cancels"),
    )
    return per.select(
        "zone_type",
        "eta_band",
        "rides",
        "avg_surge",
        round_to_double(mean_exact(F.col("_surge_cancels") * 100, F.col("rides")), 1).alias("surge_cancel_pct"),
        round_to_double(mean_exact(F.col("_rider_cancels") * 100, F.col("rides")), 1).alias("rider_cancel_pct"),
    )


def rider_return_after_surge_cancel(rides: DataFrame, days: int = 7) -> DataFrame:
    """Of the riders with a surge cancellation, how many booked again (any
    ride, any status) strictly after one of those cancellations and at most
    ``days`` days later.

    One row: ``riders_with_surge_cancel``, ``riders_returned`` and
    ``pct_returned`` (2 dp).

    No rider's rides are gathered in one place and no pairs of rides are
    formed.  Only surge cancellations, which are few, are reduced to one row per
    rider and calendar day (earliest and latest).  Each such row is laid on its
    own day and the ``days`` days after it, where the rider's rides meet at most
    ``days`` + 1 of them.  A ride counts if it is later than the day's first
    cancellation and no later than ``days`` days after its last: of several
    cancellations on one day, one of the two then has the ride within its limit.
    """
    ts = F.col("request_timestamp")
    known = rides.where(F.col("rider_id").isNotNull() & ts.isNotNull())
    cancel_days = known.where(surge_cancel()).groupBy("rider_id", F.to_date(ts).alias("day")).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("shift")
    reached = cancel_days.select("rider_id", "day", "first", (F.col("last") + F.make_dt_interval(F.lit(days))).alias("limit"), ahead)
    reached = reached.select("rider_id", F.date_add("day", F.col("shift")).alias("day"), "first", "limit")
    later = known.select("rider_id", F.to_date(ts).alias("day"), ts.alias("at")).join(reached, ["rider_id", "day"])
    returned = later.where((F.col("at") > F.col("first")) & (F.col("at") <= F.col("limit"))).select("rider_id")
    # One mark per cancellation day and per return found; a rider returned
    # when any mark says so.
    marks = cancel_days.select("rider_id", F.lit(False).alias("_returned")).unionByName(
        returned.select("rider_id", F.lit(True).alias("_returned"))
    )
    flagged = marks.groupBy("rider_id").agg(F.max("_returned").alias("_returned"))
    n = F.count(F.lit(1))
    back = F.count_if(F.col("_returned"))
    return flagged.agg(
        n.alias("riders_with_surge_cancel"),
        back.alias("riders_returned"),
        round_to_double(mean_exact(back * 100, n), 2).alias("pct_returned"),
    )


def daily_zone_metrics(rides: DataFrame) -> DataFrame:
    """Per zone and request date: rides, completions, cancel rate, completed
    revenue and surge revenue (2 dp, 0 if none) and mean multiplier (4 dp)."""
    done = _completed()
    return rides.groupBy("zone_id", F.to_date("request_timestamp").alias("request_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(done).alias("completed_rides"),
        cancel_rate_pct().alias("cancel_rate_pct"),
        round_to_double(F.coalesce(F.sum(F.when(done, F.col("final_fare"))), F.lit(0)), 2).alias(
            "completed_revenue"
        ),
        round_to_double(
            F.coalesce(F.sum(F.when(done, F.col("final_fare") - flat_fare())), F.lit(0)), 2
        ).alias("surge_revenue"),
        avg_round(SURGE, 4).alias("avg_surge"),
    )


def rider_surge_exposure(rides: DataFrame, min_cancels: int = 2) -> DataFrame:
    """Per rider: rides, completions, surged rides, mean multiplier (4 dp),
    surge cancellations, completed spend (2 dp) and the churn-risk flag.

    Partial aggregation on the map side keeps heavy riders (hundreds of
    rides) from concentrating rows in one task.
    """
    done = _completed()
    return (
        rides.where(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(done).alias("completed_rides"),
            F.count_if(F.col(SURGE) > 1).alias("surged_rides"),
            avg_round(SURGE, 4).alias("avg_surge"),
            F.count_if(surge_cancel()).alias("surge_cancels"),
            round_to_double(F.coalesce(F.sum(F.when(done, F.col("final_fare"))), F.lit(0)), 2).alias(
                "completed_spend"
            ),
        )
        .withColumn("at_risk", F.col("surge_cancels") >= min_cancels)
    )


def driver_surge_earnings(rides: DataFrame) -> DataFrame:
    """Per driver, completed rides only: rides, fare revenue, the part surge
    added (fare minus flat fare) and its share (2 dp each)."""
    done = rides.where(_completed() & F.col("driver_id").isNotNull())
    sums = done.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("completed_rides"),
        F.sum("final_fare").alias("_rev"),
        F.sum(F.col("final_fare") - flat_fare()).alias("_surge"),
    )
    return sums.select(
        "driver_id",
        "completed_rides",
        round_to_double(F.col("_rev"), 2).alias("revenue"),
        round_to_double(F.col("_surge"), 2).alias("surge_revenue"),
        round_to_double(
            F.try_divide((F.col("_surge") * 100).cast("decimal(30,12)"), F.col("_rev").cast("decimal(24,6)")), 2
        ).alias("surge_share_pct"),
    )


def zone_dim_conformance(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Ride zone attributes that disagree with the zone list.

    Rides are grouped by (zone_id, city, zone_name, zone_type) first; each
    group is compared with the zone row of its id: 'unknown_zone' when there
    is none (a NULL id included), 'mismatch' when any attribute differs
    (exact text; NULL never equals a value).
    """
    keys = ["zone_id", "city", "zone_name", "zone_type"]
    groups = rides.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rides"))
    dim = zones.select(
        F.col("zone_id").alias("_zid"),
        F.col("city").alias("_city"),
        F.col("zone_name").alias("_name"),
        F.col("zone_type").alias("_type"),
    )
    joined = groups.join(dim, groups["zone_id"] == dim["_zid"], "left")

    def same(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    issue = F.when(F.col("_zid").isNull(), F.lit("unknown_zone")).when(
        ~(same("city", "_city") & same("zone_name", "_name") & same("zone_type", "_type")), F.lit("mismatch")
    )
    return joined.select(*keys, issue.alias("issue"), "n_rides").where(F.col("issue").isNotNull())
