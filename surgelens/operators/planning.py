"""Decisions drawn from the rides: surge caps, where to place drivers, which
surges are structural, and what a cap for frequent riders would cost.

Rides are summed per value, zone and hour before anything is compared, so
windows only ever run over multipliers, zones or hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgelens.functions.expressions import COMPLETED, flat_fare, hour_start, round_to_double, surge_cancel
from surgelens.operators.insights import hour_index
from surgelens.operators.sizing import broadcast_if_small

SURGE = "surge_multiplier"


def _completed() -> Column:
    return F.col("ride_status") == F.lit(COMPLETED)


def _cancelled() -> Column:
    return F.col("ride_status") != F.lit(COMPLETED)


def _day_of_week(ts: str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def recommend_surge_caps(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone type, the multiplier above which surge adds a larger share of
    the cancellations than of the revenue.

    Of all multipliers c charged, the cap is the one with the largest lead of
    the revenue share up to c over the cancellation share up to c; the lowest
    of equals.  The type of a ride is that of its zone in ``zones``.  Types
    without revenue or without cancellations get no cap.
    """
    typed = rides.join(broadcast_if_small(zones.where("zone_type IS NOT NULL").select("zone_id", F.col("zone_type").alias("_type"))), "zone_id")
    values = typed.groupBy(F.col("_type").alias("zone_type"), SURGE).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(_completed(), F.col("final_fare"))), F.lit(0)).cast("decimal(24,6)").alias("revenue"),
        F.count_if(_cancelled()).cast("decimal(12,0)").alias("cancels"),
    )
    whole = Window.partitionBy("zone_type")
    upto = whole.orderBy(SURGE)
    total = lambda c, kind: F.sum(c).over(whole).cast(kind).alias(f"all_{c}")
    below = lambda c, kind: F.sum(c).over(upto).cast(kind).alias(f"{c}_below")
    shares = values.select(
        "zone_type", SURGE, "n", *(f(c, k) for c, k in (("revenue", "decimal(24,6)"), ("cancels", "decimal(12,0)")) for f in (total, below))
    )
    # R(c) - C(c) times both totals, so that nothing is divided.
    lead = F.col("revenue_below") * F.col("all_cancels") - F.col("cancels_below") * F.col("all_revenue")
    best = shares.groupBy("zone_type").agg(
        F.sum("n").alias("rides"),
        F.max(F.struct(lead.alias("lead"), (-F.col(SURGE)).alias("lowest"), "revenue_below", "cancels_below", "all_revenue", "all_cancels")).alias("b"),
    )
    known = (F.col("b.all_revenue") > 0) & (F.col("b.all_cancels") > 0)
    above = lambda c: F.when(known, round_to_double(F.try_divide((F.col(f"b.all_{c}") - F.col(f"b.{c}_below")) * 100, F.col(f"b.all_{c}")), 1))
    return best.select(
        "zone_type",
        "rides",
        F.when(known, -F.col("b.lowest")).cast("double").alias("recommended_cap"),
        above("revenue").alias("revenue_above_pct"),
        above("cancels").alias("cancels_above_pct"),
    )


def driver_deployment_plan(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Which zones send drivers to which, for every hour of the week and city.

    A zone's gap is its mean number of open requests less drivers online,
    rounded half away from zero.  Spare drivers, of the zones with the largest
    surplus first, take the lacking places, of the zones with the largest lack
    first; equals go by zone_id.  Places left over have no ``from_zone``: there
    a bonus must attract more drivers.

    Zones are laid out one after another on a line of drivers and on a line of
    places.  Both lines are cut wherever either side changes zone, and each
    piece is one move, so no zone is paired with zones it does not meet.
    """
    cities = zones.where("city IS NOT NULL").select("zone_id", F.col("city").alias("_city"))
    seen = rides.where("open_requests_zone IS NOT NULL AND drivers_online_zone IS NOT NULL")
    slot = [_day_of_week("request_timestamp").alias("day_of_week"), F.hour("request_timestamp").cast("bigint").alias("hour_of_day")]
    lack = F.sum(F.col("open_requests_zone").cast("long") - F.col("drivers_online_zone"))
    gaps = seen.groupBy("zone_id", *slot).agg(lack.alias("_s"), F.count(F.lit(1)).alias("_n"))
    # Half away from zero, in whole numbers.
    size = F.expr("(2 * abs(_s) + _n) div (2 * _n)")
    gaps = gaps.join(broadcast_if_small(cities), "zone_id").select(
        F.col("_city").alias("city"), "day_of_week", "hour_of_day", "zone_id", (F.col("_s") > 0).alias("lacks"), size.alias("size")
    ).where("size > 0")

    place = ["city", "day_of_week", "hour_of_day"]
    line = Window.partitionBy(*place, "lacks").orderBy(F.desc("size"), "zone_id")
    laid = gaps.withColumn("end", F.sum("size").over(line))
    zone = F.struct("zone_id")
    starts = laid.select(
        *place,
        (F.col("end") - F.col("size")).alias("at"),
        F.when(~F.col("lacks"), zone).alias("giver"),
        F.when(F.col("lacks"), zone).alias("taker"),
    )
    # Where a line ends, an empty zone begins.
    nobody = F.struct(F.lit(None).cast("string").alias("zone_id"))
    ends = laid.groupBy(*place, "lacks").agg(F.sum("size").alias("at"))
    ends = ends.select(*place, "at", F.when(~F.col("lacks"), nobody).alias("giver"), F.when(F.col("lacks"), nobody).alias("taker"))
    cuts = starts.unionByName(ends).groupBy(*place, "at").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    along = Window.partitionBy(*place).orderBy("at")
    moves = cuts.select(
        *place,
        F.last("giver", ignorenulls=True).over(along)["zone_id"].alias("from_zone"),
        F.last("taker", ignorenulls=True).over(along)["zone_id"].alias("to_zone"),
        (F.lead("at").over(along) - F.col("at")).alias("drivers"),
    )
    # A place taken by nobody on one cut after another is one row.
    return moves.where("to_zone IS NOT NULL AND drivers > 0").groupBy(*place, "from_zone", "to_zone").agg(F.sum("drivers").alias("drivers"))


def surge_persistence(rides: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Per zone and hour of the week with surge: how often it recurs there and
    how long the runs of surging hours are that it belongs to.

    An hour surges if the mean multiplier of its rides is above ``threshold``.
    A run ends with an hour that does not surge or has no rides.
    """
    hours = rides.where("zone_id IS NOT NULL").groupBy("zone_id", hour_start("request_timestamp").alias("hour_start")).agg(
        (F.sum(SURGE) > F.lit(str(threshold)).cast("decimal(18,6)") * F.count(F.lit(1))).alias("surges")
    )
    index = hour_index(F.col("hour_start"))
    within = Window.partitionBy("zone_id", "surges").orderBy("hour_start")
    runs = hours.withColumn("run", index - F.row_number().over(within))
    runs = runs.withColumn("length", F.when(F.col("surges"), F.count(F.lit(1)).over(Window.partitionBy("zone_id", "surges", "run"))))
    slots = runs.groupBy("zone_id", _day_of_week("hour_start").alias("day_of_week"), F.hour("hour_start").cast("bigint").alias("hour_of_day"))
    return slots.agg(
        F.count(F.lit(1)).alias("hours_seen"),
        F.count("length").alias("hours_surged"),
        (F.count("length") * 100 / F.count(F.lit(1))).alias("recurrence_pct"),
        F.avg("length").alias("avg_run_hours"),
        F.max("length").alias("max_run_hours"),
    ).where("hours_surged > 0")


def surge_shield(rides: DataFrame, min_rides: int = 50, cap: float = 1.3) -> DataFrame:
    """Per rider with at least ``min_rides`` rides: what a cap on their
    multiplier would have cost, and the surge cancellations above the cap.

    A ride above the cap counts at its flat fare times the cap.
    """
    limit = F.lit(str(cap)).cast("decimal(9,6)")
    above = F.col(SURGE) > limit
    capped = _completed() & above
    fares = lambda condition, fare: F.coalesce(F.sum(F.when(condition, fare)), F.lit(0)).cast("double")
    return rides.where("rider_id IS NOT NULL").groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(capped).alias("capped_rides"),
        fares(_completed(), F.col("final_fare")).alias("completed_revenue"),
        (fares(_completed() & ~above, F.col("final_fare")) + fares(capped, flat_fare()) * float(cap)).alias("shielded_revenue"),
        F.count_if(surge_cancel() & above).alias("surge_cancels_above_cap"),
    ).where(F.col("rides") >= min_rides)


def mischarged_rides(typed: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Rides whose fare differs from base fare times multiplier by more than
    ``tolerance``; takes typed rides, in which outlier fares still stand."""
    expected = F.col("base_fare") * F.col(SURGE)
    over = F.col("final_fare") - expected
    return typed.where(F.abs(over) > F.lit(tolerance).cast("decimal(9,6)")).select(
        "ride_id",
        "rider_id",
        "ride_status",
        expected.cast("double").alias("expected_fare"),
        F.col("final_fare").cast("double").alias("final_fare"),
        over.cast("double").alias("overcharge"),
    )
