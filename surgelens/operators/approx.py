"""Approximate aggregates for very large inputs.

Each uses a mergeable sketch that Spark combines partially on the map side
(quantile summaries, HyperLogLog++), so memory per group is bounded by the
sketch size, not by the number of rows or distinct values.  Rank error of
the quantile sketches is ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import surge_cancel
from surgelens.operators.clean import OUTLIER_COLUMNS, OUTLIER_FLOORS

DEFAULT_ACCURACY = 10_000


def approx_iqr_bounds(
    rides: DataFrame,
    cols: Sequence[str] = OUTLIER_COLUMNS,
    k: float = 1.5,
    floors: dict[str, float] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per column: approximate q1 and q3 and the bounds derived
    exactly from them (lower bound floored where ``floors`` says)."""
    floors = OUTLIER_FLOORS if floors is None else floors
    qs = rides.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(c)
            for c in cols
        ]
    )
    rows = []
    for c in cols:
        q1, q3 = F.col(c)[0], F.col(c)[1]
        iqr = q3 - q1
        lower = q1 - F.lit(k) * iqr
        if c in floors:
            lower = F.when(lower.isNotNull(), F.greatest(F.lit(float(floors[c])), lower))
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                q1.alias("q1"),
                q3.alias("q3"),
                iqr.alias("iqr"),
                lower.alias("lower_bound"),
                (q3 + F.lit(k) * iqr).alias("upper_bound"),
            )
        )
    return qs.select(F.inline(F.array(*rows)))


def approx_median(col: str, accuracy: int = DEFAULT_ACCURACY):
    """Aggregate: approximate continuous median.

    ``percentile_approx(x, q)`` returns the order statistic at index
    ``ceil(q * n) - 1``; at q = 0.5 and just above it that is the lower and
    the upper middle value, so their mean is the interpolated median, exact
    while the sketch holds every value and within its rank error beyond.
    """
    x = F.col(col).cast("double")
    both = F.percentile_approx(x, [0.5, 0.5 + 1e-9], accuracy)
    return (both[0] + both[1]) / 2


def approx_group_medians(
    rides: DataFrame, cols: Sequence[str] = ("distance_km", "driver_eta_min"), by: str = "zone_type",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: rows and approximate medians of each column."""
    names = {"distance_km": "med_distance", "driver_eta_min": "med_eta"}
    return rides.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[approx_median(c, accuracy).alias(names.get(c, f"med_{c}")) for c in cols],
    )


def approx_distinct(rides: DataFrame, col: str = "rider_id", by: str = "city", rsd: float = 0.01) -> DataFrame:
    """Per group: estimated number of distinct non-NULL values (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return rides.groupBy(by).agg(F.approx_count_distinct(col, rsd).cast("double").alias("riders_approx"))


def approx_quantiles(
    rides: DataFrame,
    col: str = "surge_multiplier",
    by: str = "zone_id",
    fractions: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per non-NULL group: rows and approximate quantiles ``p50, p90, p99``."""
    q = F.percentile_approx(F.col(col).cast("double"), list(fractions), accuracy)
    out = (
        rides.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"), approx_median(col, accuracy).alias("_mid"))
    )
    cells = [
        (F.col("_mid") if f == 0.5 else F.col("_q")[i]).alias(f"p{round(f * 100):02d}")
        for i, f in enumerate(fractions)
    ]
    return out.select(by, "rides", *cells)


def top_surge_cancel_riders(rides: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` riders with the most surge cancellations and their counts.

    One pass with map-side partial counts per rider, then a per-partition
    top-k merged into the final top-k (no global sort).  The counts are
    exact, which is within any overestimate bound of a frequency sketch;
    ties at the cut are broken by rider id.
    """
    counts = (
        rides.where(surge_cancel() & F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(F.count(F.lit(1)).alias("est_cancels"))
    )
    return counts.orderBy(F.desc("est_cancels"), F.asc("rider_id")).limit(k)
