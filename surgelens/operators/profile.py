"""Profiling and data-quality reports on the raw and cleaned tables.

Each report is one or a few aggregates over the table it inspects; reports
that need a shuffle (repeated keys, distinct tokens) shuffle only the one
column they group on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    DIGITS_ONLY,
    TIMESTAMP_SHAPE,
    UNSIGNED_DECIMAL,
    guarded_decimal,
    is_blank_only,
    is_missing,
)
from surgelens.operators.clean import OUTLIER_COLUMNS

# Columns whose missing values the raw profile counts, with report names.
PROFILE_MISSING = {
    "distance_km": "null_distance",
    "driver_eta_min": "null_eta",
    "weather_flag": "null_weather",
    "payment_mode": "null_payment",
    "vehicle_type": "null_vehicle",
}


def missing_counts(raw: DataFrame, cols: dict[str, str] = PROFILE_MISSING) -> DataFrame:
    """One row counting values that are NULL or exactly ''."""
    return raw.agg(*[F.count_if(is_missing(c)).alias(name) for c, name in cols.items()])


def missing_by_column(raw: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``missing`` (NULL or ''), ``blank_only`` (only
    spaces, tabs or line breaks) and ``rows``.  One pass over the table."""
    cols = list(cols or raw.columns)
    wide = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.count_if(is_blank_only(c)).alias(f"_b{i}") for i, c in enumerate(cols)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_m{i}").alias("missing"),
                F.col(f"_b{i}").alias("blank_only"),
                F.col("_rows").alias("rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(cells))


def duplicate_keys(df: DataFrame, key: str = "ride_id") -> DataFrame:
    """Key values occurring in two or more rows, with their count ``n``.
    All NULL keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Primary-key report: key values that are NULL or repeated, with ``n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col(key).isNull())


def invalid_tokens(raw: DataFrame, col: str = "surge_multiplier", pattern: str = UNSIGNED_DECIMAL) -> DataFrame:
    """Distinct non-NULL values of ``col`` that do not match ``pattern``
    ('' included; case and spaces distinguish values)."""
    c = F.col(col)
    return raw.where(c.isNotNull() & ~c.rlike(pattern)).select(col).distinct()


def numeric_range(raw: DataFrame, col: str = "distance_km") -> DataFrame:
    """Smallest and largest value among well-formed unsigned decimals (zero
    included), compared as numbers; NULL when none qualifies."""
    value = guarded_decimal(col)
    return raw.agg(F.min(value).alias("min_distance"), F.max(value).alias("max_distance"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows, unchanged; the first ``n`` by ``order_by`` when a
    repeatable preview is wanted (a per-partition top-n, no global sort)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def profile_raw(raw: DataFrame) -> DataFrame:
    """The raw table in one row: size, missing values, repeated ride ids,
    distinct invalid multiplier tokens and the well-formed distance range.

    Three small jobs, the last two as scalar subqueries of the first: a
    column-pruned pass with no shuffle, a shuffle of ride_id alone, and a
    shuffle of the few invalid multiplier tokens.
    """
    value = guarded_decimal("distance_km")
    basic = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_missing(c)).alias(name) for c, name in PROFILE_MISSING.items()],
        F.min(value).alias("min_distance"),
        F.max(value).alias("max_distance"),
    )
    repeated = duplicate_keys(raw.select("ride_id")).select(F.count(F.lit(1))).scalar()
    tokens = invalid_tokens(raw).select(F.count(F.lit(1))).scalar()
    return basic.select(
        "total_rows",
        *PROFILE_MISSING.values(),
        repeated.alias("repeated_ride_ids"),
        tokens.alias("invalid_surge_tokens"),
        "min_distance",
        "max_distance",
    )


def null_audit(rides: DataFrame) -> DataFrame:
    """NULL counts of the core columns, taken after outlier nulling."""
    cols = {
        "distance_km": "null_distance",
        "final_fare": "null_fare",
        "surge_multiplier": "null_surge",
        "driver_eta_min": "null_eta",
        "request_timestamp": "null_timestamp",
    }
    return rides.agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(n) for c, n in cols.items()]
    )


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """``stage, row_count`` for each named stage."""
    parts = [df.agg(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("row_count")) for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bounds_report(bounds: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """The one-row output of ``iqr_bounds`` as one row per column, in doubles."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{c}_{s}").cast("double").alias(a) for s, a in
                  (("q1", "q1"), ("q3", "q3"), ("iqr", "iqr"), ("lower", "lower_bound"), ("upper", "upper_bound"))],
            )
            for c in cols
        ]
    )
    return bounds.select(F.inline(cells))


def medians_report(medians: DataFrame) -> DataFrame:
    """Zone-type medians as reported: zone_type, rows, med_distance, med_eta."""
    return medians.select(
        "zone_type",
        "rows",
        F.col("med_distance_km").cast("double").alias("med_distance"),
        F.col("med_driver_eta_min").cast("double").alias("med_eta"),
    )


# Validity rules of the quarantine: column -> condition that makes a
# non-missing value invalid.
def _invalid_rules():
    def present(c):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    def unsigned(c):
        return F.col(c).rlike(UNSIGNED_DECIMAL)

    return {
        "distance_km": present("distance_km")
        & ~(unsigned("distance_km") & F.col("distance_km").rlike("[1-9]")),
        "driver_eta_min": present("driver_eta_min") & ~unsigned("driver_eta_min"),
        "drivers_online_zone": present("drivers_online_zone") & ~F.col("drivers_online_zone").rlike(DIGITS_ONLY),
        "final_fare": present("final_fare") & ~unsigned("final_fare"),
        "request_timestamp": present("request_timestamp") & ~F.col("request_timestamp").rlike(TIMESTAMP_SHAPE),
        "ride_id": F.col("ride_id").isNull(),
        "surge_multiplier": present("surge_multiplier") & ~unsigned("surge_multiplier"),
    }


def bad_columns(raw: DataFrame) -> DataFrame:
    """Raw rows with ``bad_columns``: the ascending list of columns whose
    value is invalid (empty when the row is fine).  NULL and '' are missing,
    not invalid, except a NULL ride_id."""
    rules = _invalid_rules()
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]))
    return raw.withColumn("bad_columns", names)


def quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (quarantined rows with ``bad_columns``, other rows
    unchanged).  Row-local: no shuffle."""
    flagged = bad_columns(raw)
    bad = flagged.where(F.size("bad_columns") > 0)
    good = flagged.where(F.size("bad_columns") == 0).drop("bad_columns")
    return bad, good
