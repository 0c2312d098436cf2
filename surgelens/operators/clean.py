"""Cleaning: raw text rides to the typed, deduplicated, outlier-free fact table.

The steps, in the order their results depend on each other:

1. ``dedupe_rides``  - drop NULL ids, keep one row per ``ride_id``.
2. ``cast_rides``    - validated text-to-type casts.
3. ``iqr_bounds``    - exact interpolated quartiles over the typed rows.
4. ``null_outliers`` - values strictly outside the bounds become NULL (the
   row stays); ETA's lower bound is floored at 0; zero distances become NULL.
5. ``group_medians`` / ``impute_group_median`` - NULL distance and ETA take
   the exact median of their zone type, computed after step 4 and over rows
   that step 6 later removes.
6. ``drop_incomplete`` - rows without fare, multiplier or timestamp go.

Steps 3 and 5 are one aggregate each (all columns at once), and their few
result rows are attached by joins that adaptive execution turns into
broadcasts, so the ride rows are never sorted or shuffled for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import (
    guarded_decimal,
    guarded_digits_int,
    guarded_timestamp,
    strict_decimal,
    strict_int,
)
from surgelens.operators.sizing import broadcast_if_small
from surgelens.schemas import RAW_COLUMNS

# Columns whose outliers are nulled, and lower-bound floors per column.
OUTLIER_COLUMNS = ["distance_km", "final_fare", "driver_eta_min"]
OUTLIER_FLOORS = {"driver_eta_min": 0}
# Columns filled with their zone-type median.
IMPUTED_COLUMNS = ["distance_km", "driver_eta_min"]
# Rows missing any of these cannot be analysed and are removed.
REQUIRED_COLUMNS = ["final_fare", "surge_multiplier", "request_timestamp"]

QUARTILE_TYPE = "decimal(20,8)"
MEDIAN_TYPE = "decimal(18,6)"


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep one whole row per non-NULL ``key``: the row that sorts first by
    ``order`` (each column ascending, NULLs last), then by the remaining
    columns the same way.

    Built as an aggregate, ``min`` over a struct of the row, rather than a
    window: the aggregate is combined map-side, so however many copies one
    key has (a third of all rows, say), each map task sends at most one row
    for it through the shuffle and no reducer ever holds the whole group.
    Each column is preceded in the struct by its NULL flag, which puts NULLs
    last.  The grouping leads with a 64-bit hash of the key so the sort's
    fixed-width prefix separates rows even when ids share a long common
    prefix ('R1000000...').
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = []
    for i, c in enumerate(order + rest):
        fields += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.xxhash64(F.col(key)).alias("_key_hash"), F.col(key))
        .agg(F.min(F.struct(*fields)).alias("_row"))
        .select(*[F.col(key) if c == key else F.col("_row")[c].alias(c) for c in df.columns])
    )


# Most repeated keys (hashes of 8 bytes) that are broadcast.
REPEATED_KEY_LIMIT = 4_000_000


def repeated_keys(raw: DataFrame, key: str = "ride_id") -> DataFrame:
    """(_key_hash): 64-bit hashes of the keys that more than one row has."""
    hashes = raw.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_key_hash"))
    return hashes.agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key_hash")


def dedupe_rides(raw: DataFrame, key: str = "ride_id", repeated: DataFrame | None = None) -> DataFrame:
    """Drop rows with a NULL key and keep one whole row per key.

    Which copy survives is fixed by ordering the other columns ascending,
    NULLs last, so a re-run keeps the same row (see :func:`first_per_key`
    for why this is an aggregate and not a window).

    With ``repeated``, the stored :func:`repeated_keys`, only rows whose key
    occurs again are sorted and shuffled.  All others pass where they are read.
    """
    if repeated is None or repeated.limit(REPEATED_KEY_LIMIT + 1).count() > REPEATED_KEY_LIMIT:
        return first_per_key(raw, key, [])
    again = F.xxhash64(raw[key]) == repeated["_key_hash"]
    single = raw.where(F.col(key).isNotNull()).join(F.broadcast(repeated), again, "left_anti")
    copies = raw.join(F.broadcast(repeated), again, "left_semi")
    return single.unionByName(first_per_key(copies, key, []))


def cast_columns(raw: DataFrame, strict: bool = True) -> list[Column]:
    """Typed fact columns from the raw text columns, in export order.

    * request_timestamp: parsed only when shaped ``yyyy-MM-dd HH:mm:ss``.
    * distance_km: unsigned decimal above 0.
    * drivers_online_zone: ASCII digits only.
    * surge_multiplier, final_fare, driver_eta_min: unsigned decimal, 0 allowed.
    * duration_min, dsr, base_fare, open_requests_zone: plain casts; a value
      that is no number fails the job unless ``strict`` is False.
    * the other 13 text columns are copied unchanged.
    """
    rules = {
        "request_timestamp": guarded_timestamp("request_timestamp", strict),
        "distance_km": guarded_decimal("distance_km", positive=True),
        "duration_min": strict_decimal("duration_min", strict),
        "drivers_online_zone": guarded_digits_int("drivers_online_zone"),
        "open_requests_zone": strict_int("open_requests_zone", strict),
        "dsr": strict_decimal("dsr", strict),
        "surge_multiplier": guarded_decimal("surge_multiplier"),
        "base_fare": strict_decimal("base_fare", strict),
        "final_fare": guarded_decimal("final_fare"),
        "driver_eta_min": guarded_decimal("driver_eta_min"),
    }
    return [rules[c].alias(c) if c in rules else F.col(c) for c in RAW_COLUMNS]


def cast_rides(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Turn raw text rows into the typed fact schema (see :func:`cast_columns`)."""
    return raw.select(*cast_columns(raw, strict))


def typed_rides(raw: DataFrame, strict: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """Deduplicated and typed rides (``repeated``: see :func:`dedupe_rides`)."""
    return cast_rides(dedupe_rides(raw, repeated=repeated), strict)


def value_counts(rides: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """(by, _column, _value, _n): how often each value of each column occurs."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in cols]))
    rows = rides.select(*(by or []), values.alias("_v")).select(*(by or []), "_v.*")
    return rows.groupBy(*(by or []), "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))


def value_of(col: str):
    """The counted value where it belongs to ``col``."""
    return F.when(F.col("_column") == F.lit(col), F.col("_value"))


def iqr_bounds(
    rides: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    k: float = 1.5,
    floors: dict[str, float] | None = None,
) -> DataFrame:
    """One row with ``<col>_q1, _q3, _iqr, _lower, _upper`` for each column.

    Quartiles are the exact interpolated 25th and 75th percentiles of the
    non-NULL values.  Rows are counted per value first, so each distinct
    value reaches the last task once, however many tasks saw it.  Quartiles
    are held as decimal(20,8) so the bounds are exact decimal arithmetic.  A
    column without values has only NULL bounds.
    """
    floors = OUTLIER_FLOORS if floors is None else floors
    quartiles = value_counts(rides, cols).agg(
        *[F.percentile(value_of(c), F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias(c) for c in cols]
    )
    out = []
    factor = F.lit(str(k)).cast("decimal(10,4)")
    for c in cols:
        q1 = F.col(c)[0].cast(QUARTILE_TYPE)
        q3 = F.col(c)[1].cast(QUARTILE_TYPE)
        iqr = q3 - q1
        lower = q1 - factor * iqr
        if c in floors:
            lower = F.when(lower.isNotNull(), F.greatest(F.lit(floors[c]).cast(QUARTILE_TYPE), lower))
        out += [
            q1.alias(f"{c}_q1"),
            q3.alias(f"{c}_q3"),
            iqr.alias(f"{c}_iqr"),
            lower.alias(f"{c}_lower"),
            (q3 + factor * iqr).alias(f"{c}_upper"),
        ]
    return quartiles.select(*out)


def null_outliers(rides: DataFrame, bounds: DataFrame, cols: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    """Set values strictly outside their bounds to NULL; rows are kept.

    ``bounds`` is the single row of :func:`iqr_bounds`.  It enters as one
    scalar subquery (a struct of all bounds), which Spark computes once and
    reuses wherever the result is read.  Values on a bound stay.
    """
    names = [f"{c}_{side}" for c in cols for side in ("lower", "upper")]
    with_bounds = rides.withColumn("_bounds", bounds.select(F.struct(*names)).scalar())
    b = F.col("_bounds")
    fixed = {
        c: F.when((F.col(c) < b[f"{c}_lower"]) | (F.col(c) > b[f"{c}_upper"]), F.lit(None))
        .otherwise(F.col(c))
        .cast(rides.schema[c].dataType)
        .alias(c)
        for c in cols
    }
    return with_bounds.select(*[fixed.get(c, F.col(c)) for c in rides.columns])


def null_zero(rides: DataFrame, col: str = "distance_km") -> DataFrame:
    """A zero is a sensor fault: it becomes NULL."""
    return rides.withColumn(col, F.when(F.col(col) != 0, F.col(col)))


def group_medians(rides: DataFrame, cols: list[str] = IMPUTED_COLUMNS, by: str = "zone_type") -> DataFrame:
    """Per group: ``rows`` and the exact interpolated median of each column.

    NULL group values form their own group here; :func:`impute_group_median`
    never matches it.  Rows are counted per group and value first.
    """
    return value_counts(rides, cols, [by]).groupBy(by).agg(
        F.sum(F.when(F.col("_column") == F.lit(cols[0]), F.col("_n"))).alias("rows"),
        *[F.percentile(value_of(c), F.lit(0.5), F.col("_n")).alias(f"med_{c}") for c in cols],
    )


def impute_group_median(
    rides: DataFrame,
    medians: DataFrame | None = None,
    cols: list[str] = IMPUTED_COLUMNS,
    by: str = "zone_type",
) -> DataFrame:
    """Fill NULLs with the median of the row's group (plain equality, so a
    NULL group, or a group without values, stays NULL).

    The medians table has one row per distinct group value.  It is
    broadcast when a row count shows it is small, which it is for zone
    types, so the rides are never shuffled on a handful of keys; otherwise
    the join stays a shuffle join with skew splitting.
    """
    if medians is None:
        medians = group_medians(rides, cols, by)
    med = medians.select(
        F.col(by).alias("_group"),
        *[F.col(f"med_{c}").cast(MEDIAN_TYPE).alias(f"_med_{c}") for c in cols],
    )
    joined = rides.join(broadcast_if_small(med), rides[by] == med["_group"], "left")
    out = [
        F.coalesce(F.col(c), F.col(f"_med_{c}")).cast(rides.schema[c].dataType).alias(c) if c in cols else rides[c]
        for c in rides.columns
    ]
    return joined.select(*out)


def drop_incomplete(rides: DataFrame, cols: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Remove rows missing any of the required columns."""
    return rides.dropna(how="any", subset=cols)


@dataclass
class CleaningStages:
    """The intermediate tables of the cleaning job, built lazily from raw rides.

    ``typed`` is read by three branches (bounds, nulling, medians) whose
    column pruning differs, so Spark cannot share one scan and sort between
    them.  Jobs that need several stages pass ``typed_table``: the typed
    rows already written to storage, which every branch then reads.
    """

    raw: DataFrame | None
    strict: bool = True
    typed_table: DataFrame | None = None

    @cached_property
    def typed(self) -> DataFrame:
        if self.typed_table is not None:
            return self.typed_table
        return typed_rides(self.raw, self.strict)

    @cached_property
    def bounds(self) -> DataFrame:
        return iqr_bounds(self.typed)

    @cached_property
    def outliers_nulled(self) -> DataFrame:
        return null_zero(null_outliers(self.typed, self.bounds))

    @cached_property
    def medians(self) -> DataFrame:
        return group_medians(self.outliers_nulled)

    @cached_property
    def imputed(self) -> DataFrame:
        return impute_group_median(self.outliers_nulled, self.medians)

    @cached_property
    def clean(self) -> DataFrame:
        return drop_incomplete(self.imputed)

    @cached_property
    def dated(self) -> DataFrame:
        return self.clean.withColumn("request_date", F.to_date("request_timestamp"))


def clean_rides(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The whole cleaning job: dedupe, cast, null outliers, impute, drop."""
    return CleaningStages(raw, strict).clean
