"""Jobs that land, load, profile and clean the tables, with SQL restatements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgelens.operators import profile
from surgelens.operators.clean import CleaningStages
from surgelens.operators.supply import supply_snapshot_quality as snapshot_quality
from surgelens.plans.duck_sql import CLEAN_CTES, TIMESTAMP_RE, UNSIGNED_DECIMAL_RE, over_clean
from surgelens.plans.inputs import build_stages, cleaning, supply_of, tables_root, zones_of
from surgelens.schemas import (
    DATED_FACT_SCHEMA,
    FACT_SCHEMA,
    FACT_TABLE,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RAW_TABLE,
    SUPPLY_SCHEMA,
    SUPPLY_TABLE,
    ZONES_SCHEMA,
    ZONES_TABLE,
)
from surgelens.sources.releases import commit, land, new_folder, publish, published
from surgelens.sources.tables import raw_rides, read_raw_rides, read_supply, table_path
from surgelens.sources.writers import export_fact_csv, read_fact_csv, write_table

_FACT_COLUMNS = ", ".join(RAW_COLUMNS)


class PrimaryKeyViolation(ValueError):
    """A table's primary key is NULL or repeated."""


# ------------------------------------------------------------------ landing


def land_raw_files(spark: SparkSession, source: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Land the raw ride export files below ``source`` that the staging table
    below ``root`` lacks; returns the whole table.

    All 23 columns stay text, values untouched.  Run again, also after a stop,
    it leaves every file's rows in the table once.
    """
    release = land(spark, root, RAW_TABLE, source, lambda files: read_raw_rides(spark, files, fmt))
    return published(spark, root, RAW_TABLE, RAW_SCHEMA, release)


def land_raw_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table of raw rides after landing the folder's new files."""
    return land_raw_files(spark, table_path(tables_dir, RAW_TABLE), tables_root(spark, tables_dir))


LAND_RAW_RIDES_SQL = f"SELECT {_FACT_COLUMNS} FROM stg_rides_raw"


def _checked_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = zones_of(spark, tables_dir)
    if profile.key_violations(zones, "zone_id").limit(1).count() > 0:
        raise PrimaryKeyViolation("zones_dim: zone_id is NULL or repeated")
    return zones


def load_zones_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone table, replaced by the given zone list after checking its
    primary key; fails on a NULL or repeated zone_id and writes nothing then."""
    root = tables_root(spark, tables_dir)
    return published(spark, root, ZONES_TABLE, ZONES_SCHEMA, publish(spark, root, {ZONES_TABLE: _checked_zones(spark, tables_dir)}))


LOAD_ZONES_DIM_SQL = "SELECT zone_id, zone_name, city, zone_type FROM zones_dim"


def load_supply_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supply table after landing the folder's new snapshot files, every
    row with its declared types."""
    root = tables_root(spark, tables_dir)
    release = land(spark, root, SUPPLY_TABLE, table_path(tables_dir, SUPPLY_TABLE), lambda files: read_supply(spark, files))
    return published(spark, root, SUPPLY_TABLE, SUPPLY_SCHEMA, release)


LOAD_SUPPLY_SNAPSHOTS_SQL = (
    "SELECT zone_id, snapshot_time, drivers_online, drivers_on_trip, drivers_idle FROM driver_supply_snapshot"
)


# ------------------------------------------------------------------ cleaning


def build_typed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per ride id, with validated casts."""
    return cleaning(spark, tables_dir).typed


BUILD_TYPED_RIDES_SQL = CLEAN_CTES + f"SELECT {_FACT_COLUMNS} FROM typed"


def fact_reports(stages: CleaningStages) -> dict[str, DataFrame]:
    """What a person checks before trusting the fact table."""
    return {
        "iqr_bounds": profile.bounds_report(stages.bounds),
        "post_outlier_null_audit": profile.null_audit(stages.outliers_nulled),
        "imputation_medians": profile.medians_report(stages.medians),
        "stage_row_counts": profile.stage_counts(
            {"raw": stages.raw, "typed": stages.typed, "outliers_nulled": stages.outliers_nulled, "clean": stages.clean}
        ),
    }


def build_rides_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ride fact table, published with its cleaning reports."""
    stages, root = cleaning(spark, tables_dir), tables_root(spark, tables_dir)
    release = publish(spark, root, {FACT_TABLE: stages.clean, **fact_reports(stages)})
    return published(spark, root, FACT_TABLE, FACT_SCHEMA, release)


BUILD_RIDES_FACT_SQL = over_clean(f"SELECT {_FACT_COLUMNS} FROM clean")


def export_fact_for_bi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rides as read back from the CSV files published to BI tools:
    request_date, then the fact columns."""
    root = tables_root(spark, tables_dir)
    folder = new_folder(root, "rides_fact_csv")
    export_fact_csv(cleaning(spark, tables_dir).dated, folder)
    commit(spark, root, {"rides_fact_csv": [folder]})
    return read_fact_csv(spark, folder).select("request_date", *RAW_COLUMNS)


EXPORT_FACT_FOR_BI_SQL = over_clean(f"SELECT CAST(request_timestamp AS DATE) AS request_date, {_FACT_COLUMNS} FROM clean")


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the cleaning job."""
    st = cleaning(spark, tables_dir)
    return profile.stage_counts(
        {"raw": st.raw, "typed": st.typed, "outliers_nulled": st.outliers_nulled, "clean": st.clean}
    )


STAGE_ROW_COUNTS_SQL = over_clean("""
SELECT 'raw' AS stage, count(*) AS row_count FROM stg_rides_raw
UNION ALL SELECT 'typed', count(*) FROM typed
UNION ALL SELECT 'outliers_nulled', count(*) FROM nulled
UNION ALL SELECT 'clean', count(*) FROM clean""")


def post_outlier_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the core columns after outlier nulling."""
    return profile.null_audit(cleaning(spark, tables_dir).outliers_nulled)


POST_OUTLIER_NULL_AUDIT_SQL = over_clean("""
SELECT count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE distance_km IS NULL) AS BIGINT) AS null_distance,
       CAST(count(*) FILTER (WHERE final_fare IS NULL) AS BIGINT) AS null_fare,
       CAST(count(*) FILTER (WHERE surge_multiplier IS NULL) AS BIGINT) AS null_surge,
       CAST(count(*) FILTER (WHERE driver_eta_min IS NULL) AS BIGINT) AS null_eta,
       CAST(count(*) FILTER (WHERE request_timestamp IS NULL) AS BIGINT) AS null_timestamp
FROM nulled""")


def iqr_bounds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and outlier bounds of distance, fare and ETA."""
    return profile.bounds_report(cleaning(spark, tables_dir).bounds)


IQR_BOUNDS_REPORT_SQL = over_clean("""
SELECT 'distance_km' AS column_name, CAST(d_q1 AS DOUBLE) AS q1, CAST(d_q3 AS DOUBLE) AS q3,
       CAST(d_iqr AS DOUBLE) AS iqr, CAST(d_lo AS DOUBLE) AS lower_bound, CAST(d_hi AS DOUBLE) AS upper_bound
FROM bounds
UNION ALL SELECT 'final_fare', CAST(f_q1 AS DOUBLE), CAST(f_q3 AS DOUBLE), CAST(f_iqr AS DOUBLE),
       CAST(f_lo AS DOUBLE), CAST(f_hi AS DOUBLE) FROM bounds
UNION ALL SELECT 'driver_eta_min', CAST(e_q1 AS DOUBLE), CAST(e_q3 AS DOUBLE), CAST(e_iqr AS DOUBLE),
       CAST(e_lo AS DOUBLE), CAST(e_hi AS DOUBLE) FROM bounds""")


def zone_type_imputation_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-type medians of distance and ETA used to fill missing values."""
    return profile.medians_report(cleaning(spark, tables_dir).medians)


ZONE_TYPE_IMPUTATION_MEDIANS_SQL = over_clean("""
SELECT zone_type, rows, med_distance, med_eta FROM medians""")


# ---------------------------------------------------------------- profiling


def profile_raw_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ride table profiled in one row."""
    return profile.profile_raw(raw_rides(spark, tables_dir))


def _missing(c: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT)"


def _well_formed_distance(agg: str) -> str:
    return (
        f"{agg}(CASE WHEN regexp_full_match(distance_km, '{UNSIGNED_DECIMAL_RE}') "
        "THEN TRY_CAST(distance_km AS DECIMAL(18,6)) END)"
    )


PROFILE_RAW_RIDES_SQL = f"""
SELECT count(*) AS total_rows,
       {_missing('distance_km')} AS null_distance, {_missing('driver_eta_min')} AS null_eta,
       {_missing('weather_flag')} AS null_weather, {_missing('payment_mode')} AS null_payment,
       {_missing('vehicle_type')} AS null_vehicle,
       (SELECT count(*) FROM (SELECT ride_id FROM stg_rides_raw GROUP BY ride_id HAVING count(*) >= 2))
         AS repeated_ride_ids,
       (SELECT count(DISTINCT surge_multiplier) FROM stg_rides_raw
         WHERE surge_multiplier IS NOT NULL AND NOT regexp_full_match(surge_multiplier, '{UNSIGNED_DECIMAL_RE}'))
         AS invalid_surge_tokens,
       {_well_formed_distance('min')} AS min_distance, {_well_formed_distance('max')} AS max_distance
FROM stg_rides_raw"""


def raw_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and blank-only values of every raw column."""
    return profile.missing_by_column(raw_rides(spark, tables_dir))


RAW_MISSING_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_missing(c)} AS missing, "
    f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\r\\n]+')) AS BIGINT) AS blank_only, count(*) AS rows "
    "FROM stg_rides_raw"
    for c in RAW_COLUMNS
)


def duplicate_ride_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids occurring more than once in the raw table."""
    return profile.duplicate_keys(raw_rides(spark, tables_dir).select("ride_id"))


DUPLICATE_RIDE_IDS_SQL = "SELECT ride_id, count(*) AS n FROM stg_rides_raw GROUP BY ride_id HAVING count(*) >= 2"


def invalid_surge_tokens(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Up to ``n`` distinct multiplier values that are not plain numbers
    (the first ``n`` in text order when there are more)."""
    tokens = profile.invalid_tokens(raw_rides(spark, tables_dir))
    return tokens.orderBy("surge_multiplier").limit(n)


def raw_distance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest well-formed raw distance."""
    return profile.numeric_range(raw_rides(spark, tables_dir))


RAW_DISTANCE_RANGE_SQL = (
    f"SELECT {_well_formed_distance('min')} AS min_distance, {_well_formed_distance('max')} AS max_distance "
    "FROM stg_rides_raw"
)


def raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw rows for a first look."""
    return profile.preview(raw_rides(spark, tables_dir))


def quarantine_bad_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with invalid values and the names of the failing columns.

    These rows and the others are published as two tables, ``rides_quarantined``
    and ``rides_accepted``.
    """
    bad, good = profile.quarantine(raw_rides(spark, tables_dir))
    root = tables_root(spark, tables_dir)
    release = publish(spark, root, {"rides_quarantined": bad, "rides_accepted": good})
    return published(spark, root, "rides_quarantined", bad.schema, release).select("ride_id", "bad_columns")


def _bad(cond: str, name: str) -> str:
    return f"CASE WHEN {cond} THEN '{name}' END"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _unsigned(c: str) -> str:
    return f"regexp_full_match({c}, '{UNSIGNED_DECIMAL_RE}')"


_BAD_LIST = "list_filter([" + ", ".join(
    [
        _bad(f"{_present('distance_km')} AND NOT coalesce({_unsigned('distance_km')} "
             "AND TRY_CAST(distance_km AS DECIMAL(18,6)) > 0, false)", "distance_km"),
        _bad(f"{_present('driver_eta_min')} AND NOT {_unsigned('driver_eta_min')}", "driver_eta_min"),
        _bad(f"{_present('drivers_online_zone')} AND NOT regexp_full_match(drivers_online_zone, '[0-9]+')",
             "drivers_online_zone"),
        _bad(f"{_present('final_fare')} AND NOT {_unsigned('final_fare')}", "final_fare"),
        _bad(f"{_present('request_timestamp')} AND NOT regexp_full_match(request_timestamp, '{TIMESTAMP_RE}')",
             "request_timestamp"),
        _bad("ride_id IS NULL", "ride_id"),
        _bad(f"{_present('surge_multiplier')} AND NOT {_unsigned('surge_multiplier')}", "surge_multiplier"),
    ]
) + "], lambda x: x IS NOT NULL)"

QUARANTINE_BAD_RAW_ROWS_SQL = f"""
SELECT ride_id, bad_columns FROM (SELECT ride_id, {_BAD_LIST} AS bad_columns FROM stg_rides_raw)
WHERE len(bad_columns) > 0"""


def zone_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids that break the zone list's primary key."""
    return profile.key_violations(zones_of(spark, tables_dir), "zone_id")


ZONE_KEY_VIOLATIONS_SQL = """
SELECT zone_id, count(*) AS n FROM zones_dim GROUP BY zone_id HAVING count(*) > 1 OR zone_id IS NULL"""


def supply_snapshot_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours of the supply feed with repeated, inconsistent or missing counts."""
    return snapshot_quality(supply_of(spark, tables_dir))


SUPPLY_SNAPSHOT_QUALITY_SQL = """
WITH rows AS (
    SELECT zone_id, date_trunc('hour', snapshot_time) AS hour_start,
           drivers_online IS NOT NULL AND drivers_on_trip IS NOT NULL AND drivers_idle IS NOT NULL
             AND drivers_idle <> drivers_online - drivers_on_trip AS bad,
           drivers_online IS NULL OR drivers_on_trip IS NULL OR drivers_idle IS NULL AS missing,
           coalesce(zone_id, '~') || '|' || coalesce(CAST(snapshot_time AS VARCHAR), '~') || '|' ||
             coalesce(CAST(drivers_online AS VARCHAR), '~') || '|' || coalesce(CAST(drivers_on_trip AS VARCHAR), '~')
             || '|' || coalesce(CAST(drivers_idle AS VARCHAR), '~') AS whole
    FROM driver_supply_snapshot)
SELECT zone_id, hour_start, count(*) AS n_snapshots, count(DISTINCT whole) AS n_distinct,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS inconsistent, CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS null_counts
FROM rows GROUP BY zone_id, hour_start
HAVING count(*) > 1 OR count(*) FILTER (WHERE bad) > 0 OR count(*) FILTER (WHERE missing) > 0"""


# ------------------------------------------------------------ publishing


def publish_rides_fact(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the clean ride table (``rides_fact``) and its cleaning reports to
    plain folders below ``out_dir``, replaced on re-run, for tools that know no
    releases.  Returns the stage row counts."""
    stages, out = cleaning(spark, tables_dir), out_dir.rstrip("/")
    for name, table in {FACT_TABLE: stages.clean, **fact_reports(stages)}.items():
        write_table(table, f"{out}/{name}")
    return spark.read.parquet(f"{out}/stage_row_counts")


def publish_surge_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three sources, build the clean rides and publish all four
    tables as one release.

    Returns what a reader of each table finds: its rows, and how many of them
    belong to no known zone.  A NULL or repeated zone_id in the zone list fails
    the job before anything is published.
    """
    root = tables_root(spark, tables_dir)
    sources = {ZONES_TABLE: _checked_zones(spark, tables_dir), RAW_TABLE: raw_rides(spark, tables_dir), SUPPLY_TABLE: supply_of(spark, tables_dir)}
    folders = {name: new_folder(root, name) for name in sources}
    for name, table in sources.items():
        table.write.parquet(folders[name], compression="zstd")
    # The fact table comes from the copy just written, so that a source that
    # changes meanwhile cannot make the tables differ.
    stages = new_folder(root, FACT_TABLE)
    build_stages(spark.read.schema(RAW_SCHEMA).parquet(folders[RAW_TABLE]), stages)
    tables = {**folders, FACT_TABLE: f"{stages}/clean"}
    release = commit(spark, root, {name: [folder] for name, folder in tables.items()}, restarted=list(tables))

    schemas = {RAW_TABLE: RAW_SCHEMA, ZONES_TABLE: ZONES_SCHEMA, SUPPLY_TABLE: SUPPLY_SCHEMA, FACT_TABLE: DATED_FACT_SCHEMA}
    known = published(spark, root, ZONES_TABLE, ZONES_SCHEMA, release).select("zone_id", F.lit(True).alias("known"))
    per_zone = reduce(
        DataFrame.unionByName,
        [
            published(spark, root, name, schema, release).groupBy("zone_id").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))
            for name, schema in schemas.items()
        ],
    )
    counted = per_zone.join(known, "zone_id", "left").groupBy("table_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias("unknown_zone_rows")
    )
    # An empty table has no zones to count but is published all the same.
    names = spark.createDataFrame([(name,) for name in schemas], "table_name string")
    none = F.lit(0).cast("long")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", none).alias("row_count"), F.coalesce("unknown_zone_rows", none).alias("unknown_zone_rows")
    )


PUBLISH_SURGE_TABLES_SQL = over_clean(", tables AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, zone_id FROM {table}"
    for name, table in [("stg_rides_raw", "stg_rides_raw"), ("zones_dim", "zones_dim"),
                        ("driver_supply_snapshot", "driver_supply_snapshot"), ("rides_fact", "clean")]
) + """)
SELECT table_name, count(*) AS row_count,
       count(*) FILTER (WHERE zone_id IS NULL OR zone_id NOT IN (SELECT zone_id FROM zones_dim)) AS unknown_zone_rows
FROM tables GROUP BY table_name""")
