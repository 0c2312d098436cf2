"""Table readers.

Tables live in a folder as ``<name>.parquet`` (a file or a folder of part
files).  Raw ride exports can also arrive as CSV.  Every reader declares its
schema; none infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.schemas import (
    RAW_SCHEMA,
    RAW_TABLE,
    SUPPLY_SCHEMA,
    SUPPLY_TABLE,
    ZONES_SCHEMA,
    ZONES_TABLE,
)

# A sentinel no export contains, so that the CSV reader keeps a quoted empty
# field as '' while an absent field stays NULL.
NO_NULL_TOKEN = "<<no-null-token>>"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_raw_rides(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Raw ride events as 23 nullable text columns, values untouched.

    ``fmt`` is ``parquet`` or ``csv`` (header row; quoted '' stays '',
    an absent field is NULL; no trimming, no inference).
    """
    if fmt == "csv":
        return (
            spark.read.schema(RAW_SCHEMA)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", NO_NULL_TOKEN)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return spark.read.schema(RAW_SCHEMA).format("parquet").load(path)


def read_zones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The zone list: zone_id, zone_name, city, zone_type as text."""
    if fmt == "csv":
        return spark.read.schema(ZONES_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
    return spark.read.schema(ZONES_SCHEMA).parquet(path)


def read_supply(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Driver supply snapshots with their typed schema.

    A value that does not fit its declared type fails the read (FAILFAST for
    CSV; Parquet refuses mismatched column types).
    """
    if fmt == "csv":
        return (
            spark.read.schema(SUPPLY_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path)
        )
    return spark.read.schema(SUPPLY_SCHEMA).format("parquet").load(path)


def raw_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_rides(spark, table_path(tables_dir, RAW_TABLE))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zones(spark, table_path(tables_dir, ZONES_TABLE))


def supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_supply(spark, table_path(tables_dir, SUPPLY_TABLE))
