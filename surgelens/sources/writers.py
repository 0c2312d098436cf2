"""Table writers.

Writes are whole-table or whole-partition replacements, so re-running a job
on the same input leaves the same rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgelens.schemas import FACT_SCHEMA
from surgelens.session import settings
from surgelens.sources.tables import NO_NULL_TOKEN


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    With ``replace_partitions_only`` only the partitions present in ``df``
    are replaced (dynamic partition overwrite); others are kept.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_fact(rides: DataFrame, path: str, fmt: str = "parquet", partition_by_date: bool = False) -> None:
    """Store the clean ride table.  Parquet by default; CSV is the BI hand-off."""
    if fmt == "csv":
        export_fact_csv(rides.withColumn("request_date", F.to_date("request_timestamp")), path)
        return
    if partition_by_date:
        write_by_date(rides.withColumn("request_date", F.to_date("request_timestamp")), path)
    else:
        write_table(rides, path)


CSV_WRITE_OPTIONS = {
    "header": "true",
    # NULL is written as an empty field and '' as a quoted empty field.
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    # Values are published exactly as stored: no trimming of padded labels.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Dates whose files one task keeps open; it sorts the rows of any further ones.
OPEN_DATES = 1000
# Rows stay in their tasks while this makes few files, or files of enough rows.
FEW_FILES = 1000
LEAST_FILE_ROWS = 20_000


def by_date(frame: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``frame`` as it is to be dealt out for a write by ``request_date``.

    Each task writes a file for every date it has rows of.  Mostly that makes
    files of a fair size, and the rows stay where they are.  If it would make
    many small ones, rows are shuffled by date instead: adaptive execution then
    splits a busy date over several tasks and lets quiet ones share one.

    ``rows`` (request_date) lie in the same tasks and are quicker to count.
    """
    dates = (frame if rows is None else rows).where("request_date IS NOT NULL")
    files = dates.groupBy(F.spark_partition_id().alias("task"), "request_date").agg(F.count("*").alias("n"))
    found = files.agg(F.count("*").alias("files"), F.sum("n").alias("rows")).first()
    if found.files <= max(FEW_FILES, (found.rows or 0) // LEAST_FILE_ROWS):
        return frame
    return frame.hint("rebalance", F.col("request_date"))


def write_by_date(frame: DataFrame, path: str, fmt: str = "parquet", rows: DataFrame | None = None, **options: str) -> None:
    """Write a folder for each ``request_date``, replacing earlier output (``rows``: see :func:`by_date`).

    The files of all dates are open at once, so no task sorts its rows.
    """
    writer = by_date(frame, rows).write.mode("overwrite").options(**options).partitionBy("request_date").format(fmt)
    with settings(frame.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DATES)}):
        writer.save(path)


def export_fact_csv(frame: DataFrame, path: str) -> None:
    """Write header CSV files, one folder per ``request_date``, replacing earlier output."""
    write_by_date(frame, path, "csv", **CSV_WRITE_OPTIONS)


def read_fact_csv(spark, path: str) -> DataFrame:
    """Read files written by :func:`export_fact_csv` back with the fact schema."""
    # A new schema: StructType.add would extend the shared FACT_SCHEMA in place.
    schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("request_date", T.DateType())])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
