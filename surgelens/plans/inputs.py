"""Loading the inputs of the jobs from a folder of tables.

Every analysis reads the clean fact table, and the cleaning reports read
its intermediate stages.  Building them (dedupe, casts, quartiles, medians)
is the expensive part, so :func:`stored_stages` stores the typed table once per
input under the session's shared checkpoint folder (``spark.checkpoint.dir``),
and the clean table when a job first needs it.  Later jobs on the same input
read the stored tables.  The written tables also cut the long
cleaning lineage: a lost executor costs a re-read of Parquet, not a re-run
of the cleaning.

The store is keyed by the path, size and modification time of every file of
the raw table, so a changed input is cleaned again.  Without a shared
checkpoint folder every job computes its stages lazily from the raw rows.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgelens.operators.cells import ride_cells
from surgelens.operators.clean import CleaningStages, repeated_keys, typed_rides
from surgelens.schemas import DATED_FACT_SCHEMA, FACT_SCHEMA, RAW_TABLE
from surgelens.sources.releases import ReleaseConflict, commit, new_folder, publish, published, releases, source_files
from surgelens.sources.tables import raw_rides, supply, table_path, zones
from surgelens.sources.writers import write_by_date

STORE_DIR = "surgelens-store"
TABLES_DIR = "surgelens-tables"
CELLS = "ride_cells"
# Raise when a cleaning rule changes, so that tables stored before are not read.
RULES_VERSION = "3"


def shared_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def writable_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables to.

    Only a session that runs in one process may go without
    ``spark.checkpoint.dir`` and gets a temporary folder.
    """
    root = shared_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = "file://" + tempfile.mkdtemp(prefix="surgelens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def tables_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the jobs over one table folder publish what they write."""
    return f"{writable_root(spark)}/{TABLES_DIR}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:24]}"


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a table's files: their paths, sizes and modification times."""
    return hashlib.sha256(json.dumps([RULES_VERSION, source_files(spark, path)]).encode()).hexdigest()[:24]


def build_typed(raw: DataFrame, target: str) -> DataFrame:
    """Write the typed table of ``raw`` below ``target`` and read it back.

    The ids that occur again are stored first, so that only their rows are compared.
    """
    spark = raw.sparkSession
    repeated = repeated_keys(raw)
    repeated.write.mode("overwrite").parquet(f"{target}/repeated")
    repeated = spark.read.schema(repeated.schema).parquet(f"{target}/repeated")
    typed_rides(raw, repeated=repeated).write.mode("overwrite").parquet(f"{target}/typed", compression="zstd")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{target}/typed")


def build_clean(typed: DataFrame, target: str) -> None:
    """Write the clean table of the stored ``typed`` rides below ``target``, a
    folder for each request date.

    The bounds, medians and final passes each scan Parquet instead of re-sorting
    raw rows.
    """
    dates = typed.select(F.to_date("request_timestamp").alias("request_date"))
    write_by_date(CleaningStages(None, typed_table=typed).dated, f"{target}/clean", rows=dates, compression="zstd")


def build_stages(raw: DataFrame, target: str) -> None:
    """Write the typed and the clean table of ``raw`` below ``target``."""
    build_clean(build_typed(raw, target), target)


def _stored(spark: SparkSession, store: str) -> dict[str, list[str]]:
    found = releases(spark, store)
    return found[-1].tables if found else {}


def _keep(spark: SparkSession, store: str, name: str, folder: str) -> None:
    """Make a written table the stored one.  If another job stored the same
    table first, its copy is as good."""
    while name not in _stored(spark, store):
        try:
            commit(spark, store, {name: [folder]})
        except ReleaseConflict:
            continue


@dataclass
class StoredStages(CleaningStages):
    """Cleaning stages with a stored typed table.  The clean table is stored
    when it is first read, so jobs on typed rides never build it."""

    store: str = ""

    @cached_property
    def dated(self) -> DataFrame:
        spark = self.typed.sparkSession
        if "clean" not in _stored(spark, self.store):
            target = new_folder(self.store, "stages")
            build_clean(self.typed, target)
            _keep(spark, self.store, "clean", f"{target}/clean")
        return published(spark, self.store, "clean", DATED_FACT_SCHEMA)

    @cached_property
    def clean(self) -> DataFrame:
        return self.dated.drop("request_date")


def stored_stages(spark: SparkSession, tables_dir: str) -> StoredStages | None:
    """Cleaning stages backed by the stored typed table (built on first use).

    Returns None when the session names no shared checkpoint folder.
    """
    root = shared_root(spark)
    if root is None:
        return None
    raw = raw_rides(spark, tables_dir)
    store = f"{root}/{STORE_DIR}/{fingerprint(spark, table_path(tables_dir, RAW_TABLE))}"
    if "typed" not in _stored(spark, store):
        target = new_folder(store, "stages")
        build_typed(raw, target)
        _keep(spark, store, "typed", f"{target}/typed")
    return StoredStages(raw, typed_table=published(spark, store, "typed", FACT_SCHEMA), store=store)


def cleaning(spark: SparkSession, tables_dir: str) -> CleaningStages:
    """The cleaning stages of the folder's raw ride table: stored when the
    session has a shared checkpoint folder, otherwise lazily computed."""
    stages = stored_stages(spark, tables_dir)
    return stages if stages is not None else CleaningStages(raw_rides(spark, tables_dir))


def dated_rides_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rides with their ``request_date``; a filter on it skips the
    other dates' files."""
    return cleaning(spark, tables_dir).dated


def ride_cells_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride cells that reports are added up from, stored once per input."""
    rides = clean_rides_of(spark, tables_dir)
    root = shared_root(spark)
    if root is None:
        return ride_cells(rides)
    store = f"{root}/{STORE_DIR}/{fingerprint(spark, table_path(tables_dir, RAW_TABLE))}"
    if CELLS not in releases(spark, store)[-1].tables:
        publish(spark, store, {CELLS: ride_cells(rides)})
    return published(spark, store, CELLS, ride_cells(rides).schema)


def clean_rides_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ride fact rows of the folder's raw ride table."""
    return cleaning(spark, tables_dir).clean


def supply_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply(spark, tables_dir)


def zones_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones(spark, tables_dir)
