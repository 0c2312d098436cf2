"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process (``local[...]``) may go without
    it and gets a temporary folder; on a cluster executors could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = "file://" + tempfile.mkdtemp(prefix="surgelens-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside remove their shuffle files when they end.

    Otherwise these stay on disk until the driver's garbage collector finds
    them unused.  The session has its own setting again afterwards.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read, and lets several
    later steps read only the columns they need.  What was shuffled for it is
    removed once it is written.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(side: DataFrame, max_rows: int = 200_000, max_items: int = 4_000_000) -> DataFrame:
    """``side`` with a broadcast hint if it has at most ``max_rows`` rows and
    ``max_items`` array elements.

    A larger side is left to a shuffle join, whose skewed partitions adaptive
    execution splits.  Meant for stored tables of short rows.
    """
    items = sum((F.coalesce(F.size(f.name), F.lit(0)) for f in side.schema if f.dataType.typeName() == "array"), F.lit(0).cast("long"))
    found = side.select(items.alias("items")).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.coalesce(F.sum("items"), F.lit(0)).alias("items")).first()
    return F.broadcast(side) if found.rows <= max_rows and found.items <= max_items else side


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the application's Python workers, once.

    Needed where it is on the submitting machine's path alone.
    """
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="surgelens-code-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        _shipped.add(app)
