"""Streaming versions of the landing, typing, quarantine and running jobs.

Raw ride files arrive in a folder.  Arrival order is the file's
modification time, then its path, then the row's position in the file
(Parquet's ``_metadata.row_index``), so "first copy in stream order" is
well defined even within one micro-batch.

* :func:`land_stream` and :func:`quarantine_stream` are plain streaming
  projections into the Parquet file sink, which records committed files in
  its own log: a restart neither loses nor repeats rows.
* :func:`first_arrivals` keeps the first arriving copy of every ride id.  The
  ids seen so far are Spark's streaming state, so a batch costs the same
  however long the history is, and a restart forgets none of them.
* :class:`TypedRideStream` runs in ``foreachBatch`` on these rides, types them
  and appends per-batch results for the running outputs.  Every output
  is written to a ``batch_id=N`` folder that a retried batch overwrites, so
  a batch re-run after a failure is idempotent; Spark's checkpoint then
  guarantees each batch is committed once.

Running figures (zone-hour surge, headline figures, churn counts) are kept
as per-batch partial aggregates; readers sum the partials, so a late ride
simply adds to its window, however late it arrives.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgelens.functions.expressions import COMPLETED, hour_start, surge_cancel
from surgelens.operators.clean import cast_columns, first_per_key
from surgelens.operators.profile import bad_columns
from surgelens.operators.supply import snapshot_zone_hours
from surgelens.schemas import FACT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from surgelens.session import settings

ARRIVAL = ["_arrival_time", "_arrival_file", "_arrival_row"]


def raw_ride_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw ride Parquet files as a stream of 23 text columns plus
    the arrival-order columns."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(
        *RAW_COLUMNS,
        F.col("_metadata.file_modification_time").alias("_arrival_time"),
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )


def first_arrivals(arriving: DataFrame) -> DataFrame:
    """The first arriving copy of each ride id, in the batch it arrives with.

    An aggregate over the stream for ``update`` mode: per ride id the earliest
    row, and the times of the first and the last batch that brought a copy.
    Spark emits every id that a batch touches; only an id whose first and last
    batch are this one is new.  Copies are combined before the shuffle, so an id
    with a huge number of them sends one row per task.  A repeated batch has the
    time of its first attempt and gives the same rows.

    State grows by one row per ride id, on disk (see :func:`state_on_disk`).
    """
    rest = [c for c in RAW_COLUMNS if c != "ride_id"]
    batch = F.current_timestamp()
    known = (
        arriving.where(F.col("ride_id").isNotNull())
        .withColumn("_batch", batch)
        .groupBy("ride_id")
        .agg(F.min(F.struct(*ARRIVAL, *rest)).alias("_row"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    )
    new = known.where((F.col("_first") == F.col("_last")) & (F.col("_last") == batch))
    return new.select("ride_id", *(F.col("_row")[c].alias(c) for c in [*rest, *ARRIVAL]))


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One bound for all partitions of an executor.  It lies outside the heap,
    # where a container leaves little room.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB, not in the heap.

    A stream copies the session's settings when it starts, so the session has
    its own again afterwards.  A restarted stream keeps its first kind of state.
    """
    return settings(spark, STATE_SETTINGS)


def _start(df: DataFrame, table_dir: str, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("compression", "zstd").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def land_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Append every arriving raw row, unchanged, to the staging table."""
    return _start(raw_ride_stream(spark, source_dir).select(*RAW_COLUMNS), table_dir, checkpoint_dir, once)


def quarantine_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Append arriving raw rows that carry invalid values, with ``bad_columns``."""
    flagged = bad_columns(raw_ride_stream(spark, source_dir).select(*RAW_COLUMNS))
    return _start(flagged.where(F.size("bad_columns") > 0), table_dir, checkpoint_dir, once)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class TypedRideStream:
    """``foreachBatch`` handler: deduplicate by first arrival, type, and
    append the running outputs below ``out_dir``.

    Outputs (each partitioned by ``batch_id``):

    * ``typed``        - typed rides, one per ride id, first copy kept.
    * ``zone_hour``    - per batch: rides and multiplier sum per zone and hour.
    * ``kpis``         - per batch: rides, multiplier sum, surged rides, completed revenue.
    * ``churn_counts`` - per batch: surge cancellations per rider.
    * ``churn_alerts`` - the ride that brought a rider to ``min_cancels``.

    ``unique`` says that batches come from :func:`first_arrivals`.  Batches from
    elsewhere are compared with the typed table instead, whose ids are read
    anew for each.
    """

    def __init__(self, out_dir: str, min_cancels: int = 2, strict: bool = True, unique: bool = False):
        self.out_dir = out_dir.rstrip("/")
        self.min_cancels = min_cancels
        self.strict = strict
        self.unique = unique

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out_dir}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def _earlier(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        if not _exists(spark, self.path(name)):
            return None
        return spark.read.parquet(self.path(name)).where(F.col("batch_id") < batch_id)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch if self.unique else first_per_key(batch, "ride_id", ARRIVAL)
        seen = None if self.unique else self._earlier(spark, "typed", batch_id)
        if seen is not None:
            # Earlier admissions among this batch's ids.  The batch's ids are
            # the build side of the semi join (broadcast by adaptive execution
            # when they are small), so earlier ids are filtered where they are
            # read rather than shuffled; only the few matches meet the anti join.
            already = seen.select("ride_id").join(firsts.select("ride_id"), "ride_id", "left_semi")
            firsts = firsts.join(already, "ride_id", "left_anti")
        typed = firsts.select(*cast_columns(firsts, self.strict), *ARRIVAL)
        self._write(typed, "typed", batch_id)
        admitted = spark.read.parquet(self.path("typed", batch_id))

        self._write(
            admitted.where(
                F.col("zone_id").isNotNull() & F.col("request_timestamp").isNotNull()
                & F.col("surge_multiplier").isNotNull()
            )
            .groupBy("zone_id", hour_start("request_timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("rides"), F.sum("surge_multiplier").alias("surge_sum")),
            "zone_hour",
            batch_id,
        )
        with_surge = admitted.where(F.col("surge_multiplier").isNotNull())
        self._write(
            with_surge.agg(
                F.count(F.lit(1)).alias("rides"),
                F.sum("surge_multiplier").alias("surge_sum"),
                F.count_if(F.col("surge_multiplier") > 1).alias("surged"),
                F.sum(F.when(F.col("ride_status") == F.lit(COMPLETED), F.col("final_fare"))).alias("completed_revenue"),
            ),
            "kpis",
            batch_id,
        )
        self._churn(spark, admitted, batch_id)

    def _churn(self, spark: SparkSession, admitted: DataFrame, batch_id: int) -> None:
        cancels = admitted.where(surge_cancel() & F.col("rider_id").isNotNull()).select(
            "rider_id", "ride_id", "request_timestamp", *ARRIVAL
        )
        self._write(cancels.groupBy("rider_id").agg(F.count(F.lit(1)).alias("n")), "churn_counts", batch_id)
        earlier = self._earlier(spark, "churn_counts", batch_id)
        riders = cancels.select("rider_id").distinct()
        if earlier is not None:
            before = (
                earlier.join(riders, "rider_id", "left_semi").groupBy("rider_id").agg(F.sum("n").alias("_before"))
            )
            riders = riders.join(before, "rider_id", "left")
        else:
            riders = riders.withColumn("_before", F.lit(0).cast("long"))
        # Which of this batch's cancellations (1st, 2nd, ...) takes each rider
        # to the threshold; riders already past it need none.
        need = riders.select(
            "rider_id", (F.lit(self.min_cancels) - F.coalesce(F.col("_before"), F.lit(0))).alias("_position")
        ).where(F.col("_position") >= 1)
        # The k-th cancellation in arrival order, k = 1..min_cancels, taken
        # as repeated per-rider minimums: each is combined map-side, so a
        # rider with a huge share of the batch never lands whole in one task.
        picked = []
        remaining = cancels
        for position in range(1, self.min_cancels + 1):
            first = remaining.groupBy("rider_id").agg(
                F.min(F.struct(*ARRIVAL, "ride_id", "request_timestamp")).alias("_r")
            )
            picked.append(
                first.select(
                    "rider_id",
                    F.lit(position).alias("_position"),
                    F.col("_r.ride_id").alias("second_ride_id"),
                    F.col("_r.request_timestamp").alias("second_request_time"),
                )
            )
            if position < self.min_cancels:
                remaining = remaining.join(
                    first.select(F.col("_r.ride_id").alias("ride_id")), "ride_id", "left_anti"
                )
        alerts = reduce(DataFrame.unionByName, picked).join(need, ["rider_id", "_position"])
        self._write(
            alerts.select("rider_id", "second_ride_id", "second_request_time"),
            "churn_alerts",
            batch_id,
        )


def typed_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the typing pipeline of :class:`TypedRideStream` on arriving files."""
    writer = (
        first_arrivals(raw_ride_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(TypedRideStream(out_dir, unique=True))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


# ----------------------------------------------------------------- readers


def typed_rides_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rides admitted so far, in the fact schema."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/typed").select(*[f.name for f in FACT_SCHEMA.fields])


def zone_hour_surge(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running rides and mean multiplier per zone and hourly window."""
    parts = spark.read.parquet(f"{out_dir.rstrip('/')}/zone_hour")
    return parts.groupBy("zone_id", "window_start").agg(
        F.sum("rides").alias("rides"),
        F.try_divide(F.sum("surge_sum").cast("decimal(24,6)"), F.sum("rides").cast("decimal(12,0)"))
        .cast("double")
        .alias("avg_surge"),
    )


def headline_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running rides, mean multiplier, share surged and completed revenue."""
    parts = spark.read.parquet(f"{out_dir.rstrip('/')}/kpis")
    n = F.sum("rides")
    return parts.agg(
        n.alias("rides"),
        F.try_divide(F.sum("surge_sum").cast("decimal(24,6)"), n.cast("decimal(12,0)")).cast("double").alias(
            "avg_surge"
        ),
        F.try_divide((F.sum("surged") * 100).cast("decimal(24,6)"), n.cast("decimal(12,0)"))
        .cast("double")
        .alias("pct_rides_surged"),
        F.coalesce(F.sum("completed_revenue"), F.lit(0)).cast("double").alias("completed_revenue"),
    )


def churn_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per rider: the ride that brought them to two surge cancellations."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/churn_alerts").select(
        "rider_id", "second_ride_id", "second_request_time"
    )


def rides_with_supply(spark: SparkSession, out_dir: str, supply: DataFrame) -> DataFrame:
    """Typed rides with the mean drivers online of their zone and clock hour.

    ``supply`` is the supply table as it is now, so snapshots that land after a
    ride, or after the stream began, count too.  Both sides meet per zone-hour.
    """
    online = F.try_divide(F.col("online_sum").cast("double"), F.col("online_n").cast("double"))
    hours = snapshot_zone_hours(supply).select("zone_id", "hour_start", online.alias("drivers_online_hour"))
    rides = typed_rides_table(spark, out_dir).where(F.col("request_timestamp").isNotNull())
    rides = rides.select("ride_id", "zone_id", hour_start("request_timestamp").alias("hour_start"))
    return rides.join(hours, ["zone_id", "hour_start"], "left").select("ride_id", "zone_id", "hour_start", "drivers_online_hour")
