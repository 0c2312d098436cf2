"""What intermediate tables leave behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from surgelens.llm.storage import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    assert stored(counts, "counts").agg(F.sum("n")).first()[0] == 10_000
    own = {f"shuffle_{name.split('_')[1]}_" for name in shuffle_files(spark) - before}
    deadline = time.monotonic() + 20
    # The sum above is no stored table, so its own small shuffle may remain.
    while len(own) > 1 and time.monotonic() < deadline:
        time.sleep(0.2)
        own = {f"shuffle_{name.split('_')[1]}_" for name in shuffle_files(spark) - before}
    assert len(own) <= 1
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
