"""Keeping one row per key: the order columns decide, NULLs sort last, and a
key with a large share of the rows spread over many partitions still
yields exactly one row."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from surgelens.operators.clean import first_per_key

SCHEMA = StructType(
    [
        StructField("k", StringType()),
        StructField("arrival", LongType()),
        StructField("payload", StringType()),
    ]
)


def test_order_columns_pick_the_row(spark):
    rows = [("a", 3, "third"), ("a", 1, "first"), ("a", 2, "second"), ("b", 5, "only"), (None, 0, "dropped")]
    out = first_per_key(spark.createDataFrame(rows, SCHEMA), "k", ["arrival"]).collect()
    assert sorted((r.k, r.arrival, r.payload) for r in out) == [("a", 1, "first"), ("b", 5, "only")]


def test_nulls_sort_last_and_ties_fall_to_other_columns(spark):
    rows = [("a", None, "x"), ("a", 4, "z"), ("a", 4, "y"), ("b", None, "q"), ("b", None, None)]
    out = {r.k: r for r in first_per_key(spark.createDataFrame(rows, SCHEMA), "k", ["arrival"]).collect()}
    assert (out["a"].arrival, out["a"].payload) == (4, "y")
    assert (out["b"].arrival, out["b"].payload) == (None, "q")


def test_columns_keep_their_order_and_types(spark):
    df = spark.createDataFrame([("a", 1, "p")], SCHEMA)
    out = first_per_key(df, "k", ["arrival"])
    assert out.schema == df.schema


def test_hot_key_over_many_partitions_yields_one_row(spark):
    # One key holds 40% of the rows, spread over every partition.
    n = 20000
    df = (
        spark.range(n)
        .select(
            F.when(F.col("id") % 5 < 2, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
            (n - F.col("id")).alias("arrival"),
            F.col("id").cast("string").alias("payload"),
        )
        .repartition(8)
    )
    out = first_per_key(df, "k", ["arrival"])
    assert out.count() == n - (2 * n // 5) + 1
    hot = out.where(F.col("k") == "hot").collect()
    # The hot rows are ids with id % 5 in (0, 1); the largest such id has the smallest arrival.
    assert len(hot) == 1 and hot[0].payload == str(max(i for i in range(n) if i % 5 < 2))


def test_only_repeated_keys_are_compared_and_the_same_rows_stay(spark):
    from surgelens.operators.clean import dedupe_rides, repeated_keys

    rows = [("a", 2, "later"), ("a", 1, "first"), ("b", None, None), ("c", 5, "copy"), ("c", 5, "copy"), (None, 0, "dropped")]
    df = spark.createDataFrame(rows, SCHEMA)
    repeated = repeated_keys(df, "k")
    assert repeated.count() == 2
    out = dedupe_rides(df, "k", repeated)
    assert sorted(out.collect(), key=lambda r: r.k) == sorted(dedupe_rides(df, "k").collect(), key=lambda r: r.k)
    # Rows with an id of their own go from the scan to the result.
    single = out._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in single and "min(" not in single
