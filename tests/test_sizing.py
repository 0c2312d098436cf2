"""A join side gets a broadcast hint only when its counted size is small."""

from __future__ import annotations

from surgelens.operators.sizing import broadcast_if_small


def _join_plan(spark, side):
    big = spark.range(1000).withColumnRenamed("id", "k")
    return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        side = spark.range(3).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _join_plan(spark, broadcast_if_small(side, max_rows=3))
        assert "BroadcastHashJoin" not in _join_plan(spark, broadcast_if_small(side, max_rows=2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
