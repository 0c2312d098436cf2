"""Jobs for the approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgelens.operators import approx
from surgelens.plans.inputs import clean_rides_of, cleaning


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier bounds of distance, fare and ETA from approximate quartiles of the typed rides."""
    return approx.approx_iqr_bounds(cleaning(spark, tables_dir).typed)


def approx_zone_type_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate zone-type medians of distance and ETA after outlier nulling."""
    return approx.approx_group_medians(cleaning(spark, tables_dir).outliers_nulled)


def approx_distinct_riders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct riders per city."""
    return approx.approx_distinct(clean_rides_of(spark, tables_dir))


def approx_surge_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the multiplier per zone."""
    return approx.approx_quantiles(clean_rides_of(spark, tables_dir))


def approx_top_surge_cancel_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred riders with the most surge cancellations."""
    return approx.top_surge_cancel_riders(clean_rides_of(spark, tables_dir))
