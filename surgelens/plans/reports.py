"""Batch reporting jobs: the fourteen surge analyses and the dashboard
measures, refreshed together.

Every figure that can be added up comes from the stored ride cells, so the
rides themselves are read only for figures about riders and single rides.
Each job optionally writes every result to ``<out_dir>/<name>`` and returns
all figures in long form: (result, group, measure, value), where ``group`` is
a JSON object of the columns that a figure belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from surgelens.operators import analysis, cells, supply
from surgelens.plans.duck_sql import over_clean
from surgelens.plans.inputs import clean_rides_of, ride_cells_of, supply_of, tables_root
from surgelens.sources.releases import publish, published
from surgelens.sources.writers import write_table

# Analyses of riders and of single rides (rides, cells), which no sum over
# cells can give.
RIDE_ANALYSES: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "churn_risk_riders": lambda rides, _: analysis.churn_risk_riders(rides),
    "churn_risk_share": lambda rides, _: analysis.churn_risk_share(rides),
    "ride_vs_zone_type_avg": lambda rides, summed: analysis.ride_vs_zone_avg(rides, means=cells.zone_type_means(summed)),
}
ANALYSES = [*cells.ANALYSES, *RIDE_ANALYSES]


def _figures(name: str, df: DataFrame) -> DataFrame:
    """Every number of a result as a row of its own; hours of the day are groups."""
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != "hour_of_day"]
    groups = [c for c in df.columns if c not in measures]
    group = F.to_json(F.struct(*groups), {"ignoreNullFields": "false"}) if groups else F.lit("{}")
    figures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    return df.select(F.lit(name).alias("result"), group.alias("group"), F.explode(figures).alias("figure")).select("result", "group", "figure.*")


def _all_figures(results: dict[str, DataFrame], out_dir: str | None) -> DataFrame:
    if out_dir:
        for name, df in results.items():
            write_table(df, f"{out_dir.rstrip('/')}/{name}")
        spark = next(iter(results.values())).sparkSession
        results = {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in results}
    parts = [_figures(name, df) for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surge_analysis_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fourteen surge analyses over the clean table, in one batch."""
    summed, rides = ride_cells_of(spark, tables_dir), clean_rides_of(spark, tables_dir)
    results = {name: op(summed) for name, op in cells.ANALYSES.items()} | {name: op(rides, summed) for name, op in RIDE_ANALYSES.items()}
    results["supply_response_by_zone_type"] = supply.supply_response(summed, supply_of(spark, tables_dir))
    return _all_figures(results, out_dir)


def dashboard_measures_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every dashboard measure and slicer-ready aggregate, refreshed together.

    Slicer-ready tables hold the headline figures per city, per zone type
    and per request date, so a dashboard filters small tables instead of
    ride rows.
    """
    summed, snaps = ride_cells_of(spark, tables_dir), supply_of(spark, tables_dir)
    results = {
        "headline_kpis": cells.headline_kpis(summed),
        "headline_by_city": cells.headline_kpis(summed, ["city"]),
        "headline_by_zone_type": cells.headline_kpis(summed, ["zone_type"]),
        "headline_by_date": cells.headline_kpis(summed, [F.to_date("hour_start").alias("request_date")]),
        "surge_heatmap_wide": cells.surge_heatmap(summed),
        "band_revenue_tradeoff": cells.band_tradeoff(summed),
        "surge_vs_cap": cells.surge_vs_cap(summed),
        "weather_event_uplift": cells.context_uplift(summed),
        "supply_demand_by_hour": supply.supply_demand_by_hour(summed, snaps),
        "supply_elasticity": supply.supply_elasticity(summed, snaps),
        "daily_zone_metrics": cells.daily_zone_metrics(summed),
    }
    return _all_figures(results, out_dir)


def ride_measures_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's measures for every choice of city, zone type, date and
    hour as one published table, replaced on re-run."""
    cube = cells.measures_cube(ride_cells_of(spark, tables_dir), clean_rides_of(spark, tables_dir))
    root = tables_root(spark, tables_dir)
    return published(spark, root, "ride_measures_cube", cube.schema, publish(spark, root, {"ride_measures_cube": cube}))


_DONE = "FILTER (WHERE ride_status = 'Completed')"
RIDE_MEASURES_CUBE_SQL = over_clean(f"""
, r AS (SELECT *, CAST(request_timestamp AS DATE) AS request_date, CAST(hour(request_timestamp) AS BIGINT) AS hour_of_day FROM clean)
SELECT concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(zone_type) = 0 THEN 'zone_type' END,
                 CASE WHEN grouping(request_date) = 0 THEN 'request_date' END, CASE WHEN grouping(hour_of_day) = 0 THEN 'hour_of_day' END) AS sliced_by,
       city, zone_type, request_date, hour_of_day, count(*) AS rides, count(DISTINCT rider_id) AS riders,
       100.0 * count(*) FILTER (WHERE ride_status <> 'Completed') / count(*) AS cancel_rate_pct,
       CAST(coalesce(sum(final_fare) {_DONE}, 0) AS DOUBLE) AS completed_revenue,
       CAST(sum(surge_multiplier) AS DOUBLE) / count(*) AS avg_surge,
       100.0 * count(*) FILTER (WHERE surge_multiplier > 1) / count(*) AS pct_rides_surged,
       coalesce(sum(CAST(final_fare AS DOUBLE) - CAST(final_fare AS DOUBLE) / CAST(surge_multiplier AS DOUBLE)) {_DONE}, 0) AS total_surge_revenue,
       CAST(sum(dsr) AS DOUBLE) / count(dsr) AS avg_dsr, CAST(sum(driver_eta_min) AS DOUBLE) / count(driver_eta_min) AS avg_wait_min
FROM r GROUP BY CUBE (city, zone_type, request_date, hour_of_day)""")
