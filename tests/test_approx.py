"""Approximate aggregates stay within their stated error against exact
percentiles and counts computed by DuckDB over the same cleaning."""

from __future__ import annotations

from surgelens.plans import approx_jobs
from surgelens.plans.duck_sql import CLEAN_CTES, over_clean
from tests.conftest import duck_for


def _exact(con, sql):
    return con.execute(sql).fetchall()


def test_approx_iqr_bounds_within_rank_error(spark, small_dir):
    got = {r.column_name: r for r in approx_jobs.approx_iqr_bounds(spark, small_dir).collect()}
    con = duck_for(small_dir)
    for col in ["distance_km", "final_fare", "driver_eta_min"]:
        lo1, hi1, lo3, hi3 = _exact(con, CLEAN_CTES + f"""SELECT quantile_cont(CAST({col} AS DOUBLE), 0.24),
            quantile_cont(CAST({col} AS DOUBLE), 0.26), quantile_cont(CAST({col} AS DOUBLE), 0.74),
            quantile_cont(CAST({col} AS DOUBLE), 0.76) FROM typed""")[0]
        r = got[col]
        assert lo1 <= r.q1 <= hi1 and lo3 <= r.q3 <= hi3
        assert abs(r.iqr - (r.q3 - r.q1)) < 1e-9
        expected_lower = r.q1 - 1.5 * r.iqr
        if col == "driver_eta_min":
            expected_lower = max(0.0, expected_lower)
        assert abs(r.lower_bound - expected_lower) < 1e-9


def test_approx_zone_type_medians_within_rank_error(spark, small_dir):
    got = {r.zone_type: r for r in approx_jobs.approx_zone_type_medians(spark, small_dir).collect()}
    con = duck_for(small_dir)
    rows = _exact(con, CLEAN_CTES + """SELECT zone_type, count(*),
        quantile_cont(CAST(distance_km AS DOUBLE), 0.49), quantile_cont(CAST(distance_km AS DOUBLE), 0.51),
        quantile_cont(CAST(driver_eta_min AS DOUBLE), 0.49), quantile_cont(CAST(driver_eta_min AS DOUBLE), 0.51)
        FROM nulled GROUP BY zone_type""")
    assert len(rows) == len(got)
    for zt, n, d_lo, d_hi, e_lo, e_hi in rows:
        r = got[zt]
        assert r.rows == n
        assert (r.med_distance is None and d_lo is None) or d_lo <= r.med_distance <= d_hi
        assert (r.med_eta is None and e_lo is None) or e_lo <= r.med_eta <= e_hi


def test_approx_distinct_riders_within_five_percent(spark, small_dir):
    got = {r.city: r.riders_approx for r in approx_jobs.approx_distinct_riders_by_city(spark, small_dir).collect()}
    exact = dict(_exact(duck_for(small_dir), over_clean("SELECT city, count(DISTINCT rider_id) FROM clean GROUP BY city")))
    assert got.keys() == exact.keys()
    for city, n in exact.items():
        assert (n == 0 and got[city] == 0) or abs(got[city] - n) <= 0.05 * n


def test_approx_surge_quantiles_within_rank_error(spark, small_dir):
    got = {r.zone_id: r for r in approx_jobs.approx_surge_quantiles_by_zone(spark, small_dir).collect()}
    con = duck_for(small_dir)
    q = ", ".join(
        f"quantile_cont(CAST(surge_multiplier AS DOUBLE), {max(0, p - 0.01)}), "
        f"quantile_cont(CAST(surge_multiplier AS DOUBLE), {min(1, p + 0.01)})"
        for p in (0.5, 0.9, 0.99)
    )
    rows = _exact(con, over_clean(f"SELECT zone_id, count(*), {q} FROM clean WHERE zone_id IS NOT NULL GROUP BY 1"))
    assert len(rows) == len(got)
    for zone, n, a, b, c, d, e, f in rows:
        r = got[zone]
        assert r.rides == n
        assert a <= r.p50 <= b and c <= r.p90 <= d and e <= r.p99 <= f
        assert r.p50 <= r.p90 <= r.p99


def test_top_surge_cancel_riders_meets_frequency_bounds(spark, small_dir):
    got = {r.rider_id: r.est_cancels for r in approx_jobs.approx_top_surge_cancel_riders(spark, small_dir).collect()}
    counts = dict(_exact(duck_for(small_dir), over_clean("""SELECT rider_id, count(*) FROM clean
        WHERE ride_status = 'Cancelled_By_Rider' AND cancel_reason = 'High_Surge_Fare' AND rider_id IS NOT NULL
        GROUP BY rider_id""")))
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    assert len(got) <= 100
    for rider, est in got.items():
        assert counts[rider] <= est <= counts[rider] + 0.001 * total
    for rider, c in counts.items():
        if c > c100 + 0.001 * total:
            assert rider in got
