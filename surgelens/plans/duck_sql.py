"""Building blocks for the DuckDB statements that restate the jobs in SQL.

The statements are used by the tests as an independent second engine.
Rounding is done in exact integer arithmetic (half away from zero), so both
engines round the same exact value.
"""

from __future__ import annotations

from surgelens.functions.expressions import BANDS_FIVE, BANDS_SIX
from surgelens.schemas import RAW_COLUMNS

UNSIGNED_DECIMAL_RE = r"[0-9]+(\.[0-9]+)?"
TIMESTAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def rhu(num: str, den: str, dp: int) -> str:
    """``num / den`` rounded half away from zero to ``dp`` places, as DOUBLE.

    Both arguments must be SQL expressions with exact integer values and
    ``den`` must be positive; a NULL or zero ``den`` gives NULL.
    """
    u = 10**dp
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE sign({n}) * CAST((2 * abs({n}) * {u} + {d}) // (2 * {d}) AS DOUBLE) / {u} + 0.0 END)"
    )


def scaled6(expr: str) -> str:
    """A decimal with at most 6 places as an exact integer count of millionths."""
    return f"CAST(({expr}) * 1000000 AS HUGEINT)"


def avg_r(col: str, dp: int) -> str:
    """Mean of the non-NULL values of a decimal(18,6) column, rounded."""
    return rhu(scaled6(f"sum({col})"), f"count({col}) * 1000000", dp)


def dec_r(expr: str, dp: int) -> str:
    """An exact decimal (at most 6 places) rounded half away from zero, as DOUBLE."""
    return rhu(scaled6(expr), "1000000", dp)


def pct_r(part: str, whole: str, dp: int) -> str:
    """``100 * part / whole`` for integer counts, rounded."""
    return rhu(f"100 * ({part})", whole, dp)


def band_case(bands, col: str = "surge_multiplier") -> str:
    """The SQL CASE expression of a surge band scheme."""
    parts = [f"WHEN {col} < {upper} THEN '{label}'" for (_, label), (upper, _) in zip(bands[:-1], bands[1:])]
    return "CASE " + " ".join(parts) + f" ELSE '{bands[-1][1]}' END"


CANCEL_RATE = pct_r("count(*) FILTER (WHERE ride_status <> 'Completed')", "count(*)", 1)
BAND5 = band_case(BANDS_FIVE)
BAND6 = band_case(BANDS_SIX)


def _unsigned(col: str) -> str:
    return f"regexp_full_match({col}, '{UNSIGNED_DECIMAL_RE}')"


_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS if c != "ride_id")

_TYPED_SELECT = f"""
    SELECT ride_id, city, zone_id, zone_name, zone_type,
      CASE WHEN regexp_full_match(request_timestamp, '{TIMESTAMP_RE}')
           THEN CAST(request_timestamp AS TIMESTAMP) END AS request_timestamp,
      vehicle_type,
      CASE WHEN {_unsigned('distance_km')} AND TRY_CAST(distance_km AS DECIMAL(18,6)) > 0
           THEN TRY_CAST(distance_km AS DECIMAL(18,6)) END AS distance_km,
      CAST(duration_min AS DECIMAL(18,6)) AS duration_min,
      CASE WHEN regexp_full_match(drivers_online_zone, '[0-9]+')
           THEN TRY_CAST(drivers_online_zone AS INTEGER) END AS drivers_online_zone,
      CAST(open_requests_zone AS INTEGER) AS open_requests_zone,
      CAST(dsr AS DECIMAL(18,6)) AS dsr,
      CASE WHEN {_unsigned('surge_multiplier')} THEN TRY_CAST(surge_multiplier AS DECIMAL(18,6)) END
        AS surge_multiplier,
      CAST(base_fare AS DECIMAL(18,6)) AS base_fare,
      CASE WHEN {_unsigned('final_fare')} THEN TRY_CAST(final_fare AS DECIMAL(18,6)) END AS final_fare,
      CASE WHEN {_unsigned('driver_eta_min')} THEN TRY_CAST(driver_eta_min AS DECIMAL(18,6)) END
        AS driver_eta_min,
      weather_flag, event_flag, ride_status, cancel_reason, rider_id, driver_id, payment_mode
    FROM dedup"""


def _quartiles(col: str, prefix: str, floor: bool = False) -> str:
    q1 = f"CAST(quantile_cont(CAST({col} AS DOUBLE), 0.25) AS DECIMAL(20,8))"
    q3 = f"CAST(quantile_cont(CAST({col} AS DOUBLE), 0.75) AS DECIMAL(20,8))"
    return f"{q1} AS {prefix}_q1, {q3} AS {prefix}_q3"


# CTEs from stg_rides_raw to the cleaning stages: typed, nulled (after
# outlier and zero nulling), medians, clean.
CLEAN_CTES = f"""
WITH dedup AS (
    SELECT * EXCLUDE (_copy) FROM (
        SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {_ORDER}) AS _copy
        FROM stg_rides_raw WHERE ride_id IS NOT NULL)
    WHERE _copy = 1),
typed AS ({_TYPED_SELECT}),
quartiles AS (
    SELECT {_quartiles('distance_km', 'd')}, {_quartiles('final_fare', 'f')}, {_quartiles('driver_eta_min', 'e')}
    FROM typed),
bounds AS (
    SELECT d_q1, d_q3, d_q3 - d_q1 AS d_iqr, d_q1 - 1.5 * (d_q3 - d_q1) AS d_lo, d_q3 + 1.5 * (d_q3 - d_q1) AS d_hi,
           f_q1, f_q3, f_q3 - f_q1 AS f_iqr, f_q1 - 1.5 * (f_q3 - f_q1) AS f_lo, f_q3 + 1.5 * (f_q3 - f_q1) AS f_hi,
           e_q1, e_q3, e_q3 - e_q1 AS e_iqr, CASE WHEN e_q1 IS NOT NULL THEN greatest(CAST(0 AS DECIMAL(20,8)), e_q1 - 1.5 * (e_q3 - e_q1)) END AS e_lo,
           e_q3 + 1.5 * (e_q3 - e_q1) AS e_hi
    FROM quartiles),
nulled AS (
    SELECT t.* REPLACE (
        CASE WHEN t.distance_km < b.d_lo OR t.distance_km > b.d_hi OR t.distance_km = 0 THEN NULL
             ELSE t.distance_km END AS distance_km,
        CASE WHEN t.final_fare < b.f_lo OR t.final_fare > b.f_hi THEN NULL ELSE t.final_fare END AS final_fare,
        CASE WHEN t.driver_eta_min < b.e_lo OR t.driver_eta_min > b.e_hi THEN NULL
             ELSE t.driver_eta_min END AS driver_eta_min)
    FROM typed t CROSS JOIN bounds b),
medians AS (
    SELECT zone_type, count(*) AS rows,
           quantile_cont(CAST(distance_km AS DOUBLE), 0.5) AS med_distance,
           quantile_cont(CAST(driver_eta_min AS DOUBLE), 0.5) AS med_eta
    FROM nulled GROUP BY zone_type),
imputed AS (
    SELECT n.* REPLACE (
        coalesce(n.distance_km, CAST(m.med_distance AS DECIMAL(18,6))) AS distance_km,
        coalesce(n.driver_eta_min, CAST(m.med_eta AS DECIMAL(18,6))) AS driver_eta_min)
    FROM nulled n LEFT JOIN medians m ON n.zone_type = m.zone_type),
clean AS (
    SELECT * FROM imputed
    WHERE final_fare IS NOT NULL AND surge_multiplier IS NOT NULL AND request_timestamp IS NOT NULL)
"""


def over_clean(select: str) -> str:
    """A statement over the clean rides: the cleaning CTEs then ``select``."""
    return CLEAN_CTES + select

E20 = "CAST('100000000000000000000' AS HUGEINT)"


def flat20(fare: str = "final_fare", surge: str = "surge_multiplier") -> str:
    """``fare / surge`` in units of 1e-20, rounded half up like a decimal
    division to 20 places.  Exact integer arithmetic."""
    f, s = scaled6(fare), scaled6(surge)
    return f"((2 * {f} * {E20} + {s}) // (2 * {s}))"


def units20(expr: str) -> str:
    """A decimal with at most 6 places in units of 1e-20."""
    return f"({scaled6(expr)} * CAST(100000000000000 AS HUGEINT))"


def r20(expr: str, dp: int) -> str:
    """A value in units of 1e-20 rounded half away from zero, as DOUBLE."""
    return rhu(expr, E20, dp)
