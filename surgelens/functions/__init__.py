"""Reusable column expressions shared by the operators."""

from surgelens.functions.expressions import (
    BANDS_FIVE,
    BANDS_SIX,
    COMPLETED,
    CANCELLED_BY_RIDER,
    HIGH_SURGE_FARE,
    NO_DRIVER_FOUND,
    avg_round,
    band_floor,
    cancel_rate_pct,
    day_type,
    decimal_ratio,
    flat_fare,
    guarded_decimal,
    guarded_digits_int,
    guarded_timestamp,
    hour_start,
    is_blank_only,
    is_missing,
    is_unsigned_decimal,
    mean_exact,
    round_to_double,
    strict_decimal,
    strict_int,
    surge_band,
    surge_cancel,
)
