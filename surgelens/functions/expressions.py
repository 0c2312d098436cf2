"""Column expressions: validated casts, surge bands, wall-clock hours and
exact half-up rounding.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride status and cancel reason values the analyses test for, exact text.
COMPLETED = "Completed"
CANCELLED_BY_RIDER = "Cancelled_By_Rider"
NO_DRIVER_FOUND = "No_Driver_Found"
HIGH_SURGE_FARE = "High_Surge_Fare"

# Validation patterns.  \A and \z anchor the whole string (Java's $ would
# accept a trailing newline) and [0-9] keeps digits ASCII-only.
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
DIGITS_ONLY = r"\A[0-9]+\z"
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# What a plain SQL integer cast accepts: optional sign, digits, surrounding blanks.
PLAIN_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"

DECIMAL_TYPE = "decimal(18,6)"

# Surge bands as (lower edge, label); each band holds its lower edge and runs
# up to the next band's edge.  The five-band scheme merges everything from
# 1.8x up; the six-band scheme splits it at 2.2x.
BANDS_FIVE: list[tuple[float, str]] = [
    (0.0, "1.0x"),
    (1.1, "1.1-1.3x"),
    (1.3, "1.3-1.5x"),
    (1.5, "1.5-1.8x"),
    (1.8, "1.8x+"),
]
BANDS_SIX: list[tuple[float, str]] = [
    (0.0, "1.0x"),
    (1.1, "1.1-1.3x"),
    (1.3, "1.3-1.5x"),
    (1.5, "1.5-1.8x"),
    (1.8, "1.8-2.2x"),
    (2.2, "2.2x+"),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- validation


def is_unsigned_decimal(c: str | Column) -> Column:
    """True when the text is digits, optionally a dot and more digits."""
    return _col(c).rlike(UNSIGNED_DECIMAL)


def is_missing(c: str | Column) -> Column:
    """NULL or exactly the empty string; a blank such as ' ' is not missing."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_blank_only(c: str | Column) -> Column:
    """Non-empty text made only of spaces, tabs or line breaks."""
    c = _col(c)
    return F.coalesce((c != F.lit("")) & (F.trim(c, F.lit(" \t\r\n")) == F.lit("")), F.lit(False))


def guarded_decimal(c: str | Column, positive: bool = False) -> Column:
    """Cast to decimal(18,6) only when the text is an unsigned decimal.

    Anything else (signs, exponents, currency, units, blanks) becomes NULL;
    with ``positive`` a zero also becomes NULL.
    """
    c = _col(c)
    ok = c.rlike(UNSIGNED_DECIMAL)
    value = c.try_cast(DECIMAL_TYPE)
    if positive:
        ok = ok & (value > 0)
    return F.when(ok, value)


def guarded_digits_int(c: str | Column) -> Column:
    """Cast to int only when the text is ASCII digits alone ('12.0' fails)."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_ONLY), c.try_cast("int"))


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(c, F.lit("NULL"))))


def guarded_timestamp(c: str | Column, strict: bool = True) -> Column:
    """Parse text shaped exactly ``yyyy-MM-dd HH:mm:ss`` as a wall-clock time.

    Other shapes become NULL.  A well-shaped value that is not a real date
    and time fails the job (or becomes NULL with ``strict=False``).
    """
    c = _col(c)
    parsed = c.try_cast("timestamp_ntz")
    shaped = c.rlike(TIMESTAMP_SHAPE)
    if not strict:
        return F.when(shaped, parsed)
    return F.when(shaped, F.coalesce(parsed, _fail("impossible timestamp: ", c)))


def strict_decimal(c: str | Column, strict: bool = True) -> Column:
    """Plain numeric cast to decimal(18,6); negatives are accepted.

    A non-NULL value that is not a number fails the job, as a typed SQL
    insert would (or becomes NULL with ``strict=False``).
    """
    c = _col(c)
    value = c.try_cast(DECIMAL_TYPE)
    if not strict:
        return value
    return F.coalesce(value, F.when(c.isNotNull(), _fail("not a number: ", c)))


def strict_int(c: str | Column, strict: bool = True) -> Column:
    """Plain integer cast; a non-NULL value that is no integer fails the job."""
    c = _col(c)
    ok = c.rlike(PLAIN_INTEGER)
    value = F.when(ok, F.trim(c).try_cast("int"))
    if not strict:
        return value
    return F.coalesce(value, F.when(c.isNotNull(), _fail("not an integer: ", c)))


# ------------------------------------------------------------ ride semantics


def surge_band(c: str | Column, bands: Sequence[tuple[float, str]] = BANDS_FIVE) -> Column:
    """Label of the band holding the multiplier; NULL falls in the top band."""
    c = _col(c)
    expr = None
    for (_, label), (upper, _) in zip(bands[:-1], bands[1:]):
        cond = c < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(bands[-1][1]))


def band_floor(label: str | Column, bands: Sequence[tuple[float, str]] = BANDS_FIVE) -> Column:
    """Lower edge of a band label, for ordering bands by multiplier."""
    label = _col(label)
    expr = None
    for edge, name in bands:
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(edge)) if expr is None else expr.when(cond, F.lit(edge))
    return expr


def day_type(ts: str | Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday' (Spark: Sunday is 1)."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def hour_start(ts: str | Column) -> Column:
    """The wall-clock hour a timestamp_ntz falls in, with no time-zone shift."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def surge_cancel(status: str | Column = "ride_status", reason: str | Column = "cancel_reason") -> Column:
    """A rider cancellation blamed on a high surge fare (exact text)."""
    return (_col(status) == F.lit(CANCELLED_BY_RIDER)) & (_col(reason) == F.lit(HIGH_SURGE_FARE))


def flat_fare(fare: str | Column = "final_fare", surge: str | Column = "surge_multiplier") -> Column:
    """The fare without surge, ``final_fare / surge_multiplier``.

    A zero multiplier fails the job instead of producing a silent NULL.
    """
    fare, surge = _col(fare), _col(surge)
    return F.when(surge == F.lit(0), F.raise_error(F.lit("surge_multiplier is 0; flat fare undefined"))).otherwise(
        fare / surge
    )


# ------------------------------------------------------------------ rounding


def decimal_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in decimal arithmetic with 14 or more decimals; NULL if den is 0."""
    return F.try_divide(num.cast("decimal(28,10)"), den.cast("decimal(24,6)"))


def mean_exact(total: Column, count: Column) -> Column:
    """Mean from a decimal(…,6) sum and an integer count, to 19 decimals."""
    return F.try_divide(total.cast("decimal(24,6)"), count.cast("decimal(12,0)"))


def round_to_double(value: Column, dp: int) -> Column:
    """Round a decimal half away from zero to ``dp`` places, then to double."""
    return F.round(value, dp).cast("double")


def avg_round(c: str | Column, dp: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero."""
    c = _col(c)
    return round_to_double(mean_exact(F.sum(c), F.count(c)), dp)


def cancel_rate_pct(status: str | Column = "ride_status", dp: int = 1) -> Column:
    """Aggregate: 100 * rides not exactly 'Completed' / rides.

    A NULL status counts in the denominator only.
    """
    status = _col(status)
    cancelled = F.count_if(status != F.lit(COMPLETED))
    return round_to_double(mean_exact(cancelled * F.lit(100), F.count(F.lit(1))), dp)
