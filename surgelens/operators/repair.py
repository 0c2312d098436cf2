"""Recovering ride values that cleaning rejects only for their format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgelens.functions.expressions import DIGITS_ONLY, TIMESTAMP_SHAPE, UNSIGNED_DECIMAL

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_DATE = r"(?:([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})|([0-9]{1,2})([-/])([0-9]{1,2})\6([0-9]{4}))"
_TIME = r"([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?"

# Per column: the form that cleaning accepts, and the forms that can be read,
# with the number as their first group.
NUMBERS = {
    "final_fare": (UNSIGNED_DECIMAL, rf"\A *(?:rs\.|₹)?{_NUMBER} *\z"),
    "surge_multiplier": (UNSIGNED_DECIMAL, rf"\A *{_NUMBER}(?:x(?: surge)?)? *\z"),
    "drivers_online_zone": (DIGITS_ONLY, r"\A *([0-9]+)(?:\.0)? *\z"),
}
MOMENT = rf"\A *{_DATE}[tT ]{_TIME} *\z"


def _repaired_number(column: str) -> Column:
    accepted, form = NUMBERS[column]
    value = F.col(column)
    return F.when(~value.rlike(accepted) & value.rlike(f"(?i){form}"), F.regexp_extract(value, f"(?i){form}", 1))


def _repaired_time(column: str = "request_timestamp") -> Column:
    """The time as ``yyyy-MM-dd HH:mm:ss``, if there is such a moment."""
    value = F.col(column)
    part = lambda *groups: F.concat(*(F.regexp_extract(value, MOMENT, g) for g in groups))
    padded = lambda *groups: F.lpad(part(*groups), 2, "0")
    # Groups 1, 3, 4 are year, month, day; 8, 7, 5 the same in day-first order.
    text = F.concat(
        part(1, 8), F.lit("-"), padded(3, 7), F.lit("-"), padded(4, 5), F.lit(" "), padded(9), F.lit(":"), padded(10), F.lit(":"), padded(11)
    )
    real = ~value.rlike(TIMESTAMP_SHAPE) & value.rlike(MOMENT)
    return F.when(real & F.when(real, text).try_cast("timestamp_ntz").isNotNull(), text)


def repair_values(raw: DataFrame) -> DataFrame:
    """(ride_id, column_name, raw_value, repaired_value) for raw rides.

    Values that cleaning accepts, and those that cannot be read, give no row:
    ``Rs.245.0`` becomes ``245.0``, ``High`` stays lost.  Each value of a ride
    is listed once, however many copies of the ride there are.
    """
    repairs = {column: _repaired_number(column) for column in NUMBERS} | {"request_timestamp": _repaired_time()}
    found = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), r.alias("repaired_value")) for c, r in repairs.items())))
    return raw.where("ride_id IS NOT NULL").select("ride_id", found.alias("f")).where("f.repaired_value IS NOT NULL").select("ride_id", "f.*").distinct()
