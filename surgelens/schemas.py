"""Declared schemas of the ride, zone and supply tables.

Nothing in the library infers a schema: raw rides are read as 23 text
columns so that dirty values survive, and the typed tables have fixed types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw ride export, in their export order.
RAW_COLUMNS = [
    "ride_id",
    "city",
    "zone_id",
    "zone_name",
    "zone_type",
    "request_timestamp",
    "vehicle_type",
    "distance_km",
    "duration_min",
    "drivers_online_zone",
    "open_requests_zone",
    "dsr",
    "surge_multiplier",
    "base_fare",
    "final_fare",
    "driver_eta_min",
    "weather_flag",
    "event_flag",
    "ride_status",
    "cancel_reason",
    "rider_id",
    "driver_id",
    "payment_mode",
]

# Unbounded SQL NUMERIC is stored as decimal(18, 6): twelve integer digits
# and six decimals hold every fare, distance and ratio exactly.
MEASURE = T.DecimalType(18, 6)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

_FACT_TYPES = {
    "request_timestamp": T.TimestampNTZType(),
    "distance_km": MEASURE,
    "duration_min": MEASURE,
    "drivers_online_zone": T.IntegerType(),
    "open_requests_zone": T.IntegerType(),
    "dsr": MEASURE,
    "surge_multiplier": MEASURE,
    "base_fare": MEASURE,
    "final_fare": MEASURE,
    "driver_eta_min": MEASURE,
}

FACT_SCHEMA = T.StructType(
    [T.StructField(c, _FACT_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

# The fact table as stored: one folder per request date.
DATED_FACT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("request_date", T.DateType(), True)])

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType(), True),
        T.StructField("zone_name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("zone_type", T.StringType(), True),
    ]
)

SUPPLY_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.StringType(), True),
        T.StructField("snapshot_time", T.TimestampNTZType(), True),
        T.StructField("drivers_online", T.IntegerType(), True),
        T.StructField("drivers_on_trip", T.IntegerType(), True),
        T.StructField("drivers_idle", T.IntegerType(), True),
    ]
)

# Table names as stored in a table folder.
RAW_TABLE = "stg_rides_raw"
ZONES_TABLE = "zones_dim"
SUPPLY_TABLE = "driver_supply_snapshot"
FACT_TABLE = "rides_fact"
