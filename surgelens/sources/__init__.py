"""Readers and writers for the ride, zone and supply tables."""

from surgelens.sources.tables import (
    read_raw_rides,
    read_supply,
    read_table,
    read_zones,
)
from surgelens.sources.writers import (
    export_fact_csv,
    write_fact,
    write_table,
)

__all__ = [
    "export_fact_csv",
    "read_raw_rides",
    "read_supply",
    "read_table",
    "read_zones",
    "write_fact",
    "write_table",
]
