"""Readers for the trip tables and the broker message stream."""

from strata.sources.tables import (
    MESSAGE_COLUMNS,
    read_table,
    read_messages,
    read_trip_records,
    read_taxi_zones,
    read_vendor_registry,
    table_path,
)
from strata.sources.messages import message_stream

__all__ = [
    "MESSAGE_COLUMNS",
    "read_table",
    "read_messages",
    "read_trip_records",
    "read_taxi_zones",
    "read_vendor_registry",
    "table_path",
    "message_stream",
]
