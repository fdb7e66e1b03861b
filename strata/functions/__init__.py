"""Column-level building blocks: payload parsing, time conversion, measures."""

from strata.functions.payload import (
    BRONZE_COLUMNS,
    PAYLOAD_FIELDS,
    PAYLOAD_SCHEMA,
    decode_body,
    parse_payload,
)
from strata.functions.times import epoch_ms_to_timestamp, utc_date, utc_date_from_ms
from strata.functions.measures import int32_sum, round2, rounded_sum

__all__ = [
    "BRONZE_COLUMNS",
    "PAYLOAD_FIELDS",
    "PAYLOAD_SCHEMA",
    "decode_body",
    "parse_payload",
    "epoch_ms_to_timestamp",
    "utc_date",
    "utc_date_from_ms",
    "int32_sum",
    "round2",
    "rounded_sum",
]
