"""The trip payload carried in each broker message, and how to read it.

A message body is UTF-8 JSON holding one trip. Parsing is deliberately lenient
in the way Spark's JSON reader is: a body that is not a JSON object yields a row
of nulls, and a value that does not fit its declared type nulls only that field.
No row is ever dropped here; filtering is a separate, explicit decision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 trip fields producers send, in schema order, with their types. Key
# names are case-sensitive. Times are epoch milliseconds; money is double
# except improvementSurcharge, which producers usually send as quoted text.
PAYLOAD_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("vendorID", T.StringType()),
    ("tpepPickupDateTime", T.LongType()),
    ("tpepDropoffDateTime", T.LongType()),
    ("passengerCount", T.IntegerType()),
    ("tripDistance", T.DoubleType()),
    ("puLocationId", T.StringType()),
    ("doLocationId", T.StringType()),
    ("startLon", T.DoubleType()),
    ("startLat", T.DoubleType()),
    ("endLon", T.DoubleType()),
    ("endLat", T.DoubleType()),
    ("rateCodeId", T.IntegerType()),
    ("storeAndFwdFlag", T.StringType()),
    ("paymentType", T.StringType()),
    ("fareAmount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mtaTax", T.DoubleType()),
    ("improvementSurcharge", T.StringType()),
    ("tipAmount", T.DoubleType()),
    ("tollsAmount", T.DoubleType()),
    ("totalAmount", T.DoubleType()),
)

PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAYLOAD_FIELDS])
PAYLOAD_FIELD_NAMES: tuple[str, ...] = tuple(n for n, _ in PAYLOAD_FIELDS)

# The seven payload fields the bronze table keeps, in table order.
BRONZE_COLUMNS: tuple[str, ...] = (
    "vendorID",
    "tpepPickupDateTime",
    "tpepDropoffDateTime",
    "passengerCount",
    "tripDistance",
    "fareAmount",
    "totalAmount",
)

# The six money parts whose sum a trip's totalAmount normally equals.
MONEY_PARTS: tuple[str, ...] = (
    "fareAmount",
    "extra",
    "mtaTax",
    "improvementSurcharge",
    "tipAmount",
    "tollsAmount",
)


def decode_body(body: Column | str = "body") -> Column:
    """Binary body to text: UTF-8, each invalid byte replaced by U+FFFD.

    A null body stays null and an empty body becomes the empty string. The text
    is otherwise untouched (no trimming or normalisation).
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(col.cast("string"))


def parse_payload(text: Column | str, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse decoded body text into the payload struct (permissive).

    Keys match case-sensitively, unknown keys are ignored and only the first
    JSON value of the text is read. A null, empty, broken or non-object body
    gives a struct of nulls' worth of fields (the struct itself may be null;
    selecting its fields yields nulls either way). A value that does not fit its
    type nulls that field alone; a JSON number in a text field becomes its
    shortest text.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, schema)


def payload_fields(parsed: Column, names: tuple[str, ...] = PAYLOAD_FIELD_NAMES) -> list[Column]:
    """Lift the named fields of a parsed payload struct to top-level columns."""
    return [parsed.getField(n).alias(n) for n in names]
