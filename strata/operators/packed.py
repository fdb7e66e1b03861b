"""Trips in messages that pack several payloads into one body.

The bronze parser reads one JSON object per body. It keeps nothing of an array
of objects, and only the first of objects that follow each other on lines of
their own. The functions here find the rest.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.payload import PAYLOAD_FIELD_NAMES, BRONZE_COLUMNS, decode_body, parse_payload
from strata.operators.layers import BRONZE_SCHEMA

# Bodies worth a closer look: an array, or an object that ends before another line starts one.
_PACKED = r"\A[ \t\r\n]*\[|\}[ \t]*[\r\n][ \t\r\n]*\{"
_SPACE = re.compile(r"[ \t\r\n]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers stay text, so long ones cost nothing.
_JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def lost_objects(text: str) -> list[str | None]:
    """The objects in a body that the bronze parser does not keep, by their place.

    None stands for places without one: array elements of other kinds, and the
    first object of a series. A body that is not valid JSON throughout has no objects.
    """
    found: list[str | None] = []
    at = _skip(text, 0)
    in_array = text.startswith("[", at)
    try:
        if in_array:
            at = _skip(text, at + 1)
            if text.startswith("]", at):
                return []
        while True:
            value, end = _JSON.raw_decode(text, at)
            is_object = isinstance(value, dict)
            found.append(text[at:end] if is_object and (in_array or found) else None)
            at = _skip(text, end)
            if in_array and text.startswith(",", at):
                at = _skip(text, at + 1)
            elif in_array:
                return found if text.startswith("]", at) and _skip(text, at + 1) == len(text) else []
            elif not is_object:
                return []
            elif at == len(text):
                return found
            elif not re.search(r"[\r\n]", text[end:at]):
                return []
    except (ValueError, RecursionError):
        return []


_lost_objects = F.udf(lost_objects, T.ArrayType(T.StringType()), useArrow=True)

PACKED_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("part", T.IntegerType())] + BRONZE_SCHEMA.fields)


def packed_objects(messages: DataFrame) -> DataFrame:
    """One row per lost object of each distinct message: msg_id, its place in
    the body from 1, and its text.

    Works on streams and batches. Only bodies that look packed reach Python,
    and a stream remembers only their message ids.
    """
    bodies = messages.select("msg_id", decode_body("body").alias("text")).where(F.col("text").rlike(_PACKED))
    objects = bodies.dropDuplicates(["msg_id"]).select("msg_id", F.posexplode(_lost_objects("text")).alias("place", "object"))
    return objects.where(F.col("object").isNotNull()).select("msg_id", (F.col("place") + 1).alias("part"), "object")


def packed_trips(messages: DataFrame) -> DataFrame:
    """The trips among :func:`packed_objects`: msg_id, part and the bronze columns."""
    parsed = packed_objects(messages).select("msg_id", "part", F.explode(F.array(parse_payload("object"))).alias("trip"))
    known = F.coalesce(*[F.col("trip")[f].cast("string") for f in PAYLOAD_FIELD_NAMES])
    return parsed.where(known.isNotNull()).select("msg_id", "part", *[F.col("trip")[f].alias(f) for f in BRONZE_COLUMNS])
