"""Upkeep of layer tables that streams go on writing.

The streams keep their checkpoints throughout. Each job here writes what it
changes beside the old files and then switches over, so one that fails half
way can simply run again. Old files stay until the storage is cleaned up.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.sources import fs
from strata.streaming.tables import BRONZE, GOLD, SILVER, LayerStore, Span

APPENDED = (BRONZE.key, SILVER.key)
FILE_BYTES = 128 * 1024 * 1024


def compact(store: LayerStore, keys: Sequence[str] = APPENDED, file_bytes: int = FILE_BYTES) -> None:
    """Merge the many small files that streams leave into files of about ``file_bytes``.

    Tables that have no more files than that are left alone. Streams may run.
    """
    for key in keys:
        count, size = store.data_files(key).agg(F.count(F.lit(1)), F.sum("bytes")).first()
        files = math.ceil((size or 0) / file_bytes)
        if count > files:
            store.replace_rows(key, lambda rows: rows.coalesce(files))


def erase_vendors(store: LayerStore, vendors: DataFrame) -> None:
    """Erase the landed trips of ``vendors`` (column vendor_id) from all layers.

    White space around a trip's vendor does not count; trips without a vendor
    stay. Gold forgets the trips by adding up silver again when its job next
    starts. Drain and stop the streams first: a layer that lags would still
    get the trips it has not read.
    """
    erased = vendors.select(F.col("vendor_id").alias("erased"))
    for key, vendor in ((BRONZE.key, "vendorID"), (SILVER.key, "vendor_Id")):
        same = F.regexp_replace(vendor, r"^\s+|\s+$", "") == F.col("erased")
        store.replace_rows(key, lambda rows: lookup_join(rows, erased, same, "left_anti"))
    store.start_over(GOLD.key)


def _mark_path(store: LayerStore, name: str) -> str:
    return f"{store.root}/_marks/{name}.json"


def mark(store: LayerStore, name: str) -> None:
    """Remember under ``name`` what the tables hold now. Drain the streams first."""
    held = {key: [asdict(span) for span in store.held_now(key)] for key in APPENDED}
    fs.write_text(store.spark, _mark_path(store, name), json.dumps(held))


def roll_back(store: LayerStore, name: str) -> None:
    """Take all layers back to the mark ``name``, undoing what arrived since.

    The streams do not take those messages again, since their checkpoints stay
    past them. Gold adds up the remaining silver rows when its job next starts.
    Drain and stop the streams first.
    """
    held = json.loads(fs.read_text(store.spark, _mark_path(store, name)))
    for key, spans in held.items():
        store.take_back(key, tuple(Span(**span) for span in spans))
    store.start_over(GOLD.key)
