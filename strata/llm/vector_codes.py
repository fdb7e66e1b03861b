"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by rounds of assigning every part to its nearest entry
and moving each entry to the mean of its parts. Between rounds a table keeps, for
every part, its closest entries with a lower bound for the distance to each, and
one outer bound for all other entries. An entry that moved by some distance
lowers its bounds by as much. Most parts are then settled by one distance; the
rest look at the kept entries, and few at the whole codebook. How many entries
are kept follows from how many the last round needed. Bounds only rule entries
out; what they leave open is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.session import new_work_dir

SCALE = 256
# Larger components count as this, so that squared distances fit 64 bits.
LIMIT = 1 << 25
# Share by which bounds are widened against rounding.
SLACK = 1e-5


def whole_parts(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Rows x parts x components as whole numbers, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return numbers.reshape(len(vectors), parts, -1)


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances over the last axis."""
    apart = x - entries
    return np.einsum("...d,...d->...", apart, apart)


@dataclass
class Nearest:
    """Per row and part: the kept entries, nearest first, lower bounds for their
    distances, and one for the distance to all others. ``needed`` is how many
    entries had to be looked at."""

    entries: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray
    error: np.ndarray
    needed: np.ndarray

    @staticmethod
    def search(x: np.ndarray, book: np.ndarray, keep: int) -> "Nearest":
        """Compare parts (n x d) with a whole codebook (k x d)."""
        k = len(book)
        squared = squared_distances(x[:, None], book[None])
        # Order by distance, then by number.
        order = np.lexsort((np.broadcast_to(np.arange(k), squared.shape), squared), axis=1)
        near = order[:, : keep + 1]
        root = np.sqrt(np.take_along_axis(squared, near, 1)) * (1 - SLACK)
        outer = root[:, keep] if k > keep else np.full(len(x), np.inf)
        best = np.take_along_axis(squared, near[:, :1], 1)[:, 0]
        return Nearest(near[:, :keep], root[:, :keep], outer, best, np.full(len(x), k))

    def after_move(self, x: np.ndarray, book: np.ndarray, moved: np.ndarray) -> "Nearest":
        """The nearest entries after each has moved by ``moved`` (k)."""
        bounds = self.bounds - moved[self.entries]
        outer = self.outer - moved.max()
        error = squared_distances(x, book[self.entries[:, 0]])
        upper = np.sqrt(error) * (1 + SLACK)
        # Kept entries that may be as near as the present one; all others may be if the outer bound says so.
        needed = 1 + (bounds[:, 1:] <= upper[:, None]).sum(1)
        entries = self.entries.copy()
        bounds[:, 0] = np.sqrt(error) * (1 - SLACK)
        open_ = np.flatnonzero((needed > 1) | (outer <= upper))
        if len(open_):
            squared = squared_distances(x[open_, None], book[entries[open_]])
            order = np.lexsort((entries[open_], squared), axis=1)
            entries[open_] = np.take_along_axis(entries[open_], order, 1)
            squared = np.take_along_axis(squared, order, 1)
            bounds[open_] = np.sqrt(squared) * (1 - SLACK)
            error[open_] = squared[:, 0]
            rest = open_[outer[open_] <= np.sqrt(squared[:, 0]) * (1 + SLACK)]
            if len(rest):
                found = Nearest.search(x[rest], book, entries.shape[1])
                entries[rest], bounds[rest], outer[rest] = found.entries, found.bounds, found.outer
                error[rest], needed[rest] = found.error, found.needed
        return Nearest(entries, bounds, outer, error, needed)

    def keep(self, n: int) -> "Nearest":
        """Hold only the first ``n`` entries; the outer bound then covers the others too."""
        outer = np.minimum(self.outer, self.bounds[:, n:].min(1, initial=np.inf))
        return Nearest(self.entries[:, :n], self.bounds[:, :n], outer, self.error, self.needed)


_STATE = "id long, label long, vector array<float>, entries binary, bounds binary, outer binary, needed binary, error long"


def _assign(batches: Iterable[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, keep: int) -> Iterator[pa.RecordBatch]:
    """Assign every part of a batch, from scratch or from the entries kept in the last round."""
    parts = len(books)
    # A slice is compared with a whole codebook at once.
    rows = max(1, 4_000_000 // max(1, books[0].size))
    for batch in (b.slice(start, rows) for b in batches for start in range(0, b.num_rows, rows)):
        x = whole_parts(batch.column("vector"), parts)
        n = len(x)
        if moved is not None:
            read = {
                name: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(n, parts, -1)
                for name, kind in (("entries", np.uint8), ("bounds", np.float32), ("outer", np.float32))
            }
        found = []
        for p, book in enumerate(books):
            if moved is None:
                near = Nearest.search(x[:, p], book, keep)
            else:
                start = (read["entries"][:, p].astype(np.int64), read["bounds"][:, p].astype(np.float64), read["outer"][:, p, 0].astype(np.float64))
                near = Nearest(*start, None, None).after_move(x[:, p], book, moved[p])
            found.append(near.keep(min(keep, near.entries.shape[1])))

        def packed(name: str, kind: type) -> pa.Array:
            values = np.stack([getattr(f, name) for f in found], 1).astype(kind)
            if kind is np.float32:  # never above the bound itself
                values = np.nextafter(values, np.float32(-np.inf))
            return pa.array([row.tobytes() for row in values], pa.binary())

        error = np.sum([f.error for f in found], 0)
        columns = [batch.column("id"), batch.column("label"), batch.column("vector"), packed("entries", np.uint8), packed("bounds", np.float32)]
        columns += [packed("outer", np.float32), packed("needed", np.uint8), pa.array(error, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "entries", "bounds", "outer", "needed", "error"])


def _totals(batches: Iterable[pa.RecordBatch], parts: int, size: int) -> Iterator[pa.RecordBatch]:
    """Per codebook entry the number of its parts and their sum, and how many parts needed how many entries."""
    total = needed = None
    for batch in batches:
        if not batch.num_rows:
            continue
        x = whole_parts(batch.column("vector"), parts)
        if total is None:
            total, needed = np.zeros((parts, size, x.shape[2] + 1), np.int64), np.zeros(256, np.int64)
        nearest = np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.uint8).reshape(len(x), parts, -1)[:, :, 0]
        for p in range(parts):
            np.add.at(total[p], nearest[:, p], np.concatenate([x[:, p], np.ones((len(x), 1), np.int64)], 1))
        needed += np.bincount(np.frombuffer(b"".join(batch.column("needed").to_pylist()), np.uint8), minlength=256)
    if total is not None:
        values = np.concatenate([total.reshape(-1), needed])
        used = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(values[used], pa.int64())], ["place", "total"])


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is present and has only finite components."""
    broken = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & ~broken)


def compress(
    rows: DataFrame, id_column: str, vector: str, label: str, parts: int = 16, size: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Learn the codebooks and code every vector.

    Returns (id, label, code, error) with two hex digits per part in ``code``
    and the squared distance from the vector to its coded form in ``error``, and
    the codebooks as parts x entries x components. The codebooks start as the
    vectors with the smallest ids. Rows with a null vector or a component that is
    null or not finite are left out, and so are vectors of another length than
    the first. Equal vectors get equal codes. A table without vectors gives none.
    The length must be a multiple of ``parts``; ``size`` is at most 255.
    """
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<float>").alias("vector"))
    kept = finite_vectors(named, "vector")
    first = [r.vector for r in kept.orderBy("id", "vector").limit(size).collect()]
    width = len(first[0]) if first else parts
    if width == 0 or width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    seeds = [v for v in first if len(v) == width]
    books = whole_parts(pa.array(seeds, pa.list_(pa.float32())), parts).transpose(1, 0, 2) if seeds else np.zeros((parts, 0, 0), np.int64)
    entries = books.shape[1]
    folder, state = new_work_dir(rows.sparkSession, "codes"), kept.where(F.size("vector") == width)
    keep, moved = max(1, entries // 8), None
    for step in range(rounds + 1):
        now = (books, moved, keep)
        state.mapInArrow(lambda batches, now=now: _assign(batches, *now), _STATE).write.parquet(f"{folder}/{step}")
        state = rows.sparkSession.read.parquet(f"{folder}/{step}")
        if step == rounds or not seeds:
            break
        sums = state.select("vector", "entries", "needed").mapInArrow(lambda batches: _totals(batches, parts, entries), "place long, total long")
        flat = np.zeros(books.size + parts * entries + 256, np.int64)
        for place, total in sums.groupBy("place").agg(F.sum("total")).collect():  # one row per codebook component
            flat[place] = total
        total, needed = flat[:-256].reshape(parts, entries, -1), flat[-256:]
        used = total[:, :, -1:] > 0
        new = np.where(used, total[:, :, :-1] // np.maximum(total[:, :, -1:], 1), books)
        moved = np.sqrt(squared_distances(new, books)) * (1 + SLACK)
        books = new
        if step:  # as many entries as nineteen parts in twenty needed
            keep = min(keep, max(2, int(np.searchsorted(np.cumsum(needed), 0.95 * needed.sum()))))
    kept_now = F.octet_length("entries") / parts
    nearest = [F.substring("entries", (kept_now * p + 1).cast("int"), F.lit(1)) for p in range(parts)]
    coded = state.select("id", "label", F.lower(F.concat(*[F.hex(n) for n in nearest])).alias("code"), "error")
    return coded, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all rows of the same label; nulls count as one label."""
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return lookup_join(coded, sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
