"""Remove passages that an earlier document already holds.

Texts are UTF-8 bytes. A byte goes if it lies in a ``LENGTH``-byte string that
also starts in a document with a smaller doc_id; the first holder keeps it.

Sorting every suffix of a corpus would move each byte ``LENGTH`` times.
Instead, a string is filed under the least hash among its ``GRAM``-byte parts.
Equal strings have equal parts, so they meet under one key, and neighbouring
strings mostly share theirs: a text falls into runs of about 16 strings.

1. Whole copies of a text are settled by digest; the rest works on first copies.
2. Runs are compared by key and content. A run that an earlier document has too
   goes as a whole. Within a batch of texts this is settled before the shuffle,
   so a passage that a large part of the corpus holds is sent once per batch.
3. The first holder of a run looks further only if its key has other runs,
   which may share a part of it. The bytes of these runs are brought together
   by key and put in suffix order to depth ``LENGTH``. There the entry before
   a string is its longest previous match if it starts alike, and the first of
   the alike belongs to the earliest document.

A key with more than ``GROUP`` runs to look into is settled string by string
instead, by a count that combines before it shuffles, so no task holds a large
group.
Rows with a null doc_id keep their text and remove nothing. Null texts count as
empty. Rows with one doc_id are taken as repeats of one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_batches
from strata.session import new_work_dir

LENGTH, GRAM = 50, 20
GROUP = 5000
# Up to so many ids of copies are sent to all tasks; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000
LONGEST_RUN = LENGTH
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def _gram_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size the hash of the bytes from every position on, by doubling."""
    powers = {1: data.astype(np.uint64) + np.uint64(1)}
    size = 1
    while 2 * size <= max(sizes):
        half = powers[size]
        powers[2 * size] = half[:-size] * np.uint64(pow(BASE, size, 2**64)) + half[size:]
        size *= 2
    out = []
    for wanted in sizes:
        total, at = np.zeros(len(data) - wanted + 1, np.uint64), 0
        for size in sorted((s for s in powers if wanted & s), reverse=True):
            total = total * np.uint64(pow(BASE, size, 2**64)) + powers[size][at : at + len(total)]
            at += size
        out.append(_mixed(total))
    return out


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text index, start, strings, key and content hash of every run."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams, strings = _gram_hashes(data, (GRAM, LENGTH))
    span, least = LENGTH - GRAM + 1, grams
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    key = np.minimum(least[: len(strings)], least[span - width : span - width + len(strings)])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(strings)]
    at = np.flatnonzero(np.arange(len(strings)) + LENGTH <= ends[owner])
    if len(at) == 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.append(True, (key[at][1:] != key[at][:-1]) | (owner[at][1:] != owner[at][:-1]))
    place = np.arange(len(at))
    # First and last string and the length tell a run's content, if they cover it.
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % LONGEST_RUN == 0
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(at)))
    start = at[first]
    content = _mixed(strings[start] * np.uint64(3) + strings[start + counts - 1] * np.uint64(BASE) + counts.astype(np.uint64))
    return owner[start], start - (ends - sizes)[owner[start]], counts, key[start].view(np.int64), content.view(np.int64)


def _held_earlier(docs: np.ndarray, key: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether a smaller doc_id among ``docs`` has the same run."""
    order = np.lexsort((docs, content))
    new = np.append(True, (content[order][1:] != content[order][:-1]) | (key[order][1:] != key[order][:-1]))
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    held = np.zeros(len(order), bool)
    held[order] = docs[order] > docs[order][first]
    return held


def find_runs(texts: DataFrame) -> DataFrame:
    """Runs of ``texts`` (doc_id, text): doc_id, start, n, key, content, ``whole``.

    ``whole`` runs are known to be in an earlier document. They need no
    comparison, so each gets a key of its own, which spreads them over all tasks.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            owner, start, n, key, content = _runs([t.encode() for t in batch.column("text").to_pylist()])
            if len(owner) == 0:
                continue
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[owner]
            whole = _held_earlier(docs, key, content)
            own = _mixed(docs.view(np.uint64) * np.uint64(BASE) + start.astype(np.uint64)).view(np.int64)
            columns = [docs, start.astype(np.int32), n.astype(np.int32), np.where(whole, own, key), content, whole]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n", "key", "content", "whole"])

    return texts.mapInArrow(find, "doc_id long, start int, n int, key long, content long, whole boolean")


def _earlier(pieces: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """doc_id and start of each string in ``pieces`` (doc_id, start, piece) that a smaller doc_id has too."""
    docs, starts = (pieces.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "start"))
    by_place = np.lexsort((starts, docs))
    docs, starts, texts = docs[by_place], starts[by_place], pieces.field("piece").take(pa.array(by_place))
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[owner] - np.arange(len(data))
    # Ranks of the suffixes by their first 8, 16 and 32 bytes, where their piece has so many.
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    eight = np.zeros(len(data), np.uint64)
    for k in range(8):
        eight = (eight << np.uint64(8)) | padded[k : k + len(data)]
    rank, depth = np.zeros(len(data), np.int64), 8
    at = np.flatnonzero(left >= depth)
    rank[at] = np.unique(eight[at], return_inverse=True)[1]
    while 2 * depth <= LENGTH:
        at = np.flatnonzero(left >= 2 * depth)
        rank[at] = np.unique(rank[at] * len(data) + rank[at + depth], return_inverse=True)[1]
        depth *= 2
    inside = np.flatnonzero(left >= LENGTH)
    whole = rank[inside] * len(data) + rank[inside + LENGTH - depth]
    # In suffix order, alike strings lie together, the earliest document first.
    order = np.argsort(whole, kind="stable")
    new = np.append(True, np.diff(whole[order]) != 0)[: len(order)]
    place = inside[order]
    found = docs[owner[place]]
    later = found > found[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    place = place[later]
    return found[later], starts[owner[place]] + place - (ends - sizes)[owner[place]]


def _by_document(found: DataFrame) -> DataFrame:
    """``found`` (doc_id, and what belongs to it) as one list per doc_id."""
    entry = F.struct(*(c for c in found.columns if c != "doc_id"))
    return found.groupBy("doc_id").agg(F.collect_list(entry).alias("found"))


def _pieces(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the runs in ``wanted`` (lists per doc_id): doc_id, start, key, large, piece."""
    cut = F.transform(
        "found",
        lambda r: F.struct(
            r["start"].alias("start"),
            r["key"].alias("key"),
            r["large"].alias("large"),
            F.substring(F.col("bytes"), r["start"] + 1, r["n"] + (LENGTH - 1)).alias("piece"),
        ),
    )
    joined = texts.select("doc_id", F.col("text").cast("binary").alias("bytes")).join(wanted, "doc_id")
    return joined.select("doc_id", F.explode(cut).alias("r")).select("doc_id", "r.*")


def _shared_runs(runs: DataFrame) -> DataFrame:
    """The runs that may repeat: doc_id, start, n, key, ``whole`` (an earlier
    document has the same run) and ``large`` (the key has too many other runs).

    All windows are by key, so the runs are shuffled and sorted once.
    """
    by_key, by_content = Window.partitionBy("key"), Window.partitionBy("key", "content")
    return (
        runs.withColumn("kind", F.dense_rank().over(by_key.orderBy("content")))
        .withColumn("whole", F.col("whole") | (F.col("doc_id") > F.min("doc_id").over(by_content)))
        .withColumn("kinds", F.max("kind").over(by_key))
        .withColumn("large", F.count_if(~F.col("whole")).over(by_key) > GROUP)
        .where("whole or kinds > 1")
        .select("doc_id", "start", "n", "key", "whole", "large")
    )


def repeated_strings(texts: DataFrame) -> DataFrame:
    """(doc_id, start, n): runs of n strings that start in a smaller doc_id too.

    ``texts`` has no null doc_id or text, and one text for each doc_id.
    """
    spark = texts.sparkSession
    folder = new_work_dir(spark, "repeats")
    _shared_runs(find_runs(texts)).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")
    wanted = _by_document(found.where("not whole").select("doc_id", "start", "n", "key", "large"))
    pieces = _pieces(texts, wanted)
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, starts = _earlier(batch.column("pieces").flatten())
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(starts.astype(np.int32))], names=["doc_id", "start"])

    small = pieces.where("not large").groupBy("key").agg(F.collect_list(F.struct("doc_id", "start", "piece")).alias("pieces"))
    matched = small.where(F.size("pieces") > 1).select("pieces").mapInArrow(match, "doc_id long, start int")
    strings = pieces.where("large").select(
        "doc_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(1), F.octet_length("piece") - (LENGTH - 1)), lambda k: F.substring("piece", k, LENGTH))
        ).alias("k", "string"),
        "start",
    )
    least = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    common = strings.join(least, "string").where("doc_id > first").select("doc_id", (F.col("start") + F.col("k")).alias("start"))
    singles = matched.unionByName(common).select("doc_id", "start", F.lit(1).alias("n"))
    return found.where("whole").select("doc_id", "start", "n").unionByName(singles)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per doc_id: n_bytes, n_removed, n_spans (maximal removed runs), and the
    bytes that remain as ``kept``."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "copies")
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = docs.select("doc_id", F.md5("text").alias("digest"), (F.octet_length("text") >= LENGTH).alias("long"))
    firsts = digest.where("doc_id is not null and long").groupBy("digest").agg(F.min("doc_id").alias("first"))
    later = digest.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    later.write.parquet(folder)
    copies = spark.read.parquet(folder)
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    originals = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    spans = _by_document(repeated_strings(originals)).withColumnRenamed("found", "spans")
    marked = docs.join(copies, "doc_id", "left").join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            rows = []
            for text, spans, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "copy")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if copy:
                    edges[0] = 1
                elif spans:
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["start"] + s["n"] + LENGTH - 1 for s in spans], -1)
                gone = np.cumsum(edges)[:-1] > 0
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
