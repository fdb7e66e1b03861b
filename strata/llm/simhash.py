"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``radius`` bits, and a component is everything reachable over links.

1. Each document gets its fingerprint, and equal ones are folded into one.
2. Fingerprints within the radius agree on at least two of four 16-bit blocks,
   so each pair of blocks deals them into shards; only shards of two or more
   matter.
3. A shard becomes a BK-tree: a node's children are keyed by their Hamming
   distance to it, and a search follows only the edges within the radius. A
   large shard is cut into blocks, and each block's tree is searched for every
   other block, so no task holds more than two blocks.
4. Each search returns one link per fingerprint that found another tree or
   node, not all pairs, and the links are contracted to components.

Trees travel to the fingerprints that search them through the shuffle, since
together they grow with the corpus. A null text counts as empty; texts without
words have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.batches import text_batches
from strata.session import new_work_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
BLOCK = 4096


def fingerprint(text: str, shingle: int) -> int:
    """Bit i is set where over half of the shingles' hashes have it set."""
    # bytes.split() splits at exactly the space and the characters 0x09 to 0x0D.
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    n = max(1, len(words) - shingle + 1)
    stops = (ends[-n:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        part = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[k : min(n, k + 65536)], stops[k : k + 65536], strict=True)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint as a signed 64-bit number, one row per document."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            found = np.array([fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, fp long")


class BKTree:
    """A BK-tree over distinct 64-bit numbers, laid out in arrays.

    Node ``i`` holds ``values[i]``; its children lie at ``first[i]`` up to
    ``first[i + 1]`` and are keyed in ``edge`` by their distance to it.
    """

    def __init__(self, values: np.ndarray) -> None:
        order, edges, sizes = [], [], []
        # Breadth first: a group's first member is the node, the rest go below it.
        level, level_edges = [np.arange(len(values))], [0]
        while level:
            below, below_edges = [], []
            for members, edge in zip(level, level_edges, strict=True):
                order.append(members[0])
                edges.append(edge)
                rest = members[1:]
                if len(rest) == 0:
                    sizes.append(0)
                    continue
                away = np.bitwise_count(values[rest] ^ values[members[0]])
                by = np.argsort(away, kind="stable")
                cuts = np.flatnonzero(np.diff(away[by])) + 1
                below += np.split(rest[by], cuts)
                below_edges += away[by][np.append(0, cuts)].tolist()
                sizes.append(len(cuts) + 1)
            level, level_edges = below, below_edges
        self.values, self.edge = values[order], np.array(edges)
        self.first = 1 + np.cumsum([0, *sizes])

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query index, node value) of everything within the radius."""
        who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        while len(who):
            away = np.bitwise_count(queries[who] ^ self.values[node]).astype(np.int64)
            hit = away <= radius
            yield who[hit], self.values[node[hit]]
            sizes = self.first[node + 1] - self.first[node]
            after = np.cumsum(sizes)
            child = np.arange(after[-1]) + np.repeat(self.first[node] - after + sizes, sizes)
            who, away = np.repeat(who, sizes), np.repeat(away, sizes)
            follow = np.abs(self.edge[child] - away) <= radius
            who, node = who[follow], child[follow]


def _links(tree: np.ndarray, queries: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """One link (larger, smaller) for each value that is not the least of its
    group, where groups are what the tree search connects."""
    asked = tree if queries is None else queries
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up] if up in parent else up
        return x

    if queries is None and len(tree) == 2:
        if int(np.bitwise_count(tree[0] ^ tree[1])) > radius:
            return []
        return [(int(tree.max()), int(tree.min()))]
    found = BKTree(tree)
    for k in range(0, len(asked), 512):
        part = asked[k : k + 512]
        for who, value in found.search(part, radius):
            for a, b in zip(part[who].tolist(), value.tolist(), strict=True):
                if a != b and (x := root(a)) != (y := root(b)):
                    parent[max(x, y)] = min(x, y)
    return [(x, low) for x in list(parent) if (low := root(x)) != x]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` within ``radius`` bits."""
    if not 0 <= radius <= 2:
        raise ValueError("shards by two of four blocks find distances up to 2")
    mask = 0xFFFF
    keys = []
    for i, (a, b) in enumerate(combinations(range(4), 2)):
        part = [F.shiftrightunsigned("fp", 16 * k).bitwiseAND(F.lit(mask)) for k in (a, b)]
        keys.append(F.lit(i << 32) + part[0] * (mask + 1) + part[1])
    dealt = distinct.select("fp", F.explode(F.array(*keys)).alias("shard"))
    # Two or more fingerprints in a shard; blocks of a large one hold about BLOCK each.
    shared = dealt.groupBy("shard").count().where("count > 1")
    blocks = shared.select("shard", F.ceil(F.col("count") / BLOCK).alias("n_blocks"))
    members = (
        dealt.join(blocks, "shard")
        .withColumn("block", F.pmod(F.xxhash64("fp"), F.col("n_blocks")))
        .groupBy("shard", "n_blocks", "block")
        .agg(F.collect_list("fp").alias("values"))
    )
    folder = new_work_dir(distinct.sparkSession, "shards")
    members.write.parquet(f"{folder}/blocks")
    members = distinct.sparkSession.read.parquet(f"{folder}/blocks")
    alone = members.select(F.col("values").alias("tree"), F.lit(None).cast("array<long>").alias("queries"))
    cut = members.where("n_blocks > 1")
    pairs = (
        cut.alias("a")
        .join(cut.alias("b"), (F.col("a.shard") == F.col("b.shard")) & (F.col("a.block") < F.col("b.block")))
        .select(F.col("a.values").alias("tree"), F.col("b.values").alias("queries"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for tree, queries in zip(batch.column("tree"), batch.column("queries"), strict=True):
                own = tree.values.to_numpy().view(np.uint64)
                links += _links(own, queries.values.to_numpy().view(np.uint64) if queries.is_valid else None, radius)
            a, b = np.array(links, np.uint64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a.copy().view(np.int64)), pa.array(b.copy().view(np.int64))], names=["a", "b"])

    return alone.unionByName(pairs).mapInArrow(search, "a long, b long").distinct()


def components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Each linked node with the least node of its component, as (node, root).

    Alternates two contractions until nothing changes: every node's larger
    neighbours are linked to its least neighbour, then its smaller ones are.
    Rounds grow with the logarithm of the longest chain. Each round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def contract(edges: DataFrame) -> DataFrame:
        """Link each node and its neighbours in ``edges`` (node, near) to the least of them."""
        least = edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        return edges.join(least, "node").select("node", "near", "low")

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "0")
    before = None
    for k in range(1, max_rounds + 1):
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        large = contract(both).where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()
        down = contract(large.select(F.col("a").alias("node"), F.col("b").alias("near")))
        small = down.select(F.explode(F.array("node", "near")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        edges = saved(small, str(k))
        # The links are settled once every node has one and no root has any.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fp and component_id for every document.

    ``component_id`` is the smallest doc_id in the document's component; it is
    null only where all doc_ids of the component are.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("fp").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    linked = components(near_links(distinct.select("fp"), radius))
    rooted = distinct.join(linked, distinct["fp"] == linked["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each component: that with the smallest doc_id.

    Rows are told apart by doc_id and text, as a doc_id may be null or shared by
    different texts. Null ids come last, and of rows equal in both one stays.
    """
    row = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(documents.select(row.alias("doc_id"), "text"), shingle, radius)

    def among(rows: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(documents["text"]) == rows["text_hash"])

    dropped = found.where("doc_id <> component_id").select("doc_id.id", "doc_id.text_hash").distinct()
    chosen = found.where("doc_id = component_id").select("doc_id.id", "doc_id.text_hash")
    folder = new_work_dir(documents.sparkSession, "repeated")
    chosen.groupBy("id", "text_hash").count().where("count > 1").write.parquet(folder)
    repeated = documents.sparkSession.read.parquet(folder)
    kept = documents.join(dropped, among(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, among(repeated), "left_anti").unionByName(
        documents.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    )
