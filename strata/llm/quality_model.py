"""A quality classifier: logistic regression on hashed word n-grams.

Words keep their case, and punctuation stuck to a word counts as a token of its
own. Tokens and pairs of neighbours are hashed to ``BUCKETS`` features, whose
counts are scaled to unit length. Weights follow the regularised
leader (FTRL-proximal): one pass per round over a sample of at most ``SAMPLE``
labelled documents, split over ``PARTS`` tasks whose weights are averaged.
Scores are sparse dot products. A null text counts as empty and gets the score
of the intercept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import text_batches

BUCKETS = 1 << 18
SAMPLE = 20_000
PARTS = 4
KNOWN_WORDS = 300_000
TOKENS = re.compile(r"\w+|[^\w\s]+")
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.001, 0.01


class Features:
    """Hashed features of texts; remembers the hashes of words that it met."""

    def __init__(self) -> None:
        self.codes: dict[str, int] = {}

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of a text's tokens and token pairs, and their values; bucket 0 is the intercept."""
        tokens = TOKENS.findall(text)
        if len(self.codes) > KNOWN_WORDS:
            self.codes.clear()
        codes = np.fromiter(map(self.codes.get, tokens, repeat(-1)), np.int64, len(tokens))
        for i in np.flatnonzero(codes < 0).tolist():
            codes[i] = self.codes.setdefault(tokens[i], crc32(tokens[i].encode("utf-8", "surrogatepass")))
        pairs = (codes[:-1] * 1_000_003 + codes[1:]) % 4_294_967_291
        at, counts = np.unique(np.concatenate([[0], 1 + codes % (BUCKETS - 1), 1 + pairs % (BUCKETS - 1)]), return_counts=True)
        return at, counts / np.sqrt((counts * counts).sum())


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _chance(total: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def summed_weights(dealt: DataFrame, rounds: int) -> DataFrame:
    """Train on each partition of ``dealt`` (text, label); one row per bucket, however
    many partitions: bucket, ``total`` of their weights and ``n`` that have one."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, rows = Features(), []
        for batch in batches:
            rows += [(features.of(t or ""), y) for t, y in zip(*(batch.column(c).to_pylist() for c in ("text", "label")), strict=True)]
        z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for _ in range(rounds if rows else 0):
            for (at, values), label in rows:
                weights = _weights(z[at], n[at])
                gradient = (_chance(weights @ values) - label) * values
                step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
                z[at] += gradient - step * weights
                n[at] += gradient**2
        if rows:
            weights = _weights(z, n).astype(np.float32)
            # Every task reports the intercept, which so counts the tasks.
            used = np.union1d([0], np.flatnonzero(weights))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["bucket", "weight"])

    return dealt.mapInArrow(train, "bucket long, weight float").groupBy("bucket").agg(F.sum("weight").alias("total"), F.count("*").alias("n"))


def fit(labelled: DataFrame, rounds: int = 3, sample: int = SAMPLE) -> np.ndarray:
    """Weights from ``labelled`` (text, and label 0 or 1); zeros if it is empty."""
    chosen = labelled.where("label in (0, 1)").select("text", "label", F.xxhash64("text").alias("key")).orderBy("key").limit(sample)
    dealt = chosen.repartition(PARTS, "key").sortWithinPartitions("key")
    found, weights = summed_weights(dealt, rounds).toArrow(), np.zeros(BUCKETS, np.float32)
    if found.num_rows:
        at, total, n = (found.column(c).to_numpy() for c in ("bucket", "total", "n"))
        weights[at] = total / n[at == 0]
    return weights


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the chance that the document's label is 1."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights = Features(), sent.value
        for batch in text_batches(batches, "text"):
            found = map(features.of, (t or "" for t in batch.column("text").to_pylist()))
            scores = [float(_chance(weights[at] @ values)) for at, values in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double")
