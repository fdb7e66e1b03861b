"""Score texts with a bigram model of the corpus, kept as Elias-Fano tries.

With c(uv) and c(v) the counts in the training texts and p(v) the smoothed
share of v, a word v after u has probability

    (c(uv) + A * p(v)) / (c(u) + A)

so the log-probability of a text is a sum of parts that need one word's counts
each. Words are dealt into shards by hash, with the words before them, and
every shard counts, builds its trie and scores its part of every text. No task
needs the whole model, which grows with the corpus. Words that hold more than
one in ``HOT`` of all tokens, or would fill a shard, are few; their counts are
sent to all tasks, and their occurrences are dealt by the word before. The same
goes for pairs that are as common, whose occurrences are dealt by document.

A shard's trie has two levels: words in order of hash, and below each the words
seen before it, relative to that word. Both levels and the pointers between
them are monotone and stored by the Elias-Fano code; the smoothed values are
quantised. The levels lie in a memory-mapped file that goes with the task.

Words are told apart by 64-bit hashes (32 bits below one word). A null text
counts as empty, which leaves the end of the text as its only token.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.batches import text_batches
from strata.session import new_work_dir

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, START = np.uint64(1), np.uint64(2)
MIX = np.uint64(0x9E3779B97F4A7C15)
A = 200.0
HOT = 2000
TOKENS_PER_SHARD = 2_000_000
# Numbers packed or read at once; a multiple of eight, so that pieces end on whole bytes.
PIECE = 1 << 16
STEPS = 1000
KNOWN_WORDS = 500_000
# Set in the number of a text that the model learns from.
LEARN = 1 << 31
DEALT = ["shard", "batch", "ids", "word", "before", "owner"]
SCORED = ["batch", "shard", "ids", "sums"]


class EliasFano:
    """A rising sequence of unsigned numbers: high bits in unary, low bits packed."""

    def __init__(self, values: np.ndarray, store: Callable[[np.ndarray], np.ndarray]) -> None:
        n = max(1, len(values))
        top = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // n).bit_length() - 1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + len(values) + 1 if len(values) else 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        packed = np.packbits(bits, bitorder="little")
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
        self.high = store(packed)
        packed = np.concatenate([np.zeros(0, np.uint8), *(self._low_bits(values[k : k + PIECE]) for k in range(0, len(values), PIECE))])
        # Two words of room at the end let every read take two words.
        self.low = store(np.append(packed, np.zeros(16 + -len(packed) % 8, np.uint8)).view(np.uint64))

    def _low_bits(self, values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(self.low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        return np.packbits(bits.ravel(), bitorder="little")

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        if len(at) > PIECE:
            return np.concatenate([self[at[k : k + PIECE]] for k in range(0, len(at), PIECE)])
        byte = np.searchsorted(self.ones, at, "right") - 1
        bits = np.unpackbits(self.high[byte], bitorder="little").reshape(-1, 8)
        inside = np.argmax(np.cumsum(bits, axis=1, dtype=np.uint8) == (at - self.ones[byte] + 1)[:, None], axis=1)
        value = (8 * byte + inside - at).astype(np.uint64)
        if self.low_bits == 0:
            return value
        place = at * self.low_bits
        word, shift = place >> 6, (place & 63).astype(np.uint64)
        above = self.low[word + 1] << (np.uint64(63) - shift) << np.uint64(1)
        low = (self.low[word] >> shift | above) & np.uint64((1 << self.low_bits) - 1)
        return value << np.uint64(self.low_bits) | low

    def find(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where each number lies between its bounds, or -1: the successor of
        each is searched for by halving, all numbers at once."""
        at, end = low.copy(), high.copy()
        open_ = np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + end[open_]) >> 1
            below = self[middle] < wanted[open_]
            at[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[at[open_] < end[open_]]
        hit = np.flatnonzero(at < high)
        found = np.full(len(wanted), -1)
        hit = hit[self[at[hit]] == wanted[hit]]
        found[hit] = at[hit]
        return found


class Trie:
    """The words of a shard, and below each the words seen before it."""

    def __init__(self, word: np.ndarray, before: np.ndarray, smoothed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        self.file = tempfile.TemporaryFile()
        order = np.lexsort((before, word))
        word, before = word[order], before[order]
        new_word = np.append(True, word[1:] != word[:-1]) if len(word) else np.zeros(0, bool)
        new_pair = new_word | np.append(True, before[1:] != before[:-1])[: len(word)]
        pair_at, word_at = np.flatnonzero(new_pair), np.flatnonzero(new_word)
        self.counts = np.diff(np.append(word_at, len(word)))
        rank = np.cumsum(new_word)[pair_at] - 1
        words = word[word_at]
        self.words = EliasFano(words, self._store)
        self.pointers = EliasFano(np.append(np.searchsorted(rank, np.arange(len(words))), len(rank)).astype(np.uint64), self._store)
        self.befores = EliasFano(rank.astype(np.uint64) << np.uint64(32) | before[pair_at].astype(np.uint64), self._store)
        values = smoothed(words[rank], np.diff(np.append(pair_at, len(word))))
        self.values = self._store(np.round(values * STEPS).astype(np.int32))

    def _store(self, levels: np.ndarray) -> np.ndarray:
        """Move an array to the mapped file."""
        if levels.nbytes == 0:
            return levels
        at = self.file.seek(0, 2)
        self.file.write(levels.tobytes())
        self.file.flush()
        return np.memmap(self.file, levels.dtype, "r", at, levels.shape)

    def look_up(self, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count of each word, whether the pair was seen, and its smoothed value."""
        n = len(self.counts)
        distinct, place = np.unique(word, return_inverse=True)
        rank = self.words.find(distinct, np.zeros(len(distinct), np.int64), np.full(len(distinct), n))[place]
        count, value, known = np.zeros(len(word), np.int64), np.zeros(len(word)), np.flatnonzero(rank >= 0)
        count[known] = self.counts[rank[known]]
        pairs, place = np.unique(rank[known].astype(np.uint64) << np.uint64(32) | before[known].astype(np.uint64), return_inverse=True)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        low, high = (self.pointers[owner + k].astype(np.int64) for k in (0, 1))
        at = self.befores.find(pairs, low, high)[place]
        seen = np.zeros(len(word), bool)
        seen[known] = at >= 0
        value[seen] = self.values[at[at >= 0]] / STEPS
        return count, seen, value


class Words:
    """Hashes of lower-cased words; remembers those that it met."""

    def __init__(self) -> None:
        self.codes: dict[bytes, int] = {}

    def of(self, text: str) -> np.ndarray:
        """The word hashes of a text, and the end of the text."""
        words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
        if len(self.codes) > KNOWN_WORDS:
            self.codes.clear()
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))
        for i in np.flatnonzero(codes == 0).tolist():
            codes[i] = self.codes.setdefault(words[i], xxh64_intdigest(words[i]) | 4)
        return np.append(codes, END)


def _before(each: list[np.ndarray]) -> np.ndarray:
    """The word before each word of some texts."""
    return np.concatenate([np.append(START, w[:-1]) for w in each]).astype(np.uint32)


def _pair(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return word ^ (before.astype(np.uint64) * MIX)


@dataclass(frozen=True)
class Frequent:
    """Words or pairs that are too common for one shard, with their counts in the training texts."""

    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def above(cls, counts: DataFrame, bound: float) -> Frequent:
        rows = sorted((r["code"] % 2**64, r["n"]) for r in counts.where(F.col("every") > bound).collect())
        return cls(np.array([c for c, _ in rows], np.uint64), np.array([n for _, n in rows], np.int64))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each code is among them, and its count."""
        if len(self.codes) == 0:
            return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        known = self.codes[at] == wanted
        return known, np.where(known, self.counts[at], 0)


def shard_of(word: np.ndarray, before: np.ndarray, document: np.ndarray, words: Frequent, pairs: Frequent, shards: int) -> np.ndarray:
    """The shard of each occurrence: by word, for frequent ones by pair, and for frequent pairs by document."""
    place, hot = word.copy(), np.flatnonzero(words.find(word)[0])
    pair = _pair(word[hot], before[hot])
    place[hot] = np.where(pairs.find(pair)[0], document[hot] * MIX, pair)
    return ((place >> np.uint64(8)) % np.uint64(shards)).astype(np.int64)


def _counts(docs: DataFrame, codes_of: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """How often each code occurs in the training texts (n) and in all texts (every)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in text_batches(batches, "text", 8_000_000):
            texts, training = batch.column("text").to_pylist(), batch.column("training").to_pylist()
            for learn in (True, False):
                each = [words.of(t or "") for t, own in zip(texts, training, strict=True) if own == learn]
                if each:
                    codes, n = np.unique(codes_of(each), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n * learn), pa.array(n)], names=["code", "n", "every"])

    found = docs.select("text", "training").mapInArrow(count, "code long, n long, every long")
    return found.groupBy("code").agg(F.sum("n").alias("n"), F.sum("every").alias("every"))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score (smoothed
    word shares alone) and score (the bigram model), both as log10 probabilities.

    ``training`` tells which documents the model learns from.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "words")
    docs = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    _counts(docs, np.concatenate).write.parquet(folder)
    counts = spark.read.parquet(folder)
    total, tokens, distinct, ends = (
        v or 0
        for v in counts.agg(F.sum("n"), F.sum("every"), F.count_if(F.col("n") > 0), F.sum(F.when(F.col("code") == int(END), F.col("n")))).first()
    )
    bound = min(tokens / HOT, TOKENS_PER_SHARD)
    hot_words = Frequent.above(counts, bound)

    def common_pairs(each: list[np.ndarray]) -> np.ndarray:
        """Pairs of frequent words; no others can be frequent."""
        word, before = np.concatenate(each), _before(each)
        hot = hot_words.find(word)[0]
        both = hot & (np.append(True, hot[:-1]) | (before == START))
        return _pair(word[both], before[both])

    hot_pairs = Frequent.above(_counts(docs, common_pairs), bound)
    shards = max(1, -(-tokens // TOKENS_PER_SHARD))
    scale = total + distinct + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = Words(), TaskContext.get().partitionId()
        for number, batch in enumerate(text_batches(batches, "text", 8_000_000)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            each = [words.of(t) for t in texts]
            word = np.concatenate(each)
            before = _before(each)
            owner = np.repeat(np.arange(len(each), dtype=np.uint32), [len(w) for w in each])
            # Copies of a text differ in their place.
            keys = [xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts]
            document = np.array(keys, np.uint64) + np.arange(len(keys), dtype=np.uint64)
            shard = shard_of(word, before, document[owner], hot_words, hot_pairs, shards)
            owner |= np.where(batch.column("training").to_numpy(zero_copy_only=False), LEARN, 0).astype(np.uint32)[owner]
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            ids = batch.column("doc_id").to_pylist()
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[k] : cuts[k + 1]]
                row = [k, f"{task}-{number}", ids, word[own].tobytes(), before[own].tobytes(), owner[own].tobytes()]
                types = [pa.int64(), pa.string(), pa.list_(pa.int64()), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=DEALT)
                ids = None  # one shard hands them on

    def score(table: pa.Table) -> pa.Table:
        word, before, owner = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("word", np.uint64), ("before", np.uint32), ("owner", np.uint32))
        )
        sizes = np.array([len(b) // 4 for b in table.column("owner").to_pylist()])
        trained = owner >= LEARN

        def smoothed(pairs: np.ndarray, count: np.ndarray) -> np.ndarray:
            """log10 of c(uv) + A p(v)."""
            return np.log10(pairs + A * (count + 1) / scale)

        common, pairs = hot_pairs.find(_pair(word, before))
        learn = trained & ~common
        own_words, own_counts = np.unique(word[learn], return_counts=True)

        def count_of(words: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(own_words, words), max(0, len(own_words) - 1))
            local = np.where(own_words[at] == words, own_counts[at], 0) if len(own_words) else np.zeros(len(words), np.int64)
            known, frequent = hot_words.find(words)
            return np.where(known, frequent, local)

        trie = Trie(word[learn], before[learn], lambda w, pairs: smoothed(pairs, count_of(w)))
        count, seen, value = trie.look_up(word, before)
        known, frequent = hot_words.find(word)
        count = np.where(known, frequent, count)
        value = np.where(seen & ~common, value, smoothed(pairs, count))
        context = np.where(word == END, 0.0, np.log10(count + A))
        parts = []
        for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
            own = slice(end - size, end)
            present, place = np.unique(owner[own] & (LEARN - 1), return_inverse=True)
            sums = [np.bincount(place, w) for w in (np.ones(size), count[own] > 0, np.log10(count[own] + 1), value[own] - context[own])]
            parts.append(np.column_stack([present, *sums]).tobytes())
        return pa.table([table.column("batch"), table.column("shard"), table.column("ids"), pa.array(parts, pa.binary())], names=SCORED)

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of one batch, from what each shard knows of them."""
        ids = next(i for i in table.column("ids").to_pylist() if i is not None)
        total_of = np.zeros((len(ids), 4))
        for _, part in sorted(zip(table.column("shard").to_pylist(), table.column("sums").to_pylist(), strict=True)):
            rows = np.frombuffer(part).reshape(-1, 5)
            total_of[rows[:, 0].astype(np.int64)] += rows[:, 1:]
        return pa.table([pa.array(ids, pa.int64()), *map(pa.array, total_of.T)], names=["doc_id", "tokens", "known", "base", "model"])

    dealt = docs.mapInArrow(deal, "shard long, batch string, ids array<long>, word binary, before binary, owner binary")
    scored = dealt.groupBy("shard").applyInArrow(score, "batch string, shard long, ids array<long>, sums binary")
    summed = scored.groupBy("batch").applyInArrow(add_up, "doc_id long, tokens double, known double, base double, model double")
    return summed.select(
        "doc_id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(scale))).alias("base_score"),
        (F.col("model") - float(np.log10(ends + A))).alias("score"),
    )
