"""Byte-level BPE: text to token ids and back, many texts at a time.

A vocabulary is a ``tokenizer.json`` file with byte-level pre-tokenisation.
Its text is read once where the job is started and sent along with the job, so
executors need no access to the file.

Words are merged in batches: the symbols of many words lie in one flat array,
and each round finds every word's lowest-ranked pair by binary search over the
sorted pair keys and merges it. Words met before come from a cache of bounded
size. A null text counts as empty.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.batches import text_batches

# Letters and digits of Unicode 16, which the tables of older Pythons lack.
NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E 11390-113B5 "
    "113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"
)
NEW_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"

CACHED_WORDS = 500_000
# Longer words leave the shared rounds, which take as many passes as the
# slowest word needs.
LONG_WORD = 256
NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The letter that a vocabulary file writes for each byte, back to the byte.

    Printable bytes stand for themselves, the others for letters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def word_pattern(limit: int) -> re.Pattern:
    """How byte-level vocabularies split text into words before merging.

    It knows the characters below ``limit``; the classes are much faster to
    search where they hold no character beyond 0xFFFF.
    """
    newer = {
        kind: {c for part in listed.split() for ends in [part.split("-")] for c in range(int(ends[0], 16), int(ends[-1], 16) + 1)}
        for kind, listed in (("L", NEW_LETTERS), ("N", NEW_DIGITS))
    }

    def members(kind: str, extra: set[int]) -> str:
        flags = np.array([unicodedata.category(chr(c))[0] == kind or c in extra for c in range(limit)])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()
        return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2], strict=True))

    letters, digits = (members(kind, newer[kind]) for kind in "LN")
    spaces = members("Z", {*range(0x09, 0x0E), 0x85})
    return re.compile(
        f" ?[{letters}]+| ?[{digits}]+|'(?:[stmd]|re|ve|ll)| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def split_words(text: str) -> list[str]:
    wide = len(text.encode("utf-16-le", "surrogatepass")) > 2 * len(text)
    return word_pattern(0x110000 if wide else 0x10000).findall(text)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and sizes, end to end."""
    after = np.cumsum(sizes)
    total = int(after[-1]) if len(after) else 0
    return flat[np.arange(total) + np.repeat(starts - after + sizes, sizes)]


@dataclass
class Tokenizer:
    """Encodes and decodes with the vocabulary in ``spec``, a tokenizer.json text."""

    spec: str

    def __post_init__(self) -> None:
        spec = json.loads(self.spec)
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in vocab.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.specials.items():
            tokens[i] = token.encode()
        self.token_sizes = np.array([len(b) for b in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, made = (np.array([vocab[t] for t in side], np.int64) for side in zip(*((a, b, a + b) for a, b in merges), strict=True))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made[order]
        # Longest first, so that a special token is not cut short by another.
        names = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._forget()

    def _forget(self) -> None:
        """Start an empty cache: each known word's place, and all their ids end to end."""
        self.places: dict[str, int] = {}
        self.starts, self.sizes, self.known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self._learn(list(self.specials), [np.array([i]) for i in self.specials.values()])

    def _learn(self, words: list[str], ids: list[np.ndarray]) -> None:
        if not words:
            return
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        sizes = np.array([len(i) for i in ids])
        self.starts = np.append(self.starts, len(self.known) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.known = np.append(self.known, np.concatenate(ids).astype(np.uint32))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (NO_RANK if it never merges) and its row in the merge table."""
        keys = left << 32 | right
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[row] == keys, self.ranks[row], NO_RANK), row

    def _merge_rounds(self, words: list[bytes]) -> list[np.ndarray]:
        """Merge all words at once, one rank per word and round."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        rank, row = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        changed = np.arange(len(symbols) - 1)
        while len(symbols):
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed], row[changed] = self._pairs(symbols[changed], symbols[changed + 1])
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            ended = lowest == NO_RANK
            for k, start, stop in zip(owner[starts[ended]].tolist(), starts[ended].tolist(), (starts + sizes)[ended].tolist(), strict=True):
                done[k] = symbols[start:stop]
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != NO_RANK))
            # In a run such as "aaa" every second pair overlaps the one before.
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
            at = at[(place - run) % 2 == 0]
            symbols[at] = self.made[row[at]]
            keep = ~np.repeat(ended, sizes)
            keep[at + 1] = False
            grown = np.cumsum(keep)[at] - 1
            symbols, owner, rank, row = symbols[keep], owner[keep], rank[keep], row[keep]
            rank[grown] = NO_RANK
            before = grown[grown > 0] - 1
            rank[before[owner[before] == owner[before + 1]]] = NO_RANK
            changed = np.concatenate([grown[grown < len(symbols) - 1], before])
        return done

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one long word in order of rank, in time n log n."""
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].copy()
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, row = self._pairs(symbols[:-1], symbols[1:])
        # A symbol's version changes when it grows, which outdates its queued pairs.
        version = [0] * n
        heap = [(int(rank[i]), i, i + 1, int(row[i]), 0, 0) for i in np.flatnonzero(rank != NO_RANK).tolist()]
        heapq.heapify(heap)
        while heap:
            _, i, j, merge, *versions = heapq.heappop(heap)
            if versions != [version[i], version[j]]:
                continue
            symbols[i], version[i], version[j] = self.made[merge], version[i] + 1, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank, row = self._pairs(symbols[[a]], symbols[[b]])
                    if rank[0] != NO_RANK:
                        heapq.heappush(heap, (int(rank[0]), a, b, int(row[0]), version[a], version[b]))
        kept, i = [], 0
        while i < n:
            kept.append(i)
            i = after[i]
        return symbols[kept]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit arrays."""
        words: list[str] = []
        ends = []
        for text in texts:
            if any(s in text for s in self.specials):
                for i, part in enumerate(self.special_pattern.split(text)):
                    words += [part] if i % 2 else split_words(part)
            else:
                words += split_words(text)
            ends.append(len(words))
        if len(self.places) > CACHED_WORDS:
            self._forget()
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(place < 0)
        new = list({words[i] for i in unknown.tolist()})
        coded = [w.encode() for w in new]
        short = [k for k, w in enumerate(coded) if len(w) <= LONG_WORD]
        long = [k for k, w in enumerate(coded) if len(w) > LONG_WORD]
        self._learn([new[k] for k in short], self._merge_rounds([coded[k] for k in short]) if short else [])
        self._learn([new[k] for k in long], [self._merge_long(coded[k]) for k in long])
        place[unknown] = [self.places[words[i]] for i in unknown.tolist()]
        sizes = self.sizes[place]
        ids = gather(self.known, self.starts[place], sizes)
        cuts = np.append(0, np.cumsum(sizes))[ends]
        return np.split(ids, cuts[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> Tokenizer:
    """One tokenizer per Python worker, kept from task to task."""
    return Tokenizer(spec)


def encode_documents(documents: DataFrame, spec: str) -> DataFrame:
    """``documents`` with its text encoded: a new last column ``token_ids``.

    A column of that name in the input is replaced.
    """
    others = documents.drop("token_ids")
    schema = T.StructType([*others.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec)
        for batch in text_batches(batches, "text"):
            ids = tokenizer.encode_batch([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            column = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "token_ids"])

    return others.mapInArrow(encode, schema)


def token_digests(documents: DataFrame, spec: str) -> DataFrame:
    """Encode and decode every text; per doc_id the number of tokens and the
    SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(spec)
        for batch in text_batches(batches, "text"):
            ids = tokenizer.encode_batch([t or "" for t in batch.column("text").to_pylist()])
            coded = [hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]
            decoded = [hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids]
            columns = [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(coded), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
