"""Benchmark questions that leaked into documents, also with changed numbers or names.

Questions and documents are read as templates: numbers, names (a capital inside
a sentence) and units become typed placeholders, everything else is the
lower-case word without outer punctuation. Windows of five template words are
joined by hash. A document leaks a question when it holds at least 80% of the
question's windows and the slots are consistent: a value that the question
repeats is repeated in the document too, and different values stay different.
A question's first word may be a capital inside a sentence in the document, as
after a heading, and is then compared literally.

Questions of fewer than five words form one window. Windows with fewer than two
plain words say too little as templates and are skipped. A question with no
others, such as one in title case or a list of names, is compared by its literal
words, without regard to case. One without words is never reported. Null texts
count as empty.

The questions are sent to the tasks in blocks of at most ``BLOCK_CHARS``
characters; a larger benchmark takes further passes.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from strata.llm.batches import text_batches

WINDOW = 5
MARKS = ".,;:!?\"'()[]{}*#_`"
VALUE_MARKS = ".,;:!?\"'()[]"
SHARE = 0.8
BLOCK_CHARS = 20_000_000
KNOWN_WORDS = 500_000

# Units of length, mass, time, volume, money and temperature.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "second seconds minute minutes hour hours day days week weeks month months year years ml l litre litres liter liters gallon gallons "
    "cent cents dollar dollars euro euros usd eur degree degrees celsius fahrenheit percent".split()
)
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
PLAIN, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)
SLOT_CODES = np.array([0, 11, 13, 17], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Template:
    """Turns words into template codes; remembers the words that it met."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.codes = np.zeros(0, np.uint64)
        self.kinds, self.capital, self.ends = np.zeros(0, np.int8), np.zeros(0, bool), np.zeros(0, bool)

    def read(self, words: list[str], starts: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code of each word, whether it is plain or which slot, and its literal code.

        ``starts`` are the places of words that begin a text."""
        if len(self.places) > KNOWN_WORDS:
            self.__init__()
        at = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        new = list({words[i] for i in unknown.tolist()})
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
        bare = [w.strip(MARKS) for w in new]
        self.codes = np.append(self.codes, np.array([xxh64_intdigest(b.lower()) for b in bare], np.uint64))
        kinds = [UNIT_SLOT if b.lower() in UNITS else NUMBER_SLOT if not b.isalpha() and NUMBER.fullmatch(b) else PLAIN for b in bare]
        self.kinds = np.append(self.kinds, np.array(kinds, np.int8))
        self.capital = np.append(self.capital, np.array([b[:1].isupper() for b in bare], bool))
        self.ends = np.append(self.ends, np.array([w.rstrip("\"')]")[-1:] in {".", "!", "?", ":"} for w in new], bool))
        at[unknown] = [self.places[words[i]] for i in unknown.tolist()]
        inside = np.append(False, ~self.ends[at][:-1])
        inside[starts] = False
        kinds = self.kinds[at]
        kinds = np.where((kinds == PLAIN) & self.capital[at] & inside, NAME_SLOT, kinds)
        literal = self.codes[at]
        return np.where(kinds == PLAIN, literal, SLOT_CODES[kinds]), kinds, literal


def _windows(codes: np.ndarray, kinds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that starts at each word, and whether it says enough."""
    n = max(0, len(codes) - size + 1)
    hashes, plain = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for i in range(size):
        hashes = (hashes ^ codes[i : i + n]) * MIX
        hashes ^= hashes >> np.uint64(29)
        plain += kinds[i : i + n] == PLAIN
    return hashes, plain >= min(2, size)


class Benchmark:
    """The windows of a block of questions, with what is needed to check a match."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.template = Template()
        # Questions go by their place here, as an id may be null or shared.
        questions = list(dict.fromkeys(items))
        # Questions that differ only in the values of their slots share a place.
        self.ids: dict[int, list[int | None]] = {}
        templates: dict[tuple, int] = {}
        self.items: dict[int, tuple[list[str], np.ndarray, int]] = {}
        # By window size, and whether the windows are of literal words.
        where: dict[tuple[int, bool], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, (item_id, text) in enumerate(questions):
            words = text.split()
            if not words:
                continue
            codes, kinds, literal = self.template.read(words)
            size = min(WINDOW, len(words))
            hashes, telling = _windows(codes, kinds, size)
            exact = not telling.any()
            if exact:
                # Literal words leave no slots to compare.
                kinds = np.full(len(words), PLAIN)
                hashes, telling = _windows(literal, kinds, size)
            slots = [w.strip(VALUE_MARKS) for w, kind in zip(words, kinds, strict=True) if kind in (NUMBER_SLOT, NAME_SLOT)]
            firsts = {value: i for i, value in reversed(list(enumerate(slots)))}
            template = (literal if exact else codes).tobytes(), exact, tuple(firsts[value] for value in slots)
            if template in templates:
                self.ids[templates[template]].append(item_id)
                continue
            templates[template] = item
            self.ids[item] = [item_id]
            self.items[item] = words, kinds, int(telling.sum())
            for at in np.flatnonzero(telling).tolist():
                where[size, exact][int(hashes[at])].append((item, at))
            if telling[0] and kinds[0] == PLAIN and not exact:
                codes[0], kinds = SLOT_CODES[NAME_SLOT], kinds[:size]
                where[size, exact][int(_windows(codes[:size], kinds, size)[0][0])].append((item, 0))
        self.where = {key: dict(found) for key, found in where.items()}
        # A bit table answers for nearly all windows that none is equal to them.
        self.maybe = {}
        for key, found in self.where.items():
            table = np.zeros(1 << 24, bool)
            table[np.fromiter(found, np.uint64, len(found)) & np.uint64((1 << 24) - 1)] = True
            self.maybe[key] = table

    def leaks(self, texts: list[str]) -> list[tuple[int, int | None, float]]:
        """(text index, item id, share of the item's windows found) of all leaks."""
        return [(k, item_id, share) for k, members, share in self.leaked_templates(texts) for item_id in members]

    def leaked_templates(self, texts: list[str]) -> list[tuple[int, list[int | None], float]]:
        """The same with one entry for all questions of a template."""
        split = [t.split() for t in texts]
        words = [w for part in split for w in part]
        if not words:
            return []
        ends = np.cumsum([len(part) for part in split])
        # The first word of a text follows no other.
        codes, kinds, literal = self.template.read(words, np.append(0, ends[ends < len(words)]))
        hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for (size, exact), found in self.where.items():
            hashes, _ = _windows(literal if exact else codes, kinds, size)
            at = np.flatnonzero(self.maybe[size, exact][hashes & np.uint64((1 << 24) - 1)])
            text = np.searchsorted(ends, at, "right")
            inside = at + size <= ends[text]
            for place, k, h in zip(at[inside].tolist(), text[inside].tolist(), hashes[at[inside]].tolist(), strict=True):
                for item, q in found.get(h, ()):
                    if q or self._same_opening(item, words[place]):
                        hits[k, item].append((q, place))
        out = []
        for (k, item), pairs in hits.items():
            share = len({q for q, _ in pairs}) / self.items[item][2]
            if share >= SHARE and self._consistent(item, pairs, words, kinds):
                out.append((k, self.ids[item], share))
        return out

    def _same_opening(self, item: int, word: str) -> bool:
        """Whether a word can be the question's first, which is literal unless a number or unit."""
        own, kinds, _ = self.items[item]
        return kinds[0] != PLAIN or own[0].strip(MARKS).lower() == word.strip(MARKS).lower()

    def _consistent(self, item: int, pairs: list[tuple[int, int]], words: list[str], kinds: np.ndarray) -> bool:
        """Whether the question's slots map one to one to the document's values."""
        own, own_kinds, _ = self.items[item]
        shifts = Counter(p - q for q, p in pairs)
        values: dict[int, str] = {}
        # Where a window occurs more than once, the commonest alignment counts.
        for q, p in sorted(pairs, key=lambda x: -shifts[x[1] - x[0]]):
            for i in range(min(WINDOW, len(own))):
                if own_kinds[q + i] in (NUMBER_SLOT, NAME_SLOT):
                    values.setdefault(q + i, words[p + i].strip(VALUE_MARKS))
        there = {(own[at].strip(VALUE_MARKS), value) for at, value in values.items()}
        return len({a for a, _ in there}) == len(there) == len({b for _, b in there})


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The questions, in blocks of bounded size."""
    texts = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + 2 * total // BLOCK_CHARS
    for k in range(n):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else texts
        yield [(row["item_id"], row["text"]) for row in block.collect()]


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, share and item_ids for each question that a document leaks.

    Questions of one template, which differ only in numbers, names and units,
    are one row: item_ids lists them, item_id is the smallest (null if none has
    an id). A benchmark read in several blocks may give a row for each block.
    """
    kinds = [documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType]
    schema = T.StructType([T.StructField("doc_id", kinds[0]), T.StructField("item_id", kinds[1]), T.StructField("share", T.DoubleType())])
    schema = schema.add("item_ids", T.ArrayType(kinds[1]))
    found = None
    for items in _blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            block = Benchmark(items)
            for batch in text_batches(batches, "text"):
                leaks = block.leaked_templates([t or "" for t in batch.column("text").to_pylist()])
                ids = batch.column("doc_id").take(pa.array([k for k, _, _ in leaks], pa.int64()))
                least = [min((i for i in members if i is not None), default=None) for _, members, _ in leaks]
                shares, members = [x[2] for x in leaks], [x[1] for x in leaks]
                rest = [pa.array(least, item_kind), pa.array(shares, pa.float64()), pa.array(members, pa.list_(item_kind))]
                yield pa.RecordBatch.from_arrays([ids, *rest], names=schema.names)

        item_kind = pa.int32() if isinstance(kinds[1], T.IntegerType) else pa.int64()
        part = documents.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no question, with all their columns."""
    for items in _blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            block = Benchmark(items)
            for batch in text_batches(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[k for k, _, _ in block.leaked_templates([t or "" for t in batch.column("text").to_pylist()])]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
