"""Personal data and secrets in texts: find the spans, or redact them.

Four kinds have a checkable format and are always reported (``base_spans``):
e-mail and IP addresses, payment cards and phone numbers with a country code.
So is what gives itself away (``sure_spans``): keys in a known format, any value
after a word such as "password", spelled-out addresses, and numbers after a word
such as "phone". Further spans come from a model: loose generators propose
candidates, which may overlap, and boosted trees judge each by its format and
context.

No labels are needed. Candidates in the spans above teach the trees what is
personal, and dates, order numbers, hyphenated phrases and the like what is not;
uncertain ones teach nothing. In half of the copies the context is blanked, so
that format alone must do. The trees learn from at most ``10 * SAMPLE_DOCUMENTS``
distinct candidates, chosen by hash; from fewer than 20 nothing is learned, and
only the spans above are found. The threshold is the lowest with which all
candidates of certain nature, judged without context, reach ``PRECISION``.

Offsets are code points, ends exclusive. A null text counts as empty.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import text_batches
from strata.llm.boosting import BoostedTrees
from strata.session import new_work_dir

KINDS = ("email", "ip", "card", "phone", "secret")
SAMPLE_DOCUMENTS = 5000
PRECISION = 0.99
SCORE_STEPS = 1000

# Possessive runs and the look-behind keep the search linear on long runs.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose candidates: digit groups, codes of letters and digits, spelled-out addresses.
DIGIT_GROUPS = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
CODE = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+={0,2}|(?<![A-Za-z0-9])[A-Z0-9]{16,}+")
SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[{]at[)\]}] ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[{]dot[)\]}]) ?[A-Za-z0-9-]+)+", re.I)
SECRET_CUE = re.compile(r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\"?'? ?[:=] ?[\"']?$", re.I)
SECRET_VALUE = re.compile(r" {0,3}(?:\"([^\"\n]++)\"|'([^'\n]++)'|[\"']?((?:(?![&,;]\w{1,40}[=:])[^\s\"'])++))")
CONTACT_CUE = re.compile(r"(?<![A-Za-z])(?:(?:tele|cell)?phone|tel|call|cell|mobile|fax|e?-?mail|contact|card)[^A-Za-z]{0,4}$", re.I)
KEY_STARTS = ("AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "sk-")
KNOWN_KEY = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})")

# What is certainly not personal: dates, ranges of years, long fractions, and what follows such a word or sign.
YEAR = r"(?:1[5-9]|20)[0-9]{2}"
ORDINARY_NUMBER = re.compile(rf"\(?(?:{YEAR}[-. ][0-9]{{1,2}}[-. ][0-9]{{1,2}}|[0-9]{{1,2}}[-. ][0-9]{{1,2}}[-. ]{YEAR}|{YEAR}[ -]{{1,2}}{YEAR}|[0-9]{{1,2}}\.[0-9]{{5,}})(?![0-9])")
ORDINARY_CUE = re.compile(r"(?:[$€£#/]|(?<![A-Za-z])(?:isbn|issn|doi|pages?|order|invoice|version|sha-?[0-9]*|md5|commit|checksum)[^A-Za-z0-9]{0,3})$", re.I)
N_CONTEXT = 3

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Spans with a checked format, by kind and then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def sure_spans(text: str) -> list[Span]:
    """Spans that a known format or the word before them gives away."""
    found: list[Span] = []
    done = 0
    for m in re.finditer("[:=]", text):
        if m.start() < done:  # part of the secret before
            continue
        if SECRET_CUE.search(text, max(0, m.start() - 24), m.end()) and (value := SECRET_VALUE.match(text, m.end())):
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:
                end = start + len(value[3].rstrip(".,;:)]}"))
            if end > start:
                found.append(("secret", start, end))
                done = end
    if any(k in text for k in KEY_STARTS):
        found += [("secret", *m.span()) for m in KNOWN_KEY.finditer(text)]
    for span in candidates(text):
        kind, start, end = span
        if kind == "email" or kind != "secret" and _is_cued_number(text, start, end):
            found.append(span)
    return found


def _is_cued_number(text: str, start: int, end: int) -> bool:
    cued = CONTACT_CUE.search(text, max(0, start - 24), start)
    return bool(cued) and len(_digits(text[start:end])) <= 19 and not ORDINARY_NUMBER.match(text, start, end)


def is_ordinary(text: str, span: Span) -> bool:
    """Whether a candidate is certainly not personal."""
    kind, start, end = span
    body = text[start:end]
    if ORDINARY_CUE.search(text, max(0, start - 24), start):
        return True
    if kind == "secret":
        parts = [p for p in re.split("[-_/+=]+", body) if p]
        return len(parts) > 1 and all(p.isalpha() or p.isdigit() for p in parts)
    return bool(ORDINARY_NUMBER.match(body)) or (len(digits := _digits(body)) > 15 and not passes_luhn(digits))


def candidates(text: str) -> list[Span]:
    """What might be personal; ``secret`` stands for any code."""
    found: list[Span] = []
    if re.search("[0-9]", text):
        for m in DIGIT_GROUPS.finditer(text):
            kind = "card" if len(_digits(m[0])) >= 16 else "ip" if m[0].count(".") == 3 else "phone"
            found.append((kind, *m.span()))
        found += [("secret", *m.span()) for m in CODE.finditer(text)]
    if re.search(r"[(\[{]at[)\]}]", text, re.I):
        found += [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)]
    return found


def span_features(text: str, span: Span) -> list[float]:
    """Context first (``N_CONTEXT`` numbers), then format."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - 24) : start]
    n = len(body)
    digits = _digits(body)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(body[:200]).values()) if n <= 200 else 8.0
    return [
        float(bool(SECRET_CUE.search(before))),
        float(bool(CONTACT_CUE.search(before))),
        float(before[-1:] in {"=", ":", '"', "'"}),
        float(KINDS.index(kind)),
        float(min(n, 200)),
        len(digits) / n,
        sum("A" <= c <= "Z" for c in body) / n,
        sum(c in "0123456789abcdef" for c in body) / n,
        float(len(re.findall("[ ().-]+", body))),
        float(body[0] == "+"),
        float(16 <= len(digits) <= 19 and passes_luhn(digits)),
        float(len(digits)),
        entropy,
        float(len(re.findall("[0-9]+", body))),
    ]


class Cover:
    """What some spans cover, as separate stretches in order."""

    def __init__(self, spans: Iterable[Span] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def holds(self, span: Span) -> bool:
        before = bisect_right(self.starts, span[1])
        return before > 0 and self.ends[before - 1] >= span[2]

    def add(self, span: Span) -> None:
        """Add a span that overlaps nothing yet."""
        at = bisect_left(self.starts, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])


def _by_kind(spans: list[Span]) -> dict[str, Cover]:
    return {kind: Cover(s for s in spans if s[0] == kind) for kind in KINDS}


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees | None
    threshold: float

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text its base spans, and those that the model adds."""
        based = [base_spans(t) for t in texts]
        added: list[list[Span]] = [[] for _ in texts]
        taken, open_spans = [], []
        for k, text in enumerate(texts):
            checked, cover = _by_kind(based[k]), Cover()
            for span in sure_spans(text):
                # A secret may hold what looks like an address; all of it counts.
                if not cover.overlaps(span) and not any(c.holds(span) for c in checked.values()):
                    added[k].append(span)
                    cover.add(span)
            taken.append(cover)
            open_spans += [(k, s) for s in candidates(text) if not cover.overlaps(s) and not any(c.overlaps(s) for c in checked.values())]
        if open_spans and self.trees:
            scores = self.trees.predict(np.array([span_features(texts[k], s) for k, s in open_spans]))
            # The likelier of two overlapping candidates stays.
            for i in np.argsort(-scores, kind="stable").tolist():
                k, span = open_spans[i]
                if scores[i] >= self.threshold and not taken[k].overlaps(span):
                    added[k].append(span)
                    taken[k].add(span)
        return [(b, sorted(a, key=lambda s: (KINDS.index(s[0]), s[1]))) for b, a in zip(based, added, strict=True)]


def _taught(text: str) -> list[list[float]]:
    """Features of the candidates of certain nature, each followed by 1 (personal) or 0."""
    known = _by_kind(base_spans(text) + sure_spans(text))
    rows = []
    for span in candidates(text):
        if known[span[0]].overlaps(span):
            rows.append([*span_features(text, span), 1.0])
        elif not any(c.overlaps(span) for c in known.values()) and is_ordinary(text, span):
            rows.append([*span_features(text, span), 0.0])
    return rows


def fit_span_model(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SpanModel:
    """Learn from up to ``10 * sample`` candidates; the threshold holds for those of all documents."""
    spark = documents.sparkSession

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            rows = [row for t in batch.column("text").to_pylist() for row in _taught(t or "")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    folder = new_work_dir(spark, "candidates")
    documents.select("text").mapInArrow(teach, "row array<double>").groupBy("row").count().write.parquet(folder)
    taught = spark.read.parquet(folder)
    chosen = taught.select("row").orderBy(F.xxhash64("row"), "row").limit(10 * sample)
    rows = np.array([r["row"] for r in chosen.collect()])
    if len(rows) < 20 or len(set(rows[:, -1])) < 2:
        return SpanModel(None, 1.0)
    x, y = rows[:, :-1], rows[:, -1]
    trees = BoostedTrees.fit(np.concatenate([x, _without_context(x)]), np.tile(y, 2))
    return SpanModel(trees, _threshold(taught, trees))


def _without_context(x: np.ndarray) -> np.ndarray:
    blank = x.copy()
    blank[:, :N_CONTEXT] = 0
    return blank


def _threshold(taught: DataFrame, trees: BoostedTrees) -> float:
    """The lowest score from which on ``PRECISION`` of the candidates are personal."""

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("row").flatten().to_numpy().reshape(batch.num_rows, -1)
                step = np.floor(trees.predict(_without_context(rows[:, :-1])) * SCORE_STEPS).astype(np.int64)
                n = batch.column("count").to_numpy()
                columns = [pa.array(step), pa.array(n), pa.array(n * rows[:, -1].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["step", "n", "personal"])

    steps = taught.mapInArrow(grade, "step long, n long, personal long").groupBy("step").agg(F.sum("n").alias("n"), F.sum("personal").alias("personal"))
    step, n, personal = np.array(sorted(map(tuple, steps.collect()), reverse=True)).T
    precise = np.flatnonzero(np.cumsum(personal) >= PRECISION * np.cumsum(n))
    return max(0.5, float(step[precise[-1]]) / SCORE_STEPS) if len(precise) else 1.1


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Per doc_id the spans with a checked format and all spans, each as
    ``kind:start:end`` joined by commas, ordered by kind and start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            found = model.find([t or "" for t in batch.column("text").to_pylist()])
            every = [sorted(b + a, key=lambda s: (KINDS.index(s[0]), s[1])) for b, a in found]
            columns = [batch.column("doc_id"), pa.array([_joined(b) for b, _ in found]), pa.array(map(_joined, every))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, base string, spans string")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with every span in ``text`` replaced by its kind, as ``[EMAIL]``."""
    at = documents.columns.index("text")

    def clean(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        out, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= done:
                out += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = model.find([t or "" for t in texts])
            new = pa.array([clean(t, b + a) for t, (b, a) in zip(texts, found, strict=True)], batch.column("text").type)
            yield batch.set_column(at, "text", new)

    return documents.mapInArrow(replace, documents.schema)
