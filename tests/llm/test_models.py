"""The corpus models: exact sums for the bigram model, held-out rows for the classifier.

All texts are made up for the tests.
"""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import ngram_model, quality_model


@pytest.mark.parametrize("hot", [2000, 9, 1])
def test_bigram_scores_match_plain_counts(spark, monkeypatch, hot):
    monkeypatch.setattr(ngram_model, "HOT", hot)
    texts = ["The cat sat", "the cat ran far", "a dog ran", None, "the the the", "the cat sat"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    rows = [(i, [*(t or "").lower().split(), None]) for i, t in [*enumerate(texts), (0, texts[0])]]
    learned = [w for i, w in rows if i != 5]
    words = collections.Counter(w for x in learned for w in x)
    pairs = collections.Counter(p for x in learned for p in zip(["^", *x], x))
    size, a = sum(words.values()) + len(words) + 1, ngram_model.A
    got = collections.defaultdict(list)
    for r in ngram_model.score_texts(docs, F.col("doc_id") != 5).collect():
        got[r.doc_id].append(r)
    assert {i: len(r) for i, r in got.items()} == {0: 2, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    for i, x in rows:
        base = sum(math.log10((words[w] + 1) / size) for w in x)
        model = sum(
            math.log10((pairs[u, w] + a * (words[w] + 1) / size) / ((len(learned) if u == "^" else words[u]) + a)) for u, w in zip(["^", *x], x)
        )
        assert got[i][0].n_tokens == len(x) and got[i][0].train_tokens == sum(words.values())
        assert abs(got[i][0].base_score - base) < 1e-9 and abs(got[i][0].score - model) < 1e-3 * len(x)


def test_a_very_common_pair_is_spread_over_the_shards(spark):
    word, before = np.full(64_000, 12, np.uint64), np.full(64_000, 20, np.uint32)
    document = np.repeat(np.arange(6400, dtype=np.uint64), 10)
    words = ngram_model.Frequent(np.array([12, 20], np.uint64), np.array([64_000, 64_000]))
    pairs = ngram_model.Frequent(ngram_model._pair(word[:1], before[:1]), np.array([64_000]))
    assert np.bincount(ngram_model.shard_of(word, before, document, words, pairs, 16)).max() < 8000


def test_classifier_tells_noise_from_prose_it_has_not_seen(spark):
    def text(i: int) -> str:
        words = [f"{'the of and to in'.split()[k % 5]} w{(i * 31 + k) % 97}" for k in range(30)]
        return ("*** " if i % 2 else ". ").join(words)

    rows = spark.createDataFrame([(i, text(i), 1 - i % 2) for i in range(200)] + [(200, None, None)], "doc_id long, text string, label int")
    weights = quality_model.fit(rows.where("doc_id < 120"))
    got = {r.doc_id: r.score for r in quality_model.score(rows, weights).collect()}
    assert len(got) == 201 and all((got[i] >= 0.5) == (i % 2 == 0) for i in range(120, 200))
    assert not quality_model.fit(rows.limit(0)).any()
