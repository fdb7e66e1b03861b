"""Long, repeated and unusual inputs of the corpus operators, and the pipeline of five."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import pii, quality_model, queries, repeats, warc
from strata.llm.ngram_model import EliasFano
from strata.session import new_work_dir

NO_MODEL = pii.SpanModel(None, 1.0)


# Made up for this test: none of these are real credentials or addresses.
@pytest.mark.parametrize(
    "text, secret",
    [
        ("token=" + "aB3x" * 1250 + " end", "aB3x" * 1250),
        ('password: "' + "many words " * 80 + '" end', "many words " * 80),
        ("pwd=" + "pwd=" * 3000, "pwd=" * 3000),
    ],
)
def test_whole_secrets_are_found(text, secret):
    ((_, added),) = NO_MODEL.find([text])
    assert [text[a:b] for _, a, b in added] == [secret]


def test_very_long_numbers_are_no_addresses():
    assert pii.base_spans("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert pii.base_spans("9" * 5000 + ".1.1.1") == []


def test_base_spans_equal_plain_patterns():
    # Made up for this test.
    text = "a@b.c, x@y; +1 (212) 555-0147; 1.2.3.4.5; 256.1.1.1; 4111 1111 1111 1111; 4111-1111-1111-1112; é@é.é q%@a-b.co.uk 0001.2.3.004"
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]
    assert pii.base_spans(text) == expected and len(expected) == 6


def test_spans_are_counted_by_kind(spark):
    # Made up for this test.
    texts = ["a@b.c d@e.f 1.2.3.4, 4111 1111 1111 1111; +1 (212) 555-0147", "1.2.3.4 5.6.7.8", "none", "", None]
    folder = new_work_dir(spark, "test-personal-data")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = queries.personal_data_spans(spark, folder).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone")
    assert [tuple(r) for r in got.collect()] == [(2, 1, 1, 1), (0, 2, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_time_to_find_spans_grows_with_the_text():
    # Made up for this test: log lines with an address each.
    lines = "2026-03-01 12:00:01 10.0.3.7 user=ann token=ab12cd34ef56 order 1234567\n"

    def seconds(n):
        start = time.process_time()
        NO_MODEL.find([lines * n])
        return time.process_time() - start

    seconds(500)
    assert seconds(16_000) < 8 * seconds(4_000)


def test_long_pages_may_share_an_id_or_have_none(spark):
    pages = [(None, "u", "a" * 3000), (None, "u", "b" * 3000), (7, "u", "c" * 3000), (7, "u", "d" * 3000), (8, "u", "")]
    folder = f"{new_work_dir(spark, 'test-warc')}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, segment=1000)
    got = warc.read_pages(spark, folder).select("page_id", F.col("payload").cast("string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((p[0], p[2]) for p in pages), key=str)


def test_successor_search_between_bounds():
    values = np.unique(np.random.default_rng(1).integers(0, 2**40, 200_000).astype(np.uint64))
    level = EliasFano(values, lambda a: a)
    at = np.arange(0, len(values), 7)
    assert (level[at] == values[at]).all()
    low, high = np.maximum(at - 3, 0), np.minimum(at + 3, len(values))
    assert (level.find(values[at], low, high) == at).all()
    assert (level.find(values[at], low, at) == -1).all()


def test_strings_of_earlier_documents_in_pieces_of_any_length():
    rng = np.random.default_rng(2)
    text = rng.choice(list(b"ab"), 150).astype(np.uint8).tobytes()
    cuts = [(int(rng.integers(5)), 200 * i, text[a : a + 50 + i]) for i, a in enumerate(rng.integers(0, 60, 30).tolist())]
    strings = [(p[k : k + 50], doc, start + k) for doc, start, p in cuts for k in range(len(p) - 49)]
    first = {}
    for string, doc, _ in strings:
        first[string] = min(doc, first.get(string, doc))
    pieces = pa.array([dict(zip(("doc_id", "start", "piece"), c, strict=True)) for c in cuts])
    got = zip(*(a.tolist() for a in repeats._earlier(pieces)), strict=True)
    assert sorted(got) == sorted((doc, at) for string, doc, at in strings if doc > first[string])


def test_training_tasks_report_each_bucket_once(spark):
    # Made up for this test.
    texts = spark.range(64).selectExpr("concat('some words and number ', id) AS text", "int(id % 2) AS label")
    got = {r.bucket: r.n for r in quality_model.summed_weights(texts.repartition(8), 1).collect()}
    assert quality_model.summed_weights(texts.repartition(8), 1).count() == len(got) and got[0] == 8


def test_the_pipeline_runs_all_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns[: len(documents.columns)] == documents.columns
    rows = got.collect()
    ids = [r.doc_id for r in rows]
    assert 0.3 * documents.count() < len(ids) == len(set(ids)) < documents.count()
    texts = [r.text for r in rows]
    assert len(set(texts)) == len(texts)
    assert not any(pii.base_spans(t) for t in texts)
