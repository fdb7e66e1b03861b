"""Shards, vector codes and manifests against plain Python versions."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import merkle, queries, sharding, vector_codes


def test_hilbert_curve_visits_every_cell_and_takes_single_steps(spark):
    side = spark.range(8).select(F.col("id").cast("int").alias("v"))
    cells = side.selectExpr("v AS a").join(side.selectExpr("v AS b")).join(side.selectExpr("v AS c"))
    got = cells.select("a", "b", "c", sharding.hilbert_index([F.col(c) for c in "abc"], 3).alias("i")).collect()
    path = {r.i: np.array([r.a, r.b, r.c]) for r in got}
    assert sorted(path) == list(range(512))
    assert all(abs(path[i] - path[i + 1]).sum() == 1 for i in range(511))


@pytest.mark.parametrize("rows", [0, 1, 5, 203])
def test_shards_differ_by_one_row_at_most(spark, rows):
    kinds = ["a", "b", None, "bé"]
    data = [(i // 2, kinds[i % 4] if i % 3 else "hot", None if i % 7 == 0 else float(i % 10), "x") for i in range(rows)]
    table = spark.createDataFrame(data, "id long, source string, weight double, place_name string")
    got = sharding.curve_shards(table, ["source", "weight"], 7, ["id"]).collect()
    assert sorted((r.id, str(r.source), str(r.weight)) for r in got) == sorted((d[0], str(d[1]), str(d[2])) for d in data)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_of_documents_are_compact(spark, data_dir):
    got = queries.curve_ordered_shards(spark, f"{data_dir}/odd")
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()
    expected = sorted((d.doc_id, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in docs)
    assert sorted(tuple(r)[:3] for r in got.collect()) == expected
    spread = got.join(spark.createDataFrame([(d.doc_id, d.source) for d in docs], "doc_id long, source string").distinct(), "doc_id")
    sources = [len(r.s) for r in spread.groupBy("shard").agg(F.collect_set("source").alias("s")).collect()]
    assert len(sources) == 40 and np.mean(sources) < 0.5 * len({d.source for d in docs if d.source})


def plain_codes(rows, parts, size, rounds):
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    x = np.array([[math.floor(256 * c) for c in np.float32(v).tolist()] for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = x[:size].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squared = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        codes = squared.argmin(-1)
        if step < rounds:
            for p in range(parts):
                for k in range(books.shape[1]):
                    if (codes[:, p] == k).any():
                        books[p, k] = x[codes[:, p] == k, p].sum(0) // (codes[:, p] == k).sum()
    errors = squared.min(-1).sum(1).tolist()
    by_label = Counter()
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    text = ["".join(f"{c:02x}" for c in row) for row in codes]
    return {(i, t, e, by_label[label]) for (i, _, label), t, e in zip(kept, text, errors)}, books


@pytest.mark.parametrize("rows, size, rounds, spread", [(400, 64, 2, 0.2), (300, 8, 6, 0.02), (300, 40, 4, 900.0), (3, 64, 2, 1.0)])
def test_codes_equal_those_of_full_searches(spark, rows, size, rounds, spread):
    rng = np.random.default_rng(rows)
    vectors = (rng.normal(size=(rows, 8)) * spread).round(3).tolist()
    vectors[1:3] = vectors[:1] * 2  # equal vectors tie
    data = [(7 * i % rows, v, None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    data += [(9000, None, 1), (9001, [None] * 8, 1), (9002, [float("nan")] * 8, 1), (9003, [float("-inf")] * 8, None)]
    table = spark.createDataFrame(data, "id long, v array<float>, label int").repartition(3)
    coded, books = vector_codes.compress(table, "id", "v", "label", parts=4, size=size, rounds=rounds)
    got = {tuple(r) for r in vector_codes.with_label_errors(coded).select("id", "code", "error", "label_error").collect()}
    expected, expected_books = plain_codes(data, 4, size, rounds)
    assert got == expected and (books == expected_books).all()


def test_vectors_none_or_uneven(spark):
    schema = "id long, v array<float>, label int"
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema), "id", "v", "label")
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="17"):
        vector_codes.compress(spark.createDataFrame([(1, [0.0] * 17, 1)], schema), "id", "v", "label")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings as (left, right) per level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 3 * 3
            path.append((level[run:i], level[i + 1 : run + 3]))
        at = [i // 3 for i in at]
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


@pytest.mark.parametrize("sizes", [[1], [3, 1], [4, 10, 28, 1, 2, 760], [1] * 30])
def test_manifest_equals_plain_trees(spark, sizes):
    names = [None, *(f"s{chr(200 + i)}" for i in range(len(sizes)))]
    rows = [(1000 * g + i, names[g], None if i % 4 == 0 else f"téxt {i % 6}") for g, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, source string, text string").repartition(4)
    fields = [F.col(c) for c in ("id", "source", "text")]
    sent = F.when(F.col("id") % 2 == 0, F.translate("text", "x", "")).otherwise(F.col("text"))
    carried = {"id": F.col("id"), "presented": merkle.row_hash([*fields[:2], sent])}
    got = merkle.check(merkle.build(table, merkle.row_hash(fields), "source", "id", carried), "presented").collect()

    def row_hash(*values):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    trees = [[r for r in rows if r[1] == name] for name in names[: len(sizes)]]
    grown = [plain_tree([row_hash(*r) for r in tree]) for tree in trees]
    root, tops = plain_tree([subroot for subroot, _ in grown])
    expected = []
    for tree, (subroot, paths), top in zip(trees, grown, tops):
        for r, path in zip(tree, paths):
            folded = row_hash(*r[:2], r[2].replace("x", "") if r[2] and r[0] % 2 == 0 else r[2])
            for left, right in path + top:
                folded = digest(*left, folded, *right)
            proof = digest(*[h for left, right in path + top for h in left + right])
            expected.append((r[0], row_hash(*r), subroot, root, proof, folded, folded == root))
    columns = ("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    assert sorted(tuple(r[c] for c in columns) for r in got) == sorted(expected)


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    schema = "id long, source string"
    hashed = merkle.row_hash([F.col("id"), F.col("source")])

    def checked(rows):
        manifest = merkle.build(spark.createDataFrame(rows, schema), hashed, "source", "id", {"id": F.col("id"), "presented": hashed})
        return merkle.check(manifest, "presented").collect()

    assert checked([]) == []
    got = checked([(None, None)] * 5 + [(1, None)])
    assert len(got) == 6 and all(r.verified for r in got) and len({r.root for r in got}) == 1
