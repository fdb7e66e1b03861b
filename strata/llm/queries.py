"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables as Parquet
files, and returns one row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontamination, ngram_model, pii, quality_model, quality_rules, repeats, sharding, simhash, vector_codes, warc
from strata.session import new_work_dir
from strata.sources.tables import read_table


def rule_based_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts, the base checks and the rules' joint verdict per document."""
    folder = f"{new_work_dir(spark, 'features')}/features"
    docs = read_table(spark, tables_dir, "documents")
    docs.select("doc_id", quality_rules.text_features(F.col("text")).alias("f")).write.parquet(folder)
    features = spark.read.parquet(folder)
    votes = quality_rules.rule_votes(F.col("f"))
    model = quality_rules.fit_vote_model(features.select(votes.alias("votes")))
    failed = quality_rules.base_failed(F.col("f"))
    quality = model.posterior(votes)
    return features.select(
        "doc_id",
        *(F.col(f"f.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every text encoded to tokens and decoded again, as counts and digests."""
    spec = read_vocabulary(vocabulary)
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), spec)


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer.json text; by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets found in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = pii.find_spans(docs, pii.fit_span_model(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near copies."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark question that a document holds, with changed numbers or names too."""
    return decontamination.leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def learned_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    # Only the sample's ids are joined with the texts, and they are few enough to send.
    chosen = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id")).limit(quality_model.SAMPLE)
    weights = quality_model.fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scored = quality_model.score(docs, weights)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    folder = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text is under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = ngram_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def curve_ordered_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards, each compact in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.curve_shards(docs, ["source", "lang", "size"], 40, within=["size", "text_crc32", "doc_id"])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as sixteen codebook numbers, with the error that this leaves."""
    coded, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(coded).select(F.col("id").alias("vec_id"), "code", "error", "label_error", digest)
