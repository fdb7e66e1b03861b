"""Document quality by weak supervision: rules vote, and their agreement
decides how far each is trusted.

Every rule looks at one simple feature of a text and votes good (1), votes bad
(-1) or abstains (0). Expectation-maximisation over all votes estimates how
often each rule votes each way on good and on bad documents. A document's
posterior probability of being good then replaces "must pass every rule".

A null text counts as empty. Only DataFrame functions are used; the estimate
works on the distinct vote patterns, of which there are at most 3 to the power
of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import GAPS, bind, text_or_empty, words
from strata.session import new_work_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""
    n = F.size(tokens) - 2
    # The low bits of a window's hash make room for its position, so that one
    # sort of plain numbers brings equal windows together.
    position_bits = (F.pow(F.lit(2.0), F.ceil(F.log2(n + 1))) - 1).cast("long")
    none = F.lit(0).cast("long")

    def count(hashes: Column) -> Column:
        located = bind(position_bits, lambda low: bind(_located(hashes, low), lambda w: _covered(tokens, w, low)))
        return F.when(F.size(F.array_distinct(hashes)) == n, none).otherwise(located)

    hashes = F.transform(
        F.sequence(F.lit(0), n - 1), lambda k: F.xxhash64(F.get(tokens, k), F.get(tokens, k + 1), F.get(tokens, k + 2))
    )
    return F.when(n < 2, none).otherwise(bind(hashes, count))


def _located(hashes: Column, low: Column) -> Column:
    high = F.lit(2**63 - 1).bitwiseXOR(low)
    return F.sort_array(F.transform(hashes, lambda h, k: h.bitwiseAND(high) + k))


def _covered(tokens: Column, windows: Column, low: Column) -> Column:
    shift = F.lit(2**31)

    def same_words(pair: Column) -> Column:
        alike = pair >= 0
        for i in range(3):
            alike = alike & (F.get(tokens, (pair / shift).cast("int") + i) == F.get(tokens, (pair % shift).cast("int") + i))
        return alike

    def count(starts: Column) -> Column:
        # A window adds three words, less those that it shares with the next one.
        added = F.transform(starts, lambda start, k: F.least(F.coalesce(F.get(starts, k + 1) - start, F.lit(3)), F.lit(3)))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, words: total + words)

    # Neighbours with one hash, both positions packed into a number; -1 for the rest.
    pairs = F.zip_with(
        F.slice(windows, 1, F.size(windows) - 1),
        F.slice(windows, 2, F.size(windows) - 1),
        lambda a, b: F.when(a.bitwiseXOR(b) <= low, a.bitwiseAND(low) * shift + b.bitwiseAND(low)).otherwise(F.lit(-1)),
    )
    again = F.filter(F.array_distinct(pairs), same_words)
    starts = F.flatten(F.transform(again, lambda pair: F.array((pair / shift).cast("int"), (pair % shift).cast("int"))))
    return bind(F.sort_array(F.array_distinct(starts)), count)


def text_features(text: Column) -> Column:
    """What the rules look at, as one struct column of long counts."""
    text = text_or_empty(text)

    def of_words(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("n"), F.length(F.array_join(tokens, "")).alias("chars"), _repeated_words(tokens).alias("repeated")
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct"))

    def count(others: str) -> Column:
        """Characters left when all the others are taken out."""
        return F.length(F.regexp_replace(text, others, ""))

    def named(x: Column) -> Column:
        counts = {
            "n_words": x["words"]["n"],
            "word_chars": x["words"]["chars"],
            "n_symbols": count(f"[^{SYMBOLS}]+"),
            "n_symbol_ends": F.regexp_count(text, F.lit(f"[{SYMBOLS}](?=[ \\t-\\r]|$)")),
            "n_lines": x["lines"]["n"],
            "n_dup_lines": x["lines"]["n"] - x["lines"]["distinct"],
            "n_repeat_words": x["words"]["repeated"],
            "n_capitals": count("[^A-Z]+"),
            "n_exclaims": count("[^!?]+"),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in counts.items()))

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(GAPS)) != "")
    parts = F.struct(bind(words(text), of_words).alias("words"), bind(lines, of_lines).alias("lines"))
    return bind(parts, named)


def base_failed(f: Column) -> Column:
    """Too short, or more than half made of repeated passages."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > 50 * f["n_words"])


def rule_votes(features: Column) -> Column:
    """The votes of all rules on a text's features, as array<int>."""
    return bind(features, _votes)


def _votes(f: Column) -> Column:
    per_word = F.greatest(f["n_words"], F.lit(1))
    per_char = F.greatest(f["word_chars"], F.lit(1))
    mean_word = f["word_chars"] / per_word

    def vote(value: Column, good_up_to: float, bad_from: float) -> Column:
        return F.when(value >= bad_from, -1).when(value <= good_up_to, 1).otherwise(0)

    return F.array(
        vote(f["n_symbols"] / per_word, 0.02, 0.1),
        vote(f["n_symbol_ends"] / per_word, 0.02, 0.1),
        vote(f["n_capitals"] / per_char, 0.1, 0.3),
        vote(f["n_exclaims"] / per_word, 0.02, 0.1),
        vote(f["n_repeat_words"] / per_word, 0.1, 0.3),
        vote(f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1)), 0.1, 0.3),
        F.when((mean_word < 2.5) | (mean_word > 12), -1).when((mean_word > 3.5) & (mean_word < 9), 1).otherwise(0),
        F.when(f["n_words"] < MIN_WORDS, -1).when(f["n_words"] >= 2 * MIN_WORDS, 1).otherwise(0),
    )


@dataclass(frozen=True)
class VoteModel:
    """``prior`` is the share of good documents. Of the votes that a rule casts,
    ``alarms[rule]`` is the share of bad ones on good documents and
    ``hits[rule]`` that on bad documents. Abstaining says nothing."""

    prior: float
    alarms: tuple[float, ...]
    hits: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these votes is good."""
        rules = list(zip(self.alarms, self.hits, strict=True))
        # Weights in arrays leave the generated code alike for every model.
        bad = F.array(*(F.lit(math.log(alarm / hit)) for alarm, hit in rules))
        good = F.array(*(F.lit(math.log((1 - alarm) / (1 - hit))) for alarm, hit in rules))
        start = F.array(F.lit(math.log(self.prior / (1 - self.prior))))
        weights = F.transform(
            votes, lambda vote, rule: F.when(vote == -1, F.get(bad, rule)).when(vote == 1, F.get(good, rule)).otherwise(0.0)
        )
        odds = F.aggregate(F.concat(start, weights), F.lit(0.0), lambda total, weight: total + weight)
        return 1 / (1 + F.exp(-odds))


def fit_vote_model(votes: DataFrame, belief: float = 0.05, tolerance: float = 1e-4, max_rounds: int = 200) -> VoteModel:
    """Estimate the rules' accuracies from ``votes`` (one column, ``votes``).

    The starting values say that most documents are good and that few rules
    reject a good one. They also count as evidence, worth a share of
    ``belief`` of the corpus, which fixes which of the two classes is the good
    one. Ends when no share moves by more than ``tolerance``. An empty corpus
    keeps the starting values.
    """
    spark = votes.sparkSession
    folder = f"{new_work_dir(spark, 'votes')}/patterns"
    votes.groupBy("votes").count().write.parquet(folder)
    patterns = spark.read.parquet(folder).coalesce(1)
    rules, n = patterns.select(F.max(F.size("votes")), F.sum("count")).first()
    start = model = VoteModel(0.85, (0.01,) * (rules or 0), (0.2,) * (rules or 0))
    for _ in range(max_rounds if n else 0):
        weighed = patterns.select("votes", "count", (F.col("count") * model.posterior(F.col("votes"))).alias("good"))
        cast = (
            weighed.select("count", "good", F.posexplode("votes").alias("rule", "vote"))
            .groupBy("rule")
            .agg(
                F.sum("good").alias("all_good"),
                *(
                    F.sum(F.when(F.col("vote").isin(kinds), share).otherwise(0.0))
                    for kinds in ([-1], [-1, 1])
                    for share in (F.col("good"), F.col("count") - F.col("good"))
                ),
            )
            .orderBy("rule")
            .collect()
        )
        n_good, counts = cast[0]["all_good"], [row[2:] for row in cast]
        extra = belief * n

        def share(part: float, whole: float, believed: float) -> float:
            return (part + extra * believed) / (whole + extra)

        new = VoteModel(
            share(n_good, n, start.prior),
            tuple(share(bad_votes, all_votes, start.alarms[0]) for bad_votes, _, all_votes, _ in counts),
            tuple(share(bad_votes, all_votes, start.hits[0]) for _, bad_votes, _, all_votes in counts),
        )
        moved = max(abs(a - b) for a, b in zip(new.alarms + new.hits, model.alarms + model.hits, strict=True))
        model = new
        if moved <= tolerance:
            break
    return model


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that pass the base checks and are good at ``threshold``.

    The texts are read once: the documents are written to the shared folder
    with their votes, and the verdict is taken there.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "voted")
    judged = bind(text_features(F.col("text")), lambda f: F.struct(base_failed(f).alias("failed"), rule_votes(f).alias("votes")))
    documents.select(F.struct(*documents.columns).alias("document"), judged.alias("judged")).write.parquet(folder)
    voted = spark.read.parquet(folder)
    model = fit_vote_model(voted.select(F.col("judged.votes").alias("votes")))
    good = ~F.col("judged.failed") & (model.posterior(F.col("judged.votes")) >= threshold)
    return voted.where(good).select("document.*")
