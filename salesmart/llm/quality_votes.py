"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated from the votes alone.

Every rule looks at one statistic of a text and votes for good, votes for bad
or abstains. A text need not pass every rule: expectation-maximisation over
the counts of vote patterns estimates how often each rule gives each vote for
good and for bad texts, and a text's votes then give the probability that it
is good. Statistics are DataFrame expressions over whole texts; only the
counts of vote patterns, at most 3 to the number of rules, reach the driver.

A null text has no words. A text without any word fails.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import stored

_WINDOW = 5


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals and n_ends.

    ``n_repeat_words`` counts the words in windows of five that the text holds
    twice or more; ``n_ends`` the words that end a sentence.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("text"),
        F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.size(F.filter("words", lambda w: w.rlike(r"[.?]$"))).cast("long").alias("n_ends"),
        F.when(
            F.size("words") >= _WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - _WINDOW),
                lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(_WINDOW))),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    # Equal windows stand side by side once sorted; only texts that have some are sorted.
    placed = counted.withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    hashes = F.transform("sorted", lambda x: x["h"])
    neighbours = F.arrays_zip(
        F.col("sorted").alias("own"),
        F.concat(F.array(F.lit(None).cast("bigint")), hashes).alias("before"),
        F.slice(hashes, 2, F.greatest(F.size("sorted"), F.lit(1))).alias("after"),
    )
    # The last element is only the end of ``before``, without a window of its own.
    found = placed.withColumn("near", neighbours).withColumn(
        "at",
        F.sort_array(F.transform(
            F.filter("near", lambda x: (x["own"]["h"] == x["before"]) | (x["own"]["h"] == x["after"])),
            lambda x: x["own"]["at"],
        )),
    )
    # Each window adds what the next one doesn't cover.
    repeated = F.aggregate(
        F.zip_with("at", F.slice("at", 2, F.greatest(F.size("at"), F.lit(1))),
                   lambda a, b: F.coalesce(F.least(b - a, F.lit(_WINDOW)), F.lit(_WINDOW))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    return found.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_ends"
    )


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """1 for good, -1 for bad and 0 for no vote, by rule, over the columns of ``text_statistics``."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    repeats = F.col("n_repeat_words") / words
    capitals = F.col("n_capitals") / F.when(F.col("word_chars") > 0, F.col("word_chars"))
    ends = F.col("n_ends") / words
    return {
        "word_length": _vote(length, length.between(3.5, 9), (length < 2.5) | (length > 14)),
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "repeats": _vote(repeats, repeats < 0.05, repeats > 0.15),
        "capitals": _vote(capitals, capitals < 0.08, capitals > 0.3),
        "sentences": _vote(ends, ends.between(0.02, 0.3), (ends < 0.005) | (ends > 0.6)),
        "repeated_lines": _vote(words, F.lit(False), F.col("n_dup_lines") > 2),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """The log odds of a good text, and for each rule what each of its votes adds to them.

    Starts from the majority of votes and alternates between the probability
    that a pattern is good and the rates at which rules give their votes.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    good = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    prior, adds = 0.0, [{v: float(v) for v in (-1, 0, 1)} for _ in range(n_rules)]
    for _ in range(rounds):
        mass = [sum(n * g for (_, n), g in zip(patterns, good, strict=True)) + 1,
                sum(n * (1 - g) for (_, n), g in zip(patterns, good, strict=True)) + 1]
        prior = math.log(mass[0] / mass[1])
        for rule in range(n_rules):
            # A rule starts out as right more often than wrong, which a few made-up votes state.
            seen = {v: [1.0 + (v > 0), 1.0 + (v < 0)] for v in (-1, 0, 1)}
            for (votes, n), g in zip(patterns, good, strict=True):
                seen[votes[rule]][0] += n * g
                seen[votes[rule]][1] += n * (1 - g)
            adds[rule] = {v: math.log(a / mass[0]) - math.log(b / mass[1]) for v, (a, b) in seen.items()}
        odds = [prior + sum(adds[r][v] for r, v in enumerate(votes)) for votes, _ in patterns]
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
        moved = max((abs(a - b) for a, b in zip(new, good, strict=True)), default=0)
        good = new
        if moved < 1e-9:
            break
    return prior, adds


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The statistics, ``base_failed``, the probability ``quality`` and ``kept`` for every document.

    Texts under ten words, or with more than a fifth of their words in
    repeated windows, fail whatever the vote.
    """
    votes = rule_votes()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = stored(
        text_statistics(docs, id_col, text_col).withColumn("base_failed", failed)
    )
    rows = (
        found.filter("not base_failed").select(*(v.alias(k) for k, v in votes.items()))
        .groupBy(*votes).count().orderBy(*votes).collect()
    )
    prior, adds = estimate([(tuple(r[k] for k in votes), r["count"]) for r in rows])
    odds = F.lit(prior)
    if adds:
        parts = [
            reduce(lambda rest, v: F.when(vote == v, by[v]).otherwise(rest), (-1, 1), F.lit(by[0]))
            for vote, by in zip(votes.values(), adds, strict=True)
        ]
        odds = reduce(lambda a, b: a + b, parts, odds)
    return found.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least)
    )
