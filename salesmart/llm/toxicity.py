"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine also
gives each term a short vector and adds the dot product of every pair of
terms in the text, so a pair such as an insult beside a mention of a group
can weigh more than both alone. Terms are runs of letters and digits with A
to Z folded to lower case, and their first few bytes, which inflected and
compound forms share. Each is known by its 64-bit hash and counted once a text.

The model is fitted on a bounded sample of labelled texts (``max_rows``) and
is small; scoring reads every whole text once without a shuffle. A null or
empty text has no terms and gets the score of the model's bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_WORD_LIKE, span_hashes, spans, text_bytes

# Longer words also count by their first so many bytes.
STEMS = (4, 5, 6, 7)


def terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of ``text``, ascending."""
    data = np.frombuffer(text_bytes(text).lower(), np.uint8)
    starts, ends = spans(~NOT_WORD_LIKE[data])
    found = [span_hashes(data, starts, ends)]
    for size in STEMS:
        own = starts[ends - starts > size]
        found.append(span_hashes(data, own, own + size))
    return np.unique(np.concatenate(found).view(np.int64))


@dataclass
class FactorizationMachine:
    """``terms`` ascending, with a weight and a vector for each, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def columns(self, found: np.ndarray) -> np.ndarray:
        """Positions in the model of those of the hashed terms ``found`` that it knows."""
        at = np.searchsorted(self.terms, found)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == found] if len(self.terms) else at[:0]

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        own = self.columns(terms(text))
        vectors = self.vectors[own]
        pairs = 0.5 * float((vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[own].sum() + pairs, -30, 30))))


def train(
    known: np.ndarray,
    docs: list[np.ndarray],
    labels: list[int],
    factors: int = 8,
    epochs: int = 30,
    rate: float = 0.05,
    decay: float = 1e-4,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit the machine for the terms ``known``, ascending, by AdaGrad on the logistic loss.

    ``docs`` holds the hashed terms of each text and ``labels`` is 0 or 1.
    Without both labels, the result is a bias alone.
    """
    toxic = np.array(labels, np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    if not len(known) or not len(toxic) or toxic.min() == toxic.max():
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, factors)), bias)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(known, np.zeros(len(known)), rng.normal(0, 0.01, (len(known), factors)), bias)
    rows = [model.columns(d) for d in docs]
    seen_w, seen_v, seen_b = np.full(len(known), 1e-3), np.full(model.vectors.shape, 1e-3), 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), 128):
            batch = order[start : start + 128]
            x = np.zeros((len(batch), len(known)))
            for i, row in enumerate(batch):
                x[i, rows[row]] = 1
            sums = x @ model.vectors
            pairs = 0.5 * (sums**2 - x @ model.vectors**2).sum(1)
            guess = 1 / (1 + np.exp(-np.clip(model.bias + x @ model.weights + pairs, -30, 30)))
            error = (guess - toxic[batch]) / len(batch)
            grad_w = x.T @ error + decay * model.weights
            grad_v = x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * model.vectors + decay * model.vectors
            grad_b = float(error.sum())
            seen_w += grad_w**2
            seen_v += grad_v**2
            seen_b += grad_b**2
            model.weights -= rate * grad_w / np.sqrt(seen_w)
            model.vectors -= rate * grad_v / np.sqrt(seen_v)
            model.bias -= rate * grad_b / np.sqrt(seen_b)
    return model


def _gain() -> Column:
    """How much a term's presence says about the label (likelihood ratio), from toxic, n and the sample's share."""

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0)

    plain = F.col("n") - F.col("toxic")
    return part(F.col("toxic"), F.col("n") * F.col("share")) + part(plain, F.col("n") * (1 - F.col("share")))


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 20_000, max_terms: int = 2048, least_docs: int = 3,
) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, the same ones in every run.

    ``labels`` rows without a label are left out. The sampled labels are
    broadcast (``max_rows`` bounds them), so no text is shuffled. Of the terms
    in at least ``least_docs`` sampled texts, the ``max_terms`` that say most
    about the label make up the model; only these reach the driver.
    """

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    sample = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    known = np.sort(np.array([
        row.term for row in texts.select("label", F.explode(hashed("text")).alias("term"))
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .filter(F.col("n") >= least_docs).withColumn("share", F.lit(float(share)))
        .orderBy(F.desc(_gain()), "term").limit(max_terms).collect()
    ] if 0 < share < 1 else [], np.int64))

    @F.pandas_udf("array<bigint>")
    def hashed_known(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.intersect1d(terms(text), known))

    rows = texts.select("id", hashed_known("text").alias("terms"), "label").orderBy("id", "label").collect()
    return train(known, [np.array(row.terms, np.int64) for row in rows], [row.label for row in rows])


def score(text: Column, model: FactorizationMachine) -> Column:
    """The toxicity of ``text`` between 0 and 1, as a column."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return scored(text)
