"""Cleans a table of documents for training a language model, in five stages.

Each stage takes the session, the documents that the one before it kept, and
the folder of tables; what it returns is written as Parquet and read again as
the next one's input. All stages but the last return the documents' own
columns. ``run`` applies them to ``documents.parquet``.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, decontaminate, line_templates, near_dedup, toxicity
from salesmart.sources.tables import new_work_dir, source

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model of the labelled ones scores below the limit."""
    model = toxicity.fit(docs, source(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score(F.col("text"), model) < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that follow a template recurring across them."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, and all documents without an id."""
    groups = near_dedup.near_duplicates(docs.filter("doc_id IS NOT NULL"))
    return docs.join(groups.filter("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = decontaminate.leaked_items(F.col("text"), source(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(leaked) == 0)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = byte_bpe.parse_ranks(lines)
    encoded = docs.withColumn("_tokens", byte_bpe.encode_and_decode(F.col("text"), spark, ranks))
    return encoded.select(
        *docs.columns, F.col("_tokens.ids").alias("token_ids"), F.col("_tokens.decoded").cast("string").alias("decoded_text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


@contextmanager
def few_documents_at_once(spark: SparkSession, count: int = 1000):
    """What is run inside sends at most ``count`` rows to a Python worker at once.

    A task holds such a batch several times, in the JVM and in Python, and documents are long.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(count, int(before)) if int(before) > 0 else count)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    docs = source(spark, sf_dir, "documents")
    root = new_work_dir(spark, "corpus")
    with few_documents_at_once(spark):
        for name, stage in STAGES:
            path = f"{root}/{name}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
