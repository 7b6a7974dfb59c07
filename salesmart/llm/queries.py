"""The operators of this subpackage applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, and covers
every row and every whole text. Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_bpe,
    decontaminate,
    line_templates,
    near_dedup,
    personal_data,
    prefix_counts,
    quality_votes,
    substring_dedup,
    toxicity,
    warc,
    whitening,
)
from salesmart.sources.tables import new_work_dir, source

TOXIC_FROM = 0.3
TOKEN_LIMIT = 4096


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without the passages of 13 words that an earlier document holds too."""
    found = substring_dedup.repeats(source(spark, sf_dir, "documents"), length=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    with open(_tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = byte_bpe.parse_ranks(lines)
    encoded = source(spark, sf_dir, "documents").select(
        "doc_id", byte_bpe.encode_and_decode(F.col("text"), spark, ranks).alias("tokens")
    )
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared work folder and read back."""
    path = new_work_dir(spark, "warc")
    warc.write(source(spark, sf_dir, "pages"), path)
    return warc.read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether the rules' votes keep it."""
    return quality_votes.quality(source(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates by shingles of four words."""
    return near_dedup.near_duplicates(source(spark, sf_dir, "documents"), shingle_words=4)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the lines that follow recurring templates taken out, and the lines before and after."""
    docs = source(spark, sf_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n", -1)).alias("lines"))
    return line_templates.drop_recurring_lines(docs).select(
        "doc_id", "text", F.col("lines").alias("n_lines"), F.size(F.split("text", "\n", -1)).alias("n_kept")
    )


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token counts, and how much of each document fits into the limit."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    text = F.coalesce("text", F.lit(""))
    counted = source(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        prefix_counts.token_counts(F.col("text"), spark, model, TOKEN_LIMIT).alias("found"),
    )
    return counted.select(
        "doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "found.fitting_chars",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document by a model that three quarters of the labelled ids may teach."""
    docs = source(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, source(spark, sf_dir, "labels").filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds, also with other numbers, names or units."""
    items = source(spark, sf_dir, "benchmark")
    leaked = decontaminate.leaked_items(F.col("text"), items)
    return source(spark, sf_dir, "documents").select("doc_id", F.explode(leaked).alias("item_id"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of the certain spans, and the list of all."""
    docs = source(spark, sf_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    certain = F.filter("found", lambda s: s["certain"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, ("email", "ip", "card", "phone")),
        F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding along the eight strongest components; a deviation that no long holds is NULL."""
    return whitening.whiten(source(spark, sf_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )
