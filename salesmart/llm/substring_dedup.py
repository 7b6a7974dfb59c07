"""Removes passages that repeat across documents, keeping them in the document with the smallest id.

A passage is a window of ``length`` consecutive words. Every word that lies
in a window whose words also stand in a document with a smaller id goes.

Comparing all windows would move a row for each word of the corpus. Instead
each window picks its anchor: of its runs of ``seed`` words, the one with the
smallest hash. Equal windows pick equal anchors at the same place, and
neighbouring windows mostly share theirs, so anchors are few. Documents are
joined on their anchors, and each match is extended both ways:

* over the whole stretch of windows that share the anchor, by one hash. Where
  all documents with an anchor have the same stretch, all but the first
  document repeat it;
* window by window where the stretches differ, as at the edges of a passage.

What is covered is merged into maximal repeats. Windows are judged on the
input texts, not on what is left. Windows, anchors and stretches are compared
by 64-bit hashes. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.stored import stored
from salesmart.llm.words import range_hashes, rows_per_document, spans, text_bytes, windows, word_hashes


def anchors(hashes: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of windows that share an anchor: the anchor's hash, the first window and the end."""
    seeds = windows(hashes, seed)
    per_window = length - seed + 1
    if len(seeds) < per_window:
        return seeds[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    around = np.lib.stride_tricks.sliding_window_view(seeds, per_window)
    chosen = around.argmin(1) + np.arange(len(around))
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return seeds[chosen[first]], first, np.r_[first[1:], len(chosen)]


def repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, seed: int = 5
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, repeats) for every document.

    ``kept_text`` has the words that stay, joined by one space; ``repeats``
    lists the removed stretches as (first, end) word positions. Ids must be
    integers without repeats.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def stretches(text: str | None) -> tuple[np.ndarray, ...]:
        hashes = word_hashes(text)
        anchor, first, end = anchors(hashes, length, seed)
        keys, at = np.unique(range_hashes(hashes, first, end + length - 1), return_index=True)
        return anchor[at], keys

    def open_windows(text: str | None, unsure: list[int]) -> tuple[np.ndarray]:
        hashes = word_hashes(text)
        anchor, first, end = anchors(hashes, length, seed)
        wanted = np.isin(anchor.view(np.int64), unsure)
        return (np.unique(windows(hashes, length)[np.repeat(wanted, end - first)]),)

    found = docs.mapInArrow(
        lambda batches: rows_per_document(batches, stretches, ["anchor", "stretch"]),
        "doc_id long, anchor long, stretch long",
    )
    shared = stored(
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
             (F.min("stretch") == F.max("stretch")).alias("alike"))
        .filter("first_doc < last_doc").drop("last_doc")
    )
    by_doc = stored(
        found.select("doc_id", "anchor").join(shared, "anchor").filter("doc_id > first_doc or not alike")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(F.col("alike"), F.col("anchor"))).alias("sure"),
             F.collect_set(F.when(~F.col("alike"), F.col("anchor"))).alias("unsure"))
    )
    single = stored(
        docs.join(by_doc.filter(F.size("unsure") > 0).select("doc_id", "unsure"), "doc_id")
        .select("doc_id", "text", "unsure")
        .mapInArrow(lambda batches: rows_per_document(batches, open_windows, ["passage"]), "doc_id long, passage long")
    )
    again = stored(
        single.groupBy("passage").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .filter("first_doc < last_doc").drop("last_doc")
    )
    passages = (
        single.join(again, "passage").filter("doc_id > first_doc")
        .groupBy("doc_id").agg(F.collect_set("passage").alias("passages"))
    )
    known = by_doc.select("doc_id", "sure").join(passages, "doc_id", "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, sure, passages in zip(*batch.columns[1:], strict=True):
                text, sure, passages = text.as_py(), sure.as_py(), passages.as_py()
                words = text_bytes(text).split()
                gone = np.zeros(len(words) + 1, np.int64)
                if sure or passages:
                    hashes = word_hashes(text)
                    anchor, first, end = anchors(hashes, length, seed)
                    start = np.repeat(np.isin(anchor.view(np.int64), sure or []), end - first)
                    start |= np.isin(windows(hashes, length).view(np.int64), passages or [])
                    at = np.flatnonzero(start)
                    gone[at] += 1
                    np.subtract.at(gone, at + length, 1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = b" ".join(compress(words, (~gone).tolist()))
                runs = [{"first": a, "end": b} for a, b in zip(*(x.tolist() for x in spans(gone)), strict=True)]
                rows.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass"), runs))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            runs = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            kinds = (pa.int64(), pa.int64(), pa.string(), runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_words", "n_removed", "kept_text", "repeats"],
            )

    return docs.join(known, "doc_id", "left").select("doc_id", "text", "sure", "passages").mapInArrow(
        removed,
        "doc_id long, n_words long, n_removed long, kept_text string, repeats array<struct<first: int, end: int>>",
    )
