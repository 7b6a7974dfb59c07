"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its distinct shingles of ``shingle_words`` consecutive
words, A to Z folded to lower case; a shorter text is one shingle as a whole,
and a text without words has an empty set and no link. Two documents are
linked when their sets' Jaccard similarity is at least ``percent`` / 100.

1. Documents with equal sets are one class, stood for by its smallest id.
2. Each class is posted under the values of its signature, three coordinates at
   a time: unrelated documents that share a common passage seldom agree on
   all, while linked ones agree on about 16 of the 32 keys. Below 80 percent
   each coordinate is a key of its own.
3. Classes that collide in enough posting lists join the same neighbourhood:
   in 3, which a linked pair misses about 6 times in 100 million, or in 6
   single coordinates. Each class first meets the smallest and largest id of its
   lists, which gathers large groups of copies in few pairs. Then short lists
   are compared in full, and long ones are merged with each other until they
   are short, so no collision is left out and no list makes all its pairs.
4. Within a neighbourhood all links are confirmed on full sets. Small
   neighbourhoods share tasks; a large one is cut into blocks, and each pair
   of blocks is a task, so no task grows with a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.stored import stored
from salesmart.llm.words import mix, windows, word_hashes

COORDINATES = 96
_KEYS = 64  # a class's keys are told apart by the bits of one number
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct hashed shingles of ``text``, ascending."""
    hashes = word_hashes(text, lower=True)
    return np.unique(windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """For each coordinate, 31 bits of the smallest value of the set under that coordinate's permutation."""
    out = np.array([(found * factor).min() for factor in _FACTORS])
    return (mix(out) >> np.uint64(33)).astype(np.int32)


def _posted(found: np.ndarray, width: int) -> np.ndarray:
    """The keys of a set's posting lists, each made of ``width`` coordinates of its signature."""
    return windows(signature(found).astype(np.uint64), width)[::width][:_KEYS].view(np.int64)


def _features(docs: DataFrame, words: int, width: int) -> DataFrame:
    """Per document: its set's size, a 128-bit key of the set, and the keys of its posting lists."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words)
                keys = np.array([found.sum(), mix(found ^ np.uint64(len(found) + 1)).sum()], np.uint64).view(np.int64)
                rows.append((len(found), *keys.tolist(), _posted(found, width) if len(found) else None))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_shingles", "k1", "k2", "posted"],
            )

    return docs.mapInArrow(of, "doc_id long, n_shingles long, k1 long, k2 long, posted array<long>")


def _pairs(lists: DataFrame) -> DataFrame:
    """All pairs a < b of members that share a ``key``, each with the coordinates ``at`` of the shared keys as bits."""
    left = lists.select("key", "at", F.col("member").alias("a"))
    return (
        left.join(lists.select("key", F.col("member").alias("b")), "key").filter("a < b")
        .groupBy("a", "b").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("met"))
    )


def _sized(postings: DataFrame) -> DataFrame:
    """The postings of lists with two members or more, with the list's size."""
    sizes = postings.groupBy("key").agg(F.count("*").alias("size"), F.min("member").alias("least")).filter("size > 1")
    return stored(postings.join(sizes, "key"))


def _collisions(members: DataFrame, collisions: int, short: int) -> DataFrame:
    """Pairs (a, b) of members that share at least so many coordinates, or a chain of such pairs between them.

    ``members`` holds (member, at, key). Pairs are only formed in lists of at
    most ``short`` members, so their number follows that of the postings. Two
    members that never meet in a short list share their keys in long ones.
    These are merged: a member is posted under two of its long keys together,
    then under three, until the lists are short. Of the keys that several
    members must share, some are not among the most frequent of either, so
    those are skipped at first and come in one by one. Members that share
    ``collisions`` keys at once need no comparison and are linked to one.
    """
    lists = _sized(members)
    met = stored(_pairs(lists.filter(F.col("size") <= short)))
    by_size = Window.partitionBy("member").orderBy(F.desc("size"), "key")
    long = stored(
        lists.filter(F.col("size") > short).select("member", "at", "key", F.row_number().over(by_size).alias("rank"))
    )
    merged = long.filter(F.col("rank") >= collisions)
    found, same = [met.select("a", "b")], []
    for n in range(2, collisions + 1):
        if merged.isEmpty():
            break
        further = long.select("member", F.col("key").alias("next"), F.col("rank").alias("next_rank"))
        merged = _sized(
            merged.join(further, "member")
            .filter((F.col("next_rank") < F.col("rank")) & (F.col("next_rank") > collisions - n))
            .select("member", "at", F.xxhash64("key", "next").alias("key"), F.col("next_rank").alias("rank"))
        )
        if n == collisions:
            same.append(merged.select(F.col("least").alias("a"), F.col("member").alias("b")))
        else:
            found.append(_pairs(merged.filter(F.col("size") <= short)).select("a", "b"))
            merged = merged.filter(F.col("size") > short).select("member", "at", "key", "rank")
    # What a pair shares in long lists is looked up in its members' keys.
    enough = F.bit_count("met") >= collisions
    open_ = reduce(DataFrame.union, found).distinct().join(met.filter(enough), ["a", "b"], "left_anti")
    keys = long.select(F.col("member").alias("a"), "at", "key")
    shared = (
        open_.join(keys, "a").join(long.select(F.col("member").alias("b"), "key"), ["b", "key"])
        .select("a", "b", F.expr("shiftleft(1L, at)").alias("met"))
    )
    counted = shared.union(met.filter(~enough)).groupBy("a", "b").agg(F.bit_or("met").alias("met")).filter(enough)
    return reduce(DataFrame.union, [met.filter(enough).select("a", "b"), counted.select("a", "b"), *same])


def _neighbourhoods(classes: DataFrame, collisions: int, short: int) -> DataFrame:
    """(node, component) for the classes that collide with another one often enough, over any path."""
    postings = classes.select("doc_id", F.posexplode("posted").alias("at", "value"))
    lists = stored(
        postings.groupBy("at", "value").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    shared = stored(postings.join(lists, ["at", "value"]))
    met = (
        shared.select("doc_id", F.explode(F.array("first", "last")).alias("end")).filter("doc_id != end")
        .groupBy(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b"))
        .count().filter(F.col("count") >= collisions)
    )
    gathered = stored(components(met.select("a", "b")))
    # What is gathered already counts as one member of a list.
    members = stored(
        shared.join(gathered, F.col("doc_id") == F.col("node"), "left")
        .select(F.coalesce("component", "doc_id").alias("member"), "at", F.xxhash64("at", "value").alias("key")).distinct()
    )
    return components(
        gathered.select(F.col("node").alias("a"), F.col("component").alias("b"))
        .union(_collisions(members, collisions, short))
    )


def _linked(texts: list[str], sides: np.ndarray, words: int, percent: int) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of linked texts, enough of them to join all that hang together.

    With two ``sides``, only pairs across them are compared.
    """
    sets = [shingles(t, words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1  # the others are in no intersection
    new = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = new[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    if sides.min() != sides.max():
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    open_ = np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not open_[first]:
            continue
        open_[first] = False
        todo = [first]
        while todo:
            at = todo.pop()
            for other in np.flatnonzero(linked[at] & open_).tolist():
                open_[other] = False
                todo.append(other)
                yield at, other


def _confirmed(
    docs: DataFrame, near: DataFrame, words: int, percent: int, block: int, block_shingles: int
) -> DataFrame:
    """Links (a, b) between documents of the same neighbourhood, confirmed on full sets.

    A task gets about two blocks, each of ``block`` documents or, if they are
    long, of fewer that hold ``block_shingles`` shingles.
    """
    share = F.greatest(F.lit(1 / block), F.col("n_shingles") / block_shingles)
    sizes = stored(near.groupBy("component").agg(F.sum(share).alias("size")))
    tasks = int(sizes.agg(F.sum("size")).first()[0] or 0) + 1
    parts = F.ceil(F.round("size", 6)).cast("int")
    placed = (
        near.join(sizes, "component")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.col("node").alias("doc_id"), "component", "part",
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            # Small neighbourhoods share a task.
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
            .otherwise(F.col("component")).alias("task"),
            (F.col("parts") > 1).alias("cut"),
        )
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in group.groupby("component"):
            ids, texts = own["doc_id"].to_numpy(), own["text"].tolist()
            if len(ids) > 1:
                out += [(ids[i], ids[j]) for i, j in _linked(texts, own["part"].to_numpy(), words, percent)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return placed.join(docs, "doc_id").groupBy("cut", "task", "low", "high").applyInPandas(links, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
    block: int = 1000, block_shingles: int = 1_000_000, short: int = 16,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): every document with the smallest id it is linked to over any path.

    ``kept`` is true for that smallest document. Ids must be integers without
    repeats. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    width, collisions = (3, 3) if percent >= 80 else (1, 6)
    found = stored(_features(docs, shingle_words, width))
    keys = ["n_shingles", "k1", "k2"]
    filled = found.filter("n_shingles > 0")
    classes = stored(
        filled.groupBy(*keys).agg(F.min(F.struct("doc_id", "posted")).alias("first")).select(*keys, "first.*")
    )
    near = _neighbourhoods(classes, collisions, short)
    near = stored(near.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    joined = components(_confirmed(docs, near, shingle_words, percent, block, block_shingles))
    named = stored(
        classes.join(joined, F.col("doc_id") == F.col("node"), "left")
        .select(*keys, F.coalesce("component", "doc_id").alias("component_id"))
    )
    return found.join(named, keys, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
