"""The trie of all conversations, built as a z-fast trie in Spark tables.

Conversations that start with the same turns share a node for each of these
turns. Each prefix of a conversation has a key, a hash of the prefix's turns,
and a conversation is the row of its keys; texts are read once, for the keys.

The trie is compacted: an edge is a run of turns without a branch or an end,
stored under its handle. That is the key at the one depth within the edge that
the highest power of two divides. The search for the place where a conversation
leaves the trie only tries such depths, so it takes as many joins as its length
has binary digits, however many nodes lie on the way.

Conversations are inserted in batches. All that are left search the trie. Where
several leave it at the same place by the same next turn, one of them, drawn by
its hash, becomes a new edge, and the others take part in the next batch. Few
batches suffice, as in sorting around random pivots. Finally the edges are
expanded into a node for each turn, and counts run up from the last batch's
edges to the first one's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from salesmart.llm.stored import stored

_ROOT = ""  # the key of the prefix without turns
_WORD = r"[^\x20\x09-\x0D]+"


@F.pandas_udf(ArrayType(StringType()))
def _keys(turns: pd.Series) -> pd.Series:
    """For the digests of a conversation's turns, the key of each prefix."""

    def of(digests: list[str]) -> list[str]:
        running, out = hashlib.sha256(), []
        for digest in digests:
            running.update(digest.encode())
            out.append(running.hexdigest()[:32])
        return out

    return turns.map(of)


def _conversations(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each conversation's id, the keys of its prefixes, the words of its turns, and the key of all of it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    if members is not None:
        rows = members.filter("conv_id IS NOT NULL").distinct().join(rows, "conv_id", "full")
    digests = F.coalesce("turns.digest", F.array().cast("array<string>"))
    words = F.coalesce("turns.words", F.array().cast("array<int>"))
    last = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(_ROOT))
    return stored(rows.select("conv_id", _keys(digests).alias("keys"), words.alias("words")).withColumn("path", last))


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _id_digests(conversations: DataFrame) -> DataFrame:
    """For each path, the SHA-256 of the ids of all conversations that are this path, ascending.

    Tasks sort a range of ids and join them to long texts; only those are
    hashed one after another, so copies of one conversation don't fill a task.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.to_pandas().groupby("path", sort=False)["conv_id"]
            rows = [(path, ids.iloc[0], ",".join(map(str, ids))) for path, ids in groups]
            yield _batch(rows, {"path": pa.string(), "first": pa.int64(), "ids": pa.string()})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"path": pa.string(), "ids_sha256": pa.string()}
        path, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if now != path:
                    if path is not None:
                        done.append((path, running.hexdigest()))
                    path, running = now, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield _batch(done, kinds)
        if path is not None:
            yield _batch([(path, running.hexdigest())], kinds)

    pieces = (
        conversations.select("path", "conv_id").repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id").mapInArrow(joined, "path string, first long, ids string")
    )
    return (
        pieces.repartition("path").sortWithinPartitions("path", "first")
        .mapInArrow(hashed, "path string, ids_sha256 string")
    )


def _fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    power = F.call_function("shiftleft", F.lit(1), F.length(F.bin(low.bitwiseXOR(high))) - 1)
    return high - high % power


def _key_at(depth: Column) -> Column:
    return F.try_element_at("keys", depth)


def _edges(inserted: DataFrame, places: DataFrame) -> DataFrame:
    """The edges of the inserted paths, cut at every place where a conversation leaves them or ends."""
    cuts = places.groupBy("on").agg(F.collect_set("depth").alias("cuts")).withColumnRenamed("on", "path")
    bounds = F.array_sort(F.array_distinct(F.concat(
        F.array("low", F.size("keys")), F.coalesce("cuts", F.array().cast("array<int>"))
    )))
    last = F.size("bounds") - 1
    pairs = F.arrays_zip(F.slice("bounds", 1, last).alias("low"), F.slice("bounds", 2, last).alias("high"))
    low, high = F.col("edge.low"), F.col("edge.high")
    return (
        inserted.join(cuts, "path", "left").withColumn("bounds", bounds)
        .select("path", "keys", F.explode(pairs).alias("edge"))
        .select(
            F.col("path").alias("edge_path"), low.alias("edge_low"), high.alias("edge_high"),
            _key_at(_fattest(low, high)).alias("handle"), _key_at(low + 1).alias("first_key"),
            _key_at(high).alias("last_key"), F.slice("keys", low + 1, high - low).alias("run"),
        )
    )


def _located(waiting: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Where each path leaves the trie: at ``depth`` turns, ``on`` the inserted path that goes furthest with it."""
    handles = edges.select("handle", "edge_path", "edge_low", "edge_high", "last_key")
    found = waiting.select(
        "path", "keys", F.lit(_ROOT).alias("on"), F.lit(0).alias("low"), F.size("keys").alias("high")
    )
    # A key that no edge has, different for each row, so that finished rows spread over the tasks.
    none = F.concat(F.lit("-"), "path")
    for _ in range(longest.bit_length()):
        tried = F.when(F.col("low") < F.col("high"), _key_at(_fattest(F.col("low"), F.col("high"))))
        found = found.withColumn("handle", F.coalesce(tried, none)).join(handles, "handle", "left")
        hit = F.col("edge_path").isNotNull()
        through = hit & F.coalesce(_key_at(F.col("edge_high")) == F.col("last_key"), F.lit(False))
        missed = _fattest(F.col("low"), F.col("high")) - 1
        found = found.select(
            "path", "keys", F.when(through, F.col("edge_path")).otherwise(F.col("on")).alias("on"),
            F.when(through, F.col("edge_high")).when(hit, F.col("edge_low")).otherwise(F.col("low")).alias("low"),
            F.when(through, F.col("high")).when(hit, F.col("edge_low"))
            .when(F.col("low") < F.col("high"), missed).otherwise(F.col("high")).alias("high"),
        )
    # The exit lies on the edge that goes on from the last node with the path's next turn, if there is one.
    runs = edges.select("first_key", "edge_path", "run")
    further = F.size(F.array_intersect(F.slice("keys", F.col("low") + 1, F.greatest(F.size("run"), F.lit(0))), "run"))
    return (
        found.withColumn("first_key", F.coalesce(_key_at(F.col("low") + 1), none)).join(runs, "first_key", "left")
        .select(
            "path", "keys", F.coalesce("edge_path", "on").alias("on"),
            (F.col("low") + F.when(F.col("edge_path").isNotNull(), further).otherwise(0)).alias("depth"),
        )
    )


def _insert(paths: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The paths of each batch with the place that they start from, and the place (on, depth) where each path ends."""
    waiting = paths.filter(F.size("keys") > 0).select("path", "keys")
    longest = waiting.agg(F.max(F.size("keys"))).first()[0] or 0
    batches: list[DataFrame] = []
    at_root = F.lit(_ROOT).alias("on"), F.lit(0).alias("depth")
    places, ended = [], [paths.filter(F.size("keys") == 0).select("path", *at_root)]
    while not waiting.isEmpty():
        if batches:
            edges = stored(_edges(reduce(DataFrame.union, batches), reduce(DataFrame.union, places)))
            located = stored(_located(waiting, edges, longest))
        else:
            located = waiting.select("path", "keys", *at_root)
        places.append(located.filter(F.col("on") != _ROOT).select("on", "depth").distinct())
        left = located.filter(F.size("keys") > F.col("depth"))
        drawn = (
            left.groupBy(_key_at(F.col("depth") + 1)).agg(F.min(F.struct(F.xxhash64("path"), "path")).alias("first"))
            .select("first.path", F.lit(True).alias("drawn"))
        )
        left = stored(left.join(drawn, "path", "left"))
        new = left.filter("drawn")
        batches.append(new.select("path", "keys", F.col("depth").alias("low"), F.col("on").alias("parent")))
        ended += [
            located.filter(F.size("keys") == F.col("depth")).select("path", "on", "depth"),
            new.select("path", F.col("path").alias("on"), F.size("keys").alias("depth")),
        ]
        waiting = left.filter("drawn IS NULL").select("path", "keys")
    return batches, stored(reduce(DataFrame.union, ended))


def _by_place(below: DataFrame) -> DataFrame:
    sums = (F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved"))
    return below.groupBy("on", "depth").agg(F.min("first").alias("first"), *sums)


def _counted(batch: DataFrame, below: DataFrame) -> DataFrame:
    """A node for each turn of the batch's new edges, with counts over all that hangs on it.

    ``below`` holds, for places (on, depth), what ends or branches off there.
    """
    hanging = _by_place(below)
    up = Window.partitionBy("on").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = batch.select(
        F.col("path").alias("on"), "low", "parent", F.size("keys").alias("length"),
        F.posexplode("words").alias("at", "words"),
    ).withColumn("depth", F.col("at") + 1).filter("depth > low")
    children = F.coalesce("n_children", F.lit(0)) + (F.col("depth") < F.col("length")).cast("int")
    nodes = nodes.join(hanging, ["on", "depth"], "left").withColumn("n_children", children)
    return nodes.select(
        "on", "depth", "low", "parent", "n_children", "words", "saved",
        F.min("first").over(up).alias("first"), F.coalesce(F.sum("n_convs").over(up), F.lit(0)).alias("n_convs"),
        F.sum(F.coalesce("n_leaves", F.lit(0)) + (F.col("n_children") == 0).cast("int")).over(up).alias("n_leaves"),
    ).withColumn(
        "saved", F.sum(F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words")).over(up)
    )


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` holds (conv_id, turn, role, text); a conversation's turns are
    ordered by ``turn``, NULL first, and those with equal numbers by a hash of
    role and text. NULL roles and texts count as empty, repeated rows as
    further turns. Rows without a conv_id are left out, and other columns are
    not read. ``members`` may name further conversations, which have no turns.

    Returns conv_id (the smallest id that starts so), depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens (the words that need no second
    reading in the subtree when each node is read once), and ends_sha256 (of
    the ids that end here, ascending and joined by commas). Without any
    conversation there are no rows. A conversation's keys, 32 bytes a turn,
    are one row of a task; its texts are not.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    found = _conversations(turns, members and members.select(F.col("conv_id").cast("long")))
    copies = stored(found.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs")))
    paths = stored(found.join(copies.select(F.col("first").alias("conv_id")), "conv_id").select("path", "keys", "words"))
    batches, ended = _insert(paths)
    no = F.lit(0).cast("long")
    below = [ended.join(copies, "path").select(
        "on", "depth", "first", "n_convs", no.alias("n_children"), no.alias("n_leaves"), no.alias("saved")
    )]
    words = paths.select("path", "words")
    levels = []
    for batch in reversed(batches):
        nodes = stored(_counted(batch.join(words, "path"), reduce(DataFrame.union, below)))
        levels.append(nodes)
        below.append(nodes.filter("depth = low + 1").select(
            F.col("parent").alias("on"), F.col("low").alias("depth"), "first", "n_convs",
            F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved",
        ))
    root = _by_place(reduce(DataFrame.union, below).filter(F.col("on") == _ROOT))
    shown = ["on", "depth", "first", "n_convs", "n_children", "n_leaves", "saved"]
    up = F.when(F.col("depth") == F.col("low") + 1, F.col("parent")).otherwise(F.col("on")).alias("up")
    nodes = root.withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))).select(*shown, F.lit(None).alias("up"))
    nodes = stored(reduce(DataFrame.union, [nodes, *(level.select(*shown, up) for level in levels)]))
    parents = nodes.filter("n_children > 0").select(
        F.col("on").alias("up"), (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_conv_id")
    )
    digests = ended.join(_id_digests(found), "path").select("on", "depth", "ids_sha256")
    return nodes.join(parents, ["up", "depth"], "left").join(digests, ["on", "depth"], "left").select(
        F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.col("n_children").cast("long").alias("n_children"), F.col("n_leaves").cast("long").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ids_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
