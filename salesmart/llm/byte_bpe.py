"""Byte-level BPE encoding and decoding by replaying the merges over a block of text at once.

Texts are split by a pattern, and a block's distinct parts are encoded
together. In each round, every part takes its next merge, the one of lowest
rank, so a few array operations serve the whole block and parts that need no
more merges drop out. The few very long parts are replayed in the order of
ranks over an inverted index, which holds, for each possible merge, the
positions where its two tokens stand side by side; their cost stays close to
their length. The ids are the same as when each part is encoded alone.

Nothing is kept from one block to the next, so a task's memory follows a block.

Encoding and decoding are column expressions: they need no shuffle, and whole
texts of any length are handled. A null text gives no ids; decoding no ids
gives no bytes.
"""

from __future__ import annotations

import base64
import heapq
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BITS = 24
# Stands for the rank of two tokens that don't merge.
_NONE = 1 << _BITS
# Parts of more bytes are replayed over an inverted index.
_LONG = 64


# Letters, numbers and other characters apart, each with one space before it; English contractions; white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """A vocabulary of lines that each hold a token's bytes in base64 and its rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def merges(ranks: dict[bytes, int]) -> dict[int, int]:
    """What two tokens side by side merge into, by their ids in one number."""
    out = {}
    for name, rank in ranks.items():
        for cut in range(1, len(name)):
            left, right = ranks.get(name[:cut]), ranks.get(name[cut:])
            if left is not None and right is not None:
                out[left << _BITS | right] = rank
    return out


def replay(parts: list[bytes], single: list[int], merged: dict[int, int]) -> list[list[int]]:
    """The token ids of each of ``parts``; ``single`` has the ids of the 256 bytes."""
    tokens: list[int] = []
    starts: list[int] = []
    places: dict[int, list[int]] = defaultdict(list)
    find = merged.get
    for part in parts:
        at = len(tokens)
        starts.append(at)
        own = [single[byte] for byte in part]
        own.append(-1)  # ends the part
        tokens += own
        last = own[0]
        for token in own[1:-1]:
            rank = find(last << _BITS | token)
            if rank is not None:
                places[rank].append(at)
            last = token
            at += 1
    after = list(range(1, len(tokens) + 1))
    before = list(range(-1, len(tokens) - 1))
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        todo = places.pop(rank)
        todo.sort(reverse=True)
        while todo:
            at = todo.pop()
            token, right = tokens[at], after[at]
            if token < 0 or tokens[right] < 0 or find(token << _BITS | tokens[right]) != rank:
                continue  # an earlier merge took one of the two
            tokens[at], tokens[right] = rank, -2
            after[at] = right = after[right]
            before[right] = left = at
            earlier = False
            if tokens[right] >= 0:
                new = find(rank << _BITS | tokens[right])
                if new is not None:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(at)
                    earlier = new < rank
            left = before[at]
            if left >= 0 and tokens[left] >= 0:
                new = find(tokens[left] << _BITS | rank)
                if new is not None:
                    if new not in places:
                        heapq.heappush(order, new)
                    places[new].append(left)
                    earlier |= new < rank
            if earlier:  # in this part, what has just become possible comes first
                next_part = bisect_right(starts, at)
                end = starts[next_part] if next_part < len(starts) else len(tokens)
                while todo and todo[-1] < end:
                    if rank not in places:
                        heapq.heappush(order, rank)
                    places[rank].append(todo.pop())
    ends = [*starts[1:], len(tokens)] if starts else []
    return [[t for t in tokens[a:b] if t >= 0] for a, b in zip(starts, ends, strict=True)]


class Encoder:
    """Encodes blocks of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single, self.merged = [ranks[bytes([i])] for i in range(256)], merges(ranks)
        # The same merges as arrays in the order of their pairs, and an end that no pair reaches.
        self.pairs = np.array([*sorted(self.merged), 1 << 62])
        self.results = np.array([*map(self.merged.__getitem__, self.pairs[:-1].tolist()), _NONE])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each of ``texts``, which are taken in blocks of about a million characters."""
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars > 1_000_000:
                yield from self._encode(block)
                block, chars = [], 0
        yield from self._encode(block)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [SPLIT.findall(text) for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(split))
        if not distinct:
            return [np.zeros(0, np.int32) for _ in texts]
        ids, sizes = self._replay([part.encode() for part in distinct])
        starts = np.cumsum(sizes) - sizes
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        parts = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        ends = np.cumsum(sizes[parts])
        shift = starts[parts] - ends + sizes[parts]
        found = ids[np.repeat(shift, sizes[parts]) + np.arange(ends[-1])]
        return np.split(found, np.concatenate([[0], ends])[np.cumsum([len(own) for own in split[:-1]], dtype=np.int64)])

    def _ranks(self, tokens: np.ndarray, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each token ``at`` with the next one of its part."""
        after = np.minimum(at + 1, len(tokens) - 1)
        pair = tokens[at] << _BITS | tokens[after]
        place = np.searchsorted(self.pairs, pair)
        merges_next = (self.pairs[place] == pair) & (part[at] == part[after]) & (after > at)
        return np.where(merges_next, self.results[place], _NONE)

    def _replay(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all ``parts`` in a row, and how many each has."""
        sizes = np.array([len(part) for part in parts])
        long = np.flatnonzero(sizes > _LONG)
        done = [
            (np.full(len(ids), i), np.array(ids))
            for i, ids in zip(long, replay([parts[i] for i in long], self.single, self.merged), strict=True)
        ]
        part = np.repeat(np.arange(len(parts)), sizes)
        tokens = np.array(self.single)[np.frombuffer(b"".join(parts), np.uint8)]
        short = sizes[part] <= _LONG
        part, tokens = part[short], tokens[short]
        ranks = self._ranks(tokens, part, np.arange(len(tokens)))
        while len(tokens):
            heads = np.flatnonzero(np.diff(part, prepend=-1))
            # The lowest rank of each part and, among equal ones, the first place.
            lowest = np.minimum.reduceat(ranks * len(tokens) + np.arange(len(tokens)), heads)
            rank, at = np.divmod(lowest, len(tokens))
            merging = rank < _NONE
            kept = np.repeat(merging, np.diff(heads, append=len(tokens)))
            done.append((part[~kept], tokens[~kept]))
            rank, at = rank[merging], at[merging]
            tokens[at] = rank
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            tokens, part, ranks = tokens[kept], part[kept], ranks[kept]
            for changed in (at, at[at > 0] - 1):
                ranks[changed] = self._ranks(tokens, part, changed)
        part, tokens = (np.concatenate(column) for column in zip(*done, strict=True))
        return tokens[np.argsort(part, kind="stable")].astype(np.int32), np.bincount(part, minlength=len(parts))


# Made once in each Python worker, for all of its tasks; only the latest vocabulary stays.
@lru_cache(maxsize=1)
def _encoder(ranks: Broadcast) -> Encoder:
    return Encoder(ranks.value)


@lru_cache(maxsize=1)
def _names(ranks: Broadcast) -> dict[int, bytes]:
    return {rank: name for name, rank in ranks.value.items()}


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))


def encode(text: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The token ids of ``text`` as an array column."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        # Texts become Python strings one block at a time.
        return _lists(list(_encoder(shared).encode(text.as_py() for text in texts)))

    # Spark repeats a deterministic function in every column that uses its result; this one runs once a text.
    return ids.asNondeterministic()(text)


def encode_and_decode(text: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The token ids of ``text`` and the bytes that these ids stand for, as a struct of ``ids`` and ``decoded``.

    Each task needs one Python worker for both, and the ids aren't sent back to Python.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        name = _names(shared).__getitem__
        found, decoded = [], []
        for ids in _encoder(shared).encode(text.as_py() for text in texts):
            found.append(ids)
            decoded.append(b"".join(map(name, ids.tolist())))
        return pa.StructArray.from_arrays([_lists(found), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def decode(ids: Column, spark: SparkSession, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for, as a binary column."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        name = _names(shared).__getitem__
        found = (row.values.to_numpy().tolist() if row.is_valid else () for row in rows)
        return pa.array((b"".join(map(name, row)) for row in found), pa.binary())

    return joined(ids)
