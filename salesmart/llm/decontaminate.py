"""Finds benchmark items in documents, also with other numbers, names or units.

Words (runs of letters and digits) are canonicalised: a number becomes the
placeholder for numbers, a capitalised word that for names, a unit that for
units; other words are folded to lower case. Windows of ``window`` canonical
words of the items are hash-joined with those of each document. Where windows
of an item and a document meet, the values in the slots are compared: one
value of the item must always stand for the same value in the document and
the other way round. Windows that contradict the others are left out, and the
rest still count. A document leaks an item when windows that agree with each
other cover at least ``least_words`` words of it in one alignment, or the
whole item if it is shorter. Where values differ, a third of the covered words
must be ordinary ones, since lists of numbers or names are all alike.

Items go to the tasks in blocks of at most ``block_chars`` characters of text,
so what is broadcast is bounded and a larger benchmark takes more passes over
the documents, not more memory. Null and empty texts match nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import NOT_WORD_LIKE, span_hashes, spans, text_bytes, windows

UNITS = (
    "mm cm m km in ft yd mi mile miles inch inches feet foot metre metres meter meters kilometre kilometres kilometer "
    "kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l litre litres liter "
    "liters gallon gallons s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks "
    "month months year years dollar dollars euro euros cent cents percent usd eur gbp"
).split()

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return span_hashes(data, *spans(~NOT_WORD_LIKE[data]))


_UNIT_HASHES = np.sort(_hashes_of(UNITS))
_DIGIT = np.array([48 <= i <= 57 for i in range(256)])
_POINT = np.array([chr(i) in ".," for i in range(256)])


def canonical(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each word of ``text``: its hash or placeholder, and the hash of its own value."""
    raw = np.frombuffer(text_bytes(text), np.uint8)
    low = np.frombuffer(text_bytes(text).lower(), np.uint8)
    inside = ~NOT_WORD_LIKE[raw]
    digit = _DIGIT[raw]
    if len(raw) > 2:  # 3.5 and 1,000 are one number each
        inside[1:-1] |= _POINT[raw[1:-1]] & digit[:-2] & digit[2:]
    starts, ends = spans(inside)
    values = span_hashes(low, starts, ends)
    out = values.copy()
    if not len(starts):
        return out, values
    first, second = raw[starts], raw[np.minimum(starts + 1, len(raw) - 1)]
    # A to Z, then the capital letters of Latin-1 in UTF-8; the next letter is a small one.
    plain = (first >= 65) & (first <= 90)
    accented = (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    after = raw[np.minimum(starts + 1 + accented, len(raw) - 1)]
    small = (ends - starts > 1 + accented) & ((after >= 97) & (after <= 122) | (after >= 0xC3))
    out[(plain | accented) & small] = NAME
    at = np.minimum(np.searchsorted(_UNIT_HASHES, values), len(_UNIT_HASHES) - 1)
    out[(_UNIT_HASHES[at] == values) & (np.r_[False, digit[ends[:-1] - 1]])] = UNIT
    out[digit[starts]] = NUMBER
    return out, values


def _agreeing_cover(starts: list[tuple[int, int]], slots: np.ndarray, here: np.ndarray, there: np.ndarray, need: int) -> bool:
    """Whether windows (start, size) that agree on what each value stands for cover ``need`` words.

    Each window in turn is taken as right; the others follow in order, and
    those that contradict what is taken so far are left out.
    """
    starts = sorted(starts)
    bounds = [np.searchsorted(slots, (start, start + size)) for start, size in starts]
    pairs = [set(zip(here[slots[a:b]].tolist(), there[slots[a:b]].tolist(), strict=True)) for a, b in bounds]
    tried: set[frozenset] = set()
    for first in range(len(starts)):
        if frozenset(pairs[first]) in tried:
            continue
        tried.add(frozenset(pairs[first]))
        to: dict[int, int] = {}
        back: dict[int, int] = {}
        covered = np.zeros(len(here), bool)
        for at in (*range(first, len(starts)), *range(first)):
            new_to, new_back = dict(pairs[at]), {b: a for a, b in pairs[at]}
            if len(new_to) == len(new_back) == len(pairs[at]) and all(
                to.get(a, b) == b and back.get(b, a) == a for a, b in pairs[at]
            ):
                to |= new_to
                back |= new_back
                covered[starts[at][0] : sum(starts[at])] = True
        if covered.sum() >= need:
            return True
    return False


class ItemBlock:
    """The template windows of some benchmark items, for joins inside tasks."""

    def __init__(self, items: list[tuple[int, str]], window: int, least_words: int):
        self.window, self.least_words = window, least_words
        self.values: list[tuple[int, np.ndarray, np.ndarray]] = []
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words, values = canonical(text)
            if not len(words):
                continue
            size = min(window, len(words))
            for at, key in enumerate(windows(words, size).tolist()):
                places[size][key].append((len(self.values), at))
            self.values.append((item, words, values))
        self.places = {size: dict(found) for size, found in places.items()}
        self.keys = {size: np.sort(np.fromiter(found, np.uint64, len(found))) for size, found in places.items()}

    def leaks(self, text: str | None) -> list[int]:
        """Ids of the items that ``text`` leaks, ascending."""
        words, values = canonical(text)
        # By item and alignment, the places in the document where windows start.
        met: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for size, keys in self.keys.items():
            found = windows(words, size)
            if not len(found):
                continue
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            for place in np.flatnonzero(keys[at] == found).tolist():
                for which, start in self.places[size][int(found[place])]:
                    met[which, place - start].append((start, size))
        out = set()
        for (which, shift), starts in met.items():
            item, own_words, own_values = self.values[which]
            covered = np.zeros(len(own_words), bool)
            for start, size in starts:
                covered[start : start + size] = True
            need = min(self.least_words, len(own_words))
            if item in out or covered.sum() < need:
                continue
            slots = np.flatnonzero(covered & (own_words <= UNIT))
            here, there = own_values[slots].tolist(), values[slots + shift].tolist()
            pairs = set(zip(here, there, strict=True))
            consistent = len(pairs) == len(set(here)) == len(set(there))
            if not consistent:
                aligned = np.zeros_like(own_values)
                aligned[slots] = values[slots + shift]
                consistent = _agreeing_cover(starts, slots, own_values, aligned, need)
            # With other values, a list of numbers or names looks like any other one.
            told_apart = here == there or 3 * len(slots) <= 2 * covered.sum()
            if consistent and told_apart:
                out.add(item)
        return sorted(out)


def item_blocks(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 8, least_words: int = 13,
    block_chars: int = 16_000_000,
) -> Iterator[ItemBlock]:
    """The benchmark items in blocks that fit into a task; rows without an id or a text are left out."""
    held, chars = [], 0
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    for row in rows.toLocalIterator():
        if held and chars + len(row.text) > block_chars:
            yield ItemBlock(held, window, least_words)
            held, chars = [], 0
        held.append((row.id, row.text))
        chars += len(row.text)
    if held:
        yield ItemBlock(held, window, least_words)


def leaked_items(text: Column, items: DataFrame, **options) -> Column:
    """The ids of the items that ``text`` leaks, as an array column; empty for a clean text."""

    def by(block: ItemBlock) -> Column:
        @F.pandas_udf("array<bigint>")
        def found(texts: pd.Series) -> pd.Series:
            return texts.map(block.leaks)

        return found(text)

    return F.concat(F.array().cast("array<bigint>"), *map(by, item_blocks(items, **options)))
