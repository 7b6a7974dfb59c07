"""Exact token counts at every prefix of a text, for SentencePiece BPE models.

For each prefix of a word the table holds the last token of its encoding and
the number of tokens: a token that ends the prefix is the right one if it can
stand after the last token of what is left without the two being merged
differently. Each prefix so follows from a shorter one, and one pass over a
word answers for all its prefixes. No token of such a model spans the start
of a word, so counts add up over words, and how much of a text fits into a
budget needs no second encoding.

Counting is a column expression over whole texts and needs no shuffle. Null
and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Prefixes that a task remembers; beyond this it forgets them all and goes on.
_REMEMBERED = 1_500_000
# Longer words are counted without being remembered.
_TABLED = 48


class PrefixCounter:
    """Token counts by the BPE model in the bytes ``model``.

    Fails for models that rewrite characters, drop repeated spaces or have
    tokens across words, for which counts would not add up.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        probe = "Ａ  b "  # a wide letter and double spaces stay as they are
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it splits them")
        self.scores: dict[str, float] = {}
        for i in range(library.vocab_size()):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)):
                self.scores[library.id_to_piece(i)] = library.get_score(i)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model has tokens across words")
        self.longest = max(map(len, self.scores))
        # The lengths of the tokens that end with two given characters, longest first.
        lengths: dict[str, set[int]] = defaultdict(lambda: {1})
        for piece in self.scores:
            lengths[piece[-2:]].add(len(piece))
        self.sizes = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        # A character in no longer token ends a word too; a line break is one in most models.
        apart = "" if any("\n" in p and len(p) > 1 for p in self.scores) else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + f"|{apart}" * bool(apart))
        self.fits: dict[tuple[str, str], bool] = {}
        self.table: dict[str, tuple[int, str]] = {"": (0, "")}

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first, then leftmost."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                both = parts[left] + parts[after[left]]
                if both in self.scores:
                    heapq.heappush(queue, (-self.scores[both], left, both))

        for i in range(len(text) - 1):
            offer(i)
        while queue:
            _, left, both = heapq.heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right], after[left] = both, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def _follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can stand after ``last``: their characters encode to just these two."""
        key = last, token
        if key not in self.fits:
            self.fits[key] = self._merged(last + token) == ([last, token] if last else [token])
        return self.fits[key]

    def _extend(self, word: str, counts: list[int], lasts: list[str]) -> None:
        """Fill in the number of tokens and the last token of all further prefixes of ``word``."""
        scores, fits = self.scores, self.fits
        for end in range(len(counts), len(word) + 1):
            for size in self.sizes.get(word[max(0, end - 2) : end], (1,)):
                start = end - size
                if start < 0:
                    continue
                token = word[start:end]
                if token in scores:
                    last = lasts[start]
                    fit = fits.get((last, token))
                    if fit if fit is not None else self._follows(last, token):
                        counts.append(counts[start] + 1)
                        lasts.append(token)
                        break
            else:  # a character without a token of its own is as many as its bytes
                counts.append(counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
                lasts.append(word[end - 1])

    def prefixes(self, word: str) -> list[int]:
        """The number of tokens of each prefix of ``word``, from one character on."""
        counts, lasts = [0], [""]
        self._extend(word, counts, lasts)
        return counts[1:]

    def tokens(self, word: str) -> int:
        """The number of tokens of ``word``, from the longest of its prefixes met before."""
        table = self.table
        if len(word) > _TABLED:
            return self.prefixes(word)[-1]
        if len(table) > _REMEMBERED:
            self.table = table = {"": (0, "")}
            self.fits = {}
        known = len(word) - 1
        while word[:known] not in table:
            known -= 1
        low = max(0, known + 1 - self.longest)
        counts, lasts = [0] * low, [""] * low
        for i in range(low, known + 1):
            count, last = table[word[:i]]
            counts.append(count)
            lasts.append(last)
        self._extend(word, counts, lasts)
        for i in range(known + 1, len(word) + 1):
            table[word[:i]] = counts[i], lasts[i]
        return counts[-1]

    def count(self, text: str | None, budget: int) -> tuple[int, int]:
        """The tokens of ``text``, and the characters of its longest prefix with at most ``budget`` tokens."""
        if not text:
            return 0, 0
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        counts = []
        for word in words:
            found = self.table.get(word)
            counts.append(found[0] if found else self.tokens(word))
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        fits, at, before = 0, -1, 0  # the model puts a space before the text
        for word, n in zip(words, counts, strict=True):
            if before >= budget:
                break
            if before + n <= budget:
                fits = at + len(word)
            else:
                fits = max([fits, *(at + i for i, k in enumerate(self.prefixes(word), 1) if before + k <= budget)])
            before += n
            at += len(word)
        return total, fits


# Made once in each Python worker, for all of its tasks; only the latest model stays.
@lru_cache(maxsize=1)
def _counter(model: Broadcast) -> PrefixCounter:
    return PrefixCounter(model.value)


def token_counts(text: Column, spark: SparkSession, model: bytes, budget: int = 4096) -> Column:
    """A struct for ``text``: ``n_tokens``, and ``fitting_chars`` that can be kept within ``budget`` tokens."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        own = _counter(shared)
        return pd.DataFrame([own.count(t, budget) for t in texts], columns=["n_tokens", "fitting_chars"])

    return counted(text)
