"""Personal data in texts: patterns propose spans, checksums and nearby words decide.

Four kinds have patterns strict enough to stand on their own: e-mail addresses,
IPv4 addresses, card numbers that pass the Luhn check, and international phone
numbers. Their spans are ``certain``.

What these patterns leave is proposed more freely and scored. A proposal starts
with what its form is worth, a passed checksum (Luhn for cards, mod 97 for bank
accounts) adds to it, and so does a word such as "call" or "iban" close by:

* ``card``: a number within a longer row of digits, such as two cards side by side;
* ``phone``: a number without a country code;
* ``iban``: a bank account.

Spans count code points from 0, the end exclusive. Proposals that overlap a
certain span or an earlier proposal are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
SPAN = "kind string, start int, end int, score double, certain boolean"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BLOCK = re.compile(r"[0-9]++")
_LOCAL_PHONE = re.compile(r"(?<![\w+(.-])\(?[0-9]{2,5}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-]?[0-9]{3,4}(?![\w-]|\.[0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])")

# Words that tell what a number close to them is.
_CONTEXT = {
    "card": r"card|credit|debit|visa|mastercard|karte|kreditkarte|carte|tarjeta",
    "phone": r"phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil",
    "iban": r"iban|account|bank|konto|compte|cuenta",
}
_CONTEXT = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)", re.IGNORECASE) for kind, words in _CONTEXT.items()}
_NEAR = 40  # characters before and after a span that are searched for such words
_FORM, _CHECKSUM, _WORD = 0.3, 0.3, 0.3

_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether a row of digits ends with its Luhn check digit."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two check digits of an IBAN without spaces are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ signs, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_card(span: str) -> bool:
    digits = span.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def _certain(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found.groups())):
            yield "ip", *found.span()
    for found in _DIGITS.finditer(text):
        if _is_card(found.group()):
            yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, found.group())) <= 15:
                yield "phone", *found.span()


def _cards_within(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers made of whole blocks of a longer row of digits, from the left."""
    blocks = [b.span() for b in _BLOCK.finditer(text, start, end)]
    first = 0
    while first < len(blocks):
        last, digits = first, 0
        while last < len(blocks) and digits < 13:
            digits += blocks[last][1] - blocks[last][0]
            last += 1
        span = blocks[first][0], blocks[last - 1][1]
        if _is_card(text[slice(*span)]):
            yield span
            first = last
        else:
            first += 1


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Spans of weaker form with the score that form and checksum give."""
    for found in _DIGITS.finditer(text):
        if len(found.group()) > 13 and not _is_card(found.group()):
            for start, end in _cards_within(text, *found.span()):
                yield "card", start, end, _FORM + _CHECKSUM
    for found in _IBAN.finditer(text):
        # In capitals, the words after an account look like a part of it.
        ends = [found.end(), *(found.start() + b.start() for b in re.finditer(" ", found.group()))]
        for end in sorted(ends, reverse=True):
            account = text[found.start() : end].replace(" ", "")
            if len(account) >= 15 and mod97(account):
                yield "iban", found.start(), end, _FORM + _CHECKSUM
                break
    for found in _LOCAL_PHONE.finditer(text):
        yield "phone", *found.span(), _FORM


def spans(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int, float, bool]]:
    """(kind, start, end, score, certain) of the personal data in ``text``, by kind and start; none for None."""
    if not text:
        return []
    out = [(*span, 1.0, True) for span in _certain(text)]
    taken = [(start, end) for _, start, end, *_ in out]
    for kind, start, end, score in _proposed(text):
        around = text[max(0, start - _NEAR) : start], text[end : end + _NEAR]
        if any(_CONTEXT[kind].search(part) for part in around):
            score += _WORD
        if score >= threshold:
            out.append((kind, start, end, score, False))
    kept, free = [s for s in out if s[4]], sorted((s for s in out if not s[4]), key=lambda s: (s[1], -s[2]))
    taken.sort()
    at, reached = 0, 0
    for span in free:
        while at < len(taken) and taken[at][0] < span[2]:
            reached = max(reached, taken[at][1])
            at += 1
        if reached <= span[1]:
            kept.append(span)
            reached = span[2]
    return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column, threshold: float = 0.5) -> Column:
    """The spans of personal data in ``text``, an array of (kind, start, end, score, certain); empty for NULL."""

    @F.pandas_udf(f"array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([spans(t, threshold) for t in texts], dtype=object)

    return found(text)
