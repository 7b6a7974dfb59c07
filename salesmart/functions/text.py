"""Text cleaning expressions: trimming and title case.

Both are plain Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts in title case: whitespace and
# ASCII punctuation, but not the apostrophe (so "o'brien" gives "O'brien").
WORD_DELIMITERS = " \t\n\x0b\f\r!?@\"^#$&~_,.:;+-*%/|\\[](){}<>"


def _char_class(chars: str) -> str:
    escaped = []
    for ch in chars:
        if ch in "\\[]^-":
            escaped.append("\\" + ch)
        elif ch == "\t":
            escaped.append("\\t")
        elif ch == "\n":
            escaped.append("\\n")
        elif ch == "\x0b":
            escaped.append("\\x0B")
        elif ch == "\f":
            escaped.append("\\f")
        elif ch == "\r":
            escaped.append("\\r")
        else:
            escaped.append(ch)
    return "[" + "".join(escaped) + "]"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only); a blank gives ''."""
    return F.trim(as_column(c))


def title_case(c: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Trim spaces, lower-case, then upper-case the first letter of each word.

    A word starts at the start of the text or right after one of
    ``delimiters``. Spark's ``initcap`` only starts words after a space, so a
    space is inserted after every delimiter, ``initcap`` runs, and exactly
    the inserted spaces are removed again. NULL stays NULL, '' stays ''.
    """
    cls = _char_class(delimiters)
    spaced = F.regexp_replace(F.trim(as_column(c)), "(" + cls + ")", "$1 ")
    return F.regexp_replace(F.initcap(spaced), "(" + cls + ") ", "$1")
