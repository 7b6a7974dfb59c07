"""Column helpers for staging and the sales fact.

Each takes and returns Columns, so they work on any table and compile into
generated code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column

# Value that replaces a missing sale time, and the status codes it is flagged with.
SALES_DATE_SENTINEL = "1200-01-01 00:00:00"
STATUS_ERROR = "Data_Error"
STATUS_VALID = "Valid"

# Raw gender codes (after trimming and upper-casing) and their decoded labels.
GENDER_CODES = {"F": "Female", "M": "Male"}
GENDER_DEFAULT = "N/A"


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; anything else, NULL included, is ``default``."""
    key = F.upper(F.trim(as_column(c)))
    out = None
    for code, label in mapping.items():
        out = F.when(key == F.lit(code), F.lit(label)) if out is None else out.when(key == F.lit(code), F.lit(label))
    dflt = F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def null_if_future(c: Column | str, as_of: dt.datetime | dt.date | str) -> Column:
    """NULL when the value is strictly later than ``as_of``; a date counts as its midnight."""
    col = as_column(c)
    return F.when(col.cast("timestamp_ntz") <= timestamp_literal(as_of), col)


def fill_sentinel(c: Column | str, sentinel: str = SALES_DATE_SENTINEL) -> Column:
    """Replace a NULL timestamp with the sentinel time."""
    return F.coalesce(as_column(c), F.lit(sentinel).cast("timestamp_ntz"))


def null_status(c: Column | str, bad: str = STATUS_ERROR, good: str = STATUS_VALID) -> Column:
    """``bad`` when the raw value is NULL, else ``good``."""
    return F.when(as_column(c).isNull(), F.lit(bad)).otherwise(F.lit(good))


def period_start(c: Column | str, unit: str) -> Column:
    """First instant of the month or year of a zone-less timestamp, still zone-less.

    ``date_trunc`` would return a session-zoned timestamp, so truncate the
    calendar date instead.
    """
    return F.trunc(as_column(c).cast("date"), unit).cast("timestamp_ntz")


def gross_revenue(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity, exact decimal."""
    return as_column(price) * as_column(quantity)


def net_revenue(price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """Price times quantity times (1 - discount), exact and unrounded; NULL if any is NULL."""
    return (as_column(price) * as_column(quantity)) * (F.lit(1) - as_column(discount))


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """First, optional middle initial, last, joined by single spaces.

    NULL first or last name gives NULL; a NULL middle initial is left out; an
    empty one leaves two spaces.
    """
    sp = F.lit(" ")
    return F.concat(as_column(first), sp, F.coalesce(F.concat(as_column(middle), sp), F.lit("")), as_column(last))
