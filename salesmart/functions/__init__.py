"""Column expressions shared by staging, the marts and the reports."""

from salesmart.functions.columns import (
    decode_codes,
    fill_sentinel,
    full_name,
    gross_revenue,
    net_revenue,
    null_if_future,
    null_status,
    period_start,
    timestamp_literal,
)
from salesmart.functions.text import title_case, trim_text

__all__ = [
    "decode_codes",
    "fill_sentinel",
    "full_name",
    "gross_revenue",
    "net_revenue",
    "null_if_future",
    "null_status",
    "period_start",
    "timestamp_literal",
    "title_case",
    "trim_text",
]
