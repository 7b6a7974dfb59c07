"""Jobs over delivery history: dedup, audits, versioned merges and as-of pricing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import deliveries
from salesmart.schemas import DIMENSION_TABLES
from salesmart.sources.publish import publish_table, read_published
from salesmart.sources.tables import new_work_dir, raw_tables, source


def drop_exact_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales rows with exact copies removed."""
    return deliveries.drop_exact_duplicates(raw_tables(spark, raw_dir)["sales_records"])


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per arrival day of sales files: rows, late rows, largest delay and undated rows."""
    return deliveries.late_arrival_report(raw_tables(spark, raw_dir)["sales_records"])


def redelivery_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales lines delivered more than once and whether the repeats changed them."""
    return deliveries.redelivery_audit(raw_tables(spark, raw_dir)["sales_records"])


def dimension_key_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dimension keys delivered more than once: exact repeats versus conflicting versions."""
    return deliveries.dimension_key_conflicts(raw_tables(spark, raw_dir), DIMENSION_TABLES)


def upsert_sales_by_key(
    spark: SparkSession, raw_dir: str, cut: dt.date = dt.date(2025, 1, 1), out_dir: str | None = None
) -> DataFrame:
    """Apply sales arriving from ``cut`` on as changes by SalesID to those before; write the merge."""
    sales = raw_tables(spark, raw_dir)["sales_records"]
    before, after = deliveries.split_by_arrival(sales, cut)
    current = deliveries.latest_versions(before)
    changes = deliveries.latest_versions(after)
    merged = deliveries.upsert_by_key(current, changes, "SalesID")
    target = out_dir or new_work_dir(spark, "upsert_sales_by_key")
    publish_table(merged, target)
    return read_published(spark, target)


def product_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product versions with the period each was current."""
    return deliveries.product_price_history(source(spark, raw_dir, "products"))


def revenue_at_sale_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net revenue of each dated sales line at the price in effect when it was sold."""
    raw = raw_tables(spark, raw_dir)
    return deliveries.prices_at_sale(raw["sales_records"], raw["products"])


def price_change_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: revenue at the price in effect when sold against revenue at today's price."""
    raw = raw_tables(spark, raw_dir)
    return deliveries.price_change_impact(raw["sales_records"], raw["products"])
