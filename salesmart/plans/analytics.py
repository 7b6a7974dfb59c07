"""Analytics jobs: approximate summaries, basket mining, forecasting and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import active_customers, approx, baskets, forecast, segmentation
from salesmart.plans.models import fact
from salesmart.sources.tables import new_work_dir, raw_tables


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products holding at least 1% of all sales lines, with their counts."""
    return approx.heavy_hitters(raw_tables(spark, raw_dir)["sales_records"], "ProductID", min_share=0.01)


def approx_distinct_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_distinct_customers_monthly(fact(spark, raw_dir))


def active_customers_rolling(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct customers of each day and of the 28 and 365 days up to it, from stored daily summaries."""
    summaries = active_customers.add_sales(fact(spark, raw_dir), new_work_dir(spark, "active_customers"))
    return active_customers.active_customers(summaries)


def approx_basket_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value per month."""
    return approx.basket_value_quantiles(fact(spark, raw_dir))


def product_pair_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least five baskets, with support, confidence and lift."""
    return baskets.pair_affinity(raw_tables(spark, raw_dir)["sales_records"], min_count=5)


def frequent_itemsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product set found in at least 0.1% of baskets."""
    return baskets.frequent_itemsets(raw_tables(spark, raw_dir)["sales_records"], min_support=0.001)


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly units per category for January to June 2025, from sales up to December 2024."""
    return forecast.category_demand_forecast(fact(spark, raw_dir))


def customer_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four customer clusters over standardized recency, frequency and spend."""
    return segmentation.customer_clusters(fact(spark, raw_dir))
