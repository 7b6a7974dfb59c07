"""Report jobs: build the sales fact from a raw-table folder and summarise it.

In the daily run the fact is a stored table and reports read it; these
jobs derive it lazily from the raw tables instead, so Catalyst prunes every
column a report does not use and pushes its filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts, reports
from salesmart.plans.models import fact, models
from salesmart.sources.tables import raw_tables, source


def monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_trend(fact(spark, raw_dir))


def yearly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.yearly_trend(fact(spark, raw_dir))


def basket_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.basket_metrics(fact(spark, raw_dir))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_segments(fact(spark, raw_dir))


def volume_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.volume_correlation(fact(spark, raw_dir))


def discount_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.discount_rate(fact(spark, raw_dir))


def date_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.date_quality(fact(spark, raw_dir))


def class_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.class_performance(fact(spark, raw_dir))


def category_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_ranking(fact(spark, raw_dir))


def special_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.special_groups(fact(spark, raw_dir), source(spark, raw_dir, "sales_records").count())


def replacement_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.replacement_demand(fact(spark, raw_dir))


def market_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.market_geography(fact(spark, raw_dir), source(spark, raw_dir, "sales_records").count())


def salesforce_regional(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.salesforce_regional(fact(spark, raw_dir))


def salesforce_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.salesforce_profile(fact(spark, raw_dir))


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rfm_scores(fact(spark, raw_dir))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.cohort_retention(fact(spark, raw_dir))


def new_vs_returning_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.new_vs_returning_monthly(fact(spark, raw_dir))


def repeat_purchase_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_purchase_gap(fact(spark, raw_dir))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_per_category(fact(spark, raw_dir))


def salesperson_monthly_leaderboard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.salesperson_monthly_leaderboard(fact(spark, raw_dir))


def rolling_7day_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rolling_7day_revenue(fact(spark, raw_dir))


def category_yoy_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_yoy_growth(fact(spark, raw_dir))


def weekday_hour_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(fact(spark, raw_dir))


def city_customer_penetration(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = models(spark, raw_dir)
    return reports.city_customer_penetration(m["dim_customers"], m["fct_sales"])


def category_share_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_share_by_country(fact(spark, raw_dir))


def unsold_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = models(spark, raw_dir)
    return reports.unsold_products(m["dim_products"], raw_tables(spark, raw_dir)["sales_records"])


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = models(spark, raw_dir)
    with_total = marts.fact_with_matches(
        m["stg_sales"], m["dim_customers"], m["dim_products"], m["dim_employees"], extra_sales_columns=("TotalPrice",)
    )
    return reports.revenue_reconciliation(with_total)


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.basket_size_distribution(fact(spark, raw_dir))
