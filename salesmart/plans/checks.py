"""Data-check jobs over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators import check_history as monthly
from salesmart.plans.models import models
from salesmart.sources.tables import new_work_dir, raw_tables


def check_unique_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values found more than once in each staged entity table."""
    return quality.unique_key_report(models(spark, raw_dir))


def check_not_null_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with NULL in a required staged column, one per (row, column)."""
    return quality.not_null_report(models(spark, raw_dir))


def check_non_negative_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with a negative price, shelf life, quantity or discount."""
    return quality.non_negative_report(models(spark, raw_dir))


def check_fact_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose customer, product or salesperson is missing from its dimension."""
    return quality.fact_relationship_report(models(spark, raw_dir)["fct_matches"])


def check_discount_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales rows whose discount lies outside [0, 1]."""
    return quality.discount_range_violations(models(spark, raw_dir)["stg_sales"])


def data_quality_suite(spark: SparkSession, raw_dir: str, report_only: bool = True) -> DataFrame:
    """The 46 declared checks, one report row each; a failure raises unless ``report_only``."""
    report = quality.check_report(models(spark, raw_dir))
    if not report_only:
        quality.enforce(report)
    return report


def check_history(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    """The sales checks as they stood after each month's deliveries, from results stored month by month."""
    store = store or new_work_dir(spark, "check_history")
    monthly.add_deliveries(raw_tables(spark, raw_dir)["sales_records"], models(spark, raw_dir), store)
    return monthly.check_history(spark, store)


def quarantine_bad_sales(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw sales into a clean table and a quarantine table; return every row with its reasons."""
    raw = raw_tables(spark, raw_dir)
    flagged = quality.quarantine_flags(raw["sales_records"], raw["customers"], raw["products"], raw["employees"])
    clean, bad = quality.write_quarantine(flagged, out_dir or new_work_dir(spark, "quarantine_bad_sales"))
    clean = clean.withColumn("reasons", F.array().cast("array<string>")).withColumn("quarantined", F.lit(False))
    return clean.unionByName(bad.withColumn("quarantined", F.lit(True)))


# Checks that hold beyond the built-in ones: codes, references below the fact, and formats.
FURTHER_CHECKS = (
    quality.Check("stg_countries", "CountryCode", quality.UNIQUE),
    quality.Check("fct_sales", "NetRevenue", quality.NON_NEGATIVE),
    quality.Check("stg_cities", "CountryID", quality.RELATIONSHIPS, ("stg_countries", "CountryID")),
    quality.Check("stg_customers", "CityID", quality.RELATIONSHIPS, ("locations", "CityID")),
    quality.Check("stg_products", "CategoryID", quality.RELATIONSHIPS, ("stg_categories", "CategoryID")),
    quality.Check("stg_sales", "Discount", "fraction", rule="Discount BETWEEN 0 AND 1"),
    quality.Check("stg_cities", "Zipcode", "zip_format", rule=r"Zipcode RLIKE '^[0-9]{5}(-[0-9]{4})?\\z'"),
)


def declared_check_suite(
    spark: SparkSession, raw_dir: str, added: Sequence[quality.Check] = FURTHER_CHECKS, report_only: bool = True
) -> DataFrame:
    """The built-in checks and the ``added`` ones, one report row each; a failure raises unless ``report_only``."""
    report = quality.check_report(models(spark, raw_dir), checks=[*quality.declared_checks(), *added])
    if not report_only:
        quality.enforce(report)
    return report
