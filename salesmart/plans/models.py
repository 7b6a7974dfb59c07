"""Jobs that read a folder of raw tables and return one model.

Each function takes the session and the folder holding the raw Parquet
tables (``<raw_dir>/<table>.parquet``) and returns a lazy DataFrame. The
employee run time is pinned by ``as_of`` so that repeated runs agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts, staging
from salesmart.sources.tables import raw_tables

# Run time used when a job is not given one: a fixed instant, so the
# staged birth dates of every job in a run agree.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def models(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> marts.Models:
    """Every staged table, locations, the dimensions and the fact over ``raw_dir``."""
    return marts.build_models(raw_tables(spark, raw_dir), as_of)


def fact(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return models(spark, raw_dir, as_of)["fct_sales"]


def stg_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_categories(raw_tables(spark, raw_dir)["categories"])


def stg_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_cities(raw_tables(spark, raw_dir)["cities"])


def stg_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_countries(raw_tables(spark, raw_dir)["countries"])


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_customers(raw_tables(spark, raw_dir)["customers"])


def stg_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_employees(raw_tables(spark, raw_dir)["employees"], DEFAULT_AS_OF)


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_products(raw_tables(spark, raw_dir)["products"])


def stg_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_sales(raw_tables(spark, raw_dir)["sales_records"])


def locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models(spark, raw_dir)["locations"]


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models(spark, raw_dir)["dim_customers"]


def dim_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models(spark, raw_dir)["dim_employees"]


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models(spark, raw_dir)["dim_products"]


def fct_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fact(spark, raw_dir)
