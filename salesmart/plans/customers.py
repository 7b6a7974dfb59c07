"""Jobs about customers over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import customers
from salesmart.plans.models import fact, models


def customer_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row for each customer who is registered or has bought."""
    m = models(spark, raw_dir)
    return customers.customer_profile(m["dim_customers"], m["fct_sales"])


def customer_purchase_forecast(
    spark: SparkSession, raw_dir: str, start: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """The invoices expected from each customer in the 91 days from ``start``, to win them back or reward them."""
    return customers.purchase_forecast(fact(spark, raw_dir), start)
