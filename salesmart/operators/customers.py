"""One row per customer: a profile for marketing and service, and a forecast of purchases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import full_name
from salesmart.operators.reports import valid
from salesmart.sources.tables import stored


def customer_profile(customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Every customer who is registered or has bought: who they are, where they live, how they buy, what they are worth.

    ``customers`` is the customer dimension. A customer with several rows
    there gets the greatest value of each text. Ties of ``top_category`` and
    ``main_salesperson`` go to the smaller value. Rows without a CustomerID
    are left out.
    """
    registered = customers.filter("CustomerID IS NOT NULL").groupBy("CustomerID").agg(
        F.lit(True).alias("registered"),
        F.max(full_name("FirstName", "MiddleInitial", "LastName")).alias("CustomerFullName"),
        F.max("CityName").alias("CityName"), F.max("CountryName").alias("CountryName"),
    )
    # The few columns that are read three times below; the fact itself is built once.
    lines = stored(fct.filter("CustomerID IS NOT NULL").select(
        "CustomerID", "TransactionNumber", "Quantity", "NetRevenue", "CategoryName", "SalesPersonID", "SalesDate",
        "SalesMonth", "SalesDate_Status",
    ))
    dated = F.col("SalesDate_Status") == "Valid"
    bought = lines.groupBy("CustomerID").agg(
        F.min(F.when(dated, F.col("SalesDate").cast("date"))).alias("first_sale"),
        F.max(F.when(dated, F.col("SalesDate").cast("date"))).alias("last_sale"),
        F.count_distinct(F.when(dated, F.col("SalesMonth"))).alias("active_months"),
        F.count_distinct("TransactionNumber").alias("invoices"),
        F.sum("Quantity").alias("units"), F.sum("NetRevenue").alias("revenue"),
    )
    categories = (
        lines.filter("CategoryName IS NOT NULL").groupBy("CustomerID", "CategoryName")
        .agg(F.sum("NetRevenue").alias("n")).filter("n IS NOT NULL").groupBy("CustomerID")
        .agg(F.min(F.struct(-F.col("n"), "CategoryName"))["CategoryName"].alias("top_category"))
    )
    salespeople = (
        lines.filter("SalesPersonID IS NOT NULL").groupBy("CustomerID", "SalesPersonID")
        .agg(F.count_distinct("TransactionNumber").alias("n")).groupBy("CustomerID")
        .agg(F.min(F.struct(-F.col("n"), "SalesPersonID"))["SalesPersonID"].alias("main_salesperson"))
    )
    none = F.lit(0).cast("long")
    return (
        registered.join(bought, "CustomerID", "full").join(categories, "CustomerID", "left")
        .join(salespeople, "CustomerID", "left")
        .select(
            "CustomerID", F.coalesce("registered", F.lit(False)).alias("registered"), "CustomerFullName", "CityName",
            "CountryName", "first_sale", "last_sale", F.coalesce("active_months", none).alias("active_months"),
            F.coalesce("invoices", none).alias("invoices"), "units", "revenue", "top_category", "main_salesperson",
        )
    )


def purchase_forecast(
    fct: DataFrame, start: dt.date, days: int = 91, half_life: float = 365, prior_days: float = 45
) -> DataFrame:
    """(CustomerID, expected_invoices): how many invoices each earlier customer is expected to have from ``start`` on.

    A customer's rate is that of their invoices so far, where one that is
    ``half_life`` days old counts half. It is drawn towards the average of all
    customers as if each had been seen buying at that average for another
    ``prior_days`` days, which matters most where there are few invoices.
    Sales on or after ``start`` are not read.
    """
    past = valid(fct).filter((F.col("SalesDate") < F.lit(start)) & F.col("CustomerID").isNotNull())
    age = F.datediff(F.lit(start), F.max("SalesDate"))
    invoices = past.groupBy("CustomerID", "TransactionNumber").agg(
        F.when(F.col("TransactionNumber").isNotNull(), F.pow(F.lit(0.5), age / half_life)).alias("weight"),
        F.datediff(F.lit(start), F.min("SalesDate")).alias("age"),
    )
    customers = stored(invoices.groupBy("CustomerID").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"), F.max("age").alias("age")
    ))
    seen = customers.agg(F.avg("weight").alias("weight"), F.max("age").alias("age")).first()
    # The days since the first sale, weighted as the invoices are.
    period = half_life / math.log(2) * (1 - 0.5 ** ((seen["age"] or 1) / half_life))
    average = (seen["weight"] or 0.0) / period
    rate = (F.col("weight") + average * prior_days) / (period + prior_days)
    return customers.select("CustomerID", (rate * days).alias("expected_invoices"))
