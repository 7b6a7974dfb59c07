"""The customer profile, the purchase forecast and the erasure of customers. All people here are made up."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import erasure
from salesmart.operators.customers import customer_profile, purchase_forecast
from salesmart.plans.customers import customer_purchase_forecast
from salesmart.plans.models import fact, models

FACT = (
    "CustomerID long, TransactionNumber string, SalesDate timestamp_ntz, SalesMonth timestamp_ntz, "
    "SalesDate_Status string, Quantity int, NetRevenue decimal(35,6), CategoryName string, SalesPersonID long"
)


def line(customer, invoice, day, quantity=1, revenue="1", category="Tea", person=5):
    date = dt.datetime.fromisoformat(day) if day else dt.datetime(1200, 1, 1)
    money = None if revenue is None else Decimal(revenue)
    status = "Valid" if day else "Data_Error"
    return customer, invoice, date, date.replace(day=1, hour=0), status, quantity, money, category, person


def test_profile_of_each_customer(spark):
    dim = spark.createDataFrame(
        [
            (1, "Ada", "B", "Moss", "Lyon", "France"), (1, "Ada", "C", "Moss", None, "France"),
            (2, "Bo", None, "Reed", None, None), (None, "No", None, "Key", "Rome", "Italy"),
        ],
        "CustomerID long, FirstName string, MiddleInitial string, LastName string, CityName string, CountryName string",
    )
    fct = spark.createDataFrame(
        [
            line(1, "a", "2024-01-31T23:00", 2, "10", "Tea", 7), line(1, "a", "2024-01-31T23:00", 1, "5", "Rice", 7),
            line(1, "b", "2024-03-01", 4, "5", "Rice", 6), line(1, None, None, None, None, "Soap", 6),
            line(9, None, None, 3, None, None, None), line(None, "c", "2024-01-01"),
        ],
        FACT,
    )
    got = {r.CustomerID: tuple(r)[1:] for r in customer_profile(dim, fct).collect()}
    assert got == {
        # Rice and Tea earn the same, and each salesperson has one invoice: the smaller value wins.
        1: (True, "Ada C Moss", "Lyon", "France", dt.date(2024, 1, 31), dt.date(2024, 3, 1), 2, 2, 7, Decimal(20),
            "Rice", 6),
        2: (True, "Bo Reed", None, None, None, None, 0, 0, None, None, None, None),
        9: (False, None, None, None, None, None, 0, 0, 3, None, None, None),
    }


def test_forecast_of_made_up_customers(spark):
    often = [line(1, f"a{i}", f"2024-{i:02}-15") for i in range(1, 13)]
    rows = [*often, often[0], line(2, "b", "2024-01-10"), line(3, None, "2024-12-01"), line(None, "n", "2024-12-01")]
    start = dt.date(2025, 1, 1)
    got = {r.CustomerID: r.expected_invoices for r in purchase_forecast(spark.createDataFrame(rows, FACT), start).collect()}
    assert set(got) == {1, 2, 3} and 2 < got[1] < 4 and 0 < got[3] < got[2] < 1
    later = [*rows, line(2, "x", "2025-01-01"), line(8, "y", "2025-02-01")]
    again = purchase_forecast(spark.createDataFrame(later, FACT), start).collect()
    assert {r.CustomerID: r.expected_invoices for r in again} == got
    assert purchase_forecast(spark.createDataFrame([], FACT), start).collect() == []


def test_forecast_beats_repeating_the_last_quarter(spark, sf001):
    def invoices(first, last):
        dated = fact(spark, sf001).filter(F.col("SalesDate").between(F.lit(first), F.lit(last)))
        rows = dated.groupBy("CustomerID").agg(F.count_distinct("TransactionNumber").alias("n")).collect()
        return {r.CustomerID: r.n for r in rows}

    got = customer_purchase_forecast(spark, sf001).collect()
    before = invoices(dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 31, 23, 59, 59))
    actual = invoices(dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 30, 23, 59, 59))
    error = sum(abs(r.expected_invoices - actual.get(r.CustomerID, 0)) for r in got)
    assert error <= 0.9 * sum(abs(before.get(r.CustomerID, 0) - actual.get(r.CustomerID, 0)) for r in got)


def files_below(folder: str) -> set[str]:
    return {os.path.join(root, f) for root, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}
