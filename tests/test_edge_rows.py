"""Hand-built edge rows with outputs worked out by hand."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import marts, quality

D = decimal.Decimal
T0 = dt.datetime(2018, 1, 1)


@pytest.fixture(scope="module")
def edge(spark):
    raw = {
        "countries": spark.createDataFrame([(1, " viet NAM ", " VN "), (2, "guinea-bissau", "gw")], schemas.COUNTRIES),
        "cities": spark.createDataFrame(
            [(10, "HO CHI MINH", " 00700 ", 1), (11, "bissau", "1000", 2), (12, "nowhere", "9", 99)], schemas.CITIES
        ),
        "categories": spark.createDataFrame([(1, " dairy ")], schemas.CATEGORIES),
        "products": spark.createDataFrame(
            [
                (100, " whole-milk ", D("10.5"), 1, "LOW", T0, "weak", "TRUE", 7),
                (101, "salt", D("-1"), 9, "high", T0, "durable", "unknown", None),
            ],
            schemas.PRODUCTS,
        ),
        "customers": spark.createDataFrame(
            [
                (1, " anne-marie ", "J", "o'BRIEN", 10, " 1 main st "),
                (2, "bo", None, "LI", 12, "x"),
                (3, "cy", " ", "day", 11, "y"),
                (4, "di", "q", None, 10, "z"),
            ],
            schemas.CUSTOMERS,
        ),
        "employees": spark.createDataFrame(
            [
                (1, "eve", None, "ng", dt.date(1980, 1, 1), " f ", 10, T0),
                (2, "al", "B", "roy", dt.date(2200, 1, 1), "Male", 11, T0),
            ],
            schemas.EMPLOYEES,
        ),
        "sales_records": spark.createDataFrame(
            [
                (1, 1, 1, 100, 3, D("0.10"), D("0"), dt.datetime(2018, 2, 15, 10, 30), "T1", "f"),
                (2, 2, 2, 100, 2, None, D("0"), None, "T2", "f"),
                (3, 1, 3, 999, 1, D("0.00"), D("0"), dt.datetime(2018, 12, 31, 23, 59, 59), "T3", "f"),
                (4, 1, 4, 100, -1, D("0.00"), D("0"), T0, "T4", "f"),
                (4, 9, 77, 100, 1, D("1.50"), D("0"), T0, "T5", "f"),
            ],
            schemas.SALES,
        ),
    }
    return marts.build_models(raw, dt.datetime(2026, 1, 1))


def test_locations_and_dimensions(edge):
    locs = {r.CityID: r for r in edge["locations"].collect()}
    assert set(locs) == {10, 11}
    assert locs[10].Zipcode == "00700" and locs[10].CountryName == "Viet Nam" and locs[10].CountryCode == "VN"
    assert locs[11].CountryCode == "gw" and locs[11].CountryName == "Guinea-Bissau"
    cust = {r.CustomerID: r for r in edge["dim_customers"].collect()}
    assert cust[2].CityName is None and cust[2].Zipcode is None
    assert cust[1].FirstName == "Anne-Marie" and cust[1].LastName == "O'brien"
    emp = {r.EmployeeID: r for r in edge["dim_employees"].collect()}
    assert emp[1].Gender == "Female" and emp[2].BirthDate is None and emp[2].Gender == "N/A"
    prod = {r.ProductID: r for r in edge["dim_products"].collect()}
    assert prod[100].ProductName == "Whole-Milk" and prod[100].CategoryName == "Dairy" and prod[100].IsAllergic == "True"
    assert prod[101].CategoryID is None


def test_fact_rows(edge):
    got = {
        r.TransactionNumber: (
            r.SalesMonth,
            r.SalesDate_Status,
            r.GrossRevenue,
            r.NetRevenue,
            r.CustomerFullName,
            r.MarketCity,
            r.SalesPersonFullName,
        )
        for r in edge["fct_sales"].collect()
    }
    assert got == {
        "T1": (dt.datetime(2018, 2, 1), "Valid", D("31.5000"), D("28.350000"), "Anne-Marie J O'brien", "Ho Chi Minh", "Eve Ng"),
        "T2": (dt.datetime(1200, 1, 1), "Data_Error", D("21.0000"), None, "Bo Li", None, "Al B Roy"),
        "T3": (dt.datetime(2018, 12, 1), "Valid", None, None, "Cy  Day", "Bissau", "Eve Ng"),
        "T4": (T0, "Valid", D("-10.5000"), D("-10.500000"), None, "Ho Chi Minh", "Eve Ng"),
        "T5": (T0, "Valid", D("10.5000"), D("-5.250000"), None, None, None),
    }


def test_exactly_eight_checks_fail(edge):
    failed = {
        (r.model, r.column_name, r.check_name): r.failures
        for r in quality.check_report(edge).collect()
        if not r.passed
    }
    assert failed == {
        ("stg_products", "Price", "non_negative"): 1,
        ("stg_sales", "SalesID", "unique"): 1,
        ("stg_sales", "Quantity", "non_negative"): 1,
        ("fct_sales", "SalesID", "unique"): 1,
        ("fct_sales", "UnitPrice", "not_null"): 1,
        ("fct_sales", "CustomerID", "relationships"): 1,
        ("fct_sales", "ProductID", "relationships"): 1,
        ("fct_sales", "SalesPersonID", "relationships"): 1,
    }


def test_staging_keeps_every_row(edge, spark):
    for name in ("stg_countries", "stg_cities", "stg_categories", "stg_products", "stg_customers", "stg_employees"):
        assert edge[name].count() > 0
    assert edge["stg_sales"].count() == 5
    assert edge["fct_sales"].count() == 5
    assert edge["stg_sales"].filter(F.col("SalesDate_Status") == "Data_Error").count() == 1
