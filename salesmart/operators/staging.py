"""Staging: one cleaning projection per raw table.

Every function keeps every row (repeats and NULL keys included); they only
rewrite columns, so each is a single ``select`` that Catalyst fuses with
whatever reads it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.functions import (
    decode_codes,
    fill_sentinel,
    null_if_future,
    null_status,
    title_case,
    trim_text,
)
from salesmart.functions.columns import GENDER_CODES, GENDER_DEFAULT


def stg_categories(raw: DataFrame) -> DataFrame:
    """Title-case the category name."""
    return raw.select("CategoryID", title_case("CategoryName").alias("CategoryName"))


def stg_cities(raw: DataFrame) -> DataFrame:
    """Title-case the city name; trim the zip code, keeping leading zeros."""
    return raw.select(
        "CityID",
        title_case("CityName").alias("CityName"),
        trim_text("Zipcode").alias("Zipcode"),
        "CountryID",
    )


def stg_countries(raw: DataFrame) -> DataFrame:
    """Title-case the country name; trim the code, keeping its case."""
    return raw.select(
        "CountryID",
        title_case("CountryName").alias("CountryName"),
        trim_text("CountryCode").alias("CountryCode"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Title-case first and last names; only trim the middle initial and address."""
    return raw.select(
        "CustomerID",
        title_case("FirstName").alias("FirstName"),
        trim_text("MiddleInitial").alias("MiddleInitial"),
        title_case("LastName").alias("LastName"),
        "CityID",
        trim_text("Address").alias("Address"),
    )


def resolve_as_of(as_of: dt.datetime | dt.date | str | None) -> dt.datetime | dt.date | str:
    """The run time used to judge future dates: given, or now (read once)."""
    return dt.datetime.now().replace(microsecond=0) if as_of is None else as_of


def stg_employees(raw: DataFrame, as_of: dt.datetime | dt.date | str | None = None) -> DataFrame:
    """Names as for customers; NULL a birth date later than ``as_of``; decode gender codes."""
    as_of = resolve_as_of(as_of)
    return raw.select(
        "EmployeeID",
        title_case("FirstName").alias("FirstName"),
        trim_text("MiddleInitial").alias("MiddleInitial"),
        title_case("LastName").alias("LastName"),
        null_if_future("BirthDate", as_of).alias("BirthDate"),
        decode_codes("Gender", GENDER_CODES, GENDER_DEFAULT).alias("Gender"),
        "CityID",
        "HireDate",
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Title-case name, class and the two flag texts; other values pass through."""
    return raw.select(
        "ProductID",
        title_case("ProductName").alias("ProductName"),
        "Price",
        "CategoryID",
        title_case("Class").alias("Class"),
        "ModifyDate",
        title_case("Resistant").alias("Resistant"),
        title_case("IsAllergic").alias("IsAllergic"),
        "VitalityDays",
    )


STG_SALES_COLUMNS = (
    "SalesID",
    "SalesPersonID",
    "CustomerID",
    "ProductID",
    "Quantity",
    "Discount",
    "TotalPrice",
    "SalesDate",
    "SalesDate_Status",
    "TransactionNumber",
)


def stg_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill a missing sale time with the sentinel and flag it; the landing file is not carried.

    ``keep`` names further raw columns to carry after the staged ones.
    """
    return raw.select(
        "SalesID",
        "SalesPersonID",
        "CustomerID",
        "ProductID",
        "Quantity",
        "Discount",
        "TotalPrice",
        fill_sentinel("SalesDate").alias("SalesDate"),
        null_status("SalesDate").alias("SalesDate_Status"),
        "TransactionNumber",
        *keep,
    )


def staging_builders(raw, as_of=None) -> dict[str, Callable[[], DataFrame]]:
    """For each staged table's name, a function that builds it from a mapping of raw tables."""
    as_of = resolve_as_of(as_of)
    return {
        "stg_countries": lambda: stg_countries(raw["countries"]),
        "stg_cities": lambda: stg_cities(raw["cities"]),
        "stg_categories": lambda: stg_categories(raw["categories"]),
        "stg_products": lambda: stg_products(raw["products"]),
        "stg_customers": lambda: stg_customers(raw["customers"]),
        "stg_employees": lambda: stg_employees(raw["employees"], as_of),
        "stg_sales": lambda: stg_sales(raw["sales_records"]),
    }


def stage_all(raw, as_of=None) -> dict[str, DataFrame]:
    """All seven staged tables from a mapping of raw tables, keyed by model name."""
    return {name: build() for name, build in staging_builders(raw, as_of).items()}
