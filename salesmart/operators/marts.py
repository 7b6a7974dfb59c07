"""Marts: locations, the three dimensions and the wide sales fact.

All joins are single-column equi-joins written in the model order, with the
sales lines always on the streamed (left) side. Spark's static estimate of a
dimension built from a join is the product of its inputs' sizes, so it
would never broadcast one; instead each dimension side is measured (bytes
of its projected columns) and broadcast only when that measured size is
under ``max_broadcast_bytes``. A larger dimension is joined by sort-merge,
where AQE's skew handling splits the partitions of hot keys (a product with
a tenth of all lines, the walk-in customer, NULL keys).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import full_name, gross_revenue, net_revenue, period_start
from salesmart.operators.staging import staging_builders

LOCATION_COLUMNS = ("CityID", "CityName", "CountryID", "CountryName", "CountryCode", "Zipcode")

FACT_COLUMNS = (
    "SalesID",
    "TransactionNumber",
    "SalesDate",
    "SalesMonth",
    "SalesYear",
    "Quantity",
    "Discount",
    "NetRevenue",
    "GrossRevenue",
    "SalesDate_Status",
    "ProductID",
    "ProductName",
    "UnitPrice",
    "ProductClass",
    "CategoryName",
    "Resistant",
    "IsAllergic",
    "VitalityDays",
    "ProductLastModified",
    "CustomerID",
    "CustomerFullName",
    "MarketCity",
    "MarketCountry",
    "SalesPersonID",
    "SalesPersonFullName",
    "SalesPersonCity",
    "SalesPersonCountry",
    "SalesPersonBirthDate",
    "SalesPersonGender",
    "SalesPersonHireDate",
)

# Largest measured dimension side (bytes) that the fact joins by broadcast.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Bytes of one row: text by its UTF-8 length, every other value as 8 bytes, plus 16 of overhead."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    return (sum(parts[1:], parts[0]) if parts else F.lit(0)) + F.lit(16)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s values, summed where the rows are."""
    return int(df.agg(F.sum(_row_bytes(df).cast("long"))).first()[0] or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the measured size of ``df`` is at most ``max_bytes``; 0 allows no broadcast."""
    return max_bytes > 0 and measured_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size is at most ``max_bytes``; else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


# Marker columns that are NULL exactly when a fact row found no dimension row.
MATCH_COLUMNS = {"customer": "_customer_found", "product": "_product_found", "salesperson": "_salesperson_found"}


def locations(stg_cities: DataFrame, stg_countries: DataFrame) -> DataFrame:
    """Cities inner join countries: a city whose country is NULL or unknown drops out."""
    ci = stg_cities.alias("ci")
    co = stg_countries.alias("co")
    return ci.join(co, F.col("ci.CountryID") == F.col("co.CountryID"), "inner").select(
        F.col("ci.CityID").alias("CityID"),
        F.col("ci.CityName").alias("CityName"),
        F.col("co.CountryID").alias("CountryID"),
        F.col("co.CountryName").alias("CountryName"),
        F.col("co.CountryCode").alias("CountryCode"),
        F.col("ci.Zipcode").alias("Zipcode"),
    )


def _with_location(people: DataFrame, locs: DataFrame, person_columns: tuple[str, ...]) -> DataFrame:
    p = people.alias("p")
    loc = locs.alias("l")
    return p.join(loc, F.col("p.CityID") == F.col("l.CityID"), "left").select(
        *[F.col(f"p.{c}").alias(c) for c in person_columns],
        *[F.col(f"l.{c}").alias(c) for c in ("CityName", "CountryName", "CountryCode", "Zipcode")],
    )


def dim_customers(stg_customers: DataFrame, locs: DataFrame) -> DataFrame:
    """Customers left join locations on CityID; an unknown location gives NULL place columns."""
    return _with_location(stg_customers, locs, ("CustomerID", "FirstName", "MiddleInitial", "LastName", "Address"))


def dim_employees(stg_employees: DataFrame, locs: DataFrame) -> DataFrame:
    """Salespeople left join locations on CityID; an unknown location gives NULL place columns."""
    return _with_location(
        stg_employees,
        locs,
        ("EmployeeID", "FirstName", "MiddleInitial", "LastName", "BirthDate", "Gender", "HireDate"),
    )


def dim_products(stg_products: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Products left join categories; CategoryID comes from the category side, so it is NULL when unmatched."""
    p = stg_products.alias("p")
    c = stg_categories.alias("c")
    return p.join(c, F.col("p.CategoryID") == F.col("c.CategoryID"), "left").select(
        F.col("p.ProductID").alias("ProductID"),
        F.col("p.ProductName").alias("ProductName"),
        F.col("c.CategoryID").alias("CategoryID"),
        F.col("c.CategoryName").alias("CategoryName"),
        *[F.col(f"p.{x}").alias(x) for x in ("Price", "Class", "ModifyDate", "Resistant", "IsAllergic", "VitalityDays")],
    )


def _customer_side(dim: DataFrame) -> DataFrame:
    return dim.select(
        F.col("CustomerID").alias("_customer_key"),
        full_name("FirstName", "MiddleInitial", "LastName").alias("CustomerFullName"),
        F.col("CityName").alias("MarketCity"),
        F.col("CountryName").alias("MarketCountry"),
        F.lit(True).alias(MATCH_COLUMNS["customer"]),
    )


def _product_side(dim: DataFrame) -> DataFrame:
    return dim.select(
        F.col("ProductID").alias("_product_key"),
        "ProductName",
        F.col("Price").alias("UnitPrice"),
        F.col("Class").alias("ProductClass"),
        "CategoryName",
        "Resistant",
        "IsAllergic",
        "VitalityDays",
        F.col("ModifyDate").alias("ProductLastModified"),
        F.lit(True).alias(MATCH_COLUMNS["product"]),
    )


def _employee_side(dim: DataFrame) -> DataFrame:
    return dim.select(
        F.col("EmployeeID").alias("_employee_key"),
        full_name("FirstName", "MiddleInitial", "LastName").alias("SalesPersonFullName"),
        F.col("CityName").alias("SalesPersonCity"),
        F.col("CountryName").alias("SalesPersonCountry"),
        F.col("BirthDate").alias("SalesPersonBirthDate"),
        F.col("Gender").alias("SalesPersonGender"),
        F.col("HireDate").alias("SalesPersonHireDate"),
        F.lit(True).alias(MATCH_COLUMNS["salesperson"]),
    )


def fact_with_matches(
    stg_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    extra_sales_columns: tuple[str, ...] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    lay_out: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The sales fact plus one marker per dimension that is NULL when no row matched.

    The markers let the relationship checks run on the fact in the same pass
    instead of joining the fact to each dimension a second time.
    ``extra_sales_columns`` carries further staged-sales columns through.
    Each dimension side is broadcast only if its measured size is at most
    ``max_broadcast_bytes`` (0 turns broadcasting off).

    Broadcast joins come last and leave each line in its task and place, so
    lines that are laid out for a write before the join need no shuffle of
    the wide fact rows. If a larger dimension has moved the lines, ``lay_out``
    is called to lay them out again.
    """
    sides = (
        ("CustomerID", "_customer_key", _customer_side(customers)),
        ("ProductID", "_product_key", _product_side(products)),
        ("SalesPersonID", "_employee_key", _employee_side(employees)),
    )
    small = [fits_broadcast(side, max_broadcast_bytes) for _, _, side in sides]
    joined = stg_sales
    for (column, key, side), fits in zip(sides, small):
        if not fits:
            joined = joined.join(side, F.col(column) == F.col(key), "left")
    if lay_out and not all(small):
        joined = lay_out(joined)
    for (column, key, side), fits in zip(sides, small):
        if fits:
            joined = joined.join(F.broadcast(side), F.col(column) == F.col(key), "left")
    derived = {
        "SalesMonth": period_start("SalesDate", "month"),
        "SalesYear": period_start("SalesDate", "year"),
        "NetRevenue": net_revenue("UnitPrice", "Quantity", "Discount"),
        "GrossRevenue": gross_revenue("UnitPrice", "Quantity"),
    }
    cols = [derived[name].alias(name) if name in derived else F.col(name) for name in FACT_COLUMNS]
    cols += [F.col(m) for m in MATCH_COLUMNS.values()]
    cols += [F.col(x) for x in extra_sales_columns]
    return joined.select(*cols)


def fct_sales(stg_sales: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """Every staged sales line with product, customer and salesperson attributes, periods and revenue.

    Keys come from the sales side, so orphan lines stay with NULL attributes;
    a dimension key delivered twice multiplies the line.
    """
    return fact_with_matches(stg_sales, customers, products, employees).select(*FACT_COLUMNS)


class Models(Mapping):
    """Models by name, each built when it is first asked for."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_models(raw, as_of: dt.datetime | dt.date | str | None = None) -> Models:
    """Staged tables, locations, the three dimensions and the fact from raw tables.

    ``raw`` maps raw table names to DataFrames. ``as_of`` is read once for the
    whole build.
    """
    built = Models(
        staging_builders(raw, as_of)
        | {
            "locations": lambda: locations(built["stg_cities"], built["stg_countries"]),
            "dim_customers": lambda: dim_customers(built["stg_customers"], built["locations"]),
            "dim_employees": lambda: dim_employees(built["stg_employees"], built["locations"]),
            "dim_products": lambda: dim_products(built["stg_products"], built["stg_categories"]),
            "fct_matches": lambda: fact_with_matches(
                built["stg_sales"], built["dim_customers"], built["dim_products"], built["dim_employees"]
            ),
            "fct_sales": lambda: built["fct_matches"].select(*FACT_COLUMNS),
        }
    )
    return built
