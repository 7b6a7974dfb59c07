"""Raw table schemas and the landing-folder manifest.

Column names keep the upstream CamelCase spelling. Keys are BIGINT, money is
DECIMAL(18,4), the discount is a DECIMAL(4,2) fraction and times are
zone-less timestamps (TIMESTAMP_NTZ), so no session time zone ever shifts a
value.
"""

from __future__ import annotations

from pyspark.sql import types as T

COUNTRIES = T.StructType(
    [
        T.StructField("CountryID", T.LongType()),
        T.StructField("CountryName", T.StringType()),
        T.StructField("CountryCode", T.StringType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("CityID", T.LongType()),
        T.StructField("CityName", T.StringType()),
        T.StructField("Zipcode", T.StringType()),
        T.StructField("CountryID", T.LongType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("CategoryID", T.LongType()),
        T.StructField("CategoryName", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("ProductID", T.LongType()),
        T.StructField("ProductName", T.StringType()),
        T.StructField("Price", T.DecimalType(18, 4)),
        T.StructField("CategoryID", T.LongType()),
        T.StructField("Class", T.StringType()),
        T.StructField("ModifyDate", T.TimestampNTZType()),
        T.StructField("Resistant", T.StringType()),
        T.StructField("IsAllergic", T.StringType()),
        T.StructField("VitalityDays", T.IntegerType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("MiddleInitial", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("CityID", T.LongType()),
        T.StructField("Address", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("MiddleInitial", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("BirthDate", T.DateType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("CityID", T.LongType()),
        T.StructField("HireDate", T.TimestampNTZType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("SalesID", T.LongType()),
        T.StructField("SalesPersonID", T.LongType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Discount", T.DecimalType(4, 2)),
        T.StructField("TotalPrice", T.DecimalType(18, 4)),
        T.StructField("SalesDate", T.TimestampNTZType()),
        T.StructField("TransactionNumber", T.StringType()),
        T.StructField("LandingFile", T.StringType()),
    ]
)

ROSTER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw table name -> schema.
RAW_TABLES: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "cities": CITIES,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "sales_records": SALES,
}

# Landing folder of each entity -> raw table it loads into.
ENTITY_FOLDERS: dict[str, str] = {
    "countries": "countries",
    "cities": "cities",
    "categories": "categories",
    "products": "products",
    "customers": "customers",
    "employees": "employees",
    "sales": "sales_records",
}

# First column of each raw entity table: its declared key.
KEYS: dict[str, str] = {
    "countries": "CountryID",
    "cities": "CityID",
    "categories": "CategoryID",
    "products": "ProductID",
    "customers": "CustomerID",
    "employees": "EmployeeID",
    "sales_records": "SalesID",
}

DIMENSION_TABLES = ("countries", "cities", "categories", "products", "customers", "employees")
