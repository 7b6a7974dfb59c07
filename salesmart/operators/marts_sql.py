"""Expected-result SQL (DuckDB dialect) for the staging models, locations, dimensions and fact.

Each constant states what the model returns, over views named after the raw
tables. Tests run them in DuckDB and compare with the Spark result. The
``*_CTES`` fragments are shared by the SQL of the reports.
"""

from __future__ import annotations

# Title case in DuckDB: per character, upper-case it when it starts the text
# or follows whitespace or punctuation other than the apostrophe.
_DELIMS = "[ \\t\\n\\x0B\\f\\r!?@\"^#$&~_,.:;+\\-*%/|\\\\\\[\\](){}<>]"


def title_case_sql(col: str) -> str:
    s = f"lower(trim({col}, ' '))"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR regexp_matches(substr({s}, i - 1, 1), '{_DELIMS}') "
        f"THEN upper(substr({s}, i, 1)) ELSE substr({s}, i, 1) END), '') END"
    )


def trim_sql(col: str) -> str:
    return f"trim({col}, ' ')"


AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

STG_CATEGORIES_SQL = f"""
SELECT CategoryID, {title_case_sql('CategoryName')} AS CategoryName FROM categories
"""

STG_CITIES_SQL = f"""
SELECT CityID, {title_case_sql('CityName')} AS CityName, {trim_sql('Zipcode')} AS Zipcode, CountryID FROM cities
"""

STG_COUNTRIES_SQL = f"""
SELECT CountryID, {title_case_sql('CountryName')} AS CountryName, {trim_sql('CountryCode')} AS CountryCode FROM countries
"""

STG_CUSTOMERS_SQL = f"""
SELECT CustomerID, {title_case_sql('FirstName')} AS FirstName, {trim_sql('MiddleInitial')} AS MiddleInitial,
       {title_case_sql('LastName')} AS LastName, CityID, {trim_sql('Address')} AS Address
FROM customers
"""

STG_EMPLOYEES_SQL = f"""
SELECT EmployeeID, {title_case_sql('FirstName')} AS FirstName, {trim_sql('MiddleInitial')} AS MiddleInitial,
       {title_case_sql('LastName')} AS LastName,
       CASE WHEN CAST(BirthDate AS TIMESTAMP) > {AS_OF} THEN NULL ELSE BirthDate END AS BirthDate,
       CASE WHEN upper(trim(Gender, ' ')) = 'F' THEN 'Female'
            WHEN upper(trim(Gender, ' ')) = 'M' THEN 'Male' ELSE 'N/A' END AS Gender,
       CityID, HireDate
FROM employees
"""

STG_PRODUCTS_SQL = f"""
SELECT ProductID, {title_case_sql('ProductName')} AS ProductName, Price, CategoryID,
       {title_case_sql('Class')} AS Class, ModifyDate, {title_case_sql('Resistant')} AS Resistant,
       {title_case_sql('IsAllergic')} AS IsAllergic, VitalityDays
FROM products
"""

STG_SALES_SQL = """
SELECT SalesID, SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice,
       coalesce(SalesDate, TIMESTAMP '1200-01-01 00:00:00') AS SalesDate,
       CASE WHEN SalesDate IS NULL THEN 'Data_Error' ELSE 'Valid' END AS SalesDate_Status,
       TransactionNumber
FROM sales_records
"""

LOCATIONS_BODY = """
SELECT ci.CityID, ci.CityName, co.CountryID, co.CountryName, co.CountryCode, ci.Zipcode
FROM stg_cities ci JOIN stg_countries co ON ci.CountryID = co.CountryID
"""

DIM_CUSTOMERS_BODY = """
SELECT c.CustomerID, c.FirstName, c.MiddleInitial, c.LastName, c.Address,
       l.CityName, l.CountryName, l.CountryCode, l.Zipcode
FROM stg_customers c LEFT JOIN locations l ON c.CityID = l.CityID
"""

DIM_EMPLOYEES_BODY = """
SELECT e.EmployeeID, e.FirstName, e.MiddleInitial, e.LastName, e.BirthDate, e.Gender, e.HireDate,
       l.CityName, l.CountryName, l.CountryCode, l.Zipcode
FROM stg_employees e LEFT JOIN locations l ON e.CityID = l.CityID
"""

DIM_PRODUCTS_BODY = """
SELECT p.ProductID, p.ProductName, c.CategoryID, c.CategoryName, p.Price, p.Class, p.ModifyDate,
       p.Resistant, p.IsAllergic, p.VitalityDays
FROM stg_products p LEFT JOIN stg_categories c ON p.CategoryID = c.CategoryID
"""

FCT_SALES_BODY = """
SELECT s.SalesID, s.TransactionNumber, s.SalesDate,
       CAST(date_trunc('month', s.SalesDate) AS TIMESTAMP) AS SalesMonth,
       CAST(date_trunc('year', s.SalesDate) AS TIMESTAMP) AS SalesYear,
       s.Quantity, s.Discount,
       CAST(CAST(p.Price AS DECIMAL(38, 4)) * s.Quantity * (1 - s.Discount) AS DECIMAL(35, 6)) AS NetRevenue,
       CAST(CAST(p.Price AS DECIMAL(38, 4)) * s.Quantity AS DECIMAL(29, 4)) AS GrossRevenue,
       s.SalesDate_Status, s.ProductID, p.ProductName, p.Price AS UnitPrice, p.Class AS ProductClass,
       p.CategoryName, p.Resistant, p.IsAllergic, p.VitalityDays, p.ModifyDate AS ProductLastModified,
       s.CustomerID,
       c.FirstName || ' ' || coalesce(c.MiddleInitial || ' ', '') || c.LastName AS CustomerFullName,
       c.CityName AS MarketCity, c.CountryName AS MarketCountry,
       s.SalesPersonID,
       e.FirstName || ' ' || coalesce(e.MiddleInitial || ' ', '') || e.LastName AS SalesPersonFullName,
       e.CityName AS SalesPersonCity, e.CountryName AS SalesPersonCountry,
       e.BirthDate AS SalesPersonBirthDate, e.Gender AS SalesPersonGender, e.HireDate AS SalesPersonHireDate
FROM stg_sales s
LEFT JOIN dim_customers c ON s.CustomerID = c.CustomerID
LEFT JOIN dim_products p ON s.ProductID = p.ProductID
LEFT JOIN dim_employees e ON s.SalesPersonID = e.EmployeeID
"""

STAGING_CTES = f"""
stg_categories AS ({STG_CATEGORIES_SQL}),
stg_cities AS ({STG_CITIES_SQL}),
stg_countries AS ({STG_COUNTRIES_SQL}),
stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_employees AS ({STG_EMPLOYEES_SQL}),
stg_products AS ({STG_PRODUCTS_SQL}),
stg_sales AS ({STG_SALES_SQL})
"""

MART_CTES = f"""
{STAGING_CTES},
locations AS ({LOCATIONS_BODY}),
dim_customers AS ({DIM_CUSTOMERS_BODY}),
dim_employees AS ({DIM_EMPLOYEES_BODY}),
dim_products AS ({DIM_PRODUCTS_BODY}),
fct_sales AS ({FCT_SALES_BODY})
"""


def with_marts(select: str) -> str:
    """A statement that defines every model as a CTE, then runs ``select`` over them."""
    return f"WITH {MART_CTES}\n{select}"


LOCATIONS_SQL = with_marts("SELECT * FROM locations")
DIM_CUSTOMERS_SQL = with_marts("SELECT * FROM dim_customers")
DIM_EMPLOYEES_SQL = with_marts("SELECT * FROM dim_employees")
DIM_PRODUCTS_SQL = with_marts("SELECT * FROM dim_products")
FCT_SALES_SQL = with_marts("SELECT * FROM fct_sales")
