"""Expected-result SQL (DuckDB dialect) for the delivery-history operators."""

from __future__ import annotations

_SALES_COLS = (
    "SalesID, SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice, SalesDate, "
    "TransactionNumber, LandingFile"
)

_ARRIVAL = "CAST(strptime(regexp_extract(LandingFile, '(\\d{4}/\\d{2}/\\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)"

DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT {_SALES_COLS} FROM sales_records"

LATE_ARRIVAL_REPORT_SQL = f"""
WITH a AS (SELECT {_ARRIVAL} AS arrival_date, LandingFile, CAST(SalesDate AS DATE) AS d FROM sales_records)
SELECT arrival_date, count(*) AS row_count, count(DISTINCT LandingFile) AS files,
       count(*) FILTER (WHERE d IS NOT NULL AND arrival_date - d > 1) AS late_rows,
       CAST(max(arrival_date - d) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE d IS NULL) AS null_date_rows
FROM a GROUP BY arrival_date
"""

REDELIVERY_AUDIT_SQL = """
SELECT SalesID, count(*) AS deliveries, count(DISTINCT LandingFile) AS files,
       count(DISTINCT (SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice, SalesDate,
                       TransactionNumber)) AS versions,
       count(DISTINCT (SalesPersonID, CustomerID, ProductID, Quantity, Discount, TotalPrice, SalesDate,
                       TransactionNumber)) > 1 AS changed,
       min(LandingFile) AS first_file, max(LandingFile) AS last_file
FROM sales_records WHERE SalesID IS NOT NULL GROUP BY SalesID HAVING count(*) >= 2
"""

_DIMS = {
    "countries": ("CountryID", "CountryID, CountryName, CountryCode"),
    "cities": ("CityID", "CityID, CityName, Zipcode, CountryID"),
    "categories": ("CategoryID", "CategoryID, CategoryName"),
    "products": (
        "ProductID",
        "ProductID, ProductName, Price, CategoryID, Class, ModifyDate, Resistant, IsAllergic, VitalityDays",
    ),
    "customers": ("CustomerID", "CustomerID, FirstName, MiddleInitial, LastName, CityID, Address"),
    "employees": (
        "EmployeeID",
        "EmployeeID, FirstName, MiddleInitial, LastName, BirthDate, Gender, CityID, HireDate",
    ),
}

DIMENSION_KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count, "
    f"count(DISTINCT ({cols})) AS versions, count(DISTINCT ({cols})) > 1 AS conflicting "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"
    for t, (k, cols) in _DIMS.items()
)

UPSERT_SALES_BY_KEY_SQL = f"""
SELECT {_SALES_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesID ORDER BY LandingFile DESC) AS rn
  FROM (SELECT DISTINCT {_SALES_COLS} FROM sales_records)
) WHERE rn = 1
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM products WHERE ProductID IS NOT NULL),
t AS (SELECT DISTINCT ProductID, ModifyDate FROM v),
n AS (SELECT ProductID, ModifyDate, lead(ModifyDate) OVER (PARTITION BY ProductID ORDER BY ModifyDate NULLS FIRST)
        AS nxt FROM t)
SELECT v.*, v.ModifyDate AS valid_from, n.nxt AS valid_to, n.nxt IS NULL AS is_current
FROM v JOIN n ON v.ProductID = n.ProductID AND v.ModifyDate IS NOT DISTINCT FROM n.ModifyDate
"""

REVENUE_AT_SALE_PRICE_SQL = """
WITH p AS (
  SELECT ProductID, ModifyDate, max(Price) AS Price FROM products
  WHERE ProductID IS NOT NULL AND ModifyDate IS NOT NULL AND Price IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, row_number() OVER () AS rid FROM sales_records WHERE SalesDate IS NOT NULL AND ProductID IS NOT NULL
), cand AS (
  SELECT s.rid,
         coalesce(
           (SELECT p.Price FROM p WHERE p.ProductID = s.ProductID AND p.ModifyDate <= s.SalesDate
            ORDER BY p.ModifyDate DESC LIMIT 1),
           (SELECT p.Price FROM p WHERE p.ProductID = s.ProductID ORDER BY p.ModifyDate ASC LIMIT 1)) AS unit_price
  FROM s
)
SELECT s.SalesID, s.LandingFile, c.unit_price,
       CAST(CAST(c.unit_price AS DECIMAL(38, 4)) * s.Quantity * (1 - s.Discount) AS DECIMAL(35, 6)) AS net_at_sale
FROM s JOIN cand c USING (rid)
"""

PRICE_CHANGE_IMPACT_SQL = """
WITH p AS (
  SELECT ProductID, ModifyDate, max(Price) AS Price FROM products
  WHERE ProductID IS NOT NULL AND ModifyDate IS NOT NULL AND Price IS NOT NULL GROUP BY 1, 2
), cur AS (
  SELECT ProductID, arg_max(Price, ModifyDate) AS current_price FROM p GROUP BY 1
), s AS (
  SELECT *, row_number() OVER () AS rid FROM sales_records WHERE SalesDate IS NOT NULL AND ProductID IS NOT NULL
), priced AS (
  SELECT s.rid, s.ProductID, s.Quantity, s.Discount,
         coalesce(
           (SELECT p.Price FROM p WHERE p.ProductID = s.ProductID AND p.ModifyDate <= s.SalesDate
            ORDER BY p.ModifyDate DESC LIMIT 1),
           (SELECT p.Price FROM p WHERE p.ProductID = s.ProductID ORDER BY p.ModifyDate ASC LIMIT 1)) AS unit_price
  FROM s
)
SELECT priced.ProductID, count(*) AS lines,
       CAST(sum(CAST(unit_price AS DECIMAL(38, 4)) * Quantity * (1 - Discount)) AS DECIMAL(38, 6)) AS revenue_at_sale_price,
       CAST(sum(CAST(current_price AS DECIMAL(38, 4)) * Quantity * (1 - Discount)) AS DECIMAL(38, 6))
         AS revenue_at_current_price,
       CAST(sum(CAST(current_price AS DECIMAL(38, 4)) * Quantity * (1 - Discount))
            - sum(CAST(unit_price AS DECIMAL(38, 4)) * Quantity * (1 - Discount)) AS DECIMAL(38, 6)) AS difference
FROM priced LEFT JOIN cur USING (ProductID) GROUP BY priced.ProductID
"""
