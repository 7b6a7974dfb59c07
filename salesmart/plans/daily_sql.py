"""Expected-result SQL (DuckDB dialect) for the daily jobs."""

from salesmart.operators.marts_sql import FCT_SALES_SQL, MART_CTES

DAILY_MART_BUILD_SQL = FCT_SALES_SQL

PUBLISH_FACT_BY_MONTH_SQL = FCT_SALES_SQL.replace(
    "SELECT * FROM fct_sales", "SELECT *, strftime(SalesMonth, '%Y-%m') AS SalesMonthKey FROM fct_sales"
)

# The fact over the latest version of every SalesID (greatest landing file; NULL is one key).
FACT_INCREMENTAL_MERGE_SQL = (
    "WITH latest_sales AS (SELECT * EXCLUDE (rn) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY SalesID ORDER BY LandingFile DESC) AS rn "
    "FROM (SELECT DISTINCT * FROM sales_records)) WHERE rn = 1),\n"
    + MART_CTES.replace("FROM sales_records", "FROM latest_sales")
    + "\nSELECT * FROM fct_sales"
)

# The same over the lines that had arrived by 30 June 2024.
FACT_AS_OF_DAY_SQL = FACT_INCREMENTAL_MERGE_SQL.replace(
    "SELECT DISTINCT * FROM sales_records", "SELECT DISTINCT * FROM sales_records WHERE LandingFile < 'sales/2024/07'"
)
