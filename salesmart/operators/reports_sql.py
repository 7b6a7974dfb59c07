"""Expected-result SQL (DuckDB dialect) for the reports over the sales fact."""

from __future__ import annotations

from salesmart.operators.marts_sql import with_marts

R = "DECIMAL(38, 6)"
VALID = "SalesDate_Status = 'Valid'"


def _trend(period: str, months: int) -> str:
    return with_marts(
        f"""
, agg AS (
  SELECT {period}, CAST(sum(NetRevenue) AS {R}) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units,
         count(DISTINCT TransactionNumber) AS invoices
  FROM fct_sales WHERE {VALID} GROUP BY {period}
)
SELECT a.{period}, a.revenue, a.units, a.invoices, p.revenue AS prev_revenue,
       CAST(a.revenue - p.revenue AS {R}) AS revenue_change,
       CASE WHEN p.revenue = 0 THEN NULL ELSE CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
         AS revenue_growth
FROM agg a LEFT JOIN agg p ON p.{period} = a.{period} - INTERVAL {months} MONTH
"""
    )


def _with(select: str) -> str:
    """``select`` may start with extra CTEs (", name AS (...)") after the model CTEs."""
    return with_marts(select)


MONTHLY_TREND_SQL = _trend("SalesMonth", 1)
YEARLY_TREND_SQL = _trend("SalesYear", 12)

BASKET_METRICS_SQL = _with(
    f"""
SELECT SalesMonth, count(DISTINCT TransactionNumber) AS invoices, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(NetRevenue) AS {R}) AS revenue,
       CAST(sum(Quantity) AS DOUBLE) / count(DISTINCT TransactionNumber) AS units_per_invoice,
       CAST(sum(NetRevenue) AS DOUBLE) / count(DISTINCT TransactionNumber) AS avg_order_value
FROM fct_sales WHERE {VALID} AND TransactionNumber IS NOT NULL GROUP BY SalesMonth
"""
)

CUSTOMER_SEGMENTS_SQL = _with(
    f"""
SELECT CustomerID, count(DISTINCT TransactionNumber) AS invoices, CAST(sum(NetRevenue) AS {R}) AS revenue,
       CASE WHEN count(DISTINCT TransactionNumber) <= 2 THEN 'Low'
            WHEN count(DISTINCT TransactionNumber) <= 5 THEN 'Mid' ELSE 'High' END AS segment
FROM fct_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""
)

VOLUME_CORRELATION_SQL = _with(
    """
SELECT CategoryName, CAST(sum(Quantity) AS BIGINT) AS units,
       count(*) FILTER (WHERE Quantity IS NOT NULL AND NetRevenue IS NOT NULL) AS lines,
       CASE WHEN count(*) FILTER (WHERE Quantity IS NOT NULL AND NetRevenue IS NOT NULL) >= 2
             AND var_pop(CASE WHEN NetRevenue IS NOT NULL THEN CAST(Quantity AS DOUBLE) END) > 0
             AND var_pop(CASE WHEN Quantity IS NOT NULL THEN CAST(NetRevenue AS DOUBLE) END) > 0
            THEN corr(CAST(Quantity AS DOUBLE), CAST(NetRevenue AS DOUBLE)) END AS corr
FROM fct_sales GROUP BY CategoryName
"""
)

DISCOUNT_RATE_SQL = _with(
    f"""
SELECT CategoryName, CAST(sum(GrossRevenue) AS DECIMAL(38, 4)) AS gross, CAST(sum(NetRevenue) AS {R}) AS net,
       CASE WHEN sum(GrossRevenue) = 0 THEN NULL
            ELSE 1.0 - CAST(sum(NetRevenue) AS DOUBLE) / CAST(sum(GrossRevenue) AS DOUBLE) END AS discount_rate
FROM fct_sales WHERE GrossRevenue IS NOT NULL AND NetRevenue IS NOT NULL GROUP BY CategoryName
"""
)

DATE_QUALITY_SQL = _with(
    f"""
SELECT SalesDate_Status, count(*) AS row_count, CAST(sum(NetRevenue) AS {R}) AS revenue,
       count(*) / sum(count(*)) OVER () AS row_share
FROM fct_sales GROUP BY SalesDate_Status
"""
)

CLASS_PERFORMANCE_SQL = _with(
    f"""
SELECT ProductClass, CAST(sum(NetRevenue) AS {R}) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units,
       count(DISTINCT ProductID) AS products
FROM fct_sales GROUP BY ProductClass
"""
)

CATEGORY_RANKING_SQL = _with(
    f"""
, agg AS (
  SELECT CategoryName, CAST(sum(NetRevenue) AS {R}) AS revenue FROM fct_sales
  WHERE CategoryName IS NOT NULL GROUP BY CategoryName HAVING sum(NetRevenue) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, CategoryName ASC) AS INTEGER) AS rank,
         count(*) OVER () AS n, sum(revenue) OVER () AS total FROM agg
)
SELECT CategoryName, revenue, CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) AS share, rank,
       rank <= 5 AS is_top, rank > n - 5 AS is_bottom
FROM ranked
"""
)

SPECIAL_GROUPS_SQL = _with(
    f"""
SELECT Resistant, IsAllergic, CAST(GROUPING(Resistant, IsAllergic) AS INTEGER) AS level,
       CAST(sum(NetRevenue) AS {R}) AS revenue, count(DISTINCT CustomerID) AS customers
FROM fct_sales GROUP BY CUBE (Resistant, IsAllergic)
"""
)

REPLACEMENT_DEMAND_SQL = _with(
    """
SELECT CategoryName, CAST(date_trunc('month', CAST(SalesDate AS DATE) + VitalityDays) AS DATE) AS DueMonth,
       CAST(sum(Quantity) AS BIGINT) AS units, count(*) AS lines
FROM fct_sales WHERE SalesDate_Status = 'Valid' AND VitalityDays IS NOT NULL AND Quantity IS NOT NULL
GROUP BY 1, 2
"""
)

MARKET_GEOGRAPHY_SQL = _with(
    f"""
SELECT MarketCountry, MarketCity,
       CAST(CASE GROUPING(MarketCountry, MarketCity) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(sum(NetRevenue) AS {R}) AS revenue, count(DISTINCT CustomerID) AS customers
FROM fct_sales GROUP BY ROLLUP (MarketCountry, MarketCity)
"""
)

SALESFORCE_REGIONAL_SQL = _with(
    f"""
, agg AS (
  SELECT SalesPersonCountry, SalesPersonID, CAST(sum(NetRevenue) AS {R}) AS revenue, count(*) AS lines
  FROM fct_sales WHERE SalesPersonID IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY SalesPersonCountry ORDER BY revenue DESC NULLS LAST,
       SalesPersonID ASC) AS INTEGER) AS rank FROM agg
"""
)

_TENURE = """CASE WHEN SalesPersonHireDate IS NULL THEN NULL
  WHEN SalesPersonHireDate + to_years(CAST(year(SalesDate) - year(SalesPersonHireDate) AS INTEGER)) > SalesDate
  THEN year(SalesDate) - year(SalesPersonHireDate) - 1 ELSE year(SalesDate) - year(SalesPersonHireDate) END"""

SALESFORCE_PROFILE_SQL = _with(
    f"""
, v AS (
  SELECT CAST(CAST(floor(year(SalesPersonBirthDate) / 10) * 10 AS INTEGER) AS VARCHAR) AS birth_decade,
         SalesPersonGender AS gender, CAST({_TENURE} AS VARCHAR) AS tenure_years, SalesPersonID, NetRevenue
  FROM fct_sales WHERE {VALID}
)
SELECT 'birth_decade' AS dimension, birth_decade AS value, count(DISTINCT SalesPersonID) AS headcount,
       CAST(sum(NetRevenue) AS {R}) AS revenue FROM v GROUP BY birth_decade
UNION ALL
SELECT 'gender', gender, count(DISTINCT SalesPersonID), CAST(sum(NetRevenue) AS {R}) FROM v GROUP BY gender
UNION ALL
SELECT 'tenure_years', tenure_years, count(DISTINCT SalesPersonID), CAST(sum(NetRevenue) AS {R})
FROM v GROUP BY tenure_years
"""
)

_FEATURES = f"""
, feats AS (
  SELECT CustomerID, CAST(DATE '2025-07-01' - CAST(max(SalesDate) AS DATE) AS INTEGER) AS recency_days,
         count(DISTINCT TransactionNumber) AS frequency, CAST(sum(coalesce(NetRevenue, 0)) AS {R}) AS monetary
  FROM fct_sales WHERE {VALID} AND CustomerID IS NOT NULL GROUP BY CustomerID
)
"""

RFM_SCORES_SQL = _with(
    _FEATURES
    + """
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, CustomerID ASC) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, CustomerID ASC) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC, CustomerID ASC) AS INTEGER) AS m_score
FROM feats
"""
)

COHORT_RETENTION_SQL = _with(
    f"""
, v AS (SELECT CustomerID, SalesMonth FROM fct_sales WHERE {VALID} AND CustomerID IS NOT NULL),
first AS (SELECT CustomerID, min(SalesMonth) AS cohort_month FROM v GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month),
act AS (SELECT DISTINCT CustomerID, SalesMonth FROM v),
counts AS (
  SELECT f.cohort_month,
         CAST((year(a.SalesMonth) - year(f.cohort_month)) * 12 + month(a.SalesMonth) - month(f.cohort_month) AS INTEGER)
           AS months_since,
         count(*) AS active_customers
  FROM act a JOIN first f USING (CustomerID) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.active_customers, s.cohort_size,
       CAST(c.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM counts c JOIN sizes s USING (cohort_month)
"""
)

NEW_VS_RETURNING_SQL = _with(
    f"""
, v AS (SELECT CustomerID, SalesMonth, NetRevenue FROM fct_sales WHERE {VALID} AND CustomerID IS NOT NULL),
first AS (SELECT CustomerID, min(SalesMonth) AS fm FROM v GROUP BY CustomerID),
pm AS (SELECT CustomerID, SalesMonth, sum(NetRevenue) AS rev FROM v GROUP BY 1, 2)
SELECT SalesMonth,
       count(*) FILTER (WHERE SalesMonth = fm) AS new_customers,
       count(*) FILTER (WHERE SalesMonth > fm) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE SalesMonth = fm), 0) AS {R}) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE SalesMonth > fm), 0) AS {R}) AS returning_revenue
FROM pm JOIN first USING (CustomerID) GROUP BY SalesMonth
"""
)

REPEAT_PURCHASE_GAP_SQL = _with(
    f"""
, d AS (SELECT DISTINCT CustomerID, CAST(SalesDate AS DATE) AS day FROM fct_sales
        WHERE {VALID} AND CustomerID IS NOT NULL),
g AS (SELECT CustomerID, day, day - lag(day) OVER (PARTITION BY CustomerID ORDER BY day) AS gap FROM d)
SELECT CustomerID, count(*) AS purchase_days,
       CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY CustomerID HAVING count(*) >= 2
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = _with(
    f"""
, agg AS (
  SELECT CategoryName, ProductID, CAST(sum(NetRevenue) AS {R}) AS revenue FROM fct_sales
  WHERE CategoryName IS NOT NULL AND ProductID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY CategoryName ORDER BY revenue DESC NULLS LAST, ProductID) AS rank FROM agg
)
SELECT CategoryName, CAST(rank AS INTEGER) AS rank, ProductID, revenue FROM r WHERE rank <= 3
"""
)

SALESPERSON_MONTHLY_LEADERBOARD_SQL = _with(
    f"""
, agg AS (
  SELECT SalesMonth, SalesPersonID, CAST(sum(NetRevenue) AS {R}) AS revenue,
         count(DISTINCT TransactionNumber) AS invoices
  FROM fct_sales WHERE {VALID} AND SalesPersonID IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY SalesMonth ORDER BY revenue DESC NULLS LAST, SalesPersonID) AS rank
  FROM agg
)
SELECT SalesMonth, CAST(rank AS INTEGER) AS rank, SalesPersonID, revenue, invoices FROM r WHERE rank <= 10
"""
)

ROLLING_7DAY_REVENUE_SQL = _with(
    f"""
, daily AS (
  SELECT CAST(SalesDate AS DATE) AS sale_date, coalesce(sum(NetRevenue), 0) AS day_revenue, count(*) AS lines
  FROM fct_sales WHERE {VALID} GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM daily
), filled AS (
  SELECT s.sale_date, coalesce(d.day_revenue, 0) AS day_revenue, coalesce(d.lines, 0) AS lines
  FROM spine s LEFT JOIN daily d USING (sale_date)
)
SELECT sale_date, CAST(day_revenue AS {R}) AS day_revenue,
       CAST(sum(day_revenue) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS {R}) AS rolling_7d,
       CAST(lines AS BIGINT) AS lines
FROM filled
"""
)

CATEGORY_YOY_GROWTH_SQL = _with(
    f"""
, agg AS (
  SELECT CategoryName, CAST(year(SalesDate) AS INTEGER) AS year, CAST(sum(NetRevenue) AS {R}) AS revenue
  FROM fct_sales WHERE {VALID} GROUP BY 1, 2
)
SELECT a.CategoryName, a.year, a.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM agg a LEFT JOIN agg p ON a.CategoryName IS NOT DISTINCT FROM p.CategoryName AND p.year = a.year - 1
"""
)

WEEKDAY_HOUR_PROFILE_SQL = _with(
    f"""
SELECT CAST(isodow(SalesDate) AS INTEGER) AS weekday, CAST(hour(SalesDate) AS INTEGER) AS hour, count(*) AS lines,
       CAST(sum(NetRevenue) AS {R}) AS revenue, count(DISTINCT TransactionNumber) AS invoices
FROM fct_sales WHERE {VALID} GROUP BY 1, 2
"""
)

CITY_CUSTOMER_PENETRATION_SQL = _with(
    f"""
, buyers AS (SELECT DISTINCT CustomerID FROM fct_sales WHERE {VALID} AND CustomerID IS NOT NULL)
SELECT d.CountryName, d.CityName, count(DISTINCT d.CustomerID) AS customers,
       count(DISTINCT CASE WHEN b.CustomerID IS NOT NULL THEN d.CustomerID END) AS buyers,
       CASE WHEN count(DISTINCT d.CustomerID) = 0 THEN NULL
            ELSE CAST(count(DISTINCT CASE WHEN b.CustomerID IS NOT NULL THEN d.CustomerID END) AS DOUBLE)
                 / count(DISTINCT d.CustomerID) END AS penetration
FROM dim_customers d LEFT JOIN buyers b ON d.CustomerID = b.CustomerID
GROUP BY d.CountryName, d.CityName
"""
)

CATEGORY_SHARE_BY_COUNTRY_SQL = _with(
    f"""
, agg AS (SELECT MarketCountry, CategoryName, CAST(sum(NetRevenue) AS {R}) AS revenue FROM fct_sales GROUP BY 1, 2),
c AS (SELECT MarketCountry, CAST(sum(NetRevenue) AS {R}) AS country_revenue FROM fct_sales GROUP BY 1)
SELECT a.MarketCountry, a.CategoryName, a.revenue, c.country_revenue,
       CASE WHEN c.country_revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(c.country_revenue AS DOUBLE) END AS share
FROM agg a JOIN c ON a.MarketCountry IS NOT DISTINCT FROM c.MarketCountry
"""
)

UNSOLD_PRODUCTS_SQL = _with(
    """
SELECT ProductID, max(ProductName) AS ProductName, max(CategoryName) AS CategoryName
FROM dim_products d
WHERE ProductID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_records s WHERE s.ProductID = d.ProductID)
GROUP BY ProductID
"""
)

REVENUE_RECONCILIATION_SQL = _with(
    """
, fr AS (
  SELECT s.SalesID, s.TotalPrice,
         CAST(CAST(p.Price AS DECIMAL(38, 4)) * s.Quantity * (1 - s.Discount) AS DECIMAL(35, 6)) AS NetRevenue
  FROM stg_sales s
  LEFT JOIN dim_customers c ON s.CustomerID = c.CustomerID
  LEFT JOIN dim_products p ON s.ProductID = p.ProductID
  LEFT JOIN dim_employees e ON s.SalesPersonID = e.EmployeeID
)
SELECT SalesID, TotalPrice, NetRevenue, CAST(TotalPrice - NetRevenue AS DECIMAL(38, 6)) AS difference,
       CASE WHEN TotalPrice IS NULL OR NetRevenue IS NULL THEN 'missing'
            WHEN abs(TotalPrice - NetRevenue) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM fr
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = _with(
    f"""
, b AS (
  SELECT SalesMonth, TransactionNumber, CAST(count(DISTINCT ProductID) AS INTEGER) AS basket_size,
         sum(NetRevenue) AS rev
  FROM fct_sales WHERE {VALID} AND TransactionNumber IS NOT NULL GROUP BY 1, 2
)
SELECT SalesMonth, basket_size, count(*) AS invoices, CAST(sum(rev) AS {R}) AS revenue FROM b GROUP BY 1, 2
"""
)
