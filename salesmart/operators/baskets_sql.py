"""Expected-result SQL (DuckDB dialect) for product pair affinity."""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH items AS (
  SELECT DISTINCT TransactionNumber AS basket, ProductID AS item FROM sales_records
  WHERE TransactionNumber IS NOT NULL AND ProductID IS NOT NULL
), n AS (SELECT count(DISTINCT basket) AS n FROM items),
ic AS (SELECT item, count(*) AS c FROM items GROUP BY item),
pairs AS (
  SELECT x.item AS a, y.item AS b, count(*) AS pair_baskets
  FROM items x JOIN items y ON x.basket = y.basket AND x.item < y.item
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT a AS product_a, b AS product_b, pair_baskets, pair_baskets / n.n AS support,
       pair_baskets / ca.c AS confidence_ab, pair_baskets / cb.c AS confidence_ba,
       (pair_baskets / n.n) / ((ca.c / n.n) * (cb.c / n.n)) AS lift
FROM pairs JOIN ic ca ON ca.item = a JOIN ic cb ON cb.item = b, n
"""
