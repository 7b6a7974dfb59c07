"""Approximate, basket, forecast and clustering jobs, checked by exact counts, brute force or their laws."""

import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from salesmart.operators import baskets, baskets_sql, marts_sql
from salesmart.plans import analytics, models
from tests.helpers import assert_matches_sql, duck


def test_heavy_hitters_law(spark, odd):
    got = {r.ProductID: r.est_count for r in analytics.approx_top_products(spark, odd).collect()}
    con = duck(odd)
    exact = dict(con.execute("SELECT ProductID, count(*) FROM sales_records WHERE ProductID IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.005 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.SalesMonth: r.customers for r in analytics.approx_distinct_customers_monthly(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute(marts_sql.with_marts(
        "SELECT SalesMonth, count(DISTINCT CustomerID) FROM fct_sales WHERE SalesDate_Status = 'Valid' GROUP BY 1"
    )).fetchall())
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert abs(got[m] - e) <= 0.05 * e


def test_quantiles_rank_law(spark, sf001):
    got = analytics.approx_basket_value_quantiles(spark, sf001).collect()
    con = duck(sf001)
    vals = defaultdict(list)
    for m, v in con.execute(marts_sql.with_marts(
        "SELECT SalesMonth, CAST(sum(NetRevenue) AS DOUBLE) FROM fct_sales WHERE SalesDate_Status = 'Valid' "
        "AND TransactionNumber IS NOT NULL GROUP BY SalesMonth, TransactionNumber HAVING sum(NetRevenue) IS NOT NULL"
    )).fetchall():
        vals[m].append(v)
    assert {r.SalesMonth for r in got} == set(vals)
    for r in got:
        xs = sorted(vals[r.SalesMonth])
        n = len(xs)
        assert r.baskets == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, p, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and any(lo <= k <= hi for k in ranks), (r.SalesMonth, q, p)


def test_pair_affinity_matches_sql(spark, odd):
    assert_matches_sql(analytics.product_pair_affinity(spark, odd), odd, baskets_sql.PRODUCT_PAIR_AFFINITY_SQL)


def test_pair_affinity_uses_more_tasks_for_more_items(spark):
    df = spark.range(3000).selectExpr("cast(id % 1000 AS string) AS TransactionNumber", "id % 7 AS ProductID")
    plan = baskets.pair_affinity(df, 1, items_per_task=30)._jdf.queryExecution().executedPlan().toString()
    assert ", 101), REPARTITION_BY_NUM" in plan


def test_pair_affinity_slices_large_baskets(spark):
    rows = [("big", i) for i in range(40)] + [("b2", i) for i in range(0, 40, 2)] + [("b3", 1), ("b3", 3)]
    df = spark.createDataFrame(rows, "TransactionNumber string, ProductID bigint")
    sliced = {(r.product_a, r.product_b): r.pair_baskets for r in baskets.pair_affinity(df, 1, slice_size=7).collect()}
    whole = {(r.product_a, r.product_b): r.pair_baskets for r in baskets.pair_affinity(df, 1, slice_size=1000).collect()}
    assert sliced == whole
    assert sliced[(1, 3)] == 2 and sliced[(0, 2)] == 2 and len(sliced) == 40 * 39 // 2


def _brute_itemsets(baskets_, min_count):
    out = {}
    level = [frozenset([i]) for i in {i for b in baskets_ for i in b}]
    k = 1
    while level:
        counts = Counter()
        for b in baskets_:
            for s in level:
                if s <= b:
                    counts[s] += 1
        freq = {s: c for s, c in counts.items() if c >= min_count}
        out.update(freq)
        k += 1
        cand = {a | b for a, b in itertools.combinations(freq, 2) if len(a | b) == k}
        level = [c for c in cand if all(frozenset(x) in freq for x in itertools.combinations(c, k - 1))]
    return out


def test_frequent_itemsets_brute_force(spark, sf0001):
    got = {tuple(r.items): (r.size, r.baskets) for r in analytics.frequent_itemsets(spark, sf0001).collect()}
    raw = spark.read.parquet(f"{sf0001}/sales_records.parquet").filter(
        F.col("TransactionNumber").isNotNull() & F.col("ProductID").isNotNull()
    )
    bsk = defaultdict(set)
    for r in raw.select("TransactionNumber", "ProductID").collect():
        bsk[r.TransactionNumber].add(r.ProductID)
    n = len(bsk)
    want = _brute_itemsets([frozenset(v) for v in bsk.values()], math.ceil(0.001 * n))
    assert got == {tuple(sorted(s)): (len(s), c) for s, c in want.items()}


def test_forecast_beats_seasonal_naive_bound(spark, sf001):
    fc = analytics.category_demand_forecast(spark, sf001).collect()
    con = duck(sf001)
    actual = defaultdict(float)
    for cat, m, u in con.execute(marts_sql.with_marts(
        "SELECT CategoryName, SalesMonth, sum(Quantity) FROM fct_sales WHERE SalesDate_Status = 'Valid' GROUP BY 1, 2"
    )).fetchall():
        actual[(cat, m.year, m.month)] = float(u or 0)
    cats = {c for (c, y, mo) in actual if (y, mo) <= (2024, 12)}
    assert {(r.CategoryName, r.SalesMonth.month) for r in fc} == {(c, m) for c in cats for m in range(1, 7)}
    assert all(r.forecast_units >= 0 for r in fc)
    err = sum(abs(r.forecast_units - actual[(r.CategoryName, 2025, r.SalesMonth.month)]) for r in fc)
    base = sum(abs(actual[(c, 2024, m)] - actual[(c, 2025, m)]) for c in cats for m in range(1, 7))
    assert err <= 1.25 * base


def test_customer_clusters_laws(spark, sf0001):
    rows = analytics.customer_clusters(spark, sf0001).collect()
    k = 4
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append(r)
    assert set(members) == set(range(k))
    cents = {}
    for c, ms in members.items():
        mean = tuple(sum(getattr(m, x) for m in ms) / len(ms) for x in ("x1", "x2", "x3"))
        cents[c] = mean
        for m in ms:
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip((m.c1, m.c2, m.c3), mean))
    for r in rows:
        d = {c: sum((getattr(r, x) - v) ** 2 for x, v in zip(("x1", "x2", "x3"), cen)) for c, cen in cents.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    fct_customers = models.fct_sales(spark, sf0001).filter(
        (F.col("SalesDate_Status") == "Valid") & F.col("CustomerID").isNotNull()
    ).select("CustomerID").distinct().count()
    assert len(rows) == fct_customers
