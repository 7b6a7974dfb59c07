"""Approximate analytics with bounded memory per task.

* Heavy hitters: a frequent-items sketch (Misra-Gries style, merged across
  partitions) proposes at most ``1 / support`` candidates, then one more
  pass counts only those candidates exactly.
* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose
  answers are always values of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.reports import valid


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, candidate_support: float | None = None) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows of ``col``, with their counts.

    The sketch keeps every value above ``candidate_support`` (default half of
    ``min_share``) among its candidates; the exact second pass then drops
    its false positives, so the reported counts are exact.
    """
    support = candidate_support if candidate_support is not None else min_share / 2
    values = df.select(col).filter(F.col(col).isNotNull())
    sketch = values.stat.freqItems([col], support=support).first()
    candidates = [v for v in (sketch[0] if sketch else []) if v is not None]
    n = values.count()
    if not candidates or n == 0:
        return values.limit(0).select(
            F.col(col), F.lit(0).cast("bigint").alias("est_count"), F.lit(0.0).alias("est_share")
        )
    counts = values.filter(F.col(col).isin(candidates)).groupBy(col).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.filter(F.col("est_count") >= F.lit(min_share * n)).select(
        col, F.col("est_count").cast("bigint"), (F.col("est_count") / F.lit(float(n))).alias("est_share")
    )


def approx_distinct_customers_monthly(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (relative standard deviation ``rsd``)."""
    return (
        valid(fct)
        .groupBy("SalesMonth")
        .agg(F.approx_count_distinct("CustomerID", rsd).cast("bigint").alias("customers"))
    )


def basket_value_quantiles(
    fct: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per month: baskets and approximate quantiles of basket value (sum of net revenue per invoice)."""
    baskets = (
        valid(fct)
        .filter(F.col("TransactionNumber").isNotNull())
        .groupBy("SalesMonth", "TransactionNumber")
        .agg(F.sum("NetRevenue").alias("value"))
        .filter(F.col("value").isNotNull())
    )
    agg = baskets.groupBy("SalesMonth").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"),
        F.percentile_approx(F.col("value").cast("double"), list(probs), accuracy).alias("_q"),
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return agg.select("SalesMonth", "baskets", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
