"""Market-basket analysis: product pairs bought together and frequent item sets.

A basket is one TransactionNumber (exact text) with its set of distinct
products. Items too rare to reach the threshold are pruned before any pair
is formed (a pair is never more frequent than either product). Baskets with
many distinct items are split into slices so that no single task forms all
of one large basket's pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.tables import stored


def basket_items(sales: DataFrame, basket: str = "TransactionNumber", item: str = "ProductID") -> DataFrame:
    """Distinct (basket, item) pairs with both present."""
    return (
        sales.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .filter(F.col("basket").isNotNull() & F.col("item").isNotNull())
        .distinct()
    )


def pair_affinity(
    sales: DataFrame, min_count: int = 5, slice_size: int = 256, items_per_task: int = 250_000
) -> DataFrame:
    """Pairs a < b with ``pair_baskets >= min_count``, with support, both confidences and lift.

    Pairs are formed by joining each basket's items with themselves on
    (basket, slice). A basket with m items is cut into ceil(m / slice_size)
    slices by item hash on the left side and replicated once per slice on
    the right, so its m^2 / 2 pair checks are spread over that many join keys.
    A task holds the counts of all pairs that it forms, so the number of tasks
    grows with the items: each gets about ``items_per_task`` of them.
    """
    items = basket_items(sales)
    total = items.groupBy("basket").count().agg(F.count("*").alias("baskets"), F.sum("count").alias("items")).first()
    n_baskets = total["baskets"]
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, (total["items"] or 0) // items_per_task + 1)
    item_counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = stored(item_counts.filter(F.col("n_item") >= min_count))
    kept = items.join(frequent.select("item"), "item")
    sizes = kept.groupBy("basket").agg(F.count(F.lit(1)).alias("_m"))
    kept = kept.join(sizes.filter(F.col("_m") >= 2), "basket").withColumn(
        "_slices", F.ceil(F.col("_m") / F.lit(slice_size)).cast("int")
    )
    left = kept.select(
        "basket", F.col("item").alias("a"), F.pmod(F.xxhash64("item"), F.col("_slices")).cast("int").alias("_s")
    )
    right = kept.select(
        "basket", F.col("item").alias("b"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_s")
    )
    pairs = (
        left.repartition(tasks, "basket", "_s")
        .join(right.repartition(tasks, "basket", "_s"), ["basket", "_s"])
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_count)
    )
    ca = frequent.select(F.col("item").alias("a"), F.col("n_item").alias("n_a"))
    cb = frequent.select(F.col("item").alias("b"), F.col("n_item").alias("n_b"))
    n = F.lit(float(max(n_baskets, 1)))
    j = pairs.join(ca, "a").join(cb, "b")
    support = F.col("pair_baskets") / n
    return j.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("pair_baskets").cast("bigint"),
        support.alias("support"),
        (F.col("pair_baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("pair_baskets") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"),
    )


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001, partitions: int | None = None) -> DataFrame:
    """Every product set found in at least ``min_support`` of baskets, by parallel FP-growth.

    Spark ML's FP-growth shards the conditional pattern trees by item, so
    the mining itself is spread over the cluster.
    """
    from pyspark.ml.fpm import FPGrowth

    items = basket_items(sales)
    baskets = items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    n = baskets.count()
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"),
    )
