"""Customer segmentation by k-means over standardized recency, frequency and spend.

Spark ML's k-means (k-means|| initialisation, distributed Lloyd steps)
finds the clusters; a few further Lloyd steps written as DataFrame
aggregates then run until the assignments no longer change, so every
centroid is exactly its members' mean and every customer sits at a nearest
centroid. Only the k centroids ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.reports import customer_features
from salesmart.sources.tables import reliable_checkpoint

FEATURES = ("x1", "x2", "x3")


def _z(col: Column, mean: float, std: float) -> Column:
    if not std:
        return F.lit(0.0)
    return (col - F.lit(mean)) / F.lit(std)


def standardized_features(fct: DataFrame, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Per customer: z-scores of recency, log frequency and signed log spend (population std)."""
    feats = customer_features(fct, as_of)
    raw = feats.select(
        "CustomerID",
        F.col("recency_days").cast("double").alias("f1"),
        F.log1p(F.col("frequency").cast("double")).alias("f2"),
        (F.signum(F.col("monetary").cast("double")) * F.log1p(F.abs(F.col("monetary").cast("double")))).alias("f3"),
    )
    stats = raw.agg(
        *[F.mean(f).alias(f"m{f}") for f in ("f1", "f2", "f3")],
        *[F.stddev_pop(f).alias(f"s{f}") for f in ("f1", "f2", "f3")],
    ).first()
    return raw.select(
        "CustomerID",
        *[
            _z(F.col(f), stats[f"m{f}"] or 0.0, stats[f"s{f}"] or 0.0).alias(x)
            for f, x in zip(("f1", "f2", "f3"), FEATURES)
        ],
    )


def _sq_dist(center: tuple[float, float, float]) -> Column:
    return sum(((F.col(x) - F.lit(float(c))) ** 2 for x, c in zip(FEATURES, center)), F.lit(0.0))


def _assign(points: DataFrame, centers: list[tuple[float, float, float]]) -> DataFrame:
    dists = [_sq_dist(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for i, d in enumerate(dists):
        cluster = F.when(d == best, F.lit(i)) if cluster is None else cluster.when(d == best, F.lit(i))
    return points.withColumn("cluster", cluster.cast("int"))


def _means(assigned: DataFrame, k: int) -> list[tuple[float, float, float] | None]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(x).alias(x) for x in FEATURES]).collect()
    out: list[tuple[float, float, float] | None] = [None] * k
    for r in rows:
        out[r.cluster] = (r.x1, r.x2, r.x3)
    return out


def customer_clusters(
    fct: DataFrame,
    k: int = 4,
    as_of: dt.date = dt.date(2025, 7, 1),
    seed: int = 17,
) -> DataFrame:
    """Each buying customer's standardized features, cluster (0..k-1) and centroid.

    Centroids move until no customer changes cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = reliable_checkpoint(standardized_features(fct, as_of))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
    centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(centers[-1])

    while True:
        assigned = _assign(points, centers)
        means = _means(assigned, k)
        if any(m is None for m in means):
            # Re-seed an empty cluster with the point farthest from its centroid.
            dists = [_sq_dist(c) for c in centers]
            own = F.least(*dists) if len(dists) > 1 else dists[0]
            far = assigned.withColumn("_d", own).orderBy(F.col("_d").desc(), "CustomerID").first()
            means = [m if m is not None else (far.x1, far.x2, far.x3) for m in means]
        before = assigned.withColumnRenamed("cluster", "before")
        centers = means
        if _assign(before, centers).filter("cluster != before").isEmpty():
            break

    assigned = _assign(points, centers)
    cents = assigned.groupBy("cluster").agg(*[F.avg(x).alias(f"c{i + 1}") for i, x in enumerate(FEATURES)])
    return assigned.join(F.broadcast(cents), "cluster").select(
        "CustomerID", *FEATURES, "cluster", "c1", "c2", "c3"
    )
