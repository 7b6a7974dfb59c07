"""Enrichment from seed tables, by key or by half-open value band.

A band is found by search, not by comparison with every band: the different
values and the lower bounds of the bands are sorted together, and each value
takes the last band that starts at or before it. This works alike for a few
bands and for millions, and a frequent value is searched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import stored


class RepeatedSeedKeyError(ValueError):
    """A seed table holds a key twice, which would multiply the rows that it enriches."""


def seed_lookup(df: DataFrame, seed: DataFrame, on: str) -> DataFrame:
    """``df`` with the columns of the ``seed`` row that has the same ``on``, NULL where none has.

    Text compares exactly. A key that the seed holds twice fails the job.
    Spark broadcasts a small seed by its size.
    """
    repeated = seed.filter(F.col(on).isNotNull()).groupBy(on).count().filter("count > 1").first()
    if repeated is not None:
        raise RepeatedSeedKeyError(f"{on} {repeated[on]} comes {repeated['count']} times in the seed")
    return df.join(seed, on, "left")


def band_lookup(
    df: DataFrame, value_col: str, seed: DataFrame, label: str = "band", low: str = "low", high: str = "high"
) -> DataFrame:
    """Add ``label`` from the seed band with ``low <= value < high`` (NULL ``high``: no upper bound).

    Bands must not overlap, so each row matches at most one and the row
    count is unchanged; a value in no band (or NULL) gets NULL.
    """
    bands = seed.select(
        F.col(low).cast("double").alias("_at"),
        F.struct(F.col(high).cast("double").alias("high"), F.col(label).alias("label")).alias("_band"),
    ).filter("_at IS NOT NULL AND (_band.high IS NULL OR _at < _band.high)")
    values = df.select(F.col(value_col).cast("double").alias("_at")).filter("_at IS NOT NULL").distinct()
    bounds = values.withColumn("_band", F.lit(None).cast(bands.schema["_band"].dataType)).union(bands)
    ranges = stored(bounds.repartitionByRange("_at").withColumn("_range", F.spark_partition_id()))
    # The last band that starts at or before a value lies in its own range or in an earlier one.
    # One row for each range is small enough for a single task.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranges.groupBy("_range").agg(F.max_by("_band", F.when(F.col("_band").isNotNull(), F.col("_at"))).alias("_last"))
        .select("_range", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    )
    up_to = Window.partitionBy("_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    banded = (
        ranges.withColumn("_own", F.last("_band", ignorenulls=True).over(up_to)).filter("_band IS NULL")
        .join(carried, "_range").select("_at", F.coalesce("_own", "_carried").alias("_found"))
        .filter("_found.high IS NULL OR _at < _found.high").select("_at", F.col("_found.label").alias("_label"))
    )
    joined = df.join(banded, F.col(value_col).cast("double") == F.col("_at"), "left")
    return joined.select(*(df[c] for c in df.columns), F.col("_label").alias(label))


def price_bands(stg_products: DataFrame, seed: DataFrame) -> DataFrame:
    """Each staged product with the price band of its price; NULL for a NULL or negative price."""
    priced = stg_products.select("ProductID", "Price")
    out = band_lookup(priced, "Price", seed)
    return out.select("ProductID", "Price", F.when(F.col("Price") >= 0, F.col("band")).alias("band"))
