"""Enrichment from seed tables, by key and by band."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators.enrich import RepeatedSeedKeyError, band_lookup, seed_lookup


def test_lookup_keeps_every_row_and_matches_exactly(spark):
    lines = spark.createDataFrame([(1, "Low"), (1, "Low"), (2, "low"), (3, None), (4, "")], "id int, class string")
    seed = spark.createDataFrame([("Low", 0.01), (None, 0.5)], "class string, rate double")
    got = sorted((r.id, r.rate) for r in seed_lookup(lines, seed, "class").collect())
    assert got == [(1, 0.01), (1, 0.01), (2, None), (3, None), (4, None)]


def test_repeated_seed_key_fails(spark):
    seed = spark.createDataFrame([("Low", 0.01), ("Low", 0.02)], "class string, rate double")
    with pytest.raises(RepeatedSeedKeyError):
        seed_lookup(seed.select("class"), seed, "class")


def test_bands_are_half_open_and_may_leave_gaps(spark):
    values = [(-1.0,), (0.0,), (1.99,), (2.0,), (5.0,), (7.0,), (7.0,), (9e9,), (None,)]
    seed = spark.createDataFrame([("a", 0, 2), ("b", 2, 5), ("c", 7, None), ("empty", 3, 3)], "band string, low int, high int")
    got = band_lookup(spark.createDataFrame(values, "v double"), "v", seed)
    want = {-1.0: None, 0.0: "a", 1.99: "a", 2.0: "b", 5.0: None, 7.0: "c", 9e9: "c", None: None}
    assert sorted(map(str, got.collect())) == sorted(f"Row(v={v!r}, band={want[v]!r})" for v, in values)
    assert band_lookup(got.select("v"), "v", seed.limit(0)).filter("band IS NOT NULL").count() == 0


def test_many_bands_are_searched_like_few(spark):
    seed = spark.range(200_000).select(F.col("id").alias("band"), F.col("id").alias("low"), (F.col("id") + 1).alias("high"))
    values = spark.range(5000).select((F.col("id") * 41 - 100 + 0.5).alias("v"))
    got = band_lookup(values, "v", seed)
    inside = F.when(F.col("v").between(0, 200_000), F.floor("v"))
    assert got.count() == 5000 and got.filter(~F.col("band").eqNullSafe(inside)).count() == 0
    assert "NestedLoop" not in got._jdf.queryExecution().toString()
