"""Grouping by a key with many values: tasks grow in number, not in size, and results stay the same."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality, reports
from salesmart.sources.tables import by_key


@pytest.fixture(scope="module")
def lines(spark):
    """2,000 lines made up for these tests; every tenth SalesID comes twice, and one is NULL."""
    rows = spark.range(2000).withColumn("SalesID", F.when(F.col("id") > 0, F.col("id") - (F.col("id") % 10 == 1).cast("int")))
    for column in ("ProductID", "CustomerID", "SalesPersonID", "Quantity", "SalesDate", "TransactionNumber", "Discount"):
        rows = rows.withColumn(column, F.when(F.col("id") % 7 > 0, F.col("id") % 50 - 3))
    return rows


def test_tasks_grow_with_the_rows_and_hold_whole_keys(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("k"))
    dealt = by_key(rows, "k", 1000, rows_in_task=100).withColumn("task", F.spark_partition_id())
    assert dealt.select("task").distinct().count() > 5
    assert dealt.distinct().count() == 100
    assert by_key(rows, "k", 100, rows_in_task=100) is rows


def test_checks_of_a_large_model(lines, capsys):
    checks = [c for c in quality.declared_checks() if c.model == "stg_sales"]
    small, large = (quality._model_counts(lines, "stg_sales", checks, n) for n in (0, 5_000_000))
    large.explain()
    assert "hashpartitioning(SalesID" in (plan := capsys.readouterr().out) and ", 11), REPARTITION_BY_NUM" in plan
    found = {(r.column_name, r.check_name): r.failures for r in large.collect()}
    assert found == {(r.column_name, r.check_name): r.failures for r in small.collect()}
    assert found["SalesID", "unique"] == 199 and found["SalesID", "not_null"] == 1
    assert found["Quantity", "not_null"] == 286


def test_an_added_unique_check_of_a_large_model(lines, capsys):
    added = quality.Check("stg_sales", "TransactionNumber", quality.UNIQUE)
    counts = quality._model_counts(lines, "stg_sales", [added], 5_000_000)
    counts.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert counts.first().failures == 50


@pytest.mark.parametrize("report, columns", [
    (reports.special_groups, ("Resistant", "IsAllergic")), (reports.market_geography, ("MarketCountry", "MarketCity")),
])
def test_customers_of_a_large_fact(spark, capsys, report, columns):
    first, second = ((F.col("id") % n).cast("string").alias(c) for n, c in zip((3, 4), columns))
    fact = spark.range(2000).select(
        first, second, (F.col("id") % 90).alias("CustomerID"), F.lit(1).cast("decimal(35,6)").alias("NetRevenue")
    )
    large = report(fact, 5_000_000)
    large.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(str, large.collect())) == sorted(map(str, report(fact).collect()))
