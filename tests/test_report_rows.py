"""Reports and merges over a few made-up rows whose results are worked out by hand."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.operators import deliveries, reports
from salesmart.sources.tables import read_if_present


def test_correlation_is_null_without_variance(spark):
    rows = [
        ("same quantity", 2, 1.0), ("same quantity", 2, 5.0), ("same revenue", 1, 4.0), ("same revenue", 3, 4.0),
        ("one line", 3, 3.0), ("rising", 1, 2.0), ("rising", 2, 4.0), ("rising", 3, 6.0), ("rising", None, 9.0),
        (None, 1, 3.0), (None, 2, 1.0),
    ]
    fct = spark.createDataFrame(rows, "CategoryName string, Quantity int, NetRevenue double")
    got = {r.CategoryName: (r.units, r.lines, r["corr"]) for r in reports.volume_correlation(fct).collect()}
    assert got["same quantity"] == (4, 2, None)
    assert got["same revenue"] == (4, 2, None)
    assert got["one line"] == (3, 1, None)
    assert got["rising"] == (6, 3, pytest.approx(1.0))
    assert got[None] == (3, 2, pytest.approx(-1.0))


def test_unsold_products_ignore_repeats_and_nulls(spark):
    products = spark.createDataFrame(
        [(1, "A", "x"), (2, "B", "x"), (2, "C", None), (None, "D", "x")],
        "ProductID long, ProductName string, CategoryName string",
    )
    sales = spark.createDataFrame([(1,), (1,), (None,)], "ProductID long")
    assert [tuple(r) for r in reports.unsold_products(products, sales).collect()] == [(2, "C", "x")]


def test_undated_landing_files_fail_the_split(spark):
    rows = spark.createDataFrame([(1, "sales/2024/01/02/a.csv"), (2, "sales/odd.csv")], "SalesID long, LandingFile string")
    with pytest.raises(PySparkException, match="sales/odd.csv"):
        deliveries.split_by_arrival(rows, "2024-01-01")[1].collect()
    dated = rows.filter(F.col("SalesID") == 1)
    assert [df.count() for df in deliveries.split_by_arrival(dated, "2024-01-02")] == [0, 1]


def test_only_a_missing_table_reads_as_none(spark, tmp_path):
    assert read_if_present(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    (tmp_path / "bad.parquet").write_text("made-up bytes that are no Parquet file")
    with pytest.raises(Exception, match="bad.parquet"):
        read_if_present(lambda: spark.read.parquet(str(tmp_path / "bad.parquet")))
