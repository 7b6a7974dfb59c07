"""Delivery-history operators against expected-result SQL and small hand-built cases."""

import datetime as dt
import decimal

import pytest

from salesmart.operators import deliveries, deliveries_sql as q
from salesmart.plans import deliveries as jobs
from salesmart.schemas import SALES
from tests.helpers import assert_matches_sql

CASES = [
    ("drop_exact_duplicates", jobs.drop_exact_duplicates, q.DROP_EXACT_DUPLICATES_SQL),
    ("late_arrival_report", jobs.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
    ("redelivery_audit", jobs.redelivery_audit, q.REDELIVERY_AUDIT_SQL),
    ("dimension_key_conflicts", jobs.dimension_key_conflicts, q.DIMENSION_KEY_CONFLICTS_SQL),
    ("product_price_history", jobs.product_price_history, q.PRODUCT_PRICE_HISTORY_SQL),
    ("revenue_at_sale_price", jobs.revenue_at_sale_price, q.REVENUE_AT_SALE_PRICE_SQL),
    ("price_change_impact", jobs.price_change_impact, q.PRICE_CHANGE_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_upsert_matches_sql(spark, sf0001):
    assert_matches_sql(jobs.upsert_sales_by_key(spark, sf0001), sf0001, q.UPSERT_SALES_BY_KEY_SQL)


def test_upsert_leaves_the_latest_lines_where_they_are(spark, sf0001):
    before, after = deliveries.split_by_arrival(spark.read.parquet(f"{sf0001}/sales_records.parquet"), dt.date(2025, 1, 1))
    current, changes = (deliveries.latest_versions(df, check=False) for df in (before, after))
    plan = deliveries.upsert_by_key(current, changes)._jdf.queryExecution().executedPlan().toString()
    assert "coalesce(SalesID" not in plan


def test_upsert_replaces_the_null_key_only_if_it_changed(spark):
    current = spark.createDataFrame([(None, "old"), (1, "old"), (2, "old")], "SalesID long, v string")
    for changes, want in (
        ([(1, "new")], {(None, "old"), (1, "new"), (2, "old")}),
        ([(None, "new")], {(None, "new"), (1, "old"), (2, "old")}),
    ):
        got = deliveries.upsert_by_key(current, spark.createDataFrame(changes, current.schema))
        assert {tuple(r) for r in got.collect()} == want


def test_upsert_rejects_conflicting_rows_in_one_file(spark, odd):
    with pytest.raises(deliveries.ConflictingDeliveryError):
        jobs.upsert_sales_by_key(spark, odd)


def test_dedup_is_idempotent(spark, odd):
    once = jobs.drop_exact_duplicates(spark, odd)
    twice = deliveries.drop_exact_duplicates(once)
    assert once.count() == twice.count()


def test_upsert_result_does_not_depend_on_the_cut(spark, sf0001):
    a = jobs.upsert_sales_by_key(spark, sf0001, dt.date(2024, 1, 1))
    b = jobs.upsert_sales_by_key(spark, sf0001, dt.date(2025, 3, 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conflicting_rows_in_one_file_fail(spark):
    # Made-up conflicting deliveries: one SalesID with two different rows in one file.
    rows = [
        (1, 1, 1, 1, 2, decimal.Decimal("0.10"), None, None, "TRX1", "sales/2024/01/01/a.csv"),
        (1, 1, 1, 1, 3, decimal.Decimal("0.10"), None, None, "TRX1", "sales/2024/01/01/a.csv"),
    ]
    df = spark.createDataFrame(rows, SALES)
    with pytest.raises(deliveries.ConflictingDeliveryError):
        deliveries.latest_versions(df)


def test_cast_columns_counts_failures(spark):
    # Made-up text values, some deliberately unparseable.
    text = spark.createDataFrame(
        [(" 12 ", "x", " 2024-01-02 03:04:05 "), ("abc", None, "not a time"), (None, "y", None)],
        "a string, b string, t string",
    )
    schema = "a bigint, b string, t timestamp_ntz"
    from pyspark.sql.types import _parse_datatype_string

    out = deliveries.cast_columns(text, _parse_datatype_string(schema)).collect()
    assert out[0].a == 12 and out[0].t == dt.datetime(2024, 1, 2, 3, 4, 5) and out[0].cast_errors == 0
    assert out[1].a is None and out[1].t is None and out[1].cast_errors == 2
    assert out[2].cast_errors == 0
    strict = deliveries.cast_columns(text, _parse_datatype_string(schema), strict=True)
    with pytest.raises(Exception):
        strict.collect()


def test_arrival_date_parses_landing_path(spark):
    df = spark.createDataFrame([("sales/2024/02/29/pos-1.csv",), ("elsewhere.csv",)], "LandingFile string")
    got = [r[0] for r in df.select(deliveries.arrival_date()).collect()]
    assert got == [dt.date(2024, 2, 29), None]


def test_prices_at_sale_before_first_version_takes_earliest(spark):
    products = spark.createDataFrame(
        [
            (1, "a", decimal.Decimal("2.0000"), 1, "x", dt.datetime(2024, 1, 1), "d", "t", 5),
            (1, "a", decimal.Decimal("3.0000"), 1, "x", dt.datetime(2024, 6, 1), "d", "t", 5),
            (1, "a", decimal.Decimal("4.0000"), 1, "x", dt.datetime(2024, 6, 1), "d", "t", 5),
        ],
        "ProductID bigint, ProductName string, Price decimal(18,4), CategoryID bigint, Class string, "
        "ModifyDate timestamp_ntz, Resistant string, IsAllergic string, VitalityDays int",
    )
    sales = spark.createDataFrame(
        [
            (1, 1, 1, 1, 1, decimal.Decimal("0.00"), None, dt.datetime(2023, 5, 1), "T", "f1"),
            (2, 1, 1, 1, 1, decimal.Decimal("0.00"), None, dt.datetime(2024, 6, 1), "T", "f1"),
            (3, 1, 1, 1, 1, decimal.Decimal("0.00"), None, dt.datetime(2024, 3, 1), "T", "f1"),
            (4, 1, 1, 2, 1, decimal.Decimal("0.00"), None, dt.datetime(2024, 3, 1), "T", "f1"),
        ],
        SALES,
    )
    got = {r.SalesID: r.unit_price for r in deliveries.prices_at_sale(sales, products).collect()}
    assert got == {1: decimal.Decimal("2.0000"), 2: decimal.Decimal("4.0000"), 3: decimal.Decimal("2.0000"), 4: None}


def test_upsert_rejects_duplicate_change_keys(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "SalesID bigint, v string")
    chg = spark.createDataFrame([(2, "c"), (2, "d")], "SalesID bigint, v string")
    with pytest.raises(deliveries.DuplicateChangeKeyError):
        deliveries.upsert_by_key(cur, chg)
    ok = spark.createDataFrame([(2, "c"), (None, "n")], "SalesID bigint, v string")
    got = sorted((r.SalesID or 0, r.v) for r in deliveries.upsert_by_key(cur, ok).collect())
    assert got == [(0, "n"), (1, "a"), (2, "c")]
