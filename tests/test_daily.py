"""The daily job, month-partitioned publishing and the incremental merge."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.marts import FACT_COLUMNS, fact_with_matches, fct_sales
from salesmart.operators.staging import stg_sales
from salesmart.plans import daily, daily_sql, models
from salesmart.schemas import RAW_TABLES
from tests.helpers import assert_matches_sql, assert_same_bag, rows_of_duck, rows_of_spark


def _tmp():
    return tempfile.mkdtemp(prefix="salesmart-test-")


def test_daily_build_rerun_gives_same_tables(spark, sf0001):
    out = _tmp()
    a = rows_of_spark(daily.daily_mart_build(spark, sf0001, out, as_of=dt.datetime(2026, 1, 1)))
    b = rows_of_spark(daily.daily_mart_build(spark, sf0001, out, as_of=dt.datetime(2026, 1, 1)))
    assert_same_bag(a, b)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_publishing_by_month_shuffles_sales_lines_before_the_joins(spark, sf0001, monkeypatch):
    written = []
    publish = daily.publish_table
    monkeypatch.setattr(daily, "publish_table", lambda df, *rest, **more: written.append(df) or publish(df, *rest, **more))
    daily.publish_fact_by_month(spark, sf0001, _tmp())
    above, below = _plan(written[0]).split("Exchange rangepartitioning")
    assert above.count("BroadcastHashJoin") >= 3 and "Join" not in below.split("BroadcastExchange")[0]


def test_publish_by_month(spark, sf0001):
    out = _tmp()
    first = daily.publish_fact_by_month(spark, sf0001, out)
    assert_matches_sql(first, sf0001, daily_sql.PUBLISH_FACT_BY_MONTH_SQL)
    again = daily.publish_fact_by_month(spark, sf0001, out)
    assert again.count() == first.count()
    assert "1200-01" in {r[0] for r in again.select("SalesMonthKey").distinct().collect()}


@pytest.fixture
def early_raw(spark, sf0001):
    """A folder of raw tables whose sales are those of the first arrival days, with a line re-sent on the last."""
    raw = spark.read.parquet(f"{sf0001}/sales_records.parquet").filter("LandingFile < 'sales/2023/01/07'")
    first = raw.filter("SalesID IS NOT NULL").orderBy("LandingFile", "SalesID").limit(1)
    again = first.withColumn("Quantity", F.lit(77)).withColumn("LandingFile", F.lit("sales/2023/01/07/again.csv"))
    out = _tmp()
    raw.unionByName(again).write.parquet(f"{out}/sales_records.parquet")
    for name in ("countries", "cities", "categories", "products", "customers", "employees"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{out}/{name}.parquet")
    return out


def test_merge_of_all_days_equals_fact_of_latest_versions(spark, early_raw):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = f"{early_raw}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path + '/*.parquet' if os.path.isdir(path) else path}')")
    got = rows_of_spark(daily.fact_incremental_merge(spark, early_raw, _tmp()))
    assert_same_bag(got, rows_of_duck(con, daily_sql.FACT_INCREMENTAL_MERGE_SQL))
    assert 77 in {r[FACT_COLUMNS.index("Quantity")] for r in got}


def test_lines_moved_by_a_large_dimension_are_laid_out_again(spark, early_raw):
    m = models.models(spark, early_raw)
    dims = [m[n] for n in ("dim_customers", "dim_products", "dim_employees")]
    called = []

    def lay_out(lines):
        called.append(lines.columns)
        return lines.repartitionByRange(3, "SalesID")

    small = fact_with_matches(m["stg_sales"], *dims, lay_out=lay_out)
    assert not called
    large = fact_with_matches(m["stg_sales"], *dims, max_broadcast_bytes=0, lay_out=lay_out)
    assert len(called) == 1
    assert_same_bag(rows_of_spark(large), rows_of_spark(small))


def test_fact_as_of_a_day(spark, early_raw):
    before = daily.fact_as_of_day(spark, early_raw, dt.date(2000, 1, 1))
    assert before.count() == 0 and tuple(before.columns) == FACT_COLUMNS
    early = daily.fact_as_of_day(spark, early_raw, dt.date(2023, 1, 6))
    late = daily.fact_as_of_day(spark, early_raw, dt.date(2023, 1, 9))
    changed = {r.SalesID for r in late.filter("Quantity = 77").collect()}
    assert len(changed) == 1
    assert {r.Quantity for r in early.collect() if r.SalesID in changed} != {77}
    assert early.count() == late.count()
