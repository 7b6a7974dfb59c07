"""Plan shape: pruned scans, filters at the scan, no Python evaluation, no cartesian products."""

from salesmart.plans import models, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_or_cartesian(spark, sf0001):
    plan = _plan(models.fct_sales(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_report_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(reports.monthly_trend(spark, sf0001))
    sales_scans = [line for line in plan.splitlines() if "sales_records.parquet" in line]
    assert sales_scans
    for line in sales_scans:
        assert "LandingFile" not in line and "TotalPrice" not in line
        assert "IsNotNull(SalesDate)" in line


def test_top_k_uses_partial_group_limit(spark, sf0001):
    plan = _plan(reports.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_broadcast_only_below_measured_size(spark):
    from salesmart.operators.marts import broadcast_if_small, measured_bytes

    dim = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "k bigint, s string")
    fact = spark.range(1000).withColumnRenamed("id", "k")
    # 100 rows of 8 + 10 + 16 bytes.
    assert measured_bytes(dim) == 100 * 34
    small = fact.join(broadcast_if_small(dim, 10_000), "k", "left")
    big = fact.join(broadcast_if_small(dim, 1000), "k", "left")
    assert "BroadcastHashJoin" in _plan(small)
    assert _plan(big).count("Broadcast") <= _plan(fact.join(dim, "k", "left")).count("Broadcast")


def test_check_suite_scans_sales_once_per_model(spark, sf0001):
    from salesmart.plans import checks

    plan = _plan(checks.data_quality_suite(spark, sf0001))
    # The staged sales model and the fact each read the sales table once, whatever the number of checks.
    assert sum(1 for line in plan.splitlines() if "sales_records.parquet" in line) == 2
