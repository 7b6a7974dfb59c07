"""Data checks against their expected-result SQL, on the odd-rows copy where most checks fail."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans import checks


def test_suite_declares_46_checks():
    decl = quality.declared_checks()
    assert len(decl) == 46
    kinds = [c.kind for c in decl]
    assert kinds.count("unique") == 12 and kinds.count("not_null") == 27
    assert kinds.count("non_negative") == 4 and kinds.count("relationships") == 3


def test_enforce_raises_unless_report_only(spark, odd):
    report = checks.data_quality_suite(spark, odd)
    failed = quality.enforce(report, report_only=True)
    assert failed
    with pytest.raises(quality.DataQualityError):
        quality.enforce(report)


def test_quarantine_partitions_the_input(spark, odd):
    out = checks.quarantine_bad_sales(spark, odd)
    raw = spark.read.parquet(f"{odd}/sales_records.parquet")
    assert out.count() == raw.count()
    clean = out.filter(~F.col("quarantined")).drop("reasons", "quarantined")
    bad = out.filter(F.col("quarantined"))
    assert clean.count() + bad.count() == raw.count()
    assert clean.unionByName(bad.drop("reasons", "quarantined")).exceptAll(raw).count() == 0


def test_custom_check_null_passes(spark):
    df = spark.createDataFrame([(1, 0.5), (2, None), (3, 1.5), (4, -0.1)], "id int, d double")
    bad = quality.custom_violations(df, (F.col("d") >= 0) & (F.col("d") <= 1))
    assert sorted(r.id for r in bad.collect()) == [3, 4]


def test_added_checks(spark):
    """Any kind on any column, references between any two models, custom rules, and several unique checks."""
    cities = [(1, "01234", 1), (2, "01234-5678", 9), (3, "1234", 9), (4, None, None), (4, "01234", 1)]
    tables = {
        "cities": spark.createDataFrame(cities, "id int, zip string, country int"),
        "countries": spark.createDataFrame([(1,), (None,)], "id int"),
    }
    zips = r"zip RLIKE '^[0-9]{5}(-[0-9]{4})?\\z'"
    wanted = [
        (quality.Check("cities", "id", quality.UNIQUE), 1),
        (quality.Check("cities", "zip", quality.UNIQUE), 1),
        (quality.Check("cities", "country", quality.NOT_NULL), 1),
        (quality.Check("cities", "country", quality.RELATIONSHIPS, ("countries", "id")), 2),
        (quality.Check("cities", "zip", "zip_format", rule=zips), 1),
        (quality.Check("countries", "id", quality.NON_NEGATIVE), 0),
    ]
    report = quality.check_report(tables, checks=[c for c, _ in wanted]).collect()
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in report}
    assert got == {(c.model, c.column, c.kind): (n, n == 0) for c, n in wanted}


@pytest.mark.parametrize("check", [
    quality.Check("towns", "id", quality.UNIQUE),
    quality.Check("cities", "name", quality.UNIQUE),
    quality.Check("cities", "id", "odd"),
    quality.Check("cities", "id", quality.RELATIONSHIPS, ("towns", "id")),
])
def test_unknown_names_in_checks_fail(spark, check):
    with pytest.raises(ValueError):
        quality.check_report({"cities": spark.range(1)}, checks=[check])


def test_suite_with_further_checks(spark, sf0001):
    report = checks.declared_check_suite(spark, sf0001).collect()
    assert len({(r.model, r.column_name, r.check_name) for r in report}) == len(report) == 53
    with pytest.raises(quality.DataQualityError):
        checks.declared_check_suite(spark, sf0001, report_only=False)


def test_suite_fails_the_run_unless_report_only(spark, odd):
    with pytest.raises(quality.DataQualityError):
        checks.data_quality_suite(spark, odd, report_only=False)
