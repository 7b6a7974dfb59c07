"""Check results stored month by month, against the whole suite over all sales that had arrived."""

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.check_history import add_deliveries, check_history
from salesmart.operators.deliveries import arrival_date
from salesmart.operators.marts import build_models
from salesmart.sources.tables import by_key, new_work_dir, raw_tables, stored


def test_each_month_equals_the_whole_suite(spark, odd):
    raw = dict(raw_tables(spark, odd))
    month = F.trunc(arrival_date("LandingFile"), "month")
    sales = stored(raw["sales_records"].withColumn("month", month))
    months = [r.month for r in sales.select("month").distinct().orderBy("month").collect()]
    cuts = [months[0], months[len(months) // 2], months[-1]]
    dimensions = build_models(raw, "2026-01-01")
    store = new_work_dir(spark, "check-history-test")
    before = None
    # Each delivery comes without the sales of the earlier ones; the last one comes twice.
    for cut in [*cuts, cuts[-1]]:
        late = sales.filter(F.col("month") <= cut) if before is None else sales.filter(
            (F.col("month") > before) & (F.col("month") <= cut)
        )
        add_deliveries(late.drop("month"), dimensions, store)
        before = cut if cut != cuts[-1] else cuts[1]
    got = check_history(spark, store).collect()
    assert len(got) == 19 * len(months)
    for cut in cuts:
        arrived = raw | {"sales_records": sales.filter(F.col("month") <= cut).drop("month")}
        full = quality.check_report(build_models(arrived, "2026-01-01"), ["stg_sales", "fct_sales"]).collect()
        assert {tuple(r)[1:] for r in got if r.arrival_month == cut} == {tuple(r) for r in full}
    assert any(r.failures for r in got if r.check_name == "unique")


@pytest.mark.parametrize("rows_in_task", [500_000, 2])
def test_repeated_sales_ids(spark, monkeypatch, rows_in_task):
    """7 comes again in the next month, 8 three times at once, 9 once; a line without SalesID is no repetition."""
    tasks = []

    def dealt(rows, key, n):
        tasks.append(n // rows_in_task + 1)
        return by_key(rows, key, n, rows_in_task)

    monkeypatch.setattr("salesmart.operators.check_history.by_key", dealt)
    lines = [(7, "2024/01/05"), (8, "2024/01/05"), (8, "2024/01/06"), (8, "2024/01/06"), (None, "2024/01/07"),
             (None, "2024/02/01"), (7, "2024/02/01"), (7, "2024/03/01"), (9, "2024/03/01")]
    schema = spark.createDataFrame([], "SalesID int, SalesPersonID int, CustomerID int, ProductID int, Quantity int, "
                                   "Discount decimal(3,2), TotalPrice decimal(10,2), SalesDate timestamp_ntz, "
                                   "TransactionNumber string, LandingFile string").schema
    files = [(key, 1, 1, 1, 1, None, None, None, "t", f"sales/{day}/a.csv") for key, day in lines]
    empty = {
        "dim_customers": "CustomerID int, FirstName string, MiddleInitial string, LastName string, CityName string, "
                         "CountryName string",
        "dim_products": "ProductID int, ProductName string, Price decimal(10,2), Class string, CategoryName string, "
                        "Resistant string, IsAllergic string, VitalityDays int, ModifyDate timestamp_ntz",
        "dim_employees": "EmployeeID int, FirstName string, MiddleInitial string, LastName string, CityName string, "
                         "CountryName string, BirthDate date, Gender string, HireDate date",
    }
    store = new_work_dir(spark, "check-history-test")
    add_deliveries(
        spark.createDataFrame(files, schema), {k: spark.createDataFrame([], v) for k, v in empty.items()}, store
    )
    rows = check_history(spark, store).filter("model = 'stg_sales' AND column_name = 'SalesID'").collect()
    found = {(r.check_name, r.arrival_month.month): r.failures for r in rows}
    assert [found["unique", m] for m in (1, 2, 3)] == [1, 2, 2]
    assert [found["not_null", m] for m in (1, 2, 3)] == [1, 2, 2]
    # Each month's lines in both models, then the stored counts of all months.
    assert tasks == [n // rows_in_task + 1 for n in (5, 5, 2, 2, 2, 2, 14)]
