"""Distinct customers of ranges of days from stored summaries, against exact counts."""

import datetime as dt

from salesmart.operators.active_customers import active_customers, add_sales, customers_between
from salesmart.sources.tables import new_work_dir

DAY = dt.date(2024, 1, 1)
# (customer, day): customer 1 comes again and again, nobody on the days 3 to 39, and day 40 has a line without a customer.
SALES = [(1, 0), (1, 0), (2, 0), (1, 1), (3, 2), (None, 40), (1, 41), (4, 41)] + [(100 + i, 400) for i in range(3000)]


def _lines(spark, sales):
    rows = [(c, dt.datetime.combine(DAY + dt.timedelta(d), dt.time(12)), "Valid") for c, d in sales]
    rows.append((9999, dt.datetime(1200, 1, 1), "Data_Error"))
    return spark.createDataFrame(rows, "CustomerID long, SalesDate timestamp_ntz, SalesDate_Status string")


def _exact(first, last):
    return len({c for c, d in SALES if c is not None and first <= d <= last})


def test_rolling_counts_after_two_deliveries(spark):
    store = new_work_dir(spark, "summaries-test")
    add_sales(_lines(spark, SALES[::2]), store)
    once = add_sales(_lines(spark, SALES[1::2]), store)
    again = add_sales(_lines(spark, SALES[:5]), store)
    rows = {r.sale_date: r for r in active_customers(again, (1, 3, 28, 365)).collect()}
    assert len(rows) == 401
    for day, row in rows.items():
        at = (day - DAY).days
        for period in (1, 3, 28, 365):
            exact = _exact(at - period + 1, at)
            assert abs(row[f"active_{period}d"] - exact) <= 0.05 * exact, (day, period)
    for first, last in ((0, 0), (1, 41), (3, 39), (2, 400)):
        got = customers_between(once, DAY + dt.timedelta(first), DAY + dt.timedelta(last))
        assert abs(got - _exact(first, last)) <= 0.05 * _exact(first, last)


def test_no_sales(spark):
    empty = add_sales(_lines(spark, []), new_work_dir(spark, "summaries-test"))
    assert active_customers(empty).count() == 0
