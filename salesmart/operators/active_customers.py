"""Distinct customers of any range of days, from one small stored summary for each day.

A summary is a HyperLogLog sketch of the customers who bought on a day.
Sketches can be merged, and a customer who is in several of them counts once,
so later deliveries are added to what is stored and the fact isn't read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.reports import valid
from salesmart.sources.publish import current_version, publish_table, read_published
from salesmart.sources.tables import stored

# 2^14 registers: a standard error of 0.8 percent in at most 16 KiB.
_SKETCH_BITS = 14


def add_sales(fct: DataFrame, store: str) -> DataFrame:
    """Add the dated lines of ``fct`` to the summaries at ``store`` (sale_date, customers) and return all of them.

    Lines added before change nothing, and their order doesn't matter.
    """
    summaries = (
        valid(fct).groupBy(F.to_date("SalesDate").alias("sale_date"))
        .agg(F.hll_sketch_agg("CustomerID", _SKETCH_BITS).alias("customers"))
    )
    spark = fct.sparkSession
    if current_version(spark, store) is not None:
        both = read_published(spark, store).union(summaries)
        summaries = both.groupBy("sale_date").agg(F.hll_union_agg("customers").alias("customers"))
    publish_table(summaries, store)
    return read_published(spark, store)


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated distinct customers from ``first`` to ``last``, both included."""
    days = summaries.filter(F.col("sale_date").between(first, last))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0)


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def _with_earlier(periods: DataFrame, days: int) -> DataFrame:
    """Each day's sketch merged with the sketch of the day so many days before."""
    earlier = periods.select(F.date_add("sale_date", days).alias("sale_date"), F.col("customers").alias("earlier"))
    return periods.join(earlier, "sale_date", "left").select(
        "sale_date", _merged(F.col("customers"), F.col("earlier")).alias("customers")
    )


def active_customers(summaries: DataFrame, periods: Sequence[int] = (1, 28, 365)) -> DataFrame:
    """Per calendar day, the estimated distinct customers in each of the ``periods`` of days that end with it.

    Sketches of periods of 1, 2, 4, 8 and more days are built from each other.
    Two of these, which may overlap, make up a period of any length, so a day
    takes part in a few merges and not in one for each day of the period.
    """
    span = summaries.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("sale_date"))
    out, level, length = calendar, stored(calendar.join(summaries, "sale_date", "left")), 1
    for period in sorted(periods):
        while 2 * length <= period:
            level, length = stored(_with_earlier(level, length)), 2 * length
        found = _with_earlier(level, period - length) if period > length else level
        count = F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double")
        out = out.join(found.select("sale_date", count.alias(f"active_{period}d")), "sale_date")
    return out.select("sale_date", *(f"active_{period}d" for period in periods))
