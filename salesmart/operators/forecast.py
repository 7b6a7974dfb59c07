"""Monthly demand forecast per product category.

The forecast for a month blends two simple, robust signals computed only
from training months:

* the same month one year earlier, scaled by the overall year-on-year
  growth of the last twelve training months, and
* the average of the last three training months (the recent level).

Everything is a grouped aggregate over (category, month), which is small
whatever the size of the fact; the only values brought to the driver are
the two totals of the growth ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.reports import valid


def _month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def monthly_units(fct: DataFrame) -> DataFrame:
    """Units per (CategoryName, SalesMonth) of dated sales lines."""
    return (
        valid(fct)
        .groupBy("CategoryName", F.col("SalesMonth").cast("date").alias("month"))
        .agg(F.coalesce(F.sum("Quantity"), F.lit(0)).cast("double").alias("units"))
    )


def category_demand_forecast(
    fct: DataFrame,
    last_training_month: dt.date = dt.date(2024, 12, 1),
    horizon: int = 6,
    recent_months: int = 3,
    seasonal_weight: float = 0.5,
) -> DataFrame:
    """Forecast units per category for the ``horizon`` months after ``last_training_month``."""
    end = _month(last_training_month)
    units = monthly_units(fct)
    train = units.filter(F.col("month") <= F.lit(end))

    last12_lo, prev12_lo = _add_months(end, -11), _add_months(end, -23)
    totals = train.agg(
        F.sum(F.when(F.col("month") >= F.lit(last12_lo), F.col("units"))).alias("last"),
        F.sum(F.when((F.col("month") >= F.lit(prev12_lo)) & (F.col("month") < F.lit(last12_lo)), F.col("units"))).alias(
            "prev"
        ),
    ).first()
    growth = (totals["last"] or 0.0) / totals["prev"] if totals["prev"] else 1.0

    recent_lo = _add_months(end, -(recent_months - 1))
    level = train.groupBy("CategoryName").agg(
        (F.coalesce(F.sum(F.when(F.col("month") >= F.lit(recent_lo), F.col("units"))), F.lit(0.0)) / recent_months).alias(
            "level"
        )
    )
    months = [_add_months(end, i) for i in range(1, horizon + 1)]
    grid = level.select(
        "CategoryName", "level", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    ).withColumn("_ly", F.add_months("month", -12))
    last_year = train.select(F.col("CategoryName").alias("_c"), F.col("month").alias("_m"), F.col("units").alias("_ly_units"))
    j = grid.join(
        last_year, grid["CategoryName"].eqNullSafe(last_year["_c"]) & (grid["_ly"] == last_year["_m"]), "left"
    )
    seasonal = F.coalesce(F.col("_ly_units"), F.lit(0.0)) * F.lit(growth)
    forecast = F.lit(seasonal_weight) * seasonal + F.lit(1.0 - seasonal_weight) * F.col("level")
    return j.select(
        "CategoryName",
        F.col("month").cast("timestamp_ntz").alias("SalesMonth"),
        F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast_units"),
    )
