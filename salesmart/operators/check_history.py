"""Results of the sales checks month by month, which later deliveries add to.

What a month's deliveries add is stored per SalesID: how many lines it has in
the staged sales and in the fact, and how many of them fail each check. A line
whose SalesID came before is found among these small rows, so the sales of
earlier months aren't read again.

Each month is committed by one row of a log. Adding a month again replaces
what was stored for it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.deliveries import arrival_date
from salesmart.operators.incremental import arrival_days
from salesmart.operators.marts import fact_with_matches
from salesmart.operators.quality import UNIQUE, Check, declared_checks, failing
from salesmart.operators.staging import stg_sales
from salesmart.sources.tables import by_key, made_here, stored

_KEY = "SalesID"
_CHECKS = {model: [c for c in declared_checks() if c.model == model] for model in ("stg_sales", "fct_sales")}


def _name(check: Check) -> str:
    return f"{check.kind}_{check.column}"


def _counts_by_key(rows: DataFrame, model: str, n: int) -> DataFrame:
    """Per SalesID, the lines of ``model``, about ``n`` in all, and how many of them fail each check of single rows."""
    checks = [c for c in _CHECKS[model] if c.kind != UNIQUE]
    failed = rows.select(_KEY, *(failing(c).alias(_name(c)) for c in checks))
    counts = by_key(failed, _KEY, n).groupBy(_KEY).agg(
        F.count("*").alias("lines"), *(F.count_if(_name(c)).alias(_name(c)) for c in checks)
    )
    return counts.select(F.lit(model).alias("model"), "*")


def add_deliveries(raw_sales: DataFrame, dimensions: Mapping[str, DataFrame], store: str) -> None:
    """Add each arrival month of ``raw_sales``, which must be there with all its rows, to the results at ``store``.

    ``dimensions`` holds dim_customers, dim_products and dim_employees. A
    landing file without a date fails before anything is stored.
    """
    spark = raw_sales.sparkSession
    files: dict[dt.date, list[str]] = {}
    for day in arrival_days(raw_sales):
        files.setdefault(day.day.replace(day=1), []).extend((day.first_file, day.last_file))
    staged = stg_sales(raw_sales, keep=("LandingFile",))
    sides = (stored(dimensions[name]) for name in ("dim_customers", "dim_products", "dim_employees"))
    fact = fact_with_matches(staged, *sides, extra_sales_columns=("LandingFile",))
    for month in sorted(files):
        # The range of file names reaches the scan, so other months' lines aren't read.
        arrived = F.col("LandingFile").between(min(files[month]), max(files[month])) & (
            F.trunc(arrival_date("LandingFile"), "month") == F.lit(month)
        )
        n = raw_sales.filter(arrived).count()
        counts = _counts_by_key(staged.filter(arrived), "stg_sales", n).unionByName(
            _counts_by_key(fact.filter(arrived), "fct_sales", n), allowMissingColumns=True
        )
        path = made_here(f"{store.rstrip('/')}/counts/{month}-{uuid.uuid4().hex[:12]}")
        counts.select(F.lit(month).alias("arrival_month"), "*").write.parquet(path)
        entry = spark.range(1).select(
            F.lit(month).alias("arrival_month"), F.lit(path).alias("path"), F.current_timestamp().alias("added")
        )
        entry.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/log")


def check_history(spark: SparkSession, store: str) -> DataFrame:
    """For each stored month, the failures of every check over all sales that had arrived by its end."""
    log = spark.read.parquet(f"{store.rstrip('/')}/log")
    paths = [r.path for r in log.groupBy("arrival_month").agg(F.max_by("path", "added").alias("path")).collect()]
    counts = spark.read.parquet(*paths)
    counts = by_key(counts, _KEY, counts.count())
    # A SalesID counts once as repeated, in the month that brings its second line.
    so_far = F.sum("lines").over(Window.partitionBy("model", _KEY).orderBy("arrival_month"))
    repeated = F.col(_KEY).isNotNull() & (F.col("so_far") > 1) & (F.col("so_far") - F.col("lines") <= 1)
    counts = counts.withColumn("so_far", so_far).withColumn(f"{UNIQUE}_{_KEY}", repeated.cast("long"))
    names = {_name(c) for checks in _CHECKS.values() for c in checks}
    monthly = counts.groupBy("arrival_month", "model").agg(*(F.sum(n).alias(n) for n in sorted(names)))
    results = F.explode(F.array(*(
        F.struct(
            F.lit(model).alias("of"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
            F.col(_name(c)).alias("added"),
        )
        for model, checks in _CHECKS.items() for c in checks
    )))
    # One row per month and check is left to sum up.
    until = Window.partitionBy("model", "column_name", "check_name").orderBy("arrival_month")
    return (
        monthly.select("arrival_month", "model", results.alias("r")).filter("r.of = model")
        .select("arrival_month", "model", "r.column_name", "r.check_name", F.col("r.added").alias("added"))
        .withColumn("failures", F.sum("added").over(until)).drop("added")
        .withColumn("passed", F.col("failures") == 0)
    )
