"""The daily jobs: build and publish the marts, publish the fact by month, merge by arrival day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import period_start
from salesmart.operators import incremental, marts, quality
from salesmart.operators.staging import resolve_as_of, stage_all
from salesmart.plans.models import DEFAULT_AS_OF, models
from salesmart.schemas import RAW_TABLES
from salesmart.sources.csv import load_entities, read_loaded
from salesmart.sources.publish import publish_table, read_published
from salesmart.sources.tables import as_view, new_work_dir, raw_tables

MART_TABLES = ("dim_customers", "dim_employees", "dim_products", "fct_sales")


def publish_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Publish independent tables as concurrent Spark jobs; return each as published."""
    root = out_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(publish_table, df, f"{root}/{name}") for name, df in tables.items()}
        for f in futures.values():
            f.result()
    return {name: read_published(spark, f"{root}/{name}") for name in tables}


def build_marts(
    spark: SparkSession,
    raw: str | Mapping[str, DataFrame],
    out_dir: str,
    as_of: dt.datetime | dt.date | str | None = None,
    report_only: bool = False,
) -> dict[str, DataFrame]:
    """Stage, check, build and publish the four mart tables; return them as published.

    ``raw`` is the folder of raw tables or the tables by name.
    ``as_of`` (default: now) is read once and used by the whole run. The
    staging checks run first: unless ``report_only``, a failure stops the
    run before any mart is written. The dimensions are published, the fact
    is built from the published dimensions, and the mart checks run on the
    published tables; unless ``report_only``, a failure there fails the run
    after writing. The 46-row check report is published as ``check_report``.
    """
    as_of = resolve_as_of(as_of)
    if isinstance(raw, str):
        raw = raw_tables(spark, raw)
    staged = stage_all(raw, as_of)
    for name, df in staged.items():
        as_view(df, name)
    staging_report = quality.check_report(staged, quality.STAGING_MODELS)
    staging_rows = staging_report.collect()
    failed = [(r.model, r.column_name, r.check_name, int(r.failures)) for r in staging_rows if not r.passed]
    if failed and not report_only:
        raise quality.DataQualityError(failed)

    locs = marts.locations(staged["stg_cities"], staged["stg_countries"])
    dims = {
        "dim_customers": marts.dim_customers(staged["stg_customers"], locs),
        "dim_employees": marts.dim_employees(staged["stg_employees"], locs),
        "dim_products": marts.dim_products(staged["stg_products"], staged["stg_categories"]),
    }
    published = publish_all(spark, dims, out_dir)
    fct = marts.fct_sales(staged["stg_sales"], published["dim_customers"], published["dim_products"], published["dim_employees"])
    publish_table(fct, f"{out_dir.rstrip('/')}/fct_sales")
    published["fct_sales"] = read_published(spark, f"{out_dir.rstrip('/')}/fct_sales")

    mart_models = dict(published)
    mart_models["locations"] = locs
    mart_report = quality.check_report(mart_models, quality.MART_MODELS)
    report = spark.createDataFrame(staging_rows, staging_report.schema).unionByName(mart_report)
    publish_table(report, f"{out_dir.rstrip('/')}/check_report")
    if not report_only:
        quality.enforce(read_published(spark, f"{out_dir.rstrip('/')}/check_report"))
    return published


def daily_mart_build(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    as_of: dt.datetime | dt.date | str | None = None,
    report_only: bool = True,
) -> DataFrame:
    """The whole daily job; returns the sales fact as published.

    Defaults to report-only so a run over dirty raw data still publishes the
    marts with their check report; pass ``report_only=False`` to stop on a
    failed check.
    """
    out = out_dir or new_work_dir(spark, "daily_mart_build")
    return build_marts(spark, raw_dir, out, as_of, report_only)["fct_sales"]


def landing_to_marts(
    spark: SparkSession,
    landing_root: str,
    out_dir: str,
    as_of: dt.datetime | dt.date | str | None = None,
    report_only: bool = False,
) -> DataFrame:
    """Load the new files of all landing folders, then build and publish the marts; return the published fact.

    Raw tables, load progress and marts live in ``raw``, ``progress`` and
    ``marts`` under ``out_dir``. A load that fails stops the run before any
    model is built; the next run takes up its files again.
    """
    root = out_dir.rstrip("/")
    load_entities(spark, landing_root, f"{root}/raw", f"{root}/progress")
    raw = {name: read_loaded(spark, f"{root}/raw/{name}", schema) for name, schema in RAW_TABLES.items()}
    return build_marts(spark, raw, f"{root}/marts", as_of, report_only)["fct_sales"]


def publish_fact_by_month(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fact partitioned by ``SalesMonthKey`` ('yyyy-MM'), replacing the table as a whole."""
    target = out_dir or new_work_dir(spark, "publish_fact_by_month")
    m = models(spark, raw_dir)
    # Neighbouring tasks share a month at most, so each month gets a few files.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def by_month(lines: DataFrame) -> DataFrame:
        return lines.repartitionByRange(parts, "SalesMonthKey", "SalesID")

    month = F.date_format(period_start("SalesDate", "month"), "yyyy-MM")
    # The few columns of a sales line are shuffled, not the wide fact row.
    keyed = marts.fact_with_matches(
        by_month(m["stg_sales"].withColumn("SalesMonthKey", month)),
        m["dim_customers"], m["dim_products"], m["dim_employees"],
        extra_sales_columns=("SalesMonthKey",), lay_out=by_month,
    ).select(*marts.FACT_COLUMNS, "SalesMonthKey")
    publish_table(keyed, target, partition_by=["SalesMonthKey"])
    return read_published(spark, target).select(*keyed.columns)


def _merged_fact(spark: SparkSession, raw_dir: str, root: str, day: dt.date | None, as_of) -> DataFrame:
    """Merge the arrival days up to ``day``, or all, into the fact store under ``root``, and read the fact from it."""
    store = f"{root.rstrip('/')}/fct_sales"
    m = models(spark, raw_dir, as_of)
    raw_sales = raw_tables(spark, raw_dir)["sales_records"]
    days = [d for d in incremental.arrival_days(raw_sales) if day is None or d.day <= day]
    if not days:
        return m["fct_sales"].limit(0)
    incremental.merge_days(raw_sales, m["dim_customers"], m["dim_products"], m["dim_employees"], store, days)
    return incremental.current_fact(spark, store, day)


def fact_incremental_merge(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Keep the fact current by merging each arrival day's lines by SalesID; return the current fact.

    Every arrival day of the raw sales is merged in order, and the store is
    written after each.
    """
    return _merged_fact(spark, raw_dir, out_dir or new_work_dir(spark, "fact_incremental_merge"), None, as_of)


def fact_as_of_day(
    spark: SparkSession, raw_dir: str, day: dt.date = dt.date(2024, 6, 30), out_dir: str | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """The fact as it stood after the arrivals of ``day``, read from a store of fact versions.

    The same store answers any earlier day. Arrivals after ``day`` are not
    merged, so nothing in them can change the answer or fail the run.
    """
    return _merged_fact(spark, raw_dir, out_dir or new_work_dir(spark, "fact_as_of_day"), day, as_of)
