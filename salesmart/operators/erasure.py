"""Erasing the personal data of listed customers from stored tables.

A table is written anew without the data, its row count and sums are compared
with before, and only then do readers get the new version. The old version is
removed if this process made it. Other old versions may belong to another run
that still reads them; they are returned, to be removed by whoever keeps them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import incremental
from salesmart.sources.publish import committed_versions, publish_table, read_published
from salesmart.sources.tables import discard, stored

NAME_COLUMNS = ("FirstName", "MiddleInitial", "LastName", "Address")


class ErasureError(RuntimeError):
    """A rewritten table differs from the old one in more than the erased columns."""


def without_personal_data(
    rows: DataFrame, customer_ids: DataFrame, columns: Sequence[str], key: str = "CustomerID"
) -> DataFrame:
    """``rows`` with NULL in ``columns`` where the key is listed in the first column of ``customer_ids``.

    Listed ids may repeat, be NULL or have no row; rows without a key stay as they are.
    """
    listed = customer_ids.select(F.col(customer_ids.columns[0]).alias("_listed")).dropna().distinct()
    joined = rows.join(listed, rows[key] == listed["_listed"], "left")
    return joined.select(*(
        F.when(F.col("_listed").isNull(), rows[c]).alias(c) if c in columns else rows[c] for c in rows.columns
    ))


def _same_totals(before: DataFrame, sums: Sequence[str]) -> Callable[[DataFrame], None]:
    def totals(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), *(F.sum(c) for c in sums)).first())

    want = totals(before)

    def check(after: DataFrame) -> None:
        if totals(after) != want:
            raise ErasureError(f"rows and sums were {want} and would become {totals(after)}")

    return check


def erase_published(
    spark: SparkSession, target: str, customer_ids: DataFrame, columns: Sequence[str], sums: Sequence[str] = ()
) -> list[str]:
    """Erase ``columns`` of the listed customers in a published table; return old versions that remain."""
    old = committed_versions(spark, target)
    rows = read_published(spark, target)
    publish_table(without_personal_data(rows, customer_ids, columns), target, verify=_same_totals(rows, sums))
    return [version for version in old if not discard(spark, version)]


def erase_fact_versions(spark: SparkSession, store: str, customer_ids: DataFrame) -> list[str]:
    """Erase the listed customers' names in all versions of a fact store; return old folders that remain.

    No day may be merged meanwhile.
    """
    check = _same_totals(incremental.fact_versions(spark, store), ["NetRevenue"])
    return incremental.rewrite_versions(
        spark, store, lambda rows: without_personal_data(rows, customer_ids, ["CustomerFullName"]), check
    )


def erase_customers(
    spark: SparkSession, customer_ids: DataFrame, raw_customers: str, marts: str, fact_store: str | None = None
) -> list[str]:
    """Erase names and addresses of the listed customers everywhere; return old versions that are left to remove.

    ``raw_customers`` is the published raw customer table, ``marts`` the folder
    of published marts. All sales lines stay, so no total changes, and marts
    built again from the raw tables don't hold the erased values. Running it
    again changes nothing. The ids may be read from the same tables.
    """
    customer_ids = stored(customer_ids)
    left = erase_published(spark, raw_customers, customer_ids, NAME_COLUMNS)
    left += erase_published(spark, f"{marts}/dim_customers", customer_ids, NAME_COLUMNS)
    revenue = ["NetRevenue", "GrossRevenue"]
    left += erase_published(spark, f"{marts}/fct_sales", customer_ids, ["CustomerFullName"], revenue)
    if fact_store:
        left += erase_fact_versions(spark, fact_store, customer_ids)
    return left
