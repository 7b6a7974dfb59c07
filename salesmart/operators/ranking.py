"""Exact row positions without sending a whole group, or the whole table, to one task.

``Window.partitionBy(g).orderBy(...)`` with ``row_number`` sorts each group
in a single task, and a window without ``partitionBy`` sorts the whole
table in one task. ``positions`` gives the same numbers from a range-
partitioned sort instead: every task sorts one key range, each task's rows
per group are counted, and a running total of those small counts gives the
offset of every (task, group) run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.sources.tables import reliable_checkpoint

_ID_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = left["_rk_pid"] == right["_rk_pid"]
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group under ``order``.

    Equal to ``row_number()`` over ``partitionBy(group_cols).orderBy(order)``
    when ``order`` breaks all ties. With ``total_name`` set, the group's row
    count is added too. The sorted rows are checkpointed (to the cluster's
    checkpoint directory) so that their partition ids stay fixed while the
    offsets are computed, even if an executor is lost.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_id", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged.withColumn("_rk_pid", F.shiftright("_rk_id", _ID_BITS)))

    runs = ranged.groupBy("_rk_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_id").alias("_rk_first")
    )
    # One row per (task, group) run: at most #tasks + #groups rows, and each
    # group spans at most #tasks of them.
    earlier = Window.partitionBy(*group_cols).orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_rk_offset", F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)))
    if total_name:
        runs = runs.withColumn(total_name, F.sum("_rk_n").over(Window.partitionBy(*group_cols)))
    run_cols = [F.col("_rk_offset"), F.col("_rk_first")] + ([F.col(total_name)] if total_name else [])
    r = runs.select("_rk_pid", *group_cols, *run_cols).alias("runs")
    joined = ranged.alias("rows").join(r, _null_safe_on(ranged.alias("rows"), r, group_cols), "inner")
    pos = (F.col("runs._rk_offset") + (F.col("rows._rk_id") - F.col("runs._rk_first")) + 1).cast("bigint")
    out = [F.col(f"rows.{c}") for c in df.columns] + [pos.alias(name)]
    if total_name:
        out.append(F.col(f"runs.{total_name}").alias(total_name))
    return joined.select(*out)


def ntile_of(position: Column | str, total: Column | str, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 1-based position, sizes differing by at most one, earlier buckets larger."""
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = (q + 1) * rem
    return (
        F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1)
        .otherwise(rem + F.floor((p - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
