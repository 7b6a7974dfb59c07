"""A raw sales table that takes many small loads, and merges their files into large ones.

A log says which files are in use. Each load and each merge first writes its
data and then adds all of its log entries at once, in one file. So readers see
either the small files or the merged one, and never what a killed run left.
Loads may go on while files are merged; two merges must not run at once.

Replaced files stay for those who are still reading them, until the next merge.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.deliveries import arrival_date
from salesmart.schemas import SALES
from salesmart.sources.tables import discard, made_here, read_if_present, settings

TARGET_BYTES = 128 << 20
# A task writes rows of up to this many days or months as they come; only for more does Spark sort them in memory first.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
_ENTRY = "file string, month date, bytes long, state string, at long"


def _note(spark: SparkSession, store: str, files: Iterable[tuple]) -> None:
    """Add (file, month, bytes, state) entries to the log, all at once."""
    at = time.time_ns()
    entries = spark.createDataFrame([(*file, at) for file in files], _ENTRY)
    entries.coalesce(1).write.parquet(f"{store}/log/{at}-{uuid.uuid4().hex[:8]}")


def _files(spark: SparkSession, store: str, *states: str) -> list[Row]:
    """The files, one small row each, whose latest state is one of ``states``."""
    log = read_if_present(
        lambda: spark.read.schema(_ENTRY).option("recursiveFileLookup", True).parquet(f"{store}/log")
    )
    if log is None:
        return []
    latest = log.groupBy("file").agg(F.max_by(F.struct("month", "bytes", "state"), "at").alias("entry"))
    return latest.select("file", "entry.*").filter(F.col("state").isin(*states)).collect()


def _written(rows: DataFrame, folder: str) -> list[tuple]:
    """Log entries of the files that ``rows`` with a column ``arrived`` make in ``folder``."""
    with settings(rows.sparkSession, _OPEN_FILES):
        rows.write.partitionBy("arrived").parquet(folder)
    day = F.nullif(F.regexp_extract("path", "arrived=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), F.lit("")).cast("date")
    listed = rows.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = listed.select("path", F.trunc(day, "month").alias("month"), "length").collect()
    return [(made_here(f.path), f.month, f.length, "in use") for f in files]


def append_sales(sales: DataFrame, store: str) -> None:
    """Add raw sales rows to the table at ``store``; those of each arrival day get files of their own."""
    rows = sales.select(*SALES.fieldNames(), arrival_date("LandingFile").alias("arrived")).hint("rebalance", "arrived")
    files = _written(rows, f"{store}/data/{uuid.uuid4().hex}")
    if files:
        _note(sales.sparkSession, store, files)


def read_sales(spark: SparkSession, store: str) -> DataFrame:
    """All rows loaded so far, each exactly once."""
    files = [f.file for f in _files(spark, store, "in use")]
    return spark.read.schema(SALES).parquet(*files) if files else spark.createDataFrame([], SALES)


def merge_small_files(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Merge files below ``target_bytes`` until each arrival month has at most one of them.

    Larger files, and months with one small file, stay as they are. Files that
    an earlier run replaced, or left when it was killed, are removed if this
    process wrote them; the others are returned, and nothing reads them.
    """
    old = _files(spark, store, "replaced", "merging")
    removed = {f.file for f in old if discard(spark, f.file)}
    if removed:
        _note(spark, store, [(file, None, None, "removed") for file in removed])
    while True:
        months = defaultdict(list)
        for file in _files(spark, store, "in use"):
            if file.bytes < target_bytes:
                months[file.month].append(file)
        months = {month: files for month, files in months.items() if len(files) > 1}
        if not months:
            return [f.file for f in old if f.file not in removed]
        # Merged rows take less room than apart, so a file gets somewhat more than the target.
        parts = [(m, max(1, int(sum(f.bytes for f in files) / target_bytes / 1.5))) for m, files in months.items()]
        small = [file for files in months.values() for file in files]
        month = F.trunc(arrival_date("LandingFile"), "month")
        rows = (
            spark.read.schema(SALES).parquet(*(f.file for f in small)).withColumn("arrived", month)
            .join(F.broadcast(spark.createDataFrame(parts, "month date, parts int")), F.expr("arrived <=> month"))
            .withColumn("part", F.pmod(F.xxhash64("SalesID", "TransactionNumber"), F.col("parts")))
            .repartition(sum(n for _, n in parts), "arrived", "part").select(*SALES.fieldNames(), "arrived")
        )
        folder = made_here(f"{store}/data/{uuid.uuid4().hex}")
        _note(spark, store, [(folder, None, None, "merging")])
        merged = _written(rows, folder)
        replaced = [(f.file, f.month, f.bytes, "replaced") for f in small]
        _note(spark, store, [*merged, *replaced, (folder, None, None, "merged")])
