"""Reading raw tables and publishing models as views or tables.

Raw tables are Parquet, one folder or file per table under a root. Models
are lazy DataFrames; ``as_view`` publishes one to SQL for the session and
``as_table`` replaces a stored table with a model's full result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of raw table ``name``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing has been written there yet; other failures go through."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the session's parallelism).

    A Parquet file written as one row group is read by a single task, and
    every narrow step after the scan (staging, broadcast joins, the write)
    would run in that one task. Only such under-split scans are shuffled;
    a scan that already has enough partitions is returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """What is run inside has these session settings; the ones from before come back at the end."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


ROWS_IN_TASK = 500_000


def by_key(df: DataFrame, key: str, rows: int, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, with all rows of a ``key`` in one task, for grouping by it.

    Grouping holds a task's keys in memory. Where most keys have few rows,
    summing up before the shuffle saves nothing, and Spark merges small shuffle
    partitions by their compressed bytes, so a task's keys would grow with the
    table. Here the number of tasks grows instead. The rows should be narrow. A
    table that fits in one task is returned unchanged.
    """
    return df.repartition(rows // rows_in_task + 1, key) if rows > rows_in_task else df


# Tables large enough that their scans should use the whole cluster.
FACT_SOURCES = ("sales_records",)


class RawTables(Mapping):
    """Lazily opened raw tables of one root folder, by name."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] = RAW_TABLES):
        self.spark = spark
        self.root = root
        self._names = tuple(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = source(self.spark, self.root, name)
            self._frames[name] = spread(df) if name in FACT_SOURCES else df
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def raw_tables(spark: SparkSession, root: str) -> RawTables:
    """The seven raw entity tables under ``root``."""
    return RawTables(spark, root)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view evaluated on each read; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def as_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "overwrite") -> DataFrame:
    """Replace the Parquet table at ``path`` with the full result of ``df`` and read it back.

    A plain overwrite deletes the old files first and is not atomic: a reader
    during the write may see a partial table. ``sources.publish.publish_table``
    writes a new version instead and gives readers either the old or the new
    table; the jobs use that.
    """
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's written tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``; only when it is unset, a
    ``_checkpoints`` folder under the warehouse directory is set as the
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    Unlike a local checkpoint it survives the loss of the executors that
    computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back, which cuts its lineage.

    Like a checkpoint it survives lost executors. Its columns are compressed,
    later steps read only those that they use, and Spark knows its size: it
    broadcasts a small side of a join by itself, and splits the hot keys of
    a join with a larger one.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Folders that this process has made and may therefore remove.
_MADE: set[str] = set()


def made_here(path: str) -> str:
    """``path``, noted as a new folder of this process; call it before writing there for the first time."""
    _MADE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this process made it; say whether nothing is left there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path in _MADE:
        files.delete(folder, True)
        _MADE.discard(path)
    return not files.exists(folder)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under ``work_root`` for one run of job ``name``."""
    return made_here(f"{work_root(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}")
