"""Structured Streaming jobs over the sales landing folder.

All jobs read the folder as a file stream with the declared schema and run
with ``trigger(availableNow=True)``: each run processes every file not yet
seen and stops. Progress lives in the checkpoint, so a run that is killed
mid-batch is retried from the write-ahead log on restart, and every sink
is exactly-once: Parquet file sinks commit through their metadata log, and
``foreachBatch`` sinks replace what an earlier try of the batch has written.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.marts import fact_with_matches, FACT_COLUMNS
from salesmart.operators.reports import REVENUE
from salesmart.operators.staging import stg_sales
from salesmart.schemas import SALES
from salesmart.sources.csv import stream_csv
from salesmart.sources.publish import publish_table, read_published
from salesmart.sources.tables import read_if_present


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch adds its changes to the checkpoint instead of a copy of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB on the executors' disks, not in their heap.

    A query that has run before stays with the store that its checkpoint names.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Size of a micro-batch: a backlog is worked off in bounded batches, however small or large its files are.
MAX_BATCH_BYTES = 8 << 30


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New sales landing files as a stream of raw rows, in batches of ``max_files_per_trigger`` or by size."""
    if max_files_per_trigger:
        return stream_csv(spark, landing, SALES, maxFilesPerTrigger=str(max_files_per_trigger))
    return stream_csv(spark, landing, SALES, maxBytesPerTrigger=str(MAX_BATCH_BYTES))


# ----------------------------------------------------------------- raw append


def start_sales_load(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger=None):
    """Start appending new sales files to the raw Parquet table at ``target``."""
    return (
        sales_stream(spark, landing, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def load_new_sales_files(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger=None):
    """Append every sales file not loaded before to the raw table, then stop."""
    _run(start_sales_load(spark, landing, target, checkpoint, max_files_per_trigger))


# ----------------------------------------------------------------- fact append

# Every micro-batch broadcasts its dimensions anew, and the driver holds the copies of earlier batches for a while.
MAX_BROADCAST_BYTES = 32 << 20


def start_fact_append(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger=None,
):
    """Start turning new sales lines into fact rows against the static dimensions and appending them."""
    staged = stg_sales(sales_stream(spark, landing, max_files_per_trigger))
    fact = fact_with_matches(staged, customers, products, employees, max_broadcast_bytes=MAX_BROADCAST_BYTES)
    return (
        fact.select(*FACT_COLUMNS).writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ----------------------------------------------------------------- daily revenue


def _publish_days(days_path: str):
    """foreachBatch step of the per-day revenue table.

    The batch holds the totals of every (day, invoice) so far, read from the
    checkpointed state store. They are summed per day and published as a new
    version of the day table. A retried batch publishes the same totals again.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        per_day = batch.groupBy("sale_date").agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.count("TransactionNumber").cast("bigint").alias("invoices"),
        )
        publish_table(per_day.coalesce(1), days_path)

    return step


def start_daily_revenue(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    days_path: str,
    checkpoint: str,
    max_files_per_trigger=None,
):
    """Start maintaining lines, revenue and invoices per sale day as sales files stream in.

    The running totals per (day, invoice) live in the streaming state store
    (kept in the checkpoint); late lines update their day however late.
    """
    staged = stg_sales(sales_stream(spark, landing, max_files_per_trigger))
    fact = fact_with_matches(staged, customers, products, employees)
    totals = (
        fact.filter(F.col("SalesDate_Status") == "Valid")
        .groupBy(F.col("SalesDate").cast("date").alias("sale_date"), "TransactionNumber")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("NetRevenue").cast(REVENUE).alias("revenue"))
    )
    with _state_on_disk(spark):
        return (
            totals.writeStream.outputMode("complete")
            .foreachBatch(_publish_days(days_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_daily_revenue(spark: SparkSession, days_path: str) -> DataFrame:
    return read_published(spark, days_path).select("sale_date", "lines", "revenue", "invoices")


# ----------------------------------------------------------------- first arrivals


class QueryGroup:
    """Several streaming queries started together and handled as one."""

    def __init__(self, queries):
        self.queries = list(queries)

    @property
    def isActive(self) -> bool:
        return any(q.isActive for q in self.queries)

    @property
    def status(self) -> dict:
        st = [q.status for q in self.queries]
        return {
            "isTriggerActive": any(x.get("isTriggerActive") for x in st),
            "isDataAvailable": any(x.get("isDataAvailable") for x in st),
        }

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def exception(self):
        for q in self.queries:
            if q.exception() is not None:
                return q.exception()
        return None

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _append_new_keys(target: str):
    """foreachBatch step: keep the keys first seen in this batch, written to the batch's own folder."""

    def step(batch: DataFrame, batch_id: int) -> None:
        first = batch.filter(F.col("_first") == F.col("_last")).select("_row.*")
        first.write.mode("overwrite").parquet(f"{target}/batch-{batch_id:06d}")

    return step


def start_dedup(spark: SparkSession, landing: str, target: str, checkpoint: str, max_files_per_trigger=None):
    """Start passing each sales line downstream only the first time its SalesID arrives.

    The streaming state store keeps, per SalesID, the row from the smallest
    landing file and the first and last batch time the key was seen (no
    timeout, so a repeat is dropped however late). A key is new in a batch
    exactly when both times are that batch's time. Rows with a NULL SalesID
    pass through a second, stateless query unchanged. All work stays in the JVM.
    """
    stream = sales_stream(spark, landing, max_files_per_trigger)
    cols = [F.col(c) for c in SALES.fieldNames()]
    arrivals = (
        stream.filter(F.col("SalesID").isNotNull())
        .withColumn("_at", F.current_timestamp())
        .groupBy("SalesID")
        .agg(
            F.min_by(F.struct(*cols), F.col("LandingFile")).alias("_row"),
            F.min("_at").alias("_first"),
            F.max("_at").alias("_last"),
        )
    )
    with _state_on_disk(spark):
        keyed = (
            arrivals.writeStream.outputMode("update")
            .foreachBatch(_append_new_keys(f"{target}/keyed"))
            .option("checkpointLocation", f"{checkpoint}/keyed")
            .trigger(availableNow=True)
            .start()
        )
    nulls = (
        stream.filter(F.col("SalesID").isNull())
        .writeStream.format("parquet")
        .option("path", f"{target}/null_keys")
        .option("checkpointLocation", f"{checkpoint}/null_keys")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return QueryGroup([keyed, nulls])


def read_first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """Everything the dedup stream has passed downstream so far."""
    found = [
        read_if_present(lambda path=path: spark.read.schema(SALES).parquet(path))
        for path in (f"{target}/keyed/batch-*", f"{target}/null_keys")
    ]
    parts = [df for df in found if df is not None]
    if not parts:
        return spark.createDataFrame([], SALES)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- watermark


def start_late_rows_watermark(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    delay: str = "7 days",
    max_files_per_trigger=None,
):
    """Start counting sales lines per sale day with an event-time watermark of ``delay``.

    A day's count is emitted once the watermark passes the end of the day;
    lines arriving after that are dropped, which bounds the state to the
    days still open.
    """
    stream = sales_stream(spark, landing, max_files_per_trigger).filter(F.col("SalesDate").isNotNull())
    # Sale times have no zone; reading them as UTC keeps days whole in any session's zone.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("SalesDate"))
    day = F.floor(F.unix_seconds("window.start") / 86400).cast("int")
    counts = (
        stream.withColumn("event_time", F.timestamp_micros(micros))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .select(F.date_add(F.lit("1970-01-01").cast("date"), day).alias("sale_date"), "lines")
    )
    return (
        counts.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
