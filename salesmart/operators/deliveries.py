"""Operators over how rows were delivered: repeats, corrections, late files and versions.

Sales lines land in daily files and may be re-sent unchanged, re-sent as a
correction (same SalesID, new values) or arrive months late; products and
other dimensions may be delivered again as a new version. These operators
dedupe, audit, merge and version such deliveries.

"Latest version per key" is a grouped ``max_by`` (partially aggregated on
the map side) rather than a window, so a key holding many rows (a NULL key,
say) never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import KEYS
from salesmart.sources.tables import stored


class ConflictingDeliveryError(RuntimeError):
    """Two different rows for one key arrived in the same file."""


def arrival_date(landing_file: Column | str = "LandingFile") -> Column:
    """The arrival day encoded in a landing path ``sales/YYYY/MM/DD/<name>.csv``; NULL if absent."""
    c = F.col(landing_file) if isinstance(landing_file, str) else landing_file
    dated = F.substring_index(c, "/", -4)
    day = F.translate(F.substring(dated, 1, 10), "/", "-").cast("date")
    return F.when(dated.rlike(r"^\d{4}/\d{2}/\d{2}/[^/]*$"), day)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL); rows differing in any column are all kept.

    A hash aggregate on all columns: copies collapse in the map-side partial
    aggregation before anything is shuffled, however many copies one row has.
    """
    return df.dropDuplicates()


def late_arrival_report(raw_sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per arrival day: rows, files, rows later than ``late_after_days``, the largest delay, undated rows."""
    arrived = raw_sales.select(
        arrival_date("LandingFile").alias("arrival_date"),
        "LandingFile",
        F.col("SalesDate").cast("date").alias("_sale_day"),
    )
    delay = F.datediff("arrival_date", "_sale_day")
    return arrived.groupBy("arrival_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("LandingFile").cast("bigint").alias("files"),
        F.count_if(F.col("_sale_day").isNotNull() & (delay > late_after_days)).cast("bigint").alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count_if(F.col("_sale_day").isNull()).cast("bigint").alias("null_date_rows"),
    )


def redelivery_audit(raw_sales: DataFrame, key: str = "SalesID", file_col: str = "LandingFile") -> DataFrame:
    """Keys delivered two or more times: deliveries, files, distinct versions and first and last file.

    Most keys arrive once, so the keys found twice or more are found first
    with a partial count, and the distinct counts run only on their rows.
    """
    content = [c for c in raw_sales.columns if c != file_col]
    keyed = raw_sales.filter(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select(key)
    return (
        keyed.join(repeated, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("deliveries"),
            F.count_distinct(file_col).cast("bigint").alias("files"),
            F.count_distinct(F.struct(*content)).cast("bigint").alias("versions"),
            F.min(file_col).alias("first_file"),
            F.max(file_col).alias("last_file"),
        )
        .select(
            key, "deliveries", "files", "versions", (F.col("versions") > 1).alias("changed"), "first_file", "last_file"
        )
    )


def key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys found in two or more rows, with the number of distinct versions among them."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_distinct(F.struct(*df.columns)).cast("bigint").alias("versions"),
        )
        .filter(F.col("row_count") >= 2)
    )


def dimension_key_conflicts(raw: Mapping[str, DataFrame], tables: Sequence[str]) -> DataFrame:
    """Repeated keys of each dimension table, separating exact repeats from conflicting versions."""
    parts = []
    for name in tables:
        key = KEYS[name]
        parts.append(
            key_conflicts(raw[name], key).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("bigint").alias("key_value"),
                "row_count",
                "versions",
                (F.col("versions") > 1).alias("conflicting"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_deliveries(df: DataFrame, key: str = "SalesID", file_col: str = "LandingFile") -> DataFrame:
    """(key, file) pairs holding two or more different rows.

    Few pairs hold more than one row. They are found by a count first, so
    that whole rows are compared, and shuffled, only for them.
    """
    repeated = stored(
        df.groupBy(F.col(key).alias("_key"), F.col(file_col).alias("_file")).count().filter("count > 1").drop("count")
    )
    same = df[key].eqNullSafe(repeated["_key"]) & df[file_col].eqNullSafe(repeated["_file"])
    return (
        df.join(repeated, same, "left_semi")
        .groupBy(key, file_col)
        .agg(F.count_distinct(F.struct(*df.columns)).alias("_versions"))
        .filter(F.col("_versions") > 1)
    )


def assert_no_conflicts(df: DataFrame, key: str = "SalesID", file_col: str = "LandingFile") -> None:
    """Fail when one file holds different rows for one key; exact copies are fine."""
    bad = conflicting_deliveries(df, key, file_col).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r[key]} in {r[file_col]}" for r in bad)
        raise ConflictingDeliveryError(f"different rows for one {key} in one file: {sample}")


def latest_versions(
    df: DataFrame, key: str = "SalesID", order_col: str = "LandingFile", check: bool = True
) -> DataFrame:
    """One row per key (NULL is one key): the row from the greatest ``order_col``.

    With ``check``, first fails if a file holds two different rows for one key,
    which would make "the latest row" ambiguous.
    """
    if check:
        assert_no_conflicts(df, key, order_col)
    cols = df.columns
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return picked.select(*[F.col("_row." + c).alias(c) for c in cols])


class DuplicateChangeKeyError(RuntimeError):
    """A change set holds two rows for one key."""


def upsert_by_key(current: DataFrame, changes: DataFrame, key: str = "SalesID", check: bool = True) -> DataFrame:
    """Rows of ``current`` whose key is not in ``changes``, plus every row of ``changes`` (NULL-safe keys).

    With ``check``, a key found twice in ``changes`` fails the job, since it
    would be ambiguous which row replaces the current one. ``changes`` is
    stored first, since it is read several times.
    """
    changes = stored(changes)
    if check:
        dup = changes.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).collect()
        if dup:
            raise DuplicateChangeKeyError(f"{key} {dup[0][key]} appears more than once in the changes")
    change_keys = changes.select(F.col(key).alias("_change_key"))
    # A plain equality lets rows that are already grouped by the key stay where they are; it keeps NULL keys.
    kept = current.join(change_keys, current[key] == change_keys["_change_key"], "left_anti")
    if not changes.filter(F.col(key).isNull()).isEmpty():
        kept = kept.filter(F.col(key).isNotNull())
    return kept.unionByName(changes)


def split_by_arrival(raw_sales: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """Rows arriving before ``cut`` and rows arriving on or after it.

    A row whose landing file names no date belongs to neither, so it fails the job.
    """
    undated = F.raise_error(F.concat(F.lit("no arrival date in landing file "), F.coalesce("LandingFile", F.lit("NULL"))))
    day = F.coalesce(arrival_date("LandingFile"), undated.cast("date"))
    cut_col = F.lit(cut).cast("date")
    return raw_sales.filter(day < cut_col), raw_sales.filter(day >= cut_col)


def product_price_history(products: DataFrame, key: str = "ProductID", time_col: str = "ModifyDate") -> DataFrame:
    """One row per distinct product version with the period it was current.

    ``valid_to`` is the product's next later modification time (a version
    without a time comes before all dated ones); equal times share a period.
    The window runs over each product's distinct modification times only.
    """
    versions = products.filter(F.col(key).isNotNull()).dropDuplicates()
    times = versions.select(key, time_col).distinct()
    w = Window.partitionBy(key).orderBy(F.col(time_col).asc_nulls_first())
    periods = times.withColumn("_next", F.lead(time_col).over(w)).select(
        F.col(key).alias("_k"), F.col(time_col).alias("_t"), "_next"
    )
    j = versions.join(periods, (versions[key] == periods["_k"]) & versions[time_col].eqNullSafe(periods["_t"]), "left")
    return j.select(
        *[versions[c] for c in products.columns],
        F.col(time_col).alias("valid_from"),
        F.col("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def price_periods(products: DataFrame) -> DataFrame:
    """Per product, the price in effect over [valid_from, valid_to) for every moment in time.

    Versions without a time or a price are ignored; several versions at one
    time keep the highest price. The first period is open towards the past,
    so a sale before the first version takes the earliest price.
    """
    dated = (
        products.filter(F.col("ProductID").isNotNull() & F.col("ModifyDate").isNotNull() & F.col("Price").isNotNull())
        .groupBy("ProductID", "ModifyDate")
        .agg(F.max("Price").alias("Price"))
    )
    w = Window.partitionBy("ProductID").orderBy("ModifyDate")
    return dated.select(
        "ProductID",
        F.when(F.row_number().over(w) == 1, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("ModifyDate"))
        .alias("valid_from"),
        F.lead("ModifyDate").over(w).alias("valid_to"),
        "Price",
    )


def prices_at_sale(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each dated sales line with the product price in effect when it was sold.

    An as-of join written as an equi-join on ProductID plus a range
    condition against non-overlapping price periods: every line matches at
    most one period, so no row is multiplied and no ranking is needed.
    """
    s = sales.filter(F.col("SalesDate").isNotNull() & F.col("ProductID").isNotNull())
    p = stored(price_periods(products)).alias("pp")
    cond = (
        (s["ProductID"] == F.col("pp.ProductID"))
        & (F.col("pp.valid_from").isNull() | (F.col("pp.valid_from") <= s["SalesDate"]))
        & (F.col("pp.valid_to").isNull() | (s["SalesDate"] < F.col("pp.valid_to")))
    )
    j = s.join(p, cond, "left")
    unit = F.col("pp.Price")
    return j.select(
        s["SalesID"],
        s["LandingFile"],
        unit.alias("unit_price"),
        ((unit * s["Quantity"]) * (F.lit(1) - s["Discount"])).alias("net_at_sale"),
    )


def cast_columns(text: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Cast text columns to ``schema``, counting per row the non-NULL values that failed.

    Spaces around numbers and times are ignored. A failed value becomes
    NULL; with ``strict`` the job fails at the first one instead.
    """
    outs = []
    failures = []
    for field in schema.fields:
        src = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            outs.append(src.alias(field.name))
            continue
        parsed = F.trim(src).try_cast(field.dataType)
        failed = src.isNotNull() & parsed.isNull()
        failures.append(failed.cast("int"))
        if strict:
            parsed = F.when(
                failed, F.raise_error(F.concat(F.lit(f"cannot cast {field.name} value: "), src))
            ).otherwise(parsed).cast(field.dataType)
        outs.append(parsed.alias(field.name))
    errors = sum(failures[1:], failures[0]) if failures else F.lit(0)
    return text.select(*outs, errors.cast("int").alias("cast_errors"))


def price_change_impact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: net revenue of its dated lines at the price in effect when sold versus at today's price.

    Today's price is the one in effect after the latest modification. The
    difference is how much restating every line at today's price would
    change past revenue. Lines of products without a usable version get
    NULL revenues.
    """
    s = sales.filter(F.col("SalesDate").isNotNull() & F.col("ProductID").isNotNull())
    latest = F.max(F.when(F.col("valid_to").isNull(), F.col("Price"))).over(Window.partitionBy("ProductID"))
    p = stored(price_periods(products).withColumn("current_price", latest)).alias("pp")
    cond = (
        (s["ProductID"] == F.col("pp.ProductID"))
        & (F.col("pp.valid_from").isNull() | (F.col("pp.valid_from") <= s["SalesDate"]))
        & (F.col("pp.valid_to").isNull() | (s["SalesDate"] < F.col("pp.valid_to")))
    )
    j = s.join(p, cond, "left").select(
        s["ProductID"], s["Quantity"], s["Discount"], F.col("pp.Price").alias("unit_price"), "current_price"
    )
    factor = F.col("Quantity") * (F.lit(1) - F.col("Discount"))
    agg = j.groupBy("ProductID").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.col("unit_price") * factor).cast("decimal(38,6)").alias("revenue_at_sale_price"),
        F.sum(F.col("current_price") * factor).cast("decimal(38,6)").alias("revenue_at_current_price"),
    )
    return agg.withColumn(
        "difference", (F.col("revenue_at_current_price") - F.col("revenue_at_sale_price")).cast("decimal(38,6)")
    )
