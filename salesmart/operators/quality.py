"""Data checks: each returns the violating rows as a lazy DataFrame.

The four kinds are ``unique`` (non-NULL values found more than once),
``not_null``, ``non_negative`` (below zero fails; zero and NULL pass) and
``relationships`` (a non-NULL child key with no parent row). Custom checks
take any Column predicate; a NULL outcome passes.

The suite evaluates all declared checks with as few scans as possible:
every row-level check of one model is a single aggregate of ``count_if``
columns, the fact's own relationship checks reuse its match markers, and only
the small report (one row per check) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.marts import MATCH_COLUMNS
from salesmart.sources.tables import by_key, stored

UNIQUE = "unique"
NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"
RELATIONSHIPS = "relationships"


class DataQualityError(RuntimeError):
    """Raised when a declared check fails and the run is not report-only."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{m}.{c} {k}: {n}" for m, c, k, n in failures)
        super().__init__(f"{len(failures)} data check(s) failed: {lines}")


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    # For relationships: (parent model, parent column).
    parent: tuple[str, str] | None = None
    # For a custom check, whose name is its kind: the SQL condition that every row must meet.
    rule: str | None = None


# ----------------------------------------------------------------- single checks


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` found in two or more rows, with its row count."""
    return (
        df.select(col)
        .filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Whole rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def non_negative_violations(df: DataFrame, col: str) -> DataFrame:
    """Whole rows where ``col`` is below zero."""
    return df.filter(F.col(col) < 0)


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent.field`` (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def custom_violations(df: DataFrame, predicate: Column | Callable[[DataFrame], Column]) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL outcome passes."""
    cond = predicate(df) if callable(predicate) else predicate
    return df.filter(~F.coalesce(cond, F.lit(True)))


def discount_range_violations(stg_sales: DataFrame) -> DataFrame:
    """Staged sales rows whose discount is not a fraction between zero and one."""
    return custom_violations(stg_sales, (F.col("Discount") >= 0) & (F.col("Discount") <= 1))


# ----------------------------------------------------------------- declarations

STAGED_KEYS: dict[str, str] = {
    "stg_categories": "CategoryID",
    "stg_cities": "CityID",
    "stg_countries": "CountryID",
    "stg_customers": "CustomerID",
    "stg_employees": "EmployeeID",
    "stg_products": "ProductID",
    "stg_sales": "SalesID",
}

# Required (not NULL) columns of the staged tables besides their keys.
STAGED_REQUIRED: dict[str, tuple[str, ...]] = {
    "stg_categories": (),
    "stg_cities": ("CountryID",),
    "stg_countries": (),
    "stg_customers": ("CityID",),
    "stg_employees": ("CityID",),
    "stg_products": ("CategoryID", "Price"),
    "stg_sales": ("ProductID", "CustomerID", "SalesPersonID", "Quantity", "SalesDate", "TransactionNumber"),
}

STAGED_NON_NEGATIVE: dict[str, tuple[str, ...]] = {
    "stg_products": ("Price", "VitalityDays"),
    "stg_sales": ("Quantity", "Discount"),
}

MART_KEYS: dict[str, str] = {
    "locations": "CityID",
    "dim_customers": "CustomerID",
    "dim_products": "ProductID",
    "dim_employees": "EmployeeID",
    "fct_sales": "SalesID",
}

FACT_REQUIRED = ("CustomerID", "ProductID", "SalesPersonID", "UnitPrice")

# Fact column -> (relationship name, parent model, parent column).
FACT_RELATIONSHIPS: dict[str, tuple[str, str, str]] = {
    "CustomerID": ("customer", "dim_customers", "CustomerID"),
    "ProductID": ("product", "dim_products", "ProductID"),
    "SalesPersonID": ("salesperson", "dim_employees", "EmployeeID"),
}


def declared_checks() -> list[Check]:
    """The 46 declared checks, staging models first, in declaration order."""
    checks: list[Check] = []
    for model, key in STAGED_KEYS.items():
        checks.append(Check(model, key, UNIQUE))
        checks.append(Check(model, key, NOT_NULL))
        checks.extend(Check(model, c, NOT_NULL) for c in STAGED_REQUIRED[model])
        checks.extend(Check(model, c, NON_NEGATIVE) for c in STAGED_NON_NEGATIVE.get(model, ()))
    for model, key in MART_KEYS.items():
        checks.append(Check(model, key, UNIQUE))
        checks.append(Check(model, key, NOT_NULL))
    checks.extend(Check("fct_sales", c, NOT_NULL) for c in FACT_REQUIRED)
    checks.extend(
        Check("fct_sales", c, RELATIONSHIPS, (parent, field)) for c, (_, parent, field) in FACT_RELATIONSHIPS.items()
    )
    return checks


STAGING_MODELS = tuple(STAGED_KEYS)
MART_MODELS = tuple(MART_KEYS)


# ----------------------------------------------------------------- row reports


def unique_key_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Key values found more than once in each staged table."""
    parts = []
    for model, key in STAGED_KEYS.items():
        parts.append(
            unique_violations(staged[model], key).select(
                F.lit(model).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col(key).cast("bigint").alias("key_value"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
            )
        )
    return _union(parts)


def _exploded_failures(df: DataFrame, table: str, key: str, tests: Sequence[tuple[str, Column]], value=None):
    """One row per (row, failing test) from a single scan of ``df``.

    ``tests`` pairs a column name with its failure condition. With ``value``
    set, each output row also carries the failing value cast to ``value``.
    """
    if value is None:
        entries = [F.when(cond, F.lit(name)) for name, cond in tests]
        fails = F.filter(F.array(*entries), lambda x: x.isNotNull())
        return (
            df.select(F.col(key).cast("bigint").alias("key_value"), fails.alias("_fails"))
            .filter(F.size("_fails") > 0)
            .select(
                F.lit(table).alias("table_name"),
                F.explode("_fails").alias("column_name"),
                "key_value",
            )
        )
    entries = [
        F.when(cond, F.struct(F.lit(name).alias("c"), F.col(name).cast(value).alias("v"))) for name, cond in tests
    ]
    fails = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return (
        df.select(F.col(key).cast("bigint").alias("key_value"), fails.alias("_fails"))
        .filter(F.size("_fails") > 0)
        .select("key_value", F.explode("_fails").alias("_f"))
        .select(
            F.lit(table).alias("table_name"),
            F.col("_f.c").alias("column_name"),
            "key_value",
            F.col("_f.v").alias("value"),
        )
    )


def not_null_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with NULL in a required column of a staged table, one row per (row, column)."""
    parts = []
    for model, key in STAGED_KEYS.items():
        cols = (key,) + STAGED_REQUIRED[model]
        parts.append(_exploded_failures(staged[model], model, key, [(c, F.col(c).isNull()) for c in cols]))
    return _union(parts)


def non_negative_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a negative price, shelf life, quantity or discount, one row per (row, column)."""
    parts = []
    for model, cols in STAGED_NON_NEGATIVE.items():
        key = STAGED_KEYS[model]
        parts.append(
            _exploded_failures(staged[model], model, key, [(c, F.col(c) < 0) for c in cols], value="decimal(18,4)")
        )
    return _union(parts)


def fact_relationship_report(fct_matches: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL customer, product or salesperson has no dimension row."""
    entries = []
    for col, (name, _, _) in FACT_RELATIONSHIPS.items():
        marker = MATCH_COLUMNS[name]
        cond = F.col(col).isNotNull() & F.col(marker).isNull()
        entries.append(F.when(cond, F.struct(F.lit(name).alias("r"), F.col(col).alias("id"))))
    fails = F.filter(F.array(*entries), lambda x: x.isNotNull())
    return (
        fct_matches.select("SalesID", fails.alias("_fails"))
        .filter(F.size("_fails") > 0)
        .select("SalesID", F.explode("_fails").alias("_f"))
        .select(
            F.col("_f.r").alias("relationship"),
            F.col("SalesID").cast("bigint").alias("SalesID"),
            F.col("_f.id").cast("bigint").alias("missing_id"),
        )
    )


# ----------------------------------------------------------------- the suite


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failing(chk: Check) -> Column:
    """The condition under which a row fails ``chk``, which must be a check of single rows."""
    if chk.kind == NOT_NULL:
        return F.col(chk.column).isNull()
    if chk.kind == NON_NEGATIVE:
        return F.col(chk.column) < 0
    if chk.kind == RELATIONSHIPS:
        name = FACT_RELATIONSHIPS[chk.column][0]
        return F.col(chk.column).isNotNull() & F.col(MATCH_COLUMNS[name]).isNull()
    return ~F.coalesce(F.expr(chk.rule), F.lit(True))


def _model_counts(df: DataFrame, model: str, checks: Sequence[Check], lines: int = 0) -> DataFrame:
    """Failures of every check of one model from a single pass over ``df``, one row per check.

    When the model has a ``unique`` check, rows are first grouped by its key
    with per-key counts of every row-level condition; one global aggregate
    over the keys then yields the number of duplicated keys and every other
    count. The rows of a large model, which has about ``lines`` of them, are
    shuffled as their key and the few checks that they fail, so even a hot key
    is cheap.
    """
    uniq = [c for c in checks if c.kind == UNIQUE]
    rows = [c for c in checks if c.kind != UNIQUE]
    counts = {}
    if uniq:
        key = uniq[0].column
        fails = [F.when(failing(c), F.lit(i)) for i, c in enumerate(rows)]
        failed = F.filter(F.array(*fails), lambda x: x.isNotNull()).cast("array<int>")
        per_key = by_key(df.select(key, failed.alias("_failed")), key, lines).groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(F.array_contains("_failed", i)).alias(f"c{i}") for i in range(len(rows))],
        )
        wide = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("u"),
            *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(rows))],
        )
        counts[id(uniq[0])] = "u"
    else:
        wide = df.agg(*[F.count_if(failing(c)).alias(f"c{i}") for i, c in enumerate(rows)])
    for i, c in enumerate(rows):
        counts[id(c)] = f"c{i}"
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    F.coalesce(F.col(counts[id(c)]), F.lit(0)).cast("bigint").alias("failures"),
                )
                for c in checks
            ]
        )
    )
    return wide.select(stacked.alias("r")).select(F.lit(model).alias("model"), "r.*")


def _missing_references(child: DataFrame, parent: DataFrame, chk: Check) -> DataFrame:
    """The report row of a relationship check: values are counted first, so a hot one is a single row in the join."""
    used = child.groupBy(F.col(chk.column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    known = parent.select(F.col(chk.parent[1]).alias("_known"))
    missing = used.filter("_value IS NOT NULL").join(known, F.col("_value") == F.col("_known"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(chk.model).alias("model"),
        F.lit(chk.column).alias("column_name"),
        F.lit(chk.kind).alias("check_name"),
        "failures",
    )


def _validate(models: Mapping[str, DataFrame], chk: Check) -> None:
    if chk.rule is None and chk.kind not in (UNIQUE, NOT_NULL, NON_NEGATIVE, RELATIONSHIPS):
        raise ValueError(f"unknown kind of check: {chk.kind}")
    if chk.kind == RELATIONSHIPS and chk.parent is None:
        raise ValueError(f"relationships check of {chk.model}.{chk.column} names no parent")
    for model, column in [(chk.model, chk.column)] + ([chk.parent] if chk.parent else []):
        if model not in models:
            raise ValueError(f"check of unknown model {model}")
        if column not in models[model].columns:
            raise ValueError(f"check of unknown column {model}.{column}")


def check_report(
    models: Mapping[str, DataFrame],
    model_names: Sequence[str] | None = None,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Failures of every check in ``checks`` (default: the declared ones) on ``model_names`` (default: all).

    ``models`` maps model names to DataFrames. With an entry ``fct_matches``
    (the fact with match markers) the fact's references to its dimensions are
    checked in the same pass as its other columns.
    """
    checks = [c for c in checks or declared_checks() if model_names is None or c.model in model_names]
    parts = []
    # A line of the fact comes from a staged line, which is cheaper to count.
    sales = {"stg_sales", "fct_sales"} & {c.model for c in checks if c.kind == UNIQUE}
    lines = models["stg_sales"].count() if sales and "stg_sales" in models else 0
    for model in dict.fromkeys(c.model for c in checks):
        mine = [c for c in checks if c.model == model]
        for c in mine:
            _validate(models, c)
        marked = model == "fct_sales" and "fct_matches" in models
        df = models["fct_matches" if marked else model]
        uniques = [c for c in mine if c.kind == UNIQUE]
        references = [
            c for c in mine
            if c.kind == RELATIONSHIPS
            and not (marked and FACT_RELATIONSHIPS.get(c.column, ())[1:] == c.parent)
        ]
        # The first unique check shares its pass with the checks of single rows.
        apart = uniques[1:] + references
        together = [c for c in mine if c not in apart]
        if together:
            parts.append(_model_counts(df, model, together, lines if model in sales else 0))
        parts += [_model_counts(df, model, [c], lines if model in sales else 0) for c in uniques[1:]]
        parts += [_missing_references(df, models[c.parent[0]], c) for c in references]
    return _union(parts).select(
        "model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def enforce(report: DataFrame, report_only: bool = False) -> list[tuple[str, str, str, int]]:
    """Collect the (small) report; raise ``DataQualityError`` on any failure unless ``report_only``."""
    rows = report.collect()
    failed = [(r.model, r.column_name, r.check_name, int(r.failures)) for r in rows if not r.passed]
    if failed and not report_only:
        raise DataQualityError(failed)
    return failed


# ----------------------------------------------------------------- quarantine

QUARANTINE_NULL_COLUMNS = (
    "SalesID",
    "ProductID",
    "CustomerID",
    "SalesPersonID",
    "Quantity",
    "SalesDate",
    "TransactionNumber",
)


def quarantine_flags(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame
) -> DataFrame:
    """Every raw sales row with the sorted codes of all sales checks it breaks.

    Duplicate keys come from a grouped count joined back (map-side partial
    counts, no window over a possibly hot key). The ids that no parent has
    are found among the distinct ids first; the sales are joined to these few
    only.
    """
    dup_keys = (
        raw_sales.select("SalesID")
        .filter(F.col("SalesID").isNotNull())
        .groupBy("SalesID")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.col("SalesID").alias("_dup_key"), F.lit(True).alias("_dup"))
    )
    df = raw_sales.join(dup_keys, raw_sales["SalesID"] == dup_keys["_dup_key"], "left")
    refs = {
        "customer": (customers, "CustomerID", "CustomerID"),
        "product": (products, "ProductID", "ProductID"),
        "salesperson": (employees, "EmployeeID", "SalesPersonID"),
    }
    for name, (parent, field, col) in refs.items():
        used = raw_sales.select(F.col(col).alias(f"_{name}_unknown")).dropna().distinct()
        unknown = stored(used.join(parent, used[f"_{name}_unknown"] == parent[field], "left_anti"))
        df = df.join(unknown, df[col] == unknown[f"_{name}_unknown"], "left")
    codes = [F.when(F.col("_dup").isNotNull(), F.lit("duplicate_key"))]
    codes += [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in QUARANTINE_NULL_COLUMNS]
    codes += [
        F.when(F.col("Quantity") < 0, F.lit("negative_Quantity")),
        F.when(F.col("Discount") < 0, F.lit("negative_Discount")),
    ]
    for name in refs:
        codes.append(F.when(F.col(f"_{name}_unknown").isNotNull(), F.lit(f"unknown_{name}")))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda x: x.isNotNull())))
    out_cols = [F.col(c) for c in raw_sales.columns]
    return df.select(*out_cols, reasons.alias("reasons")).withColumn("quarantined", F.size("reasons") > 0)


def write_quarantine(flagged: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write flagged sales as two new tables under ``path`` and return them: clean_sales and quarantined_sales.

    The clean table has the columns of the raw sales; the other one also has
    the reasons of each row.
    """
    clean, bad = f"{path}/clean_sales", f"{path}/quarantined_sales"
    flagged.filter(~F.col("quarantined")).drop("reasons", "quarantined").write.parquet(clean)
    flagged.filter("quarantined").drop("quarantined").write.parquet(bad)
    return flagged.sparkSession.read.parquet(clean), flagged.sparkSession.read.parquet(bad)
