"""Reports over the sales fact.

Every report is one declarative plan: filters first (so they reach the
Parquet scan through the fact's joins), then partial (map-side) aggregation,
and only small aggregated tables feed joins or windows. Revenue is the sum
of ``NetRevenue`` with NULLs skipped (NULL when all are NULL); reports that
use the sale time keep only rows whose ``SalesDate_Status`` is 'Valid'.
Comparisons with an earlier period are equi-joins of the aggregate with
itself on the shifted period, so a gap is never bridged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import STATUS_VALID
from salesmart.operators.ranking import ntile_of, positions
from salesmart.sources.tables import by_key

REVENUE = "decimal(38,6)"


def valid(fct: DataFrame) -> DataFrame:
    """Fact rows with a real sale time."""
    return fct.filter(F.col("SalesDate_Status") == STATUS_VALID)


def revenue_sum(col: str = "NetRevenue") -> Column:
    return F.sum(col).cast(REVENUE)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or either is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _with_previous(agg: DataFrame, key: str, prev_key: Column, value: str, keep: list[str]) -> DataFrame:
    """Left-join each row to the row whose ``key`` equals this row's ``prev_key``."""
    prev = agg.select(F.col(key).alias("_prev_key"), F.col(value).alias("_prev_value"))
    cur = agg.withColumn("_want_prev", prev_key)
    return cur.join(prev, cur["_want_prev"] == prev["_prev_key"], "left").select(
        *keep, F.col("_prev_value").alias("prev_" + value)
    )


def _trend(fct: DataFrame, period: str, months_back: int) -> DataFrame:
    agg = (
        valid(fct)
        .groupBy(period)
        .agg(
            revenue_sum().alias("revenue"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.count_distinct("TransactionNumber").cast("bigint").alias("invoices"),
        )
    )
    prev_key = F.add_months(F.col(period).cast("date"), -months_back).cast("timestamp_ntz")
    out = _with_previous(agg, period, prev_key, "revenue", [period, "revenue", "units", "invoices"])
    change = (F.col("revenue") - F.col("prev_revenue")).cast(REVENUE)
    return out.select(
        period,
        "revenue",
        "units",
        "invoices",
        F.col("prev_revenue").cast(REVENUE).alias("prev_revenue"),
        change.alias("revenue_change"),
        _ratio(change, F.col("prev_revenue")).alias("revenue_growth"),
    )


def monthly_trend(fct: DataFrame) -> DataFrame:
    """Revenue, units and invoices per month, with the change against the previous calendar month."""
    return _trend(fct, "SalesMonth", 1)


def yearly_trend(fct: DataFrame) -> DataFrame:
    """Revenue, units and invoices per year, with the change against the previous year."""
    return _trend(fct, "SalesYear", 12)


def basket_metrics(fct: DataFrame) -> DataFrame:
    """Per month: invoices, units per invoice and average order value."""
    agg = (
        valid(fct)
        .filter(F.col("TransactionNumber").isNotNull())
        .groupBy("SalesMonth")
        .agg(
            F.count_distinct("TransactionNumber").cast("bigint").alias("invoices"),
            F.sum("Quantity").cast("bigint").alias("units"),
            revenue_sum().alias("revenue"),
        )
    )
    return agg.select(
        "SalesMonth",
        "invoices",
        "units",
        "revenue",
        _ratio(F.col("units"), F.col("invoices")).alias("units_per_invoice"),
        _ratio(F.col("revenue"), F.col("invoices")).alias("avg_order_value"),
    )


def customer_segments(fct: DataFrame, low_max: int = 2, mid_max: int = 5) -> DataFrame:
    """Per customer: invoices, revenue and a Low / Mid / High band by invoice count."""
    agg = (
        fct.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.count_distinct("TransactionNumber").cast("bigint").alias("invoices"),
            revenue_sum().alias("revenue"),
        )
    )
    segment = (
        F.when(F.col("invoices") <= low_max, F.lit("Low"))
        .when(F.col("invoices") <= mid_max, F.lit("Mid"))
        .otherwise(F.lit("High"))
    )
    return agg.select("CustomerID", "invoices", "revenue", segment.alias("segment"))


def volume_correlation(fct: DataFrame) -> DataFrame:
    """Per category: units and the Pearson correlation of line quantity with line net revenue."""
    both = F.col("Quantity").isNotNull() & F.col("NetRevenue").isNotNull()
    q = F.when(both, F.col("Quantity").cast("double"))
    r = F.when(both, F.col("NetRevenue").cast("double"))
    agg = fct.groupBy("CategoryName").agg(
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_if(both).cast("bigint").alias("lines"),
        # NULL, not an error, where one of the two doesn't vary.
        F.try_divide(F.covar_pop(q, r), F.stddev_pop(q) * F.stddev_pop(r)).alias("corr"),
    )
    return agg.select(
        "CategoryName",
        "units",
        "lines",
        F.when(F.col("lines") >= 2, F.col("corr")).alias("corr"),
    )


def discount_rate(fct: DataFrame) -> DataFrame:
    """Per category: share of gross revenue given away as discount."""
    agg = (
        fct.filter(F.col("GrossRevenue").isNotNull() & F.col("NetRevenue").isNotNull())
        .groupBy("CategoryName")
        .agg(
            F.sum("GrossRevenue").cast("decimal(38,4)").alias("gross"),
            F.sum("NetRevenue").cast(REVENUE).alias("net"),
        )
    )
    return agg.select(
        "CategoryName", "gross", "net", (F.lit(1.0) - _ratio(F.col("net"), F.col("gross"))).alias("discount_rate")
    )


def date_quality(fct: DataFrame) -> DataFrame:
    """Rows, revenue and share of rows per sale-date status."""
    agg = fct.groupBy("SalesDate_Status").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), revenue_sum().alias("revenue")
    )
    # The aggregate has one row per status (two at most), so an unpartitioned
    # window over it is cheap.
    total = F.sum("row_count").over(Window.partitionBy())
    return agg.select("SalesDate_Status", "row_count", "revenue", _ratio(F.col("row_count"), total).alias("row_share"))


def class_performance(fct: DataFrame) -> DataFrame:
    """Revenue, units and distinct products per product class."""
    return fct.groupBy("ProductClass").agg(
        revenue_sum().alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count_distinct("ProductID").cast("bigint").alias("products"),
    )


def category_ranking(fct: DataFrame, k: int = 5) -> DataFrame:
    """Categories ranked by revenue with their share; flags for the top and bottom ``k``."""
    agg = (
        fct.filter(F.col("CategoryName").isNotNull())
        .groupBy("CategoryName")
        .agg(revenue_sum().alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    ranked = positions(
        agg, [F.col("revenue").desc(), F.col("CategoryName").asc()], name="rank", total_name="_n"
    )
    # One row per category: the total over that small aggregate is cheap.
    total = F.sum("revenue").over(Window.partitionBy())
    return ranked.select(
        "CategoryName",
        "revenue",
        _ratio(F.col("revenue"), total).alias("share"),
        F.col("rank").cast("int").alias("rank"),
        (F.col("rank") <= k).alias("is_top"),
        (F.col("rank") > F.col("_n") - k).alias("is_bottom"),
    )


def special_groups(fct: DataFrame, lines: int = 0) -> DataFrame:
    """Revenue and customers by Resistant and IsAllergic with every subtotal (a cube).

    Each task holds the customers of its lines once per subtotal, so a fact of many ``lines`` is dealt by customer.
    """
    sold = fct.select("Resistant", "IsAllergic", "CustomerID", "NetRevenue")
    return by_key(sold, "CustomerID", lines).cube("Resistant", "IsAllergic").agg(
        F.grouping_id().cast("int").alias("level"),
        revenue_sum().alias("revenue"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
    )


def replacement_demand(fct: DataFrame) -> DataFrame:
    """Units due for replacement per category and month, at sale date plus shelf life."""
    due = F.date_add(F.col("SalesDate").cast("date"), F.col("VitalityDays"))
    return (
        valid(fct)
        .filter(F.col("VitalityDays").isNotNull() & F.col("Quantity").isNotNull())
        .groupBy("CategoryName", F.trunc(due, "month").alias("DueMonth"))
        .agg(F.sum("Quantity").cast("bigint").alias("units"), F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def market_geography(fct: DataFrame, lines: int = 0) -> DataFrame:
    """Revenue and customers by market country and city, with country subtotals and a total (a rollup).

    Each task holds the customers of its lines once per subtotal, so a fact of many ``lines`` is dealt by customer.
    """
    sold = fct.select("MarketCountry", "MarketCity", "CustomerID", "NetRevenue")
    agg = by_key(sold, "CustomerID", lines).rollup("MarketCountry", "MarketCity").agg(
        F.grouping_id().alias("_gid"),
        revenue_sum().alias("revenue"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select("MarketCountry", "MarketCity", level.alias("level"), "revenue", "customers")


def salesforce_regional(fct: DataFrame) -> DataFrame:
    """Revenue per salesperson, ranked within the salesperson's country."""
    agg = (
        fct.filter(F.col("SalesPersonID").isNotNull())
        .groupBy("SalesPersonCountry", "SalesPersonID")
        .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    ranked = positions(
        agg,
        [F.col("revenue").desc_nulls_last(), F.col("SalesPersonID").asc()],
        group_cols=["SalesPersonCountry"],
        name="rank",
    )
    return ranked.select("SalesPersonCountry", "SalesPersonID", "revenue", "lines", F.col("rank").cast("int"))


def whole_years_between(start: Column, end: Column) -> Column:
    """Largest n with ``start`` + n years <= ``end`` (Feb 29 + n years is Feb 28 in common years)."""
    n0 = F.year(end) - F.year(start)
    shifted = start + F.make_ym_interval(n0, F.lit(0))
    return F.when(shifted > end, n0 - 1).otherwise(n0)


def salesforce_profile(fct: DataFrame) -> DataFrame:
    """Salespeople and revenue by birth decade, by gender and by whole years of tenure at the sale."""
    v = valid(fct).select(
        (F.floor(F.year("SalesPersonBirthDate") / 10) * 10).cast("int").cast("string").alias("birth_decade"),
        F.col("SalesPersonGender").alias("gender"),
        whole_years_between(F.col("SalesPersonHireDate"), F.col("SalesDate")).cast("string").alias("tenure_years"),
        "SalesPersonID",
        "NetRevenue",
    )
    agg = v.groupingSets(
        [["birth_decade"], ["gender"], ["tenure_years"]], "birth_decade", "gender", "tenure_years"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("SalesPersonID").cast("bigint").alias("headcount"),
        revenue_sum().alias("revenue"),
    )
    dimension = F.when(F.col("_gid") == 3, "birth_decade").when(F.col("_gid") == 5, "gender").otherwise("tenure_years")
    value = (
        F.when(F.col("_gid") == 3, F.col("birth_decade"))
        .when(F.col("_gid") == 5, F.col("gender"))
        .otherwise(F.col("tenure_years"))
    )
    return agg.select(dimension.alias("dimension"), value.alias("value"), "headcount", "revenue")


# ----------------------------------------------------------------- customers


def customer_features(fct: DataFrame, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Per buying customer: days since the last sale, distinct invoices and spend (NULL revenue as 0)."""
    return (
        valid(fct)
        .filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max("SalesDate").alias("_last"),
            F.count_distinct("TransactionNumber").cast("bigint").alias("frequency"),
            F.sum(F.coalesce(F.col("NetRevenue"), F.lit(0))).cast(REVENUE).alias("monetary"),
        )
        .select(
            "CustomerID",
            F.datediff(F.lit(as_of), F.col("_last").cast("date")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def rfm_scores(fct: DataFrame, as_of: dt.date = dt.date(2025, 7, 1), buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer (5 = most recent, frequent, valuable)."""
    feats = customer_features(fct, as_of)
    scored = feats
    for score, order in (
        ("r_score", [F.col("recency_days").desc(), F.col("CustomerID").asc()]),
        ("f_score", [F.col("frequency").asc(), F.col("CustomerID").asc()]),
        ("m_score", [F.col("monetary").asc(), F.col("CustomerID").asc()]),
    ):
        scored = positions(scored, order, name="_pos", total_name="_n")
        scored = scored.withColumn(score, ntile_of("_pos", "_n", buckets)).drop("_pos", "_n")
    return scored.select("CustomerID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def _months_apart(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def _first_months(v: DataFrame) -> DataFrame:
    return v.groupBy("CustomerID").agg(F.min("SalesMonth").alias("first_month"))


def cohort_retention(fct: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    v = valid(fct).filter(F.col("CustomerID").isNotNull())
    active = v.select("CustomerID", "SalesMonth").distinct()
    first = _first_months(v)
    sizes = first.groupBy(F.col("first_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size")
    )
    counts = (
        active.join(first, "CustomerID")
        .groupBy(
            F.col("first_month").alias("cohort_month"),
            _months_apart(F.col("first_month"), F.col("SalesMonth")).alias("months_since"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        _ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_monthly(fct: DataFrame) -> DataFrame:
    """Per month: first-time and returning customers and the revenue of each."""
    v = valid(fct).filter(F.col("CustomerID").isNotNull())
    per_month = v.groupBy("CustomerID", "SalesMonth").agg(F.sum("NetRevenue").alias("_rev"))
    tagged = per_month.join(_first_months(v), "CustomerID").withColumn(
        "_new", F.col("SalesMonth") == F.col("first_month")
    )
    zero = F.lit(0).cast(REVENUE)
    return tagged.groupBy("SalesMonth").agg(
        F.count_if(F.col("_new")).cast("bigint").alias("new_customers"),
        F.count_if(~F.col("_new")).cast("bigint").alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rev"))), zero).cast(REVENUE).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_rev"))), zero).cast(REVENUE).alias("returning_revenue"),
    )


def repeat_purchase_gap(fct: DataFrame) -> DataFrame:
    """For customers buying on two or more days: days, average and longest gap between them."""
    days = (
        valid(fct)
        .filter(F.col("CustomerID").isNotNull())
        .select("CustomerID", F.col("SalesDate").cast("date").alias("day"))
        .distinct()
    )
    # Each customer's rows are distinct calendar days, so a group is bounded
    # by the length of the sales period whatever the customer's volume.
    w = Window.partitionBy("CustomerID").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    agg = gaps.groupBy("CustomerID").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_days"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return agg.filter(F.col("purchase_days") >= 2).select(
        "CustomerID",
        "purchase_days",
        (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).cast("double").alias("avg_gap_days"),
        "max_gap_days",
    )


# ----------------------------------------------------------------- products and people


def top_products_per_category(fct: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue in each category.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so at most ``k`` rows per category leave each task.
    """
    agg = (
        fct.filter(F.col("CategoryName").isNotNull() & F.col("ProductID").isNotNull())
        .groupBy("CategoryName", "ProductID")
        .agg(revenue_sum().alias("revenue"))
    )
    w = Window.partitionBy("CategoryName").orderBy(F.col("revenue").desc_nulls_last(), F.col("ProductID").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("CategoryName", F.col("rank").cast("int"), "ProductID", "revenue")
    )


def salesperson_monthly_leaderboard(fct: DataFrame, k: int = 10) -> DataFrame:
    """Each month's ``k`` salespeople with the highest revenue (partial top-k before the shuffle)."""
    agg = (
        valid(fct)
        .filter(F.col("SalesPersonID").isNotNull())
        .groupBy("SalesMonth", "SalesPersonID")
        .agg(revenue_sum().alias("revenue"), F.count_distinct("TransactionNumber").cast("bigint").alias("invoices"))
    )
    w = Window.partitionBy("SalesMonth").orderBy(F.col("revenue").desc_nulls_last(), F.col("SalesPersonID").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("SalesMonth", F.col("rank").cast("int"), "SalesPersonID", "revenue", "invoices")
    )


def rolling_7day_revenue(fct: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and its trailing total over ``days`` days, days without sales counted as zero.

    The trailing sum is a shuffle, not a window: each day's revenue is sent
    to the ``days`` days it contributes to and summed there.
    """
    v = valid(fct).select(F.col("SalesDate").cast("date").alias("sale_date"), "NetRevenue")
    daily = v.groupBy("sale_date").agg(
        F.coalesce(F.sum("NetRevenue"), F.lit(0)).cast(REVENUE).alias("day_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    # One row per calendar day of the sales period.
    spine = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sale_date")
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "sale_date", "day_revenue"
    ).select(F.date_add("sale_date", F.col("_k")).alias("sale_date"), "day_revenue")
    rolling = spread.groupBy("sale_date").agg(F.sum("day_revenue").cast(REVENUE).alias("rolling_7d"))
    zero = F.lit(0).cast(REVENUE)
    return (
        spine.join(daily, "sale_date", "left")
        .join(rolling, "sale_date", "left")
        .select(
            "sale_date",
            F.coalesce("day_revenue", zero).alias("day_revenue"),
            F.coalesce("rolling_7d", zero).alias("rolling_7d"),
            F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        )
    )


def category_yoy_growth(fct: DataFrame) -> DataFrame:
    """Revenue per category and year against the same category's previous year."""
    agg = (
        valid(fct)
        .groupBy("CategoryName", F.year("SalesDate").cast("int").alias("year"))
        .agg(revenue_sum().alias("revenue"))
    )
    prev = agg.select(
        F.col("CategoryName").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("revenue").alias("prev_revenue")
    )
    j = agg.join(prev, agg["CategoryName"].eqNullSafe(prev["_pc"]) & (agg["year"] == prev["_py"]), "left")
    return j.select(
        "CategoryName",
        "year",
        "revenue",
        "prev_revenue",
        _ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"),
    )


def weekday_hour_profile(fct: DataFrame) -> DataFrame:
    """Lines, revenue and invoices by weekday (1 = Monday) and hour of the sale."""
    return (
        valid(fct)
        .groupBy(
            (F.weekday("SalesDate") + 1).cast("int").alias("weekday"), F.hour("SalesDate").cast("int").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            revenue_sum().alias("revenue"),
            F.count_distinct("TransactionNumber").cast("bigint").alias("invoices"),
        )
    )


def city_customer_penetration(dim_customers: DataFrame, fct: DataFrame) -> DataFrame:
    """Per market city: registered customers, those who bought, and the share who bought."""
    buyers = valid(fct).filter(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("_buyer")
    ).distinct()
    d = dim_customers.join(buyers, dim_customers["CustomerID"] == buyers["_buyer"], "left")
    agg = d.groupBy("CountryName", "CityName").agg(
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.count_distinct(F.when(F.col("_buyer").isNotNull(), F.col("CustomerID"))).cast("bigint").alias("buyers"),
    )
    return agg.select(
        "CountryName", "CityName", "customers", "buyers", _ratio(F.col("buyers"), F.col("customers")).alias("penetration")
    )


def category_share_by_country(fct: DataFrame) -> DataFrame:
    """Each category's share of revenue within each market country."""
    agg = fct.groupBy("MarketCountry", "CategoryName").agg(revenue_sum().alias("revenue"))
    # Rows of one country are its categories: a small group.
    country = F.sum("revenue").over(Window.partitionBy("MarketCountry")).cast(REVENUE)
    out = agg.withColumn("country_revenue", country)
    return out.select(
        "MarketCountry",
        "CategoryName",
        "revenue",
        "country_revenue",
        _ratio(F.col("revenue"), F.col("country_revenue")).alias("share"),
    )


def unsold_products(dim_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Products of the dimension that no sales line refers to."""
    # Distinct ids collapse a much sold product's lines before they are shuffled.
    sold = raw_sales.select(F.col("ProductID").alias("_sold")).filter(F.col("_sold").isNotNull()).distinct()
    left = dim_products.filter(F.col("ProductID").isNotNull())
    return (
        left.join(sold, left["ProductID"] == sold["_sold"], "left_anti")
        .groupBy("ProductID")
        .agg(F.max("ProductName").alias("ProductName"), F.max("CategoryName").alias("CategoryName"))
    )


def revenue_reconciliation(fct_with_total: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Each fact line's till total against its computed net revenue, classified."""
    diff = (F.col("TotalPrice") - F.col("NetRevenue")).cast("decimal(38,6)")
    status = (
        F.when(F.col("TotalPrice").isNull() | F.col("NetRevenue").isNull(), F.lit("missing"))
        .when(F.abs(diff) <= F.lit(tolerance), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return fct_with_total.select("SalesID", "TotalPrice", "NetRevenue", diff.alias("difference"), status.alias("status"))


def basket_size_distribution(fct: DataFrame) -> DataFrame:
    """Per month: invoices by number of distinct products in the basket, with their revenue.

    Baskets are dated lines with a TransactionNumber (exact text); a basket
    whose lines fall in two months counts in both.
    """
    baskets = (
        valid(fct)
        .filter(F.col("TransactionNumber").isNotNull())
        .groupBy("SalesMonth", "TransactionNumber")
        .agg(
            F.count_distinct("ProductID").cast("int").alias("basket_size"),
            F.sum("NetRevenue").alias("_rev"),
        )
    )
    return baskets.groupBy("SalesMonth", "basket_size").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum("_rev").cast(REVENUE).alias("revenue"),
    )
