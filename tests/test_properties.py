"""Properties: title case against a plain statement of the rule, idempotence, row counts."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import title_case
from salesmart.functions.text import WORD_DELIMITERS
from salesmart.plans import models

ALPHABET = "abcXYZéÉöÖ'0159 \t-_.&/()!?@\"^#$~,:;+*%|\\[]{}<>"


def python_title_case(s):
    if s is None:
        return None
    s = s.strip(" ").lower()
    out = []
    for i, ch in enumerate(s):
        out.append(ch.upper() if i == 0 or s[i - 1] in WORD_DELIMITERS else ch)
    return "".join(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=40))
def test_title_case_matches_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(title_case("s").alias("t"), title_case(title_case("s")).alias("tt")).collect()
    for v, r in zip(values, rows):
        assert r.t == python_title_case(v)
        assert r.tt == r.t


def test_staging_keeps_row_counts(spark, odd):
    raw = {
        "stg_categories": "categories",
        "stg_cities": "cities",
        "stg_countries": "countries",
        "stg_customers": "customers",
        "stg_employees": "employees",
        "stg_products": "products",
        "stg_sales": "sales_records",
    }
    for job, table in raw.items():
        assert getattr(models, job)(spark, odd).count() == spark.read.parquet(f"{odd}/{table}.parquet").count()


def test_fact_has_one_row_per_sale_when_dimension_keys_are_unique(spark, sf0001):
    m = models.models(spark, sf0001)
    uniq = {}
    for name, key in (("dim_customers", "CustomerID"), ("dim_products", "ProductID"), ("dim_employees", "EmployeeID")):
        uniq[name] = m[name].dropDuplicates([key])
    from salesmart.operators import marts

    fct = marts.fct_sales(m["stg_sales"], uniq["dim_customers"], uniq["dim_products"], uniq["dim_employees"])
    assert fct.count() == m["stg_sales"].count()
    assert fct.filter(F.col("SalesDate_Status").isNull()).count() == 0
