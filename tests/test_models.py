"""Staging, locations, dimensions and the fact against their expected-result SQL."""

import pytest

from salesmart.operators import marts_sql
from salesmart.plans import models
from tests.helpers import assert_matches_sql

CASES = [
    ("stg_categories", models.stg_categories, marts_sql.STG_CATEGORIES_SQL),
    ("stg_cities", models.stg_cities, marts_sql.STG_CITIES_SQL),
    ("stg_countries", models.stg_countries, marts_sql.STG_COUNTRIES_SQL),
    ("stg_customers", models.stg_customers, marts_sql.STG_CUSTOMERS_SQL),
    ("stg_employees", models.stg_employees, marts_sql.STG_EMPLOYEES_SQL),
    ("stg_products", models.stg_products, marts_sql.STG_PRODUCTS_SQL),
    ("stg_sales", models.stg_sales, marts_sql.STG_SALES_SQL),
    ("locations", models.locations, marts_sql.LOCATIONS_SQL),
    ("dim_customers", models.dim_customers, marts_sql.DIM_CUSTOMERS_SQL),
    ("dim_employees", models.dim_employees, marts_sql.DIM_EMPLOYEES_SQL),
    ("dim_products", models.dim_products, marts_sql.DIM_PRODUCTS_SQL),
    ("fct_sales", models.fct_sales, marts_sql.FCT_SALES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf0001, name, job, sql):
    assert_matches_sql(job(spark, sf0001), sf0001, sql)
