"""Reports over the fact against their expected-result SQL, on sf0.001 and on the odd-rows copy."""

import pytest

from salesmart.operators import reports_sql as q
from salesmart.plans import reports
from tests.helpers import assert_matches_sql

CASES = [
    ("monthly_trend", reports.monthly_trend, q.MONTHLY_TREND_SQL),
    ("yearly_trend", reports.yearly_trend, q.YEARLY_TREND_SQL),
    ("basket_metrics", reports.basket_metrics, q.BASKET_METRICS_SQL),
    ("customer_segments", reports.customer_segments, q.CUSTOMER_SEGMENTS_SQL),
    ("volume_correlation", reports.volume_correlation, q.VOLUME_CORRELATION_SQL),
    ("discount_rate", reports.discount_rate, q.DISCOUNT_RATE_SQL),
    ("date_quality", reports.date_quality, q.DATE_QUALITY_SQL),
    ("class_performance", reports.class_performance, q.CLASS_PERFORMANCE_SQL),
    ("category_ranking", reports.category_ranking, q.CATEGORY_RANKING_SQL),
    ("special_groups", reports.special_groups, q.SPECIAL_GROUPS_SQL),
    ("replacement_demand", reports.replacement_demand, q.REPLACEMENT_DEMAND_SQL),
    ("market_geography", reports.market_geography, q.MARKET_GEOGRAPHY_SQL),
    ("salesforce_regional", reports.salesforce_regional, q.SALESFORCE_REGIONAL_SQL),
    ("salesforce_profile", reports.salesforce_profile, q.SALESFORCE_PROFILE_SQL),
    ("rfm_scores", reports.rfm_scores, q.RFM_SCORES_SQL),
    ("cohort_retention", reports.cohort_retention, q.COHORT_RETENTION_SQL),
    ("new_vs_returning_monthly", reports.new_vs_returning_monthly, q.NEW_VS_RETURNING_SQL),
    ("repeat_purchase_gap", reports.repeat_purchase_gap, q.REPEAT_PURCHASE_GAP_SQL),
    ("top_products_per_category", reports.top_products_per_category, q.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("salesperson_monthly_leaderboard", reports.salesperson_monthly_leaderboard,
     q.SALESPERSON_MONTHLY_LEADERBOARD_SQL),
    ("rolling_7day_revenue", reports.rolling_7day_revenue, q.ROLLING_7DAY_REVENUE_SQL),
    ("category_yoy_growth", reports.category_yoy_growth, q.CATEGORY_YOY_GROWTH_SQL),
    ("weekday_hour_profile", reports.weekday_hour_profile, q.WEEKDAY_HOUR_PROFILE_SQL),
    ("city_customer_penetration", reports.city_customer_penetration, q.CITY_CUSTOMER_PENETRATION_SQL),
    ("category_share_by_country", reports.category_share_by_country, q.CATEGORY_SHARE_BY_COUNTRY_SQL),
    ("unsold_products", reports.unsold_products, q.UNSOLD_PRODUCTS_SQL),
    ("revenue_reconciliation", reports.revenue_reconciliation, q.REVENUE_RECONCILIATION_SQL),
    ("basket_size_distribution", reports.basket_size_distribution, q.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
