"""User, platform and listing queries against independently written DuckDB queries."""

import pytest

from starfold.operators import listings as ls
from starfold.operators import platform as pf
from starfold.operators import user_analytics as ua
from starfold.operators import visits as vs
from starfold.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.user_rating_stats, ua.USER_RATING_STATS_SQL),
    (jobs.user_insights, ua.USER_INSIGHTS_SQL),
    (jobs.user_daily_trend, ua.USER_DAILY_TREND_SQL),
    (jobs.favorite_stores, ua.FAVORITE_STORES_SQL),
    (jobs.user_rating_distribution, ua.USER_RATING_DISTRIBUTION_SQL),
    (jobs.user_preferences, ua.USER_PREFERENCES_SQL),
    (jobs.platform_totals, pf.PLATFORM_TOTALS_SQL),
    (jobs.rating_distribution, pf.RATING_DISTRIBUTION_SQL),
    (jobs.top_stores, pf.TOP_STORES_SQL),
    (jobs.recent_activity, pf.RECENT_ACTIVITY_SQL),
    (jobs.system_health, pf.SYSTEM_HEALTH_SQL),
    (jobs.platform_daily_trend, pf.PLATFORM_DAILY_TREND_SQL),
    (jobs.engagement_by_role, pf.ENGAGEMENT_BY_ROLE_SQL),
    (jobs.store_performance, pf.STORE_PERFORMANCE_SQL),
    (jobs.location_distribution, pf.LOCATION_DISTRIBUTION_SQL),
    (jobs.search_stores, ls.SEARCH_STORES_SQL),
    (jobs.paginate_stores, ls.PAGINATE_STORES_SQL),
    (jobs.list_stores, ls.LIST_STORES_SQL),
    (jobs.list_stores_admin, ls.LIST_STORES_ADMIN_SQL),
    (jobs.list_users, ls.LIST_USERS_SQL),
    (jobs.user_profiles, ls.USER_PROFILES_SQL),
    (jobs.user_details, ls.USER_DETAILS_SQL),
    (jobs.store_details, ls.STORE_DETAILS_SQL),
    (jobs.owner_stores, ls.OWNER_STORES_SQL),
    (jobs.user_store_rating, ls.USER_STORE_RATING_SQL),
    (jobs.user_rating_history, ls.USER_RATING_HISTORY_SQL),
    (jobs.owner_store_ratings, ls.OWNER_STORE_RATINGS_SQL),
    (jobs.recent_store_ratings, ls.RECENT_STORE_RATINGS_SQL),
    (jobs.recent_user_ratings, ls.RECENT_USER_RATINGS_SQL),
    (jobs.rating_ledger, ls.RATING_LEDGER_SQL),
    (jobs.scope_to_roles, ls.SCOPE_TO_ROLES_SQL),
    (jobs.user_ratings_page, ls.USER_RATINGS_PAGE_SQL),
    (jobs.store_ratings_page, ls.STORE_RATINGS_PAGE_SQL),
    (jobs.store_conversion, vs.STORE_CONVERSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), sql)
