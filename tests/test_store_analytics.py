"""Store figures against independently written DuckDB queries, on clean and dirty tables."""

import pytest

from starfold.operators import store_analytics as sa
from starfold.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.store_summary, sa.STORE_SUMMARY_SQL),
    (jobs.store_statistics, sa.STORE_STATISTICS_SQL),
    (jobs.store_daily_trend, sa.STORE_DAILY_TREND_SQL),
    (jobs.store_daily_analytics, sa.STORE_DAILY_ANALYTICS_SQL),
    (jobs.store_rating_distribution, sa.STORE_RATING_DISTRIBUTION_SQL),
    (jobs.top_customers, sa.TOP_CUSTOMERS_SQL),
    (jobs.customer_segments, sa.CUSTOMER_SEGMENTS_SQL),
    (jobs.sentiment_breakdown, sa.SENTIMENT_BREAKDOWN_SQL),
    (jobs.store_vs_overall, sa.STORE_VS_OVERALL_SQL),
    (jobs.store_scorecard, sa.STORE_SCORECARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), sql)
