"""Each section of a nested report equals the flat operator it comes from."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF
from starfold.operators import listings as ls
from starfold.operators import platform as pf
from starfold.operators import recommend as rc
from starfold.operators import user_analytics as ua
from starfold.plans import jobs
from starfold.plans import reports as rp
from starfold.sources.tables import load_tables
from tests.conftest import data_dir, rows_of_spark

SCALES = ["sf0.01", "odd"]


def flat(report, key, column):
    return report.select(key, F.inline(column))


@pytest.mark.parametrize("scale", SCALES)
def test_user_insights_report_sections(spark, scale):
    t = load_tables(spark, data_dir(scale))
    rep = rp.user_insights_report(t, AS_OF)
    assert rep.count() == t.users.count()
    assert rows_of_spark(rep.select("user_id", "insights.*")) == rows_of_spark(ua.user_insights(t))
    assert rows_of_spark(flat(rep, "user_id", "trend")) == rows_of_spark(ua.user_daily_trend(t, AS_OF))
    assert rows_of_spark(flat(rep, "user_id", "favorites")) == rows_of_spark(ua.favorite_stores(t))
    assert rows_of_spark(flat(rep, "user_id", "distribution")) == rows_of_spark(
        ua.user_rating_distribution(t, dense=False))
    ordered = rep.filter(F.size("trend") > 1).select(
        F.expr("transform(trend, x -> x.date)").alias("d")).collect()
    assert all(list(r["d"]) == sorted(r["d"]) for r in ordered)


@pytest.mark.parametrize("scale", SCALES)
def test_recommendation_report_sections(spark, scale):
    t = load_tables(spark, data_dir(scale))
    rep = rp.recommendation_report(t, AS_OF)
    assert rows_of_spark(rep.select("user_id", "preference.*")) == rows_of_spark(ua.user_preferences(t))
    assert rows_of_spark(flat(rep, "user_id", "recommendations")) == rows_of_spark(rc.recommend_stores(t))
    assert rows_of_spark(flat(rep, "user_id", "trending")) == rows_of_spark(rc.trending_stores(t, AS_OF))


def test_recommendation_report_gathers_no_list_per_user(spark):
    """Stores are added to a user's row as finished lists, not sorted row by row for every user."""
    with mock.patch.object(rp, "ordered_list", side_effect=AssertionError):
        assert rp.recommendation_report(load_tables(spark, data_dir("sf0.001")), AS_OF).count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_user_and_rating_stats_reports(spark, scale):
    t = load_tables(spark, data_dir(scale))
    rep = rp.user_stats_report(t)
    stats = ua.user_rating_stats(t)
    assert rows_of_spark(rep.select("user_id", "total_ratings", "average_rating", "min_rating",
                                    "max_rating")) == rows_of_spark(stats)
    assert rows_of_spark(flat(rep, "user_id", "recent")) == rows_of_spark(ls.recent_user_ratings(t))
    owners = rep.filter(F.col("store").isNotNull()).select("user_id", "store.store_name")
    details = ls.user_details(t).filter(F.col("store_id").isNotNull()).select("id", "store_name")
    assert rows_of_spark(owners) == rows_of_spark(details)
    rs = rp.rating_stats_report(t)
    dist = rs.select("user_id", F.explode("distribution").alias("rating", "count"))
    assert rows_of_spark(dist) == rows_of_spark(ua.user_rating_distribution(t))
    assert rs.filter(F.col("recent").isNull()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_owner_dashboard_sections(spark, scale):
    from starfold.operators import store_analytics as sa
    t = load_tables(spark, data_dir(scale))
    rep = rp.owner_dashboard(t, AS_OF)
    owned = ls.owner_stores(t)
    assert rows_of_spark(rep.select("owner_id", "store_id")) == rows_of_spark(owned.select("owner_id", "id"))
    ids = owned.select(F.col("id").alias("store_id"))
    assert rows_of_spark(flat(rep, "store_id", "trend")) == rows_of_spark(
        sa.store_daily_trend(t, AS_OF).join(ids, "store_id", "left_semi"))
    assert rows_of_spark(flat(rep, "store_id", "top_customers")) == rows_of_spark(
        sa.top_customers(t).join(ids, "store_id", "left_semi"))
    assert rows_of_spark(rep.select("store_id", "scorecard.*")) == rows_of_spark(
        sa.store_scorecard(t, AS_OF).join(ids, "store_id", "left_semi"))
    hist = rep.select("store_id", F.explode("histogram").alias("rating", "count"))
    assert rows_of_spark(hist) == rows_of_spark(
        sa.store_rating_distribution(t).join(ids, "store_id", "left_semi"))
    assert rep.filter(F.size("recent_ratings") > 15).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_owner_analytics_sections(spark, scale):
    from starfold.operators import store_analytics as sa
    t = load_tables(spark, data_dir(scale))
    rep = rp.owner_analytics(t, AS_OF, 30)
    ids = ls.owner_stores(t).select(F.col("id").alias("store_id"))
    assert rows_of_spark(flat(rep, "store_id", "daily_analytics")) == rows_of_spark(
        sa.store_daily_analytics(t, AS_OF).join(ids, "store_id", "left_semi"))
    assert rows_of_spark(flat(rep, "store_id", "sentiment")) == rows_of_spark(
        sa.sentiment_breakdown(t).join(ids, "store_id", "left_semi"))
    segs = sa.customer_segments(t).join(ids, "store_id", "left_semi").groupBy(
        "store_id", "customer_type").agg(F.count("*").alias("n"), F.sum("visit_frequency").alias("v"))
    got = flat(rep, "store_id", "customer_segments").select(
        "store_id", "customer_type", "customers", "visits")
    assert rows_of_spark(got) == rows_of_spark(segs)
    assert rows_of_spark(flat(rep, "store_id", "comparison")) == rows_of_spark(
        sa.store_vs_overall(t).join(ids, "store_id", "left_semi"))


@pytest.mark.parametrize("scale", SCALES)
def test_admin_reports_sections(spark, scale):
    t = load_tables(spark, data_dir(scale))
    dash = rp.admin_dashboard(t, AS_OF)
    assert dash.count() == 1
    assert rows_of_spark(dash.select(F.inline("top_stores"))) == rows_of_spark(pf.top_stores(t))
    assert rows_of_spark(dash.select(F.inline("recent_activity"))) == rows_of_spark(
        pf.recent_activity(t, AS_OF))
    assert rows_of_spark(dash.select("health.*")) == rows_of_spark(pf.system_health(t))
    ana = rp.admin_analytics(t, AS_OF, 30)
    assert rows_of_spark(ana.select(F.inline("daily_trend"))) == rows_of_spark(
        pf.platform_daily_trend(t, AS_OF))
    assert rows_of_spark(ana.select(F.inline("top_locations"))) == rows_of_spark(
        pf.location_distribution(t))
    every = ana.select(F.inline("store_performance")).agg(F.sum("stores"), F.sum("total_ratings"))
    flat_rows = pf.store_performance(t).agg(F.count("*"), F.sum("total_ratings"))
    assert rows_of_spark(every) == rows_of_spark(flat_rows)
    assert ana.first()["store_count"] == t.stores.count()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("report, entries", [
    ("admin_analytics", "store_performance"), ("owner_analytics", "customer_segments")])
def test_every_entry_is_written_beside_the_report(spark, scratch_dir, scale, report, entries):
    root = data_dir(scale)
    got = getattr(jobs, report)(spark, root, out_dir=scratch_dir)
    want = getattr(jobs, entries)(spark, root)
    written = spark.read.parquet(f"{scratch_dir}/{entries}.parquet")
    assert rows_of_spark(written.select(want.columns)) == rows_of_spark(want)
    assert rows_of_spark(got) == rows_of_spark(getattr(rp, report)(load_tables(spark, root)))
    assert rows_of_spark(spark.read.parquet(f"{scratch_dir}/{report}.parquet")) == rows_of_spark(got)
