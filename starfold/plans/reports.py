"""Nested reports: one row per key assembling several operators' results.

Lists are built on executors with an ordered collect (``array_sort`` of ``collect_list`` of
structs whose first field is the order) and are empty, never null. Every list here is bounded
per key (top k, a 30-day trend, five stars, three sentiments); the two unbounded sections, a
store's customer segments and the platform's store performance, are given as complete counts
and sums over all entries. ``plans.jobs`` writes the entries themselves as tables beside the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF, with_one_row
from starfold.operators import listings as ls
from starfold.operators import platform as pf
from starfold.operators import recommend as rc
from starfold.operators import store_analytics as sa
from starfold.operators import user_analytics as ua
from starfold.session import materialize
from starfold.sources.tables import Tables


def ordered_list(df: DataFrame, key: str, order: list[str], fields: list[str], name: str
                 ) -> DataFrame:
    """Per ``key``, an array of ``fields`` structs sorted by the ``order`` columns."""
    sort_key = F.struct(*[F.col(c) for c in order]).alias("_o")
    value = F.struct(*[F.col(c) for c in fields]).alias("_v")
    collected = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(sort_key, value))).alias("_l"))
    return collected.select(key, F.transform("_l", lambda x: x["_v"]).alias(name))


def attach_list(base: DataFrame, key: str, lists: DataFrame, name: str) -> DataFrame:
    """Left-join a per-key list onto ``base``; keys without entries get an empty list."""
    joined = base.join(lists, key, "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array()))


def _struct_of(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    return df.select(key, F.struct(*[F.col(c) for c in fields]).alias(name))


# --- per-user reports ------------------------------------------------------------------------


def user_insights_report(t: Tables, as_of: dt.datetime = AS_OF, user_id: int | None = None
                         ) -> DataFrame:
    """Per user: insights, 30-day trend (by date), top 5 favourites (by rank) and the sparse
    histogram of given ratings (by star)."""
    insights = ua.user_insights(t)
    base = _struct_of(insights, "user_id", [c for c in insights.columns if c != "user_id"], "insights")
    trend = ordered_list(ua.user_daily_trend(t, as_of, 30), "user_id", ["date"],
                         ["date", "avg_rating", "daily_ratings"], "trend")
    favs = ordered_list(ua.favorite_stores(t, k=5), "user_id", ["rank"],
                        ["rank", "id", "name", "address", "rating", "created_at"], "favorites")
    dist = ordered_list(ua.user_rating_distribution(t, dense=False), "user_id", ["rating"],
                        ["rating", "count"], "distribution")
    out = base
    for name, lst in (("trend", trend), ("favorites", favs), ("distribution", dist)):
        out = attach_list(out, "user_id", lst, name)
    out = out.select("user_id", "insights", "trend", "favorites", "distribution")
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


def recommendation_report(t: Tables, as_of: dt.datetime = AS_OF, user_id: int | None = None,
                          k: int = 10) -> DataFrame:
    """Per user: preference, the k closest unrated stores and the 5 trending unrated stores."""
    prefs = _struct_of(ua.user_preferences(t), "user_id", ["average_rating", "total_ratings"],
                       "preference")
    # The lists are added to each user's row last: they are never shuffled or sorted.
    users = materialize(rc.raters(t).join(prefs, "user_id"), "raters")
    out = rc.recommend_stores(t, k=k, users=rc.trending_stores(t, as_of, days=7, k=5, users=users))
    out = out.select("user_id", "preference", "recommendations", "trending")
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


def _first_store_figures(t: Tables) -> DataFrame:
    """Per store owner (role exactly store_owner): their lowest-id store's name and figures."""
    first = ls.with_rating_figures(t, ls.first_owned_store(t))
    owners = t.users.filter(F.col("role") == "store_owner").select(F.col("id").alias("owner_id"))
    return first.join(owners, "owner_id", "left_semi").select(
        F.col("owner_id").alias("user_id"),
        F.struct(F.col("name").alias("store_name"), "average_rating", "total_ratings").alias("store"),
    )


def user_stats_report(t: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: profile, rating figures, 5 latest ratings and, for owners, their first store."""
    stats = ua.user_rating_stats(t)
    users = t.users.select(F.col("id").alias("user_id"), "name", "role",
                           F.col("created_at").alias("member_since"))
    recent = ordered_list(ls.recent_user_ratings(t, k=5), "user_id", ["rank"],
                          ["rank", "type", "rating", "created_at", "store_name"], "recent")
    out = attach_list(users.join(stats, "user_id", "left"), "user_id", recent, "recent")
    out = out.join(_first_store_figures(t), "user_id", "left").select(
        "user_id", "name", "role", "member_since", "total_ratings", "average_rating",
        "min_rating", "max_rating", "recent", "store")
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


def rating_stats_report(t: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: count and mean, the full five-star histogram as a map, 5 latest ratings."""
    stats = ua.user_rating_stats(t).select("user_id", "total_ratings", "average_rating")
    hist = ua.user_rating_distribution(t).groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("rating", "count")))).alias(
            "distribution"))
    recent_rows = ls.recent_user_ratings(t, k=5)
    recent = recent_rows.groupBy("user_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.struct("rating", "created_at", "store_name").alias("v")))).alias("_l")
    ).select("user_id", F.transform("_l", lambda x: x["v"]).alias("recent"))
    out = attach_list(stats.join(hist, "user_id", "left"), "user_id", recent, "recent").select(
        "user_id", "total_ratings", "average_rating", "distribution", "recent")
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


# --- per-store reports -----------------------------------------------------------------------


def _histogram_map(t: Tables) -> DataFrame:
    return sa.store_rating_distribution(t).groupBy("store_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("rating", "count")))).alias(
            "histogram"))


def _owned_only(t: Tables, owner_id: int | None) -> Tables:
    """The tables with only the stores of store owners (or of one), and only their ratings."""
    owners = t.users.filter(F.col("role") == "store_owner").select(F.col("id").alias("owner_id"))
    if owner_id is not None:
        owners = owners.filter(F.col("owner_id") == F.lit(owner_id))
    stores = t.stores.join(owners, "owner_id", "left_semi")
    ratings = t.ratings.join(stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
    return t.replace(stores=stores, ratings=ratings)


def owner_dashboard(t: Tables, as_of: dt.datetime = AS_OF, owner_id: int | None = None
                    ) -> DataFrame:
    """Per store owned by a store owner: details, statistics, 30-day trend, 15 newest ratings
    (with rater email), histogram, top 10 customers and scorecard. All of an owner's stores
    appear, not only the first. Other stores' ratings are left out before anything is summed."""
    t = _owned_only(t, owner_id)
    stores = ls.owner_stores(t).withColumnRenamed("id", "store_id")
    stats = sa.store_statistics(t)
    stats = _struct_of(stats, "store_id", [c for c in stats.columns if c != "store_id"], "statistics")
    trend = ordered_list(sa.store_daily_trend(t, as_of, 30), "store_id", ["date"],
                         ["date", "avg_rating", "daily_ratings"], "trend")
    recent = ordered_list(
        ls.recent_store_ratings(t, k=15, with_email=True), "store_id", ["rank"],
        ["rank", "id", "rating", "comment", "created_at", "user_name", "user_email"], "recent_ratings")
    customers = ordered_list(
        sa.top_customers(t, k=10), "store_id", ["rank"],
        ["rank", "user_id", "customer_name", "customer_email", "total_ratings", "avg_rating",
         "last_rating_date"], "top_customers")
    card = sa.store_scorecard(t, as_of)
    card = _struct_of(card, "store_id", [c for c in card.columns if c != "store_id"], "scorecard")
    details = stores.select(
        "owner_id", "store_id",
        F.struct("name", "email", "address", "created_at", "average_rating", "total_ratings",
                 "unique_customers").alias("store"))
    out = details.join(stats, "store_id", "left").join(
        _histogram_map(t), "store_id", "left").join(card, "store_id", "left")
    for name, lst in (("trend", trend), ("recent_ratings", recent), ("top_customers", customers)):
        out = attach_list(out, "store_id", lst, name)
    return out.select("owner_id", "store_id", "store", "statistics", "trend", "recent_ratings",
                      "histogram", "top_customers", "scorecard")


def owner_analytics(t: Tables, as_of: dt.datetime = AS_OF, days: int = 30,
                    owner_id: int | None = None, segments: DataFrame | None = None) -> DataFrame:
    """Per owned store, for a period: daily analytics over the period, customer segments
    (customers, visits and mean rating of each segment), sentiment split and comparison with the
    platform. Only the daily analytics obey the period. The customers themselves, of whom a store
    may have any number, are the rows of ``store_analytics.customer_segments``; pass them as
    ``segments`` if they are already written."""
    stores = ls.owner_stores(t).select("owner_id", F.col("id").alias("store_id"), "name")
    store_ids = stores.select("store_id")
    daily = ordered_list(
        sa.store_daily_analytics(t, as_of, days).join(store_ids, "store_id", "left_semi"),
        "store_id", ["date"], ["date", "avg_rating", "total_ratings", "positive_ratings",
                               "negative_ratings", "rating_variance"], "daily_analytics")
    segments = sa.customer_segments(t) if segments is None else segments
    segments = segments.join(store_ids, "store_id", "left_semi")
    visits = F.col("visit_frequency")
    by_type = segments.groupBy("store_id", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(visits).alias("visits"),
        (F.sum(visits * F.col("avg_rating")) / F.sum(visits)).alias("avg_rating"))
    seg_list = ordered_list(by_type, "store_id", ["customer_type"],
                            ["customer_type", "customers", "visits", "avg_rating"],
                            "customer_segments")
    sentiment = sa.sentiment_breakdown(t).join(store_ids, "store_id", "left_semi")
    sentiment = ordered_list(sentiment.withColumn("_o", -F.col("count")), "store_id",
                             ["_o", "sentiment"], ["sentiment", "count", "percentage"], "sentiment")
    compare = ordered_list(sa.store_vs_overall(t).join(store_ids, "store_id", "left_semi"),
                           "store_id", ["category"], ["category", "avg_rating", "total_ratings"],
                           "comparison")
    out = stores.withColumn("period_days", F.lit(days))
    for name, lst in (("daily_analytics", daily), ("customer_segments", seg_list),
                      ("sentiment", sentiment), ("comparison", compare)):
        out = attach_list(out, "store_id", lst, name)
    out = out.select("owner_id", "store_id", "name", "period_days", "daily_analytics",
                     "customer_segments", "sentiment", "comparison")
    return out if owner_id is None else out.filter(F.col("owner_id") == F.lit(owner_id))


# --- platform reports ------------------------------------------------------------------------


def _global_list(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """A one-row frame holding the (bounded) rows of ``df`` as an ordered list."""
    sort_key = F.struct(*[F.col(c) for c in order])
    value = F.struct(*[F.col(c) for c in fields])
    agg = df.agg(F.array_sort(F.collect_list(F.struct(sort_key.alias("_o"), value.alias("_v")))).alias("_l"))
    return agg.select(F.coalesce(F.transform("_l", lambda x: x["_v"]), F.array()).alias(name))


def admin_dashboard(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row: platform totals, rating distribution, top 5 stores, 10 latest events, health."""
    totals = pf.platform_totals(t, as_of, 30)
    totals = totals.select(F.struct(*totals.columns).alias("totals"))
    dist = _global_list(pf.rating_distribution(t), ["rating"], ["rating", "count"],
                        "rating_distribution")
    top = _global_list(pf.top_stores(t, 5), ["rank"],
                       ["rank", "id", "name", "address", "avg_rating", "total_ratings"], "top_stores")
    recent = _global_list(pf.recent_activity(t, as_of, 7, 10), ["rank"],
                          ["rank", "type", "description", "timestamp", "source_id"],
                          "recent_activity")
    health = pf.system_health(t)
    health = health.select(F.struct(*health.columns).alias("health"))
    return with_one_row(totals, dist, top, recent, health)


def performance_by_star(t: Tables) -> DataFrame:
    """Every store's performance and the whole ``stars`` of its mean (null when unrated)."""
    return pf.store_performance(t).withColumn("stars", F.floor("avg_rating").cast("int"))


def admin_analytics(t: Tables, as_of: dt.datetime = AS_OF, days: int = 30,
                    performance: DataFrame | None = None) -> DataFrame:
    """One row for a period: daily trend, engagement by role, store performance (all stores, by
    the whole stars of their mean) and the 10 top locations. Only the trend obeys the period. The
    stores themselves are the rows of ``performance_by_star``; pass them as ``performance`` if they
    are already written."""
    trend = _global_list(pf.platform_daily_trend(t, as_of, days), ["date"],
                         ["date", "avg_rating", "total_ratings"], "daily_trend")
    engagement = _global_list(pf.engagement_by_role(t), ["role"],
                              ["role", "total_users", "total_ratings", "avg_rating"], "engagement")
    perf = performance_by_star(t) if performance is None else performance
    by_star = perf.groupBy("stars").agg(
        F.count(F.lit(1)).alias("stores"), *[
            F.sum(c).alias(c) for c in ("total_ratings", "positive_ratings", "negative_ratings")])
    best = _global_list(by_star, ["stars"], by_star.columns, "store_performance")
    count = t.stores.agg(F.count(F.lit(1)).alias("store_count"))
    locations = _global_list(pf.location_distribution(t, 10), ["rank"],
                             ["rank", "location", "store_count", "avg_rating"], "top_locations")
    return (with_one_row(trend, engagement, count, best, locations)
            .withColumn("period_days", F.lit(days)))

