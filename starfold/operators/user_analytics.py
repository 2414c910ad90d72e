"""Per-user rating figures for every user in one job; a single user is a filter (``user_id=``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import (
    AS_OF,
    count_if,
    in_last_days,
    mean_or,
    ratio,
    top_k_per_key,
)
from starfold.operators.store_analytics import explode_histogram, negative, positive, star_histogram
from starfold.sources.tables import Tables


def _only(df: DataFrame, column: str, key: int | None) -> DataFrame:
    return df if key is None else df.filter(F.col(column) == F.lit(key))


def _user_ids(t: Tables) -> DataFrame:
    return t.users.select(F.col("id").alias("user_id"))


def user_totals(ratings: DataFrame) -> DataFrame:
    """Per user: n, s (sum), lo, hi, pos, neg and distinct stores, via (user, store) pre-aggregation."""
    pairs = ratings.groupBy("user_id", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
        count_if(positive()).alias("pos"), count_if(negative()).alias("neg"),
    )
    return pairs.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.min("lo").alias("lo"),
        F.max("hi").alias("hi"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.count("store_id").alias("stores_rated"),
    )


def _simple_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
    )


def user_rating_stats(t: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: total_ratings, average_rating (0 if none), min and max (null if none)."""
    out = _user_ids(t).join(_simple_totals(t.ratings), "user_id", "left").select(
        "user_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings"),
        mean_or("s", "n", 0.0).alias("average_rating"),
        F.col("lo").cast("int").alias("min_rating"),
        F.col("hi").cast("int").alias("max_rating"),
    )
    return _only(out, "user_id", user_id)


USER_RATING_STATS_SQL = """
SELECT u.id AS user_id, coalesce(a.n, 0) AS total_ratings, coalesce(a.s::DOUBLE / a.n, 0) AS average_rating,
       a.lo AS min_rating, a.hi AS max_rating
FROM users u LEFT JOIN (SELECT user_id, count(*) n, sum(rating) s, min(rating) lo, max(rating) hi
                        FROM ratings GROUP BY 1) a ON a.user_id = u.id
"""


def rating_style(n, pos, neg):
    """``new`` with no ratings, ``generous`` at >= 70% positive, ``critical`` at >= 30%
    negative, else ``balanced``; shares compared exactly in integers."""
    return (
        F.when(n == 0, "new")
        .when(pos * 10 >= n * 7, "generous")
        .when(neg * 10 >= n * 3, "critical")
        .otherwise("balanced")
    )


def user_insights(t: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: totals, mean, min/max (0 if none), stores rated, positive, negative, style."""
    joined = _user_ids(t).join(user_totals(t.ratings), "user_id", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    pos = F.coalesce("pos", F.lit(0)).cast("bigint")
    neg = F.coalesce("neg", F.lit(0)).cast("bigint")
    out = joined.select(
        "user_id",
        n.alias("total_ratings"),
        mean_or("s", "n", 0.0).alias("average_rating"),
        F.coalesce("lo", F.lit(0)).cast("int").alias("min_rating"),
        F.coalesce("hi", F.lit(0)).cast("int").alias("max_rating"),
        F.coalesce("stores_rated", F.lit(0)).cast("bigint").alias("stores_rated"),
        pos.alias("positive_ratings"),
        neg.alias("negative_ratings"),
        rating_style(n, pos, neg).alias("rating_style"),
    )
    return _only(out, "user_id", user_id)


USER_INSIGHTS_SQL = """
SELECT u.id AS user_id, coalesce(a.n, 0) AS total_ratings, coalesce(a.s::DOUBLE / a.n, 0) AS average_rating,
       coalesce(a.lo, 0) AS min_rating, coalesce(a.hi, 0) AS max_rating,
       coalesce(a.st, 0) AS stores_rated, coalesce(a.pos, 0) AS positive_ratings,
       coalesce(a.neg, 0) AS negative_ratings,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 'new'
            WHEN a.pos * 10 >= a.n * 7 THEN 'generous'
            WHEN a.neg * 10 >= a.n * 3 THEN 'critical' ELSE 'balanced' END AS rating_style
FROM users u LEFT JOIN (
  SELECT user_id, count(*) n, sum(rating) s, min(rating) lo, max(rating) hi,
         count(DISTINCT store_id) st, count(*) FILTER (WHERE rating >= 4) pos,
         count(*) FILTER (WHERE rating <= 2) neg
  FROM ratings GROUP BY 1) a ON a.user_id = u.id
"""


def user_daily_trend(
    t: Tables, as_of: dt.datetime = AS_OF, days: int = 30, user_id: int | None = None
) -> DataFrame:
    """Per user and calendar date of the last N days: avg_rating and daily_ratings."""
    agg = (
        t.ratings.filter(in_last_days("created_at", as_of, days))
        .groupBy("user_id", F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("daily_ratings"), F.sum("rating").alias("s"))
        .join(_user_ids(t), "user_id", "left_semi")
    )
    out = agg.select("user_id", "date", ratio("s", "daily_ratings").alias("avg_rating"),
                     "daily_ratings")
    return _only(out, "user_id", user_id)


USER_DAILY_TREND_SQL = """
SELECT user_id, CAST(created_at AS DATE) AS date, sum(rating)::DOUBLE / count(*) AS avg_rating,
       count(*) AS daily_ratings
FROM ratings
WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00' AND user_id IN (SELECT id FROM users)
GROUP BY 1, 2
"""


def favorite_stores(t: Tables, user_id: int | None = None, k: int = 5) -> DataFrame:
    """Each user's k best-rated stores (rating >= 4), newest first, ties by store id."""
    stores = t.stores.select(F.col("id").alias("store_id"), "name", "address")
    cands = (
        t.ratings.filter(F.col("rating") >= 4)
        .select("user_id", "store_id", "rating", "created_at")
        .join(_user_ids(t), "user_id", "left_semi")
        .join(stores.select("store_id"), "store_id", "left_semi")
    )
    ranked = top_k_per_key(
        cands, ["user_id"],
        [F.col("rating").desc(), F.col("created_at").desc_nulls_first(), F.col("store_id").asc()], k,
    )
    out = ranked.join(stores, "store_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), F.col("store_id").alias("id"),
        "name", "address", "rating", "created_at",
    )
    return _only(out, "user_id", user_id)


FAVORITE_STORES_SQL = """
WITH c AS (
  SELECT r.user_id, r.store_id, r.rating, r.created_at,
         row_number() OVER (PARTITION BY r.user_id
                            ORDER BY r.rating DESC, r.created_at DESC NULLS FIRST, r.store_id) rk
  FROM ratings r
  WHERE r.rating >= 4 AND r.user_id IN (SELECT id FROM users) AND r.store_id IN (SELECT id FROM stores)
)
SELECT c.user_id, rk::INT AS rank, s.id, s.name, s.address, c.rating, c.created_at
FROM c JOIN stores s ON s.id = c.store_id WHERE rk <= 5
"""


def user_rating_distribution(
    t: Tables, user_id: int | None = None, dense: bool = True
) -> DataFrame:
    """Per user and star 1..5 the count of ratings; ``dense=False`` drops the zero rows."""
    hist = star_histogram(t.ratings, "user_id")
    out = explode_histogram(_user_ids(t).join(hist, "user_id", "left"), "user_id")
    if not dense:
        out = out.filter(F.col("count") > 0)
    return _only(out, "user_id", user_id)


USER_RATING_DISTRIBUTION_SQL = """
SELECT u.id AS user_id, g.star AS rating,
       (SELECT count(*) FROM ratings r WHERE r.user_id = u.id AND r.rating = g.star) AS count
FROM users u CROSS JOIN range(1, 6) g(star)
"""

# Preference of a user who has rated nothing: the middle of the scale, as the recommender uses.
NEUTRAL_PREFERENCE = 3.5


def user_preferences(t: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: mean rating (3.5 when none) and count, as the recommender reads them."""
    agg = t.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    out = _user_ids(t).join(agg, "user_id", "left").select(
        "user_id",
        mean_or("s", "n", NEUTRAL_PREFERENCE).alias("average_rating"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings"),
    )
    return _only(out, "user_id", user_id)


USER_PREFERENCES_SQL = """
SELECT u.id AS user_id, coalesce(a.s::DOUBLE / a.n, 3.5) AS average_rating, coalesce(a.n, 0) AS total_ratings
FROM users u LEFT JOIN (SELECT user_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
  ON a.user_id = u.id
"""
