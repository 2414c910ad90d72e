"""Platform-wide figures for administrators: totals, distributions, leaders and health.

One-row results are built from one-row aggregates, attached with ``with_one_row`` (a broadcast
join of frames proven to hold a single row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF, count_if, in_last_days, ratio, with_one_row
from starfold.operators.sequence import number_rows
from starfold.operators.store_analytics import negative, positive
from starfold.sources.tables import Tables


def _rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top k with a ``rank`` column. ``orderBy().limit()`` becomes a per-partition top-k
    followed by one merge of k rows per partition, so only k rows are numbered at the end."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def platform_totals(t: Tables, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """One row: users, stores and ratings counts, and users/stores created in the last N days."""
    users = t.users.agg(
        F.count(F.lit(1)).alias("total_users"),
        count_if(in_last_days("created_at", as_of, days)).alias("user_growth"),
    )
    stores = t.stores.agg(
        F.count(F.lit(1)).alias("total_stores"),
        count_if(in_last_days("created_at", as_of, days)).alias("store_growth"),
    )
    ratings = t.ratings.agg(F.count(F.lit(1)).alias("total_ratings"))
    return with_one_row(users, stores, ratings).select(
        "total_users", "total_stores", "total_ratings", "user_growth", "store_growth"
    )


PLATFORM_TOTALS_SQL = """
SELECT (SELECT count(*) FROM users) AS total_users, (SELECT count(*) FROM stores) AS total_stores,
       (SELECT count(*) FROM ratings) AS total_ratings,
       (SELECT count(*) FROM users WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00') AS user_growth,
       (SELECT count(*) FROM stores WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00') AS store_growth
"""


def rating_distribution(t: Tables) -> DataFrame:
    """Platform-wide count per star value present (not zero-filled)."""
    return t.ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS count FROM ratings GROUP BY rating"


def store_rating_figures(t: Tables) -> DataFrame:
    """Per rated store id: n, s, min, max, positive, negative (one partially aggregated pass)."""
    return t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("rating").alias("lo"), F.max("rating").alias("hi"),
        count_if(positive()).alias("pos"), count_if(negative()).alias("neg"),
    )


def top_stores(t: Tables, k: int = 5) -> DataFrame:
    """The k rated stores with the best mean, then most ratings, then lowest id."""
    figures = store_rating_figures(t).select(
        "store_id", ratio("s", "n").alias("avg_rating"), F.col("n").alias("total_ratings")
    )
    cands = t.stores.select("id", "name", "address").join(
        figures, F.col("id") == F.col("store_id")
    ).drop("store_id")
    ranked = _rank_top(
        cands, [F.col("avg_rating").desc(), F.col("total_ratings").desc(), F.col("id").asc()], k
    )
    return ranked.select("rank", "id", "name", "address", "avg_rating", "total_ratings")


TOP_STORES_SQL = """
WITH c AS (
  SELECT s.id, s.name, s.address, a.s::DOUBLE / a.n AS avg_rating, a.n AS total_ratings
  FROM stores s JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
    ON a.store_id = s.id
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, id)::INT AS rank,
         id, name, address, avg_rating, total_ratings FROM c) WHERE rank <= 5
"""


def recent_activity(
    t: Tables, as_of: dt.datetime = AS_OF, days: int = 7, k: int = 10
) -> DataFrame:
    """The k newest events of the last N days: registrations, new stores and ratings."""
    users = t.users.filter(in_last_days("created_at", as_of, days)).select(
        F.lit("user_registered").alias("type"), F.col("name").alias("description"),
        F.col("created_at").alias("timestamp"), F.col("id").alias("source_id"),
    )
    stores = t.stores.filter(in_last_days("created_at", as_of, days)).select(
        F.lit("store_created").alias("type"), F.col("name").alias("description"),
        F.col("created_at").alias("timestamp"), F.col("id").alias("source_id"),
    )
    recent = t.ratings.filter(in_last_days("created_at", as_of, days))
    named = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    ratings = recent.join(named, "store_id").select(
        F.lit("rating_submitted").alias("type"),
        F.concat(F.lit("Rating "), F.col("rating").cast("string"), F.lit(" for store "),
                 F.col("store_name")).alias("description"),
        F.col("created_at").alias("timestamp"), F.col("id").alias("source_id"),
    )
    events = users.unionByName(stores).unionByName(ratings)
    ranked = _rank_top(
        events, [F.col("timestamp").desc(), F.col("type").asc(), F.col("source_id").asc()], k
    )
    return ranked.select("rank", "type", "description", "timestamp", "source_id")


RECENT_ACTIVITY_SQL = """
WITH e AS (
  SELECT 'user_registered' AS type, name AS description, created_at AS ts, id AS source_id
  FROM users WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00'
  UNION ALL
  SELECT 'store_created', name, created_at, id FROM stores
  WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00'
  UNION ALL
  SELECT 'rating_submitted', 'Rating ' || r.rating || ' for store ' || s.name, r.created_at, r.id
  FROM ratings r JOIN stores s ON s.id = r.store_id
  WHERE r.created_at >= TIMESTAMP '2024-03-25 00:00:00'
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ts DESC, type, source_id)::INT AS rank, type, description,
         ts AS timestamp, source_id FROM e) WHERE rank <= 10
"""


def _health(count: Column, good: int, warning: int) -> Column:
    return F.when(count > good, "good").when(count > warning, "warning").otherwise("critical")


def system_health(t: Tables) -> DataFrame:
    """One row labelling users (100/50), stores (20/10) and ratings (200/100) volumes; any
    empty table makes all three ``critical``."""
    def distinct_ids(df: DataFrame, alias: str) -> DataFrame:
        return df.select("id").distinct().agg(F.count("id").alias(alias))

    counts = with_one_row(
        distinct_ids(t.users, "u"), distinct_ids(t.stores, "s"), distinct_ids(t.ratings, "r"),
        t.users.agg(F.count(F.lit(1)).alias("un")), t.stores.agg(F.count(F.lit(1)).alias("sn")),
        t.ratings.agg(F.count(F.lit(1)).alias("rn")))
    empty = (F.col("un") == 0) | (F.col("sn") == 0) | (F.col("rn") == 0)
    return counts.select(
        F.when(empty, "critical").otherwise(_health(F.col("u"), 100, 50)).alias("user_health"),
        F.when(empty, "critical").otherwise(_health(F.col("s"), 20, 10)).alias("store_health"),
        F.when(empty, "critical").otherwise(_health(F.col("r"), 200, 100)).alias("rating_health"),
    )


SYSTEM_HEALTH_SQL = """
WITH c AS (SELECT (SELECT count(DISTINCT id) FROM users) u, (SELECT count(DISTINCT id) FROM stores) s,
                  (SELECT count(DISTINCT id) FROM ratings) r,
                  (SELECT count(*) FROM users) un, (SELECT count(*) FROM stores) sn,
                  (SELECT count(*) FROM ratings) rn)
SELECT CASE WHEN un = 0 OR sn = 0 OR rn = 0 THEN 'critical' WHEN u > 100 THEN 'good'
            WHEN u > 50 THEN 'warning' ELSE 'critical' END AS user_health,
       CASE WHEN un = 0 OR sn = 0 OR rn = 0 THEN 'critical' WHEN s > 20 THEN 'good'
            WHEN s > 10 THEN 'warning' ELSE 'critical' END AS store_health,
       CASE WHEN un = 0 OR sn = 0 OR rn = 0 THEN 'critical' WHEN r > 200 THEN 'good'
            WHEN r > 100 THEN 'warning' ELSE 'critical' END AS rating_health
FROM c
"""


def platform_daily_trend(t: Tables, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Per calendar date of the last N days: the platform's mean rating and count."""
    return (
        t.ratings.filter(in_last_days("created_at", as_of, days))
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("total_ratings"))
        .select("date", ratio("s", "total_ratings").alias("avg_rating"), "total_ratings")
    )


PLATFORM_DAILY_TREND_SQL = """
SELECT CAST(created_at AS DATE) AS date, sum(rating)::DOUBLE / count(*) AS avg_rating,
       count(*) AS total_ratings
FROM ratings WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY 1
"""


def engagement_by_role(t: Tables) -> DataFrame:
    """Per role: users (raters or not), their ratings and the mean over those ratings."""
    per_user = t.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.count("rating").alias("rated"),
    )
    users = t.users.select(F.col("id").alias("user_id"), "role").distinct()
    joined = users.join(per_user, "user_id", "left")
    return joined.groupBy("role").agg(
        F.countDistinct("user_id").alias("total_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_ratings"),
        F.sum("s").alias("s"), F.sum("rated").alias("rated"),
    ).select("role", "total_users", "total_ratings",
             ratio("s", "rated").alias("avg_rating"))


ENGAGEMENT_BY_ROLE_SQL = """
SELECT u.role, count(DISTINCT u.id) AS total_users, count(DISTINCT r.id) AS total_ratings,
       avg(r.rating) AS avg_rating
FROM users u LEFT JOIN ratings r ON r.user_id = u.id
GROUP BY u.role
"""


def store_performance(t: Tables) -> DataFrame:
    """Every store with count, mean, min, max, positive and negative (mean/min/max null when
    unrated), numbered by mean descending with unrated stores last, ties by id."""
    figures = store_rating_figures(t)
    joined = t.stores.select("id", "name", "address").join(
        figures, F.col("id") == F.col("store_id"), "left"
    ).select(
        "id", "name", "address",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings"),
        ratio("s", "n").alias("avg_rating"),
        F.col("lo").cast("int").alias("min_rating"), F.col("hi").cast("int").alias("max_rating"),
        F.coalesce("pos", F.lit(0)).cast("bigint").alias("positive_ratings"),
        F.coalesce("neg", F.lit(0)).cast("bigint").alias("negative_ratings"),
    )
    numbered = number_rows(joined, [F.col("avg_rating").desc_nulls_last(), F.col("id").asc()])
    return numbered.select("position", *joined.columns)


STORE_PERFORMANCE_SQL = """
WITH j AS (
  SELECT s.id, s.name, s.address, coalesce(a.n, 0) AS total_ratings, a.s::DOUBLE / a.n AS avg_rating,
         a.lo AS min_rating, a.hi AS max_rating, coalesce(a.pos, 0) AS positive_ratings,
         coalesce(a.neg, 0) AS negative_ratings
  FROM stores s LEFT JOIN (
    SELECT store_id, count(*) n, sum(rating) s, min(rating) lo, max(rating) hi,
           count(*) FILTER (WHERE rating >= 4) pos, count(*) FILTER (WHERE rating <= 2) neg
    FROM ratings GROUP BY 1) a ON a.store_id = s.id
)
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, id) AS position, * FROM j
"""


def location_distribution(t: Tables, k: int = 10, distinct_stores: bool = False) -> DataFrame:
    """Top k address prefixes (first 50 characters) by store entries: a store counts once per
    rating (once if unrated), or once in all with ``distinct_stores``; mean over the ratings."""
    per_store = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("rated")
    )
    joined = t.stores.select("id", F.substring("address", 1, 50).alias("location")).join(
        per_store, F.col("id") == F.col("store_id"), "left"
    )
    weight = F.lit(1) if distinct_stores else F.greatest(F.coalesce("n", F.lit(0)), F.lit(1))
    per_location = joined.groupBy("location").agg(
        F.sum(weight).cast("bigint").alias("store_count"),
        F.sum("s").alias("s"), F.sum("rated").alias("rated"),
    ).filter(F.col("store_count") > 1).select(
        "location", "store_count", ratio("s", "rated").alias("avg_rating")
    )
    ranked = _rank_top(per_location, [F.col("store_count").desc(), F.col("location").asc()], k)
    return ranked.select("rank", "location", "store_count", "avg_rating")


LOCATION_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT substring(s.address, 1, 50) AS location, count(*) AS store_count, avg(r.rating) AS avg_rating
  FROM stores s LEFT JOIN ratings r ON r.store_id = s.id
  GROUP BY 1 HAVING count(*) > 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY store_count DESC, location)::INT AS rank,
         location, store_count, avg_rating FROM p) WHERE rank <= 10
"""
