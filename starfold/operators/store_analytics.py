"""Per-store rating figures, computed for every store in one job.

Ratings are aggregated by store before any join ("aggregate below join"), so a store rated by
people everywhere costs one partial aggregate per map task rather than a skewed shuffle partition.
A single store is a filter on the result (``store_id=``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import (
    AS_OF,
    count_if,
    in_last_days,
    mean_or,
    ratio,
    round_ratio,
    top_k_per_key,
    with_one_row,
)
from starfold.sources.tables import Tables



def positive() -> Column:
    """A rating of 4 or 5 stars."""
    return F.col("rating") >= 4


def negative() -> Column:
    """A rating of 1 or 2 stars."""
    return F.col("rating") <= 2


def _only(df: DataFrame, column: str, key: int | None) -> DataFrame:
    return df if key is None else df.filter(F.col(column) == F.lit(key))


def _store_ids(t: Tables) -> DataFrame:
    return t.stores.select(F.col("id").alias("store_id"))


def rating_totals(ratings: DataFrame, key: str = "store_id") -> DataFrame:
    """Per ``key``: total_ratings, rating_sum, positive, negative, five-star, min and max."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.sum("rating").alias("rating_sum"),
        count_if(positive()).alias("positive_ratings"),
        count_if(negative()).alias("negative_ratings"),
        count_if(F.col("rating") == 5).alias("five_star_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def store_summary(t: Tables, store_id: int | None = None) -> DataFrame:
    """Every store with total_ratings and average_rating; an unrated store has 0 and 0."""
    agg = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.sum("rating").alias("rating_sum")
    )
    out = t.stores.join(agg, t.stores["id"] == agg["store_id"], "left").select(
        *[t.stores[c] for c in t.stores.columns],
        F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
        mean_or("rating_sum", "total_ratings", 0.0).alias("average_rating"),
    )
    return _only(out, "id", store_id)


STORE_SUMMARY_SQL = """
SELECT s.id, s.name, s.email, s.address, s.owner_id, s.created_at, s.updated_at,
       coalesce(a.n, 0) AS total_ratings,
       coalesce(a.s::DOUBLE / a.n, 0) AS average_rating
FROM stores s
LEFT JOIN (SELECT store_id, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY store_id) a
  ON a.store_id = s.id
"""


def store_statistics(t: Tables, store_id: int | None = None) -> DataFrame:
    """Count, mean, distinct customers, positive/negative/five-star counts, min and max per store.

    Distinct customers are counted in two stages, (store, user) then store, so a hot store
    spreads over the first shuffle by user instead of landing in one task.
    """
    pairs = t.ratings.groupBy("store_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        count_if(positive()).alias("pos"),
        count_if(negative()).alias("neg"),
        count_if(F.col("rating") == 5).alias("five"),
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
    )
    agg = pairs.groupBy("store_id").agg(
        F.sum("n").alias("total_ratings"),
        F.sum("s").alias("rating_sum"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("pos").alias("positive_ratings"),
        F.sum("neg").alias("negative_ratings"),
        F.sum("five").alias("five_star_ratings"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
    )
    out = _store_ids(t).join(agg, "store_id", "left").select(
        "store_id",
        F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
        mean_or("rating_sum", "total_ratings", 0.0).alias("average_rating"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("unique_customers", "positive_ratings", "negative_ratings", "five_star_ratings")],
        F.coalesce("min_rating", F.lit(0)).cast("int").alias("min_rating"),
        F.coalesce("max_rating", F.lit(0)).cast("int").alias("max_rating"),
    )
    return _only(out, "store_id", store_id)


STORE_STATISTICS_SQL = """
SELECT s.id AS store_id,
       coalesce(a.n, 0) AS total_ratings,
       coalesce(a.s::DOUBLE / a.n, 0) AS average_rating,
       coalesce(a.u, 0) AS unique_customers,
       coalesce(a.pos, 0) AS positive_ratings,
       coalesce(a.neg, 0) AS negative_ratings,
       coalesce(a.five, 0) AS five_star_ratings,
       coalesce(a.lo, 0) AS min_rating,
       coalesce(a.hi, 0) AS max_rating
FROM stores s
LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s, count(DISTINCT user_id) u,
                  count(*) FILTER (WHERE rating >= 4) pos, count(*) FILTER (WHERE rating <= 2) neg,
                  count(*) FILTER (WHERE rating = 5) five, min(rating) lo, max(rating) hi
           FROM ratings GROUP BY store_id) a ON a.store_id = s.id
"""


def _daily(ratings: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    return ratings.filter(in_last_days("created_at", as_of, days)).withColumn(
        "date", F.to_date("created_at")
    )


def store_daily_trend(
    t: Tables, as_of: dt.datetime = AS_OF, days: int = 30, store_id: int | None = None
) -> DataFrame:
    """Per store and calendar date of the last N days: avg_rating and daily_ratings."""
    agg = (
        _daily(t.ratings, as_of, days)
        .groupBy("store_id", "date")
        .agg(F.count(F.lit(1)).alias("daily_ratings"), F.sum("rating").alias("s"))
        .join(_store_ids(t), "store_id", "left_semi")
    )
    out = agg.select(
        "store_id", "date", ratio("s", "daily_ratings").alias("avg_rating"), "daily_ratings"
    )
    return _only(out, "store_id", store_id)


STORE_DAILY_TREND_SQL = """
SELECT store_id, CAST(created_at AS DATE) AS date, sum(rating)::DOUBLE / count(*) AS avg_rating,
       count(*) AS daily_ratings
FROM ratings
WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00' AND store_id IN (SELECT id FROM stores)
GROUP BY 1, 2
"""


def store_daily_analytics(
    t: Tables, as_of: dt.datetime = AS_OF, days: int = 30, store_id: int | None = None
) -> DataFrame:
    """Daily mean, count, positive, negative and spread (``rating_variance`` is the sample
    standard deviation, null for a single rating) per store over the last N days."""
    agg = (
        _daily(t.ratings, as_of, days)
        .groupBy("store_id", "date")
        .agg(
            F.count(F.lit(1)).alias("total_ratings"),
            F.sum("rating").alias("s"),
            count_if(positive()).alias("positive_ratings"),
            count_if(negative()).alias("negative_ratings"),
            F.stddev_samp("rating").alias("rating_variance"),
        )
        .join(_store_ids(t), "store_id", "left_semi")
    )
    out = agg.select(
        "store_id",
        "date",
        ratio("s", "total_ratings").alias("avg_rating"),
        "total_ratings",
        "positive_ratings",
        "negative_ratings",
        "rating_variance",
    )
    return _only(out, "store_id", store_id)


STORE_DAILY_ANALYTICS_SQL = """
SELECT store_id, CAST(created_at AS DATE) AS date, sum(rating)::DOUBLE / count(*) AS avg_rating,
       count(*) AS total_ratings,
       count(*) FILTER (WHERE rating >= 4) AS positive_ratings,
       count(*) FILTER (WHERE rating <= 2) AS negative_ratings,
       stddev_samp(rating) AS rating_variance
FROM ratings
WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00' AND store_id IN (SELECT id FROM stores)
GROUP BY 1, 2
"""


def star_histogram(ratings: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with the counts of stars 1 to 5 as columns c1..c5."""
    return ratings.groupBy(key).agg(
        *[count_if(F.col("rating") == star).alias(f"c{star}") for star in range(1, 6)]
    )


def explode_histogram(df: DataFrame, key: str) -> DataFrame:
    """Turn c1..c5 (null meaning 0) into five ``(key, rating, count)`` rows."""
    entries = F.array(
        *[F.struct(F.lit(star).alias("rating"),
                   F.coalesce(F.col(f"c{star}"), F.lit(0)).cast("bigint").alias("count"))
          for star in range(1, 6)]
    )
    return df.select(key, F.inline(entries))


def store_rating_distribution(t: Tables, store_id: int | None = None) -> DataFrame:
    """Five rows per store, stars 1 to 5, zero-filled."""
    hist = star_histogram(t.ratings, "store_id")
    out = explode_histogram(_store_ids(t).join(hist, "store_id", "left"), "store_id")
    return _only(out, "store_id", store_id)


STORE_RATING_DISTRIBUTION_SQL = """
SELECT s.id AS store_id, g.star AS rating,
       (SELECT count(*) FROM ratings r WHERE r.store_id = s.id AND r.rating = g.star) AS count
FROM stores s CROSS JOIN range(1, 6) g(star)
"""


def _pair_activity(t: Tables, ts: str = "created_at") -> DataFrame:
    """Per (store, user) over ratings of known stores and users: count, sum, first and last."""
    return (
        t.ratings.groupBy("store_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("s"),
            F.min(ts).alias("first_visit"),
            F.max(ts).alias("last_visit"),
        )
        .join(_store_ids(t), "store_id", "left_semi")
        .join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    )


def top_customers(t: Tables, store_id: int | None = None, k: int = 10) -> DataFrame:
    """Each store's k most frequent raters, by count desc, mean desc, user id."""
    pairs = _pair_activity(t).withColumn("avg_rating", ratio("s", "n"))
    ranked = top_k_per_key(
        pairs, ["store_id"],
        [F.col("n").desc(), F.col("avg_rating").desc(), F.col("user_id").asc()], k,
    )
    users = t.users.select(
        F.col("id").alias("user_id"), F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    out = ranked.join(users, "user_id").select(
        "store_id", F.col("rank").cast("int").alias("rank"), "user_id", "customer_name",
        "customer_email", F.col("n").alias("total_ratings"), "avg_rating",
        F.col("last_visit").alias("last_rating_date"),
    )
    return _only(out, "store_id", store_id)


TOP_CUSTOMERS_SQL = """
WITH p AS (
  SELECT store_id, user_id, count(*) n, sum(rating)::DOUBLE / count(*) m, max(created_at) last_at
  FROM ratings
  WHERE store_id IN (SELECT id FROM stores) AND user_id IN (SELECT id FROM users)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, m DESC, user_id) AS rk FROM p
)
SELECT r.store_id, rk::INT AS rank, r.user_id, u.name AS customer_name, u.email AS customer_email,
       n AS total_ratings, m AS avg_rating, last_at AS last_rating_date
FROM r JOIN users u ON u.id = r.user_id WHERE rk <= 10
"""


def segment(visits: Column) -> Column:
    """``loyal`` for 3 or more visits, ``regular`` for 2, else ``occasional``."""
    return (F.when(visits >= 3, "loyal").when(visits == 2, "regular").otherwise("occasional"))


def customer_segments(t: Tables, store_id: int | None = None) -> DataFrame:
    """Every (store, rater) pair with visit frequency, mean, first/last visit and segment."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    out = _pair_activity(t).join(users, "user_id").select(
        "store_id", "user_id", "customer_name", F.col("n").alias("visit_frequency"),
        ratio("s", "n").alias("avg_rating"), "first_visit", "last_visit",
        segment(F.col("n")).alias("customer_type"),
    )
    return _only(out, "store_id", store_id)


CUSTOMER_SEGMENTS_SQL = """
SELECT r.store_id, r.user_id, u.name AS customer_name, count(*) AS visit_frequency,
       sum(rating)::DOUBLE / count(*) AS avg_rating, min(r.created_at) AS first_visit,
       max(r.created_at) AS last_visit,
       CASE WHEN count(*) >= 3 THEN 'loyal' WHEN count(*) = 2 THEN 'regular' ELSE 'occasional' END
         AS customer_type
FROM ratings r JOIN users u ON u.id = r.user_id
WHERE r.store_id IN (SELECT id FROM stores)
GROUP BY r.store_id, r.user_id, u.id, u.name
"""


def sentiment_breakdown(t: Tables, store_id: int | None = None) -> DataFrame:
    """Per store and sentiment class (stars only: >= 4 positive, 3 neutral, <= 2 negative):
    count and percentage of the store's ratings to 2 places; empty classes are absent."""
    counts = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(positive()).alias("pos"),
        count_if(F.col("rating") == 3).alias("neu"),
        count_if(negative()).alias("neg"),
    ).join(_store_ids(t), "store_id", "left_semi")
    classes = F.array(
        F.struct(F.lit("positive").alias("sentiment"), F.col("pos").alias("count")),
        F.struct(F.lit("neutral").alias("sentiment"), F.col("neu").alias("count")),
        F.struct(F.lit("negative").alias("sentiment"), F.col("neg").alias("count")),
    )
    out = (
        counts.select("store_id", "total", F.inline(classes))
        .filter(F.col("count") > 0)
        .select(
            "store_id", "sentiment", F.col("count").cast("bigint").alias("count"),
            round_ratio(F.col("count") * 100, F.col("total"), 2).alias("percentage"),
        )
    )
    return _only(out, "store_id", store_id)


SENTIMENT_BREAKDOWN_SQL = """
WITH c AS (
  SELECT store_id,
         CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral'
              WHEN rating <= 2 THEN 'negative' END AS sentiment,
         count(*) AS n
  FROM ratings WHERE store_id IN (SELECT id FROM stores) GROUP BY 1, 2
), w AS (SELECT c.*, t.tot FROM c JOIN (SELECT store_id, count(*) AS tot FROM ratings GROUP BY 1) t
          USING (store_id))
SELECT store_id, sentiment, n AS count,
       ((2 * n * 10000 + tot) // (2 * tot))::DOUBLE / 100 AS percentage
FROM w WHERE sentiment IS NOT NULL
"""


def store_vs_overall(t: Tables, store_id: int | None = None) -> DataFrame:
    """Two rows per store: the platform's mean and count (``overall``) and the store's own."""
    overall = t.ratings.agg(
        F.count(F.lit(1)).alias("all_n"), F.sum("rating").alias("all_s")
    )  # one row: broadcast-safe by construction
    own = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    per_store = with_one_row(_store_ids(t).join(own, "store_id", "left"), overall)
    rows = F.array(
        F.struct(F.lit("overall").alias("category"),
                 ratio("all_s", "all_n").alias("avg_rating"),
                 F.col("all_n").cast("bigint").alias("total_ratings")),
        F.struct(F.lit("your_store").alias("category"),
                 ratio("s", "n").alias("avg_rating"),
                 F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings")),
    )
    out = per_store.select("store_id", F.inline(rows))
    return _only(out, "store_id", store_id)


STORE_VS_OVERALL_SQL = """
SELECT s.id AS store_id, 'overall' AS category,
       (SELECT sum(rating)::DOUBLE / count(*) FROM ratings) AS avg_rating,
       (SELECT count(*) FROM ratings) AS total_ratings
FROM stores s
UNION ALL
SELECT s.id, 'your_store', a.s::DOUBLE / a.n, coalesce(a.n, 0)
FROM stores s
LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a ON a.store_id = s.id
"""


def confidence(total: Column) -> Column:
    """``high`` for 10 or more ratings, ``medium`` for 5 to 9, else ``low``."""
    return F.when(total >= 10, "high").when(total >= 5, "medium").otherwise("low")


def scorecard_inputs(ratings: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """One scan of ratings giving, per store, totals plus the first and last day of the window.

    Ratings are grouped by (store, day-in-window-or-null) and then by store, so both the
    all-time figures and the trend come out of one partially aggregated pass.
    """
    day = F.when(in_last_days("created_at", as_of, days), F.to_date("created_at"))
    by_day = ratings.groupBy("store_id", day.alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        count_if(positive()).alias("pos"),
    )
    dated = F.col("date").isNotNull()
    day_stats = F.struct(F.col("s").cast("bigint").alias("s"), F.col("n").alias("n"))
    return by_day.groupBy("store_id").agg(
        F.sum("n").alias("total_ratings"),
        F.sum("s").alias("rating_sum"),
        F.sum("pos").alias("positive_ratings"),
        F.count("date").alias("days"),
        F.min_by(F.when(dated, day_stats), F.when(dated, F.col("date"))).alias("first_day"),
        F.max_by(F.when(dated, day_stats), F.when(dated, F.col("date"))).alias("last_day"),
    )


def scorecard_columns() -> list[Column]:
    """Scorecard figures from ``scorecard_inputs`` columns (null inputs mean an unrated store)."""
    total = F.coalesce(F.col("total_ratings"), F.lit(0))
    s1, n1 = F.col("last_day.s"), F.col("last_day.n")
    s0, n0 = F.col("first_day.s"), F.col("first_day.n")
    growth_num = (s1.cast("decimal(20,0)") * n0.cast("decimal(20,0)")
                  - s0.cast("decimal(20,0)") * n1.cast("decimal(20,0)"))
    growth_den = n0.cast("decimal(20,0)") * n1.cast("decimal(20,0)")
    return [
        F.coalesce(round_ratio(F.col("rating_sum"), F.col("total_ratings"), 1), F.lit(0.0))
        .alias("rating_score"),
        F.coalesce(round_ratio(F.col("positive_ratings") * 100, F.col("total_ratings"), 0),
                   F.lit(0.0)).cast("bigint").alias("customer_satisfaction"),
        confidence(total).alias("rating_confidence"),
        F.when(F.coalesce(F.col("days"), F.lit(0)) >= 2,
               round_ratio(growth_num, growth_den, 2)).otherwise(F.lit(0.0))
        .alias("growth_trend"),
    ]


def store_scorecard(
    t: Tables, as_of: dt.datetime = AS_OF, store_id: int | None = None, days: int = 30
) -> DataFrame:
    """Every store's scorecard: rating_score (mean to 1 place), customer_satisfaction (whole
    percent positive), rating_confidence, and growth_trend (last minus first daily mean of the
    last 30 days, to 2 places; 0 with under two days). Rounding is half away from zero on the
    exact fraction."""
    inputs = scorecard_inputs(t.ratings, as_of, days)
    out = _store_ids(t).join(inputs, "store_id", "left").select("store_id", *scorecard_columns())
    return _only(out, "store_id", store_id)


STORE_SCORECARD_SQL = """
WITH r AS (SELECT * FROM ratings WHERE store_id IN (SELECT id FROM stores)),
a AS (SELECT store_id, count(*)::HUGEINT n, sum(rating)::HUGEINT s,
             (count(*) FILTER (WHERE rating >= 4))::HUGEINT pos FROM r GROUP BY 1),
d AS (SELECT store_id, CAST(created_at AS DATE) dd, sum(rating)::HUGEINT s, count(*)::HUGEINT n
      FROM r WHERE created_at >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY 1, 2),
e AS (SELECT store_id, count(*) nd, arg_max(s, dd) s1, arg_max(n, dd) n1,
             arg_min(s, dd) s0, arg_min(n, dd) n0 FROM d GROUP BY 1),
g AS (SELECT store_id, nd, (s1 * n0 - s0 * n1) * 100 AS num, n0 * n1 AS den FROM e)
SELECT s.id AS store_id,
       coalesce(((2 * a.s * 10 + a.n) // (2 * a.n))::DOUBLE / 10, 0) AS rating_score,
       coalesce((2 * a.pos * 100 + a.n) // (2 * a.n), 0)::BIGINT AS customer_satisfaction,
       CASE WHEN coalesce(a.n, 0) >= 10 THEN 'high' WHEN coalesce(a.n, 0) >= 5 THEN 'medium'
            ELSE 'low' END AS rating_confidence,
       CASE WHEN coalesce(g.nd, 0) < 2 THEN 0
            WHEN g.num < 0 THEN -(((2 * (-g.num) + g.den) // (2 * g.den))::DOUBLE / 100)
            ELSE ((2 * g.num + g.den) // (2 * g.den))::DOUBLE / 100 END AS growth_trend
FROM stores s LEFT JOIN a ON a.store_id = s.id LEFT JOIN g ON g.store_id = s.id
"""
