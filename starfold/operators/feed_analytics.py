"""Figures read straight from the raw rating request feed, where repeat visits show up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import ratio
from starfold.functions.text import parse_star
from starfold.operators.store_analytics import segment
from starfold.operators.validation import distinct_requests
from starfold.sources.tables import Tables


def log_customer_segments(t: Tables, changes: DataFrame) -> DataFrame:
    """Segment each store's customers by their valid submits in the feed (not the folded table)."""
    subs = distinct_requests(changes.filter(F.col("action") == "submit")).withColumn(
        "value", parse_star(F.col("rating"))).filter(F.col("value").isNotNull())
    pairs = subs.groupBy("store_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"),
        F.min("ts").alias("first_visit"), F.max("ts").alias("last_visit"))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"))
    known = pairs.join(t.stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
    return known.join(users, "user_id").select(
        "store_id", "user_id", "customer_name", F.col("n").alias("visit_frequency"),
        ratio("s", "n").alias("avg_rating"), "first_visit", "last_visit",
        segment(F.col("n")).alias("customer_type"))


LOG_CUSTOMER_SEGMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT seq, store_id, user_id, ts, CAST(right(rating, 1) AS INT) AS v
  FROM rating_changes
  WHERE action = 'submit' AND regexp_full_match(rating, '\\+?0*[1-5]')
)
SELECT s.store_id, s.user_id, u.name AS customer_name, count(*) AS visit_frequency,
       avg(v) AS avg_rating, min(ts) AS first_visit, max(ts) AS last_visit,
       CASE WHEN count(*) >= 3 THEN 'loyal' WHEN count(*) = 2 THEN 'regular' ELSE 'occasional' END
         AS customer_type
FROM s JOIN users u ON u.id = s.user_id
WHERE s.store_id IN (SELECT id FROM stores)
GROUP BY s.store_id, s.user_id, u.id, u.name
"""


def approx_unique_raters(changes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per store named by a submit: an HLL sketch estimate of its distinct submitters.

    Uses Spark's DataSketches HLL (``hll_sketch_agg``): a store with few raters keeps a compact,
    practically exact list of hashes, and a busy store a bounded sketch (2**lg_config_k buckets,
    about 0.8% relative standard error at 14). Sketches merge map-side, so the busiest store
    costs one small sketch per task, and many small stores cost little. Repeated deliveries are
    not removed first: a copy names the same user and cannot change a distinct count, so the
    shuffle that removing them would need is skipped.
    """
    subs = changes.filter((F.col("action") == "submit") & F.col("store_id").isNotNull())
    return subs.groupBy("store_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)), F.lit(1))
        .cast("double").alias("approx_raters"))
