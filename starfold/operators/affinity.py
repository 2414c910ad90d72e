"""Stores liked by the same people.

People who like both of two stores are counted pair by pair. A person's likes are cut into blocks of
``BLOCK``, and every pair of blocks is a row of its own, so that very active people are spread over many
tasks. Pairs are counted in the task that makes them before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import fraction_order, ratio, top_k_per_key
from starfold.session import materialize
from starfold.sources.tables import Tables

BLOCK = 200


def common_likes(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """For stores ``a`` < ``b``, how many people like both. ``likes`` holds each ``user_id`` and
    ``store_id`` once."""
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    placed = likes.join(sizes, "user_id").withColumn(
        "block", F.pmod(F.xxhash64("store_id"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    lists = paired.groupBy("user_id", F.least("block", "other").alias("low"),
                           F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("store_id", "block")).alias("liked"))
    partners = F.filter("liked", lambda x: (x["store_id"] > F.col("a.store_id")) & (
        (F.col("low") == F.col("high")) | (x["block"] != F.col("a.block"))))
    return lists.withColumn("a", F.explode("liked")).select(
        F.col("a.store_id").alias("one"), F.explode(partners).alias("two")).select(
            F.col("one").alias("a"), F.col("two.store_id").alias("b")).groupBy("a", "b").agg(
                F.count(F.lit(1)).alias("common_likes"))


def also_liked_stores(t: Tables, k: int = 10, least: int = 4) -> DataFrame:
    """Per store its ``k`` most similar other stores: people who rated both ``least`` or more, as a share
    of those who rated either so. Shares are compared exactly; ties go to more common likes, then to the
    smaller id."""
    stores = t.stores.groupBy("id").agg(F.first("name").alias("name"))
    likes = materialize(t.ratings.filter(F.col("rating") >= least).select("user_id", "store_id").distinct().join(
        stores, F.col("store_id") == F.col("id"), "left_semi"), "likes")
    likers = likes.groupBy("store_id").agg(F.count(F.lit(1)).alias("likers"))
    pairs = common_likes(likes)
    for side in ("a", "b"):
        pairs = pairs.join(likers.select(F.col("store_id").alias(side), F.col("likers").alias(f"{side}_likers")), side)
    either = F.col("a_likers") + F.col("b_likers") - F.col("common_likes")
    pairs = pairs.withColumn("either", either).select("a", "b", "common_likes", "either")
    both_ways = pairs.withColumn("ways", F.array(
        F.struct(F.col("a").alias("store_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("store_id"), F.col("a").alias("other_id")))).select(
            F.explode("ways").alias("way"), "common_likes", "either").select("way.*", "common_likes", "either")
    best = top_k_per_key(both_ways, ["store_id"], [
        fraction_order(F.col("common_likes"), F.col("either")).desc(), F.col("common_likes").desc(),
        F.col("other_id").asc()], k)
    return best.join(stores, F.col("other_id") == F.col("id")).select(
        "store_id", "rank", "other_id", F.col("name").alias("other_name"), "common_likes",
        ratio("common_likes", "either").alias("similarity"))


ALSO_LIKED_STORES_SQL = """
WITH likes AS (SELECT DISTINCT user_id, store_id FROM ratings
               WHERE rating >= 4 AND store_id IN (SELECT id FROM stores)),
likers AS (SELECT store_id, count(*) AS n FROM likes GROUP BY store_id),
pairs AS (SELECT a.store_id, b.store_id AS other_id, count(*) AS common_likes
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.store_id <> b.store_id
          GROUP BY a.store_id, b.store_id),
shares AS (SELECT p.*, common_likes / (x.n + y.n - common_likes) AS similarity
           FROM pairs p JOIN likers x ON x.store_id = p.store_id JOIN likers y ON y.store_id = p.other_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id
                                        ORDER BY similarity DESC, common_likes DESC, other_id) AS rank
           FROM shares)
SELECT store_id, rank, other_id, (SELECT min(name) FROM stores WHERE id = other_id) AS other_name,
       common_likes, similarity
FROM ranked WHERE rank <= 10
"""
