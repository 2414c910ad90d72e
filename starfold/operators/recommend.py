"""Store recommendations for every user without pairing every user with every store.

Which stores are closest to a user's mean depends on that mean alone, and which stores are trending on
nothing about the user. So one list of the first ``k + spare`` stores is made for each distinct mean, and
one for the trend. A user's answer is the head of the list without the stores they rated: users stay one
narrow row each until they get it. Lists that very many users share are dealt out to several tasks.

Only users who rated more than ``spare`` stores of a list may need others. They get candidates of
their own: someone who rated ``d`` stores finds their top k among the first ``k + d``.

``recommend_stores`` ranks stores by the distance between the store's mean and the user's mean. With
stores numbered in ascending and descending order of mean, and ``e`` stores at or below a mean, the n
closest are among the n just below (descending order, from position ``S - e + 1``) and the n just above
(ascending order, from ``e + 1``), which are equi-joined on position. Positions are generated in
bounded chunks that are shuffled before expansion, so a long range is expanded by many tasks.

Means are compared as doubles of exact integer ratios, so equal fractions are equal keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF, count_if, in_last_days, top_k_per_key, with_one_row
from starfold.operators.sequence import number_rows
from starfold.session import materialize
from starfold.sources.tables import Tables

# A user with no ratings is treated as preferring 3.5 stars: the fraction 7/2.
NEUTRAL_NUM, NEUTRAL_DEN = 7, 2


# Candidate positions are generated in chunks of at most this many, so a user who rated a large
# share of all stores never builds one huge array in one task.
POSITION_CHUNK = 4096

# Stores in a shared list beyond those wanted, for users who rated some of it.
SPARE_STORES = 30

# Trending stores that every executor holds.
BROADCAST_POSITIONS = 40

# The rated stores of users with more ratings are not gathered; such users get their own candidates.
GATHERED_RATINGS = 10_000

# At most about this many users with the same mean are answered by one task.
USERS_PER_LIST = 50_000


def _positions(lo: Column, hi: Column) -> Column:
    """Positions lo..hi, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def explode_positions(df: DataFrame, lo: Column, hi: Column, name: str, key: str,
                      chunk: int = POSITION_CHUNK) -> DataFrame:
    """One row per position in [lo, hi] for every row of ``df`` (none when lo > hi).

    Ranges are first cut into chunks of at most ``chunk`` positions and the chunk rows are
    shuffled by chunk and ``key``, so the positions of a very long range are produced by many tasks.
    """
    span = F.greatest(hi - lo + 1, F.lit(0))
    chunks = df.withColumn("_lo", lo).withColumn("_hi", hi).withColumn(
        "_c", F.explode(_positions(F.lit(0).cast("bigint"),
                                   F.ceil(span / F.lit(chunk)).cast("bigint") - 1)))
    chunks = chunks.repartition("_c", key)
    start = F.col("_lo") + F.col("_c") * F.lit(chunk)
    end = F.least(F.col("_hi"), start + F.lit(chunk - 1))
    return chunks.withColumn(name, F.explode(_positions(start, end))).drop("_lo", "_hi", "_c")


def _store_figures(t: Tables) -> DataFrame:
    agg = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return t.stores.select(F.col("id").alias("store_id")).join(agg, "store_id", "left").select(
        "store_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("s"),
    ).withColumn(
        # exact mean as a fraction num/den; an unrated store is 0/1
        "den", F.greatest(F.col("total_ratings"), F.lit(1))
    ).withColumn("average_rating", (F.col("s") / F.col("den")).cast("double"))


def _user_figures(t: Tables) -> DataFrame:
    agg = t.ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("d"), F.sum("rating").alias("us")
    )
    users = t.users.select(F.col("id").alias("user_id"))
    joined = users.join(agg, "user_id", "left")
    rated = F.coalesce("d", F.lit(0)) > 0
    return joined.select(
        "user_id",
        F.coalesce("d", F.lit(0)).cast("bigint").alias("d"),
        F.when(rated, F.col("us")).otherwise(F.lit(NEUTRAL_NUM)).cast("bigint").alias("un_num"),
        F.when(rated, F.col("d")).otherwise(F.lit(NEUTRAL_DEN)).cast("bigint").alias("un_den"),
    ).withColumn("mean", (F.col("un_num") / F.col("un_den")).cast("double"))


def _rated_pairs(t: Tables) -> DataFrame:
    return t.ratings.select("user_id", "store_id").distinct()


def raters(t: Tables, gathered: int = GATHERED_RATINGS) -> DataFrame:
    """One row per user: number of ratings, mean as a fraction, and the stores they rated (``rated``,
    null for users with more than ``gathered`` ratings)."""
    users = _user_figures(t)
    # At most one user for every ``gathered`` ratings.
    many = F.broadcast(users.filter(F.col("d") > gathered).select("user_id"))
    rated = t.ratings.join(many, "user_id", "left_anti").groupBy("user_id").agg(
        F.collect_list("store_id").alias("rated"))
    return users.join(rated, "user_id", "left").withColumn(
        "rated", F.when(F.col("d") <= gathered, F.coalesce("rated", F.array())))


def _listed(top: DataFrame, t: Tables, keys: list[str], figures: list[str], name: str) -> DataFrame:
    """Per key, the ranked stores of ``top`` as a list in order of rank, with names and addresses."""
    names = t.stores.select(F.col("id").alias("store_id"), "name", "address")
    entry = F.struct(F.col("rank").cast("int").alias("rank"), "store_id", "name", "address", *figures)
    return top.join(names, "store_id").groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias(name))


def _unrated(ranked: str, k: int) -> Column:
    """The first k stores of the list ``ranked`` that the user has not rated, ranked anew."""
    left = F.slice(F.filter(ranked, lambda s: ~F.array_contains("rated", s["store_id"])), 1, k)
    return F.transform(left, lambda s, i: s.withField("rank", i + 1))


def _answer(found: DataFrame, ranked: str, complete: Column, k: int, name: str, own_lists) -> DataFrame:
    """Users with their list ``name``, taken from the shared list ``ranked``. Those for whom it is too short
    get what ``own_lists`` gives for them."""
    found = found.withColumn(ranked, F.coalesce(ranked, F.array())).withColumn(name, _unrated(ranked, k))
    enough = F.coalesce(complete & F.col("rated").isNotNull() | (F.size(name) >= k), F.lit(False))
    others = found.filter(~enough).drop(name)
    own = others.join(own_lists(others), "user_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return found.filter(enough).unionByName(own).drop(ranked)


def _rows(answered: DataFrame, name: str, user_id: int | None) -> DataFrame:
    out = answered.select("user_id", F.inline(name))
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


def recommend_stores(t: Tables, user_id: int | None = None, k: int = 10, chunk: int = POSITION_CHUNK,
                     spare: int = SPARE_STORES, users: DataFrame | None = None,
                     share: int = USERS_PER_LIST) -> DataFrame:
    """Per user, the k unrated stores whose mean is closest to the user's mean (3.5 if none);
    ties by more ratings, then lower id. Unrated stores take part with mean 0.

    Given ``users`` (from ``raters``), returns these with a list ``recommendations`` instead."""
    if k < 1:
        raise ValueError("k must be at least 1")
    asking = materialize(raters(t), "raters") if users is None else users

    up = number_rows(_store_figures(t), [F.col("average_rating").asc(), F.col("total_ratings").desc(),
                                         F.col("store_id").asc()], "up_pos")
    total = up.agg(F.count(F.lit(1)).alias("n_stores"))
    # Descending order by mean keeps each group of equal means contiguous and ordered inside by
    # (count desc, id) exactly as ascending order does, so a store's descending position is
    # S - (last ascending position of its group) + (its offset inside the group) + 1.
    groups = up.groupBy("average_rating").agg(F.min("up_pos").alias("first_up"),
                                              F.max("up_pos").alias("last_up"))
    ranked_stores = with_one_row(up.join(groups, "average_rating"), total).withColumn(
        "down_pos", F.col("n_stores") - F.col("last_up") + (F.col("up_pos") - F.col("first_up")) + 1
    ).drop("first_up", "last_up", "n_stores")

    # e = number of stores whose mean is at or below each distinct user mean: number the union of
    # store means and user means (stores first on equal values) and subtract the user mean's own
    # rank among user means.
    means = materialize(asking.groupBy("mean").agg(
        F.min(F.struct("un_num", "un_den")).alias("fraction"),
        F.ceil(F.count(F.lit(1)) / F.lit(share)).alias("parts")).select("mean", "fraction.*", "parts"), "means")
    union = up.select(F.col("average_rating").alias("v"), F.lit(0).alias("kind")).unionByName(
        means.select(F.col("mean").alias("v"), F.lit(1).alias("kind"))
    )
    in_union = number_rows(union, [F.col("v").asc(), F.col("kind").asc()], "upos").filter(
        F.col("kind") == 1
    )
    mean_rank = number_rows(means.select("mean"), [F.col("mean").asc()], "prank")
    below = with_one_row(in_union.join(mean_rank, in_union["v"] == mean_rank["mean"]).select(
        "mean", (F.col("upos") - F.col("prank")).alias("e")), total)

    def closest(asked: DataFrame, key: str, span: Column) -> DataFrame:
        """The ``span`` stores on either side of each mean, with their distance from it."""
        first_down, first_up = F.col("n_stores") - F.col("e") + 1, F.col("e") + 1
        cols = [key, "un_num", "un_den", "store_id", "average_rating", "total_ratings", "s", "den"]
        cands = explode_positions(
            asked, first_down, F.least(F.col("n_stores"), first_down + span - 1), "down_pos", key, chunk
        ).join(ranked_stores, "down_pos").select(*cols).unionByName(explode_positions(
            asked, first_up, F.least(F.col("n_stores"), first_up + span - 1), "up_pos", key, chunk
        ).join(ranked_stores, "up_pos").select(*cols))
        num = F.abs(F.col("s").cast("decimal(20,0)") * F.col("un_den")
                    - F.col("un_num").cast("decimal(20,0)") * F.col("den"))
        den = F.col("den").cast("decimal(20,0)") * F.col("un_den")
        # both are exact integers well inside 2**53, so the double quotient is correctly rounded
        return cands.withColumn("rating_similarity", num.cast("double") / den.cast("double"))

    order = [F.col("rating_similarity").asc(), F.col("total_ratings").desc(), F.col("store_id").asc()]
    figures = ["average_rating", "total_ratings", "rating_similarity"]

    def own_lists(others: DataFrame) -> DataFrame:
        asked = others.select("user_id", "d", "un_num", "un_den", "mean").join(below, "mean")
        cands = closest(asked, "user_id", F.lit(k) + F.col("d")).join(
            _rated_pairs(t), ["user_id", "store_id"], "left_anti")
        return _listed(top_k_per_key(cands, ["user_id"], order, k), t, ["user_id"], figures, "recommendations")

    near = materialize(_listed(
        top_k_per_key(closest(means.join(below, "mean"), "mean", F.lit(k + spare)), ["mean"], order, k + spare),
        t, ["mean"], figures, "near"), "closest-stores")
    # A mean that very many users have is dealt out to several tasks; there are few such means.
    shared = F.broadcast(means.filter("parts > 1").select("mean", "parts"))
    part = F.pmod("user_id", F.coalesce("parts", F.lit(1)))
    dealt = near.join(means.select("mean", "parts"), "mean").select(
        "mean", "near", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    found = asking.join(shared, "mean", "left").withColumn("part", part).drop("parts").join(
        dealt, ["mean", "part"], "left").drop("part")
    answered = _answer(found, "near", F.size("near") < k + spare, k, "recommendations", own_lists)
    return _rows(answered, "recommendations", user_id) if users is None else answered


RECOMMEND_STORES_SQL = """
WITH st AS (
  SELECT s.id AS store_id, s.name, s.address, coalesce(a.n, 0) AS n, coalesce(a.s, 0) AS ss
  FROM stores s LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
    ON a.store_id = s.id
), us AS (
  SELECT u.id AS user_id, coalesce(a.s, 7) AS pn, coalesce(a.n, 2) AS pd
  FROM users u LEFT JOIN (SELECT user_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
    ON a.user_id = u.id
), c AS (
  SELECT us.user_id, st.*,
         abs(st.ss * us.pd - us.pn * greatest(st.n, 1))::DOUBLE / (greatest(st.n, 1) * us.pd) AS sim
  FROM us CROSS JOIN st
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = us.user_id AND r.store_id = st.store_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY sim, n DESC, store_id) AS rk FROM c
)
SELECT user_id, rk::INT AS rank, store_id, name, address, ss::DOUBLE / greatest(n, 1) AS average_rating,
       n AS total_ratings, sim AS rating_similarity
FROM r WHERE rk <= 10
"""


def trending_stores(
    t: Tables, as_of: dt.datetime = AS_OF, user_id: int | None = None, days: int = 7, k: int = 5,
    chunk: int = POSITION_CHUNK, broadcast: int = BROADCAST_POSITIONS, users: DataFrame | None = None,
) -> DataFrame:
    """Per user, the k stores with the most ratings in the last N days that the user has not
    rated; ties by all-time mean descending, then lower id.

    Given ``users`` (from ``raters``), returns these with a list ``trending`` instead."""
    if k < 1:
        raise ValueError("k must be at least 1")
    asking = materialize(raters(t), "raters") if users is None else users
    agg = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.sum("rating").alias("s"),
        count_if(in_last_days("created_at", as_of, days)).alias("recent_ratings"),
    ).filter(F.col("recent_ratings") > 0)
    stores = t.stores.select(F.col("id").alias("store_id")).join(agg, "store_id").withColumn("average_rating", (F.col("s") / F.col("total_ratings")).cast("double"))
    order = [F.col("recent_ratings").desc(), F.col("average_rating").desc(),
             F.col("store_id").asc()]
    numbered = number_rows(stores, order, "rank")
    total = numbered.agg(F.count(F.lit(1)).alias("T"))
    figures = ["average_rating", "total_ratings", "recent_ratings"]

    def own_lists(others: DataFrame) -> DataFrame:
        cands = explode_positions(
            others.select("user_id", "d", "T"), F.lit(1).cast("bigint"),
            F.least(F.col("T"), F.lit(k) + F.col("d")), "tpos", "user_id", chunk,
        ).join(numbered.withColumnRenamed("rank", "tpos"), "tpos").join(
            _rated_pairs(t), ["user_id", "store_id"], "left_anti")
        return _listed(top_k_per_key(cands, ["user_id"], [F.col("tpos").asc()], k), t, ["user_id"], figures, "trending")

    head = materialize(_listed(numbered.filter(F.col("rank") <= broadcast), t, [], figures, "head"), "trend")
    answered = _answer(with_one_row(asking, head, total), "head", F.col("T") <= broadcast, k, "trending",
                       own_lists).drop("T")
    return _rows(answered, "trending", user_id) if users is None else answered


TRENDING_STORES_SQL = """
WITH st AS (
  SELECT s.id AS store_id, s.name, s.address, a.n AS total_ratings, a.s::DOUBLE / a.n AS average_rating,
         a.rec AS recent_ratings
  FROM stores s JOIN (
    SELECT store_id, count(*) n, sum(rating) s,
           count(*) FILTER (WHERE created_at >= TIMESTAMP '2024-03-25 00:00:00') rec
    FROM ratings GROUP BY 1) a ON a.store_id = s.id
  WHERE a.rec > 0
), c AS (
  SELECT u.id AS user_id, st.* FROM users u CROSS JOIN st
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.store_id = st.store_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY recent_ratings DESC, average_rating DESC, store_id) rk FROM c
)
SELECT user_id, rk::INT AS rank, store_id, name, address, average_rating, total_ratings, recent_ratings
FROM r WHERE rk <= 5
"""
