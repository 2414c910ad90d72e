"""Bounded recommendation candidates give the same answer as scoring every user-store pair."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from starfold.operators import recommend as rc
from starfold.plans import jobs
from starfold.session import materialize
from starfold.sources.tables import load_tables
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_recommend_equals_brute_force(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.recommend_stores(spark, root), duck(root), rc.RECOMMEND_STORES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_trending_equals_brute_force(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.trending_stores(spark, root), duck(root), rc.TRENDING_STORES_SQL)


def test_small_chunks_give_the_same_answer(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    assert rows_of_spark(rc.recommend_stores(t, chunk=3)) == rows_of_spark(rc.recommend_stores(t))
    assert rows_of_spark(rc.trending_stores(t, chunk=2, broadcast=3)) == rows_of_spark(rc.trending_stores(t))


@pytest.mark.parametrize("job,sql", [(rc.recommend_stores, rc.RECOMMEND_STORES_SQL),
                                     (rc.trending_stores, rc.TRENDING_STORES_SQL)])
def test_users_without_ratings_share_an_answer(spark, job, sql):
    t = load_tables(spark, data_dir("sf0.001"))
    con = duck(data_dir("sf0.001"))
    con.execute("CREATE TABLE fewer AS SELECT * FROM ratings WHERE user_id % 3 = 0")
    con.execute("CREATE OR REPLACE VIEW ratings AS SELECT * FROM fewer")
    assert_same_rows(job(t.replace(ratings=t.ratings.filter("user_id % 3 = 0"))), con, sql)


def test_users_who_rated_most_of_a_shared_list_get_further_stores(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    assert rows_of_spark(rc.recommend_stores(t, spare=0, share=2)) == rows_of_spark(rc.recommend_stores(t))
    few = materialize(rc.raters(t, gathered=3))
    assert few.filter("rated is null").count() > 0
    for job, name in ((rc.recommend_stores, "recommendations"), (rc.trending_stores, "trending")):
        assert rows_of_spark(job(t, users=few).select("user_id", F.inline(name))) == rows_of_spark(job(t))


def test_users_with_equal_means_share_their_candidates(spark):
    """2,000 users of the same mean need the closest stores once, not once each."""
    t = load_tables(spark, data_dir("sf0.001"))
    users = spark.range(1, 2001).select("id", F.lit("made up").alias("name"))
    ratings = t.ratings.limit(1).drop("user_id", "rating").crossJoin(
        users.select(F.col("id").alias("user_id"), F.lit(4).alias("rating")))
    made = []
    expand = rc.explode_positions

    def counted(*args, **options):
        made.append(expand(*args, **options))
        return made[-1]

    with mock.patch.object(rc, "explode_positions", counted):
        assert rc.recommend_stores(t.replace(users=users, ratings=ratings)).count() == 20_000
    assert sum(df.count() for df in made) <= 2 * (10 + rc.SPARE_STORES)
