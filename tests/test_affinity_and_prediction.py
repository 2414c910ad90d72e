"""Stores liked by the same people, and predicted ratings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfold.functions.measures import fraction_order
from starfold.operators import affinity as af
from starfold.operators import prediction as pr
from starfold.plans import jobs
from starfold.sources.tables import load_tables
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale,block", [("sf0.001", af.BLOCK), ("sf0.01", 3)])
def test_also_liked_stores(spark, scale, block, monkeypatch):
    # A small block spreads most people's likes over several rows.
    monkeypatch.setattr(af.common_likes, "__defaults__", (block,))
    root = data_dir(scale)
    assert_same_rows(jobs.also_liked_stores(spark, root), duck(root), af.ALSO_LIKED_STORES_SQL)


def test_fractions_are_ordered_exactly(spark):
    top = 2**31 - 1
    pairs = [(1, 3), (2, 6), (top - 2, top - 1), (top - 1, top), (1, 1), (0, 5)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", fraction_order(F.col("n"), F.col("d")).alias("o"))
    order = {(r["n"], r["d"]): tuple(r["o"]) for r in df.collect()}
    assert order[1, 3] == order[2, 6]
    assert order[0, 5] < order[1, 3] < order[top - 2, top - 1] < order[top - 1, top] < order[1, 1]


def test_predictions_beat_a_plain_guess_and_survive_saving(spark, scratch_dir):
    root = data_dir("sf0.01")
    got = {r["id"]: r["prediction"] for r in jobs.predict_ratings(spark, root, out_dir=scratch_dir).collect()}
    report = spark.read.parquet(f"{scratch_dir}/prediction_error.parquet").first()
    assert report["ratings"] == len(got) and report["error"] <= 0.95 * report["plain_error"]
    assert all(1 <= p <= 5 for p in got.values())
    # The saved model alone gives the same predictions for the same pairs.
    ratings = load_tables(spark, root).ratings.filter(F.col("created_at") >= dt.datetime(2024, 3, 2))
    again = pr.predict(pr.load_model(spark, f"{scratch_dir}/model"), ratings.select("id", "user_id", "store_id"))
    assert {r["id"]: r["prediction"] for r in again.collect()} == got


def test_predictions_without_history(spark):
    ratings = spark.createDataFrame([(1, 2, 5)], "user_id long, store_id long, rating int")
    asked = spark.createDataFrame([(1, 2), (1, 9), (8, 9)], "user_id long, store_id long")
    for learned, want in ((ratings, 5.0), (ratings.limit(0), 3.0)):
        assert {r["prediction"] for r in pr.predict(pr.learn(learned), asked).collect()} == {want}
