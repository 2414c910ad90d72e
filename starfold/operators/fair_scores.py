"""Store scores corrected for how generous the raters are and for having few ratings.

A rating is taken as the overall mean plus a part of the store and a part of the user; the parts
minimise the squared errors plus ``weight`` times their own squares. Given the stores' parts, the
users' follow directly, which leaves one linear system with an unknown per store. It is solved by
conjugate gradients: every step sends the stores' values to their raters and back, as two joins with sums
over the rated pairs, and only single numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import mean_or
from starfold.session import materialize
from starfold.sources.tables import Tables

WEIGHT = 5.0
# Largest error of any score. The system's smallest eigenvalue is at least the weight, so the length of
# the remaining residual, divided by the weight, bounds the error.
TOLERANCE = 1e-5


def _store_parts(ratings: DataFrame, mean: float, weight: float, tolerance: float) -> DataFrame:
    """Per ``store`` (a struct, so that a null id is a value too) its part ``x``."""
    pairs = materialize(ratings.groupBy(
        F.struct("user_id").alias("user"), F.struct("store_id").alias("store")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mean)).alias("off")), "pairs")
    users = materialize(pairs.groupBy("user").agg(
        (F.sum("n") + F.lit(weight)).alias("size"), F.sum("off").alias("off")), "raters")

    def back_to_stores(by_user: DataFrame) -> DataFrame:
        return pairs.join(by_user, "user").groupBy("store").agg(
            F.sum(F.col("n") * F.col("value")).alias("back"))

    start = pairs.groupBy("store").agg(
        (F.sum("n") + F.lit(weight)).alias("size"), F.sum("off").alias("off")).join(
            back_to_stores(users.select("user", (F.col("off") / F.col("size")).alias("value"))), "store")
    state = materialize(start.select(
        "store", "size", F.lit(0.0).alias("x"), (F.col("off") - F.col("back")).alias("r"),
        ((F.col("off") - F.col("back")) / F.col("size")).alias("p")), "scores")
    sums = F.sum(F.col("r") * F.col("r") / F.col("size")), F.sum(F.col("r") * F.col("r"))
    scaled, squared = state.agg(*sums).first()
    while squared ** 0.5 > tolerance * weight:
        sent = pairs.join(state.select("store", "p"), "store").groupBy("user").agg(
            F.sum(F.col("n") * F.col("p")).alias("sent"))
        answer = back_to_stores(sent.join(users, "user").select(
            "user", (F.col("sent") / F.col("size")).alias("value")))
        step = materialize(state.join(answer, "store").withColumn(
            "q", F.col("size") * F.col("p") - F.col("back")).drop("back"), "scores")
        length = F.lit(scaled / step.agg(F.sum(F.col("p") * F.col("q"))).first()[0])
        moved = step.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        before, (scaled, squared) = scaled, moved.agg(*sums).first()
        state = moved.withColumn(
            "p", F.col("r") / F.col("size") + F.lit(scaled / before) * F.col("p")).drop("q")
    return state.select("store", "x")


def fair_store_scores(t: Tables, weight: float = WEIGHT, tolerance: float = TOLERANCE) -> DataFrame:
    """Every store's number of ratings, mean and fair score. An unrated store gets the overall mean;
    without any rating all scores are null."""
    figures = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    rated = t.ratings.filter(F.col("rating").isNotNull())
    mean = rated.agg(F.avg("rating")).first()[0]
    stores = t.stores.select(F.col("id").alias("store_id"), "name").join(figures, "store_id", "left")
    score = F.lit(None).cast("double")
    if mean is not None:
        parts = _store_parts(rated, mean, weight, tolerance).select(
            F.col("store.store_id").alias("store_id"), "x")
        stores = stores.join(parts, "store_id", "left")
        score = F.lit(mean) + F.coalesce("x", F.lit(0.0))
    return stores.select("store_id", "name", F.coalesce("n", F.lit(0)).alias("total_ratings"),
                         mean_or("stars", "rated", 0.0).alias("average_rating"), score.alias("fair_score"))
