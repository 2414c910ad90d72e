"""Predicted ratings from how generous people are and how good stores are.

A rating is the mean of all ratings, plus the person's offset, plus the store's. Offsets are averages of
what the other parts leave unexplained, drawn towards 0 for those with few ratings, and are worked out in
turns. Every turn sums up ratings by key, so neither a very active person nor a popular store gathers in
one task. The model is two narrow tables and a number, and is saved as such.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.measures import with_one_row
from starfold.session import materialize

# An offset counts as if so many further ratings had been average.
PULL = 3.0
TURNS = 3
# The prediction where nothing has been learned.
MIDDLE = 3.0


@dataclass(frozen=True)
class RatingModel:
    """``mean`` has one row; ``users`` and ``stores`` have an ``offset`` for each id."""

    mean: DataFrame
    users: DataFrame
    stores: DataFrame

    def save(self, path: str) -> None:
        """Write the model as a folder of tables; an existing one is not replaced."""
        for name, table in self.__dict__.items():
            table.write.parquet(f"{path}/{name}")


def load_model(spark: SparkSession, path: str) -> RatingModel:
    return RatingModel(*(spark.read.parquet(f"{path}/{name}") for name in ("mean", "users", "stores")))


def _offsets(ratings: DataFrame, key: str, other: str, known: DataFrame | None) -> DataFrame:
    """Offsets by ``key`` of what mean and the ``known`` offsets by ``other`` leave unexplained."""
    rest = F.col("rating") - F.col("mean")
    if known is not None:
        ratings = ratings.join(known, other, "left")
        rest = rest - F.coalesce("offset", F.lit(0.0))
    return materialize(ratings.groupBy(key).agg(
        (F.sum(rest) / (F.count(F.lit(1)) + PULL)).alias("offset")), "rating-offsets")


def learn(ratings: DataFrame) -> RatingModel:
    """Fit a model to ``user_id``, ``store_id`` and ``rating``."""
    mean = ratings.agg(F.avg("rating").alias("mean"))
    known = materialize(with_one_row(ratings.select("user_id", "store_id", "rating"), mean), "known-ratings")
    users = None
    for _ in range(TURNS):
        stores = _offsets(known, "store_id", "user_id", users)
        users = _offsets(known, "user_id", "store_id", stores)
    return RatingModel(mean, users, stores)


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction``, from 1 to 5, to rows of ``user_id`` and ``store_id``. People and stores that
    the model does not know count as average."""
    users, stores = (table.withColumnRenamed("offset", f"{key}_offset") for table, key in (
        (model.users, "user"), (model.stores, "store")))
    known = with_one_row(pairs, model.mean).join(users, "user_id", "left").join(stores, "store_id", "left")
    value = F.coalesce("mean", F.lit(MIDDLE)) + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce(
        "store_offset", F.lit(0.0))
    return known.withColumn("prediction", F.least(F.greatest(value, F.lit(1.0)), F.lit(5.0))).select(
        *pairs.columns, "prediction")


def _error(guess: Column) -> Column:
    return F.sqrt(F.avg(F.pow(guess - F.col("rating"), 2)))


def report_errors(learned: DataFrame, predicted: DataFrame) -> DataFrame:
    """One row: predicted ratings, and the root mean squared errors of the predictions and of a plain
    guess, the store's mean among the ``learned`` ratings or else the mean of all."""
    means = learned.groupBy("store_id").agg(F.avg("rating").alias("store_mean"))
    guessed = with_one_row(predicted, learned.agg(F.avg("rating").alias("overall"))).join(
        means, "store_id", "left")
    return guessed.agg(F.count(F.lit(1)).alias("ratings"), _error(F.col("prediction")).alias("error"),
                       _error(F.coalesce("store_mean", "overall")).alias("plain_error"))
