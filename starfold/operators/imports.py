"""Bulk loads of ratings from elsewhere, which name people and stores by email.

Lines apply in (ts, seq) order and never change a rating that exists, so a load that stopped half-way
or is sent again can simply be run again: the second run inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.text import parse_star
from starfold.operators.changes import resolve_natural_keys, stamp_rows
from starfold.operators.validation import distinct_requests
from starfold.sources.tables import Tables

PAIR = ["user_id", "store_id"]


def judge_lines(t: Tables, lines: DataFrame) -> DataFrame:
    """The lines (``seq``, ``ts``, ``user_email``, ``store_email``, ``rating``, ``comment``) with the
    ids they stand for and an ``outcome``: unknown, invalid, exists or inserted."""
    resolved = resolve_natural_keys(t, lines, {
        "user_email": ("users", "user_id"), "store_email": ("stores", "store_id")})
    known = F.col("user_id").isNotNull() & F.col("store_id").isNotNull()
    loadable = known & F.col("stars").isNotNull()
    # Lines that cannot be loaded are spread; those without a pair would all meet in one task.
    placed = resolved.withColumn("stars", parse_star("rating")).withColumn(
        "apart", F.when(loadable, F.lit(0)).otherwise(F.col("seq")).cast("bigint"))
    # Copies, rivals and the existing rating of a line all have its pair, so one shuffle serves them.
    place = [*PAIR, "apart"]
    once = distinct_requests(placed.repartition(*place), *place, "seq")
    held = t.ratings.select(*PAIR).distinct().select(
        *PAIR, F.lit(0).cast("bigint").alias("apart"), F.lit(True).alias("held"))
    order = F.struct("ts", "seq")
    first = F.min(F.when(loadable, order)).over(Window.partitionBy(*place))
    return once.join(held, place, "left").withColumn("first", first).withColumn(
        "outcome", F.when(~known, "unknown").when(F.col("stars").isNull(), "invalid")
        .when(F.col("held").isNull() & (F.col("first") == order), "inserted").otherwise("exists")).drop(
            "first", "held", "apart")


def with_imported(t: Tables, judged: DataFrame) -> DataFrame:
    """The ratings table with the ``inserted`` lines, numbered on from its largest id."""
    new = judged.filter("outcome = 'inserted'").select(
        *PAIR, F.col("stars").alias("rating"),
        F.when(F.length("comment") > 0, F.col("comment")).alias("comment"), "ts", "seq")
    return t.ratings.unionByName(stamp_rows(t.ratings, new).select(*t.ratings.columns))


IMPORT_OUTCOMES_SQL = r"""
WITH lines AS (
  SELECT DISTINCT c.seq, c.ts, c.rating,
         (SELECT min(id) FROM users WHERE email = u.email) AS user_id,
         (SELECT min(id) FROM stores WHERE email = s.email) AS store_id
  FROM (SELECT DISTINCT seq, ts, rating, user_id, store_id FROM rating_changes
        WHERE action = 'submit') c
  LEFT JOIN users u ON u.id = c.user_id LEFT JOIN stores s ON s.id = c.store_id),
judged AS (
  SELECT *, user_id IS NOT NULL AND store_id IS NOT NULL AS known,
         coalesce(regexp_full_match(rating, '\+?0*[1-5]'), false) AS valid FROM lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, store_id, known AND valid ORDER BY ts, seq) AS n
  FROM judged)
SELECT seq, user_id, store_id,
       CASE WHEN NOT known THEN 'unknown' WHEN NOT valid THEN 'invalid'
            WHEN n > 1 OR EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = ranked.user_id
                                  AND r.store_id = ranked.store_id) THEN 'exists'
            ELSE 'inserted' END AS outcome
FROM ranked
"""
