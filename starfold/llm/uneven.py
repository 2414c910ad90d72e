"""Joins and groups that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import materialize

# A key is frequent from this share of all rows, so there are at most 1 / share such keys.
FREQUENT_SHARE = 0.001
# Narrow rows up to this number fit into every executor.
BROADCAST_ROWS = 1_000_000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], count: str,
               how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``facts``, which has one row per key and the ``count`` of its rows.

    Frequent keys are few by definition. Their facts are broadcast and their rows stay where they
    are; only the rows of other keys are shuffled. ``rows`` is read twice and should be stored.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) >= max(2, total * FREQUENT_SHARE)
    often, seldom = facts.filter(frequent).drop(count), facts.filter(~frequent).drop(count)
    rest = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti").join(seldom, keys, how)
    return rows.join(F.broadcast(often), keys).unionByName(rest)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small; else it is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``): ``node`` and its smallest ``root``.

    Alternates two steps that hang each node's neighbours on the smallest of them, until only
    stars are left; the number of rounds grows with the logarithm of the longest chain. Every
    round is stored, so a lost executor repeats no earlier one. Nodes without an edge to another
    node are not listed; roots are their own.
    """
    stars = materialize(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        # Neighbours on both sides: larger ones move to the smallest neighbour.
        both = materialize(stars.unionByName(stars.select(F.col("b").alias("a"),
                                                          F.col("a").alias("b"))), "edges")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"),
                                      F.count(F.lit(1)).alias("n"))
        large = join_facts(both, materialize(least, "edges"), ["a"], "n").filter("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        large = materialize(large, "edges")
        # Smaller neighbours only: they and the node itself move to the smallest.
        least = materialize(large.groupBy("a").agg(F.min("b").alias("least"),
                                                   F.count(F.lit(1)).alias("n")), "edges")
        small = join_facts(large, least, ["a"], "n").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter(
                "a <> b").distinct()
        stars = materialize(small, "edges")
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return roots.unionByName(stars.select(F.col("a").alias("node"),
                                                  F.col("b").alias("root")))
        state = now
