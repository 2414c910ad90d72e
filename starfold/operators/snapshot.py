"""The whole snapshot brought forward: all request feeds applied together in time order.

Requests of one feed see what earlier requests of the others did. Accounts depend on sign-ups alone,
stores on accounts, profile edits on accounts, and ratings on accounts and stores, so the feeds are
merged in that order, each with the tables as the ones before left them. Rows that a feed adds carry the
time they were added, and later feeds know them from then on only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators import changes as ch
from starfold.session import materialize
from starfold.sources.tables import Tables


@dataclass(frozen=True)
class Advanced:
    """The tables afterwards, the refused requests with ``feed`` and ``reason``, and every store's
    figures."""

    tables: Tables
    refused: DataFrame
    figures: DataFrame
    merge: ch.RatingMerge


def advance(t: Tables, signups: DataFrame, store_requests: DataFrame, profile_changes: DataFrame,
            rating_changes: DataFrame) -> Advanced:
    """Apply the four feeds one request at a time by ``ts``; at equal times in the order of the
    parameters, then by ``seq``."""
    registered = ch.register_users(t, signups)
    users = materialize(ch.with_birth(registered.table, t.users), "advanced-users")
    created = ch.create_stores(t.replace(users=users), store_requests)
    stores = materialize(ch.with_birth(created.table, t.stores), "advanced-stores")
    edited = ch.update_profiles(t.replace(users=users), profile_changes)
    merge = ch.merge_rating_changes(Tables(users, stores, t.ratings), rating_changes)

    refused = None
    for feed, rejected in (("signups", registered.rejected), ("store_requests", created.rejected),
                           ("profile_changes", edited.rejected), ("rating_changes", merge.rejected)):
        named = rejected.select(F.lit(feed).alias("feed"), "seq", "reason")
        refused = named if refused is None else refused.unionByName(named)

    figures = ch.refreshed_totals(ch.store_totals(t.ratings), merge.applied)
    owners = edited.table.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    # Stores without an owner stay out of the join, where all of them would meet in one task.
    owned = stores.filter("owner_id is not null").join(owners, "owner_id", "left").unionByName(
        stores.filter("owner_id is null"), allowMissingColumns=True)
    report = owned.join(figures, owned["id"] == figures["store_id"], "left").select(
        "id", "name", "owner_id", "owner_name",
        F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
        F.coalesce("average_rating", F.lit(0.0)).alias("average_rating"))
    return Advanced(Tables(edited.table, stores.drop("born"), merge.table), refused, report, merge)
