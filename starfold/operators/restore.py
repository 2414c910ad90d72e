"""Load an exported snapshot into empty tables as the database would, and keep what it refuses.

Rows enter one at a time by id (rows that share an id by their other values), and each must meet every
rule against the rows let in before it. A refused row counts as absent, so it blocks no later one, and
what refers to it is refused too.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.measures import AS_OF, ts_ntz
from starfold.operators.audit import own_rules
from starfold.operators.sequence import number_rows
from starfold.session import materialize
from starfold.sources.tables import Tables

# The account that the service creates for itself where it has no administrator.
ADMINISTRATOR = {
    "name": "System Administrator", "email": "admin@system.com", "role": "system_admin",
    "address": "System Address - 123 Admin Street, Admin City, AC 12345",
}


@dataclass(frozen=True)
class Restored:
    """The tables after the load, refused rows by table with their ``outcome``, and a ``report`` with
    one row (``table_name``, ``id``, ``outcome``) for each refused or added row."""

    tables: Tables
    refused: dict[str, DataFrame]
    report: DataFrame


def first_come(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``place`` of each row that is let in when rows come by ``place`` and none may share a value
    of any of ``keys`` with one let in before; nulls are no values.

    A row that comes first under all its values is let in, and all that share one with it are out. That
    settles everything but rows that waited for one now out, so later passes see only few rows.
    """
    waiting, let_in = rows.select("place", *keys), []
    while True:
        firsts = waiting
        for key in keys:
            alone = F.when(F.col(key).isNull(), F.col("place"))
            leaders = waiting.groupBy(key, alone).agg(F.min("place").alias("place"))
            firsts = firsts.join(leaders.select("place"), "place", "left_semi")
        firsts = materialize(firsts, "let-in")
        let_in.append(firsts.select("place"))
        left = waiting.join(firsts.select("place"), "place", "left_anti")
        for key in keys:
            left = left.join(firsts.select(key), key, "left_anti")
        waiting = materialize(left.select("place", *keys), "waiting")
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, let_in)


def _admit(rows: DataFrame, columns: list[str], rules: dict[str, Column | list[str]]
           ) -> tuple[DataFrame, DataFrame]:
    """Rows let in and rows refused, these with the first broken rule as ``outcome``. ``rules`` come in
    order; a rule is either where it is broken or the columns whose values must not repeat."""
    unique = {rule: cols for rule, cols in rules.items() if isinstance(cols, list)}
    numbered = number_rows(rows, [F.col(c).asc() for c in ["id", *[c for c in columns if c != "id"]]],
                           "place")
    judged = materialize(numbered.select("place", *columns, *[
        F.when(F.greatest(*[F.col(c).isNull() for c in cols], F.lit(False)), None).otherwise(
            F.struct(*cols)).alias(rule) if rule in unique
        else F.coalesce(cols, F.lit(True)).alias(rule) for rule, cols in rules.items()]), "judged")
    sound = reduce(lambda a, b: a & b, [~F.col(rule) for rule in rules if rule not in unique])
    places = materialize(first_come(judged.filter(sound), list(unique)), "places")
    let_in = judged.join(places, "place", "left_semi")
    refused = judged.join(places, "place", "left_anti")
    for rule in unique:
        holders = let_in.select(rule, F.col("place").alias("_" + rule))
        refused = refused.join(holders, rule, "left")
    outcome = F.coalesce(*[F.when(F.col("_" + rule) < F.col("place") if rule in unique else F.col(rule),
                                  F.lit(rule)) for rule in rules])
    return let_in.select(*columns), materialize(
        refused.select(*columns, outcome.alias("outcome")), "refused")


def _with_known(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Add ``known_<column>``: true where ``column`` is an id of ``table``, else null."""
    ids = table.select(F.col("id").alias(column), F.lit(True).alias("known_" + column)).filter(
        F.col(column).isNotNull())
    return rows.join(ids, column, "left")


def _administrator(given: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row of ``users`` if none of them is an administrator, else none."""
    is_one = (F.col("role") == ADMINISTRATOR["role"]) | (F.col("email") == ADMINISTRATOR["email"])
    values = {k: F.lit(v) for k, v in ADMINISTRATOR.items()} | {
        "id": F.col("next"), "created_at": ts_ntz(as_of), "updated_at": ts_ntz(as_of)}
    return users.agg(F.count_if(is_one).alias("n")).crossJoin(
        F.broadcast(given.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next")))
    ).filter("n = 0").select(*[values[f.name].cast(f.dataType).alias(f.name) for f in users.schema])


def restore_snapshot(t: Tables, as_of: dt.datetime = AS_OF) -> Restored:
    """Let in users, then stores, then ratings, and add an administrator if there is none."""
    person, shop, star = (own_rules(name) for name in ("users", "stores", "ratings"))
    users, no_users = _admit(t.users, t.users.columns, {
        "id_repeated": ["id"], "name_length": person["name_length"], "email_repeated": ["email"],
        **{rule: person[rule] for rule in ("email_length", "address_length", "role_invalid")}})
    stores, no_stores = _admit(_with_known(t.stores, "owner_id", users), t.stores.columns, {
        "id_repeated": ["id"], "name_length": shop["name_length"], "email_repeated": ["email"],
        **{rule: shop[rule] for rule in ("email_length", "address_length")},
        "owner_missing": F.col("owner_id").isNotNull() & F.col("known_owner_id").isNull()})
    known = _with_known(_with_known(t.ratings, "user_id", users), "store_id", stores)
    ratings, no_ratings = _admit(known, t.ratings.columns, {
        "id_repeated": ["id"], "pair_repeated": ["user_id", "store_id"], **star,
        "user_missing": F.col("known_user_id").isNull(), "store_missing": F.col("known_store_id").isNull()})
    added = materialize(_administrator(t.users, users, as_of), "administrator")
    refused = {"users": no_users, "stores": no_stores, "ratings": no_ratings}
    report = reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), "id", "outcome") for name, rows in [
            *refused.items(), ("users", added.withColumn("outcome", F.lit("administrator_added")))]])
    return Restored(Tables(users=users.unionByName(added), stores=stores, ratings=ratings), refused, report)
