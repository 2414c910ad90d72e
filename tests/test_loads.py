"""Idempotent loads and natural-key resolution on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from starfold.operators.changes import insert_ignore, resolve_natural_keys
from starfold.sources.tables import Tables

T0 = dt.datetime(2024, 4, 1)


def test_insert_ignore_keeps_first_new_key(spark):
    # made-up accounts for the test
    users = spark.createDataFrame([(1, "a@example.com", "normal_user")], "id long, email string, role string")
    reqs = spark.createDataFrame([
        (10, T0, 2, "b@example.com", "system_admin"),
        (11, T0, 3, "c@example.com", "system_admin"),
        (11, T0, 3, "c@example.com", "system_admin"),
        (12, T0, 4, "d@example.com", "normal_user"),
    ], "seq long, ts timestamp_ntz, id long, email string, role string")
    res = insert_ignore(users, reqs, ["role"])
    assert sorted(r["id"] for r in res.table.collect()) == [1, 2]
    assert sorted(r["seq"] for r in res.rejected.collect()) == [11, 12]
    again = insert_ignore(res.table, reqs, ["role"])
    assert again.table.count() == 2


def test_resolve_natural_keys(spark):
    # made-up accounts for the test
    users = spark.createDataFrame([(1, "own@example.com"), (2, "x@example.com")], "id long, email string")
    stores = spark.createDataFrame([(7, "shop@example.com")], "id long, email string")
    t = Tables(users=users, stores=stores, ratings=users.limit(0))
    df = spark.createDataFrame([("own@example.com", "shop@example.com"), ("nobody@example.com", None)],
                               "owner_email string, store_email string")
    out = resolve_natural_keys(t, df, {"owner_email": ("users", "owner_id"),
                                       "store_email": ("stores", "store_id")})
    got = sorted((r["owner_email"], r["owner_id"], r["store_id"]) for r in out.collect())
    assert got == [("nobody@example.com", None, None), ("own@example.com", 1, 7)]
    assert out.filter(F.col("owner_id").isNull()).count() == 1
