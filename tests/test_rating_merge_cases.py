"""Rating merge on small hand-built feeds that exercise every rule, against the sequential model."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from starfold.operators import changes as ch
from starfold.plans import jobs
from starfold.sources.tables import load_tables, read_feed
from tests import models
from tests.conftest import data_dir

T0 = dt.datetime(2024, 4, 1, 0, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def write(root, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(root, f"{name}.parquet"))


USERS = pa.schema([("id", pa.int64()), ("name", pa.string()), ("email", pa.string()),
                   ("address", pa.string()), ("role", pa.string()),
                   ("created_at", pa.timestamp("us")), ("updated_at", pa.timestamp("us"))])
STORES = pa.schema([("id", pa.int64()), ("name", pa.string()), ("email", pa.string()),
                    ("address", pa.string()), ("owner_id", pa.int64()),
                    ("created_at", pa.timestamp("us")), ("updated_at", pa.timestamp("us"))])
RATINGS = pa.schema([("id", pa.int64()), ("user_id", pa.int64()), ("store_id", pa.int64()),
                     ("rating", pa.int32()), ("comment", pa.string()),
                     ("created_at", pa.timestamp("us")), ("updated_at", pa.timestamp("us"))])
CHANGES = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us")),
                     ("received_at", pa.timestamp("us")), ("action", pa.string()),
                     ("rating_id", pa.int64()), ("user_id", pa.int64()), ("store_id", pa.int64()),
                     ("rating", pa.string()), ("comment", pa.string())])


def build(root, late=None):
    """Write the tables; the request ``late`` is received after all others."""
    # made-up people, stores and requests for the test
    users = [dict(id=i, name=f"Test Person Number {i:03d}", email=f"p{i}@example.com",
                  address="1 Test Road", role="normal_user", created_at=T0, updated_at=T0)
             for i in (1, 2, 3)]
    stores = [dict(id=i, name=f"Store {i}", email=f"s{i}@example.com", address="2 Test Road",
                   owner_id=None, created_at=T0, updated_at=T0) for i in (10, 11)]
    ratings = [dict(id=1, user_id=1, store_id=10, rating=4, comment="ok", created_at=at(-60),
                    updated_at=at(-60)),
               dict(id=5, user_id=3, store_id=11, rating=2, comment=None, created_at=at(-50),
                    updated_at=at(-40))]
    reqs = [
        (1, "submit", None, 2, 10, "5", "great"),      # insert: id 6
        (2, "edit", 6, 2, None, "3", ""),              # edit of the new row: applies
        (3, "delete", 6, 2, None, None, None),         # delete of the new row: applies
        (4, "submit", None, 2, 10, "+04", "again"),    # insert again: id 7
        (5, "edit", 6, 2, None, "2", None),            # the deleted new row: not_found
        (6, "edit", 7, 1, None, "2", None),            # another user's row: not_found
        (7, "delete_by_store", None, 1, 10, None, None),
        (8, "edit", 1, 1, None, "3", None),            # snapshot row already gone: not_found
        (9, "submit", None, 1, 10, "4.5", None),       # invalid_rating
        (10, "submit", None, 1, 12, "3", None),        # unknown_store
        (11, "rate", None, 1, 10, "3", None),          # unknown_action
        (12, "submit", None, 9, 10, "3", None),        # unknown_user
        (13, "delete", 5, 3, None, None, None),        # snapshot row of user 3: applies
        (14, "delete_by_store", None, 3, 11, None, None),  # nothing left: not_found
        (15, "submit", None, 3, 11, "1", "back"),      # insert: id 8
        (16, "edit", 5, 3, None, "5", None),           # old id after re-insert: not_found
        (17, "submit", None, 1, 10, " 4", None),       # invalid_rating (space)
        (18, "submit", None, 1, 11, "05", ""),         # insert: id 9, empty comment stored null
    ]
    changes = [dict(seq=s, ts=at(s), received_at=at(999 if s == late else s), action=a,
                    rating_id=r, user_id=u, store_id=st, rating=v, comment=c) for s, a, r, u, st, v, c in reqs]
    changes.append(dict(changes[0]))  # a repeated delivery
    write(root, "users", users, USERS)
    write(root, "stores", stores, STORES)
    write(root, "ratings", ratings, RATINGS)
    write(root, "rating_changes", changes, CHANGES)


def test_every_rule_matches_sequential_model(spark, scratch_dir):
    build(scratch_dir)
    table, rejects, inserts, touched = models.rating_model(scratch_dir)
    m = jobs.merge_ratings(spark, scratch_dir)
    cols = ["id", "user_id", "store_id", "rating", "comment", "created_at", "updated_at"]
    got = sorted(tuple(r[c] for c in cols) for r in m.table.collect())
    assert got == sorted(tuple(r[c] for c in cols) for r in table.values())
    assert dict((r["seq"], r["reason"]) for r in m.rejected.collect()) == rejects
    assert sorted(tuple(r) for r in m.inserts.collect()) == sorted(inserts)
    assert {r["store_id"] for r in m.touched.collect()} == touched
    assert 2 not in rejects and 3 not in rejects  # requests on a row made in this run apply


def test_long_chains_of_requests_on_new_rows(spark, scratch_dir):
    """One person rates a store and deletes the new rating by its id, 50 times over, while another
    person's edits name ids that shift with those deletes."""
    build(scratch_dir)
    reqs, new = [], 6
    for i in range(50):
        reqs += [("submit", None, 2, 10, "5"), ("delete", new, 2, None, None)]
        new += 1
        if i % 10 == 9:
            reqs += [("delete_by_store", None, 3, 10, None), ("submit", None, 3, 10, "3"), ("edit", new, 3, None, "4")]
            new += 1
    write(scratch_dir, "rating_changes", [
        dict(seq=i, ts=at(i), received_at=at(i), action=a, rating_id=r, user_id=u, store_id=s, rating=v, comment=None)
        for i, (a, r, u, s, v) in enumerate(reqs)], CHANGES)
    table, rejects, inserts, _ = models.rating_model(scratch_dir)
    m = jobs.merge_ratings(spark, scratch_dir)
    assert len(inserts) > 40
    assert {r["id"]: r["rating"] for r in m.table.collect()} == {i: r["rating"] for i, r in table.items()}
    assert {r["seq"]: r["reason"] for r in m.rejected.collect()} == rejects
    assert sorted(tuple(r) for r in m.inserts.collect()) == sorted(inserts)


def test_new_rows_are_looked_up_by_pair(spark):
    """Requests are in place by pair; the ids of new rows come to them, not the other way round."""
    root = data_dir("sf0.001")
    former = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = ch.merge_rating_changes(load_tables(spark, root), read_feed(spark, root, "rating_changes"))
        plan = merged.table._jdf.queryExecution().executedPlan().toString()
        merged.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", former)
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(insert_seq" not in plan
