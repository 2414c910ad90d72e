"""All feeds together, and the stores' standing day by day, against the one-at-a-time model."""

import datetime as dt

import pytest

from starfold.plans import jobs
from starfold.schemas import struct_type
from tests import models
from tests.conftest import data_dir

T0 = dt.datetime(2024, 4, 1)
GOOD = "Passw0rd!"  # made up for the tests, opens nothing


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def write(spark, root, name, rows):
    schema = struct_type(name)
    full = [tuple(r.get(f) for f in schema.names) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")


def linked_feeds(spark, root):
    """Made-up people, stores and requests that depend on each other across the feeds."""
    person = dict(address="1 Test Road", created_at=T0, updated_at=T0)
    write(spark, root, "users", [
        dict(person, id=1, name="Test Person Number 001", email="p1@example.com", role="normal_user"),
        dict(person, id=4, name="Test Person Number 004", email="p4@example.com", role="store_owner")])
    write(spark, root, "stores", [dict(id=10, name="Old", email="s10@example.com", address="2 Road",
                                       owner_id=4, created_at=T0, updated_at=T0)])
    write(spark, root, "ratings", [dict(id=7, user_id=1, store_id=10, rating=2, created_at=T0, updated_at=T0)])
    write(spark, root, "signups", [
        dict(seq=s, ts=at(h), name=f"New Person Number {s:03d}", email=f"n{s}@example.com", password=GOOD,
             address="3 Road", role=role, via="admin")
        for s, h, role in ((1, 5, "store_owner"), (2, 6, "normal_user"), (2, 6, "normal_user"))])
    write(spark, root, "store_requests", [
        dict(seq=s, ts=at(h), name=f"Store {s}", email=f"new{s}@example.com", address="4 Road", owner_id=owner)
        for s, h, owner in ((1, 4, 5), (2, 5, 5), (3, 7, 6), (4, 8, 0))])
    write(spark, root, "profile_changes", [
        dict(seq=s, ts=at(h), user_id=u, name=f"Renamed Person Number {s}", mode="patch")
        for s, h, u in ((1, 4, 5), (2, 5, 5), (3, 9, 4), (4, 9, 99))])
    asked = [(5, "submit", None, 5, 11), (4, "submit", None, 5, 10), (7, "submit", None, 5, 12),
             (8, "submit", None, 5, 12), (9, "submit", None, 6, 11), (30, "delete", 8, 5, None),
             (31, "edit", 9, 5, None), (32, "submit", None, 1, 11), (33, "delete_by_store", None, 1, 10),
             (60, "submit", None, 5, 11), (61, "edit", 12, 5, None), (62, "edit", 8, 5, None)]
    write(spark, root, "rating_changes", [
        dict(seq=i, ts=at(h), received_at=at(h), action=a, rating_id=r, user_id=u, store_id=s, rating=str(i % 5 + 1))
        for i, (h, a, r, u, s) in enumerate(asked)])


def by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("scale", ["linked", "sf0.001", "odd"])
def test_all_feeds_together_equal_the_model(spark, scale, scratch_dir):
    root = data_dir(scale) if scale != "linked" else scratch_dir + "/in"
    if scale == "linked":
        linked_feeds(spark, root)
    users, stores, ratings, refused, _ = models.joint_model(root)
    out = scratch_dir + "/out"
    got = by_id(jobs.advance_snapshot(spark, root, out))
    for name, want in (("users", users), ("stores", stores), ("ratings", ratings)):
        assert by_id(spark.read.parquet(f"{out}/{name}.parquet")) == {
            i: {"comment": None, **r} if name == "ratings" else r for i, r in want.items()}, name
    assert {tuple(r) for r in spark.read.parquet(f"{out}/refused_requests.parquet").collect()} == refused
    rated = {}
    for r in ratings.values():
        rated.setdefault(r["store_id"], []).append(r["rating"])
    assert got == {i: dict(
        id=i, name=s["name"], owner_id=s["owner_id"], owner_name=users.get(s["owner_id"], {}).get("name"),
        total_ratings=len(rated.get(i, [])),
        average_rating=sum(rated[i]) / len(rated[i]) if i in rated else 0.0) for i, s in stores.items()}
    if scale == "linked":
        assert {11, 12} < set(got) and got[11]["owner_name"] == "Renamed Person Number 2"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_standing_by_day(spark, scale):
    root = data_dir(scale)
    days = models.joint_model(root, ["rating_changes"])[-1]
    got = {(r["store_id"], r["date"]): tuple(r)[2:] for r in jobs.store_standing_by_day(spark, root).collect()}
    assert got == {key: (n, count, total / count if count else 0.0) for key, (n, count, total) in days.items()}
    latest = {store: got[store, date] for store, date in sorted(got)}
    touched = {r["store_id"]: r for r in jobs.touched_store_stats(spark, root).collect()}
    assert {s: (r["total_ratings"], r["average_rating"]) for s, r in touched.items()} == {
        s: r[1:] for s, r in latest.items()}
