"""The snapshot load against a model that lets in one row after the other."""

import datetime as dt

import pytest

from starfold.operators.audit import audit_constraints
from starfold.operators.restore import restore_snapshot
from starfold.plans import jobs
from starfold.sources.tables import Tables, load_tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def one_by_one(t):
    """(table, id, outcome) of every refused or added row."""
    def by_id(df):
        return sorted(df.collect(), key=lambda r: [(v is not None, v) for v in (
            r["id"], *[r[c] for c in df.columns if c != "id"])])

    def long(value, most, least=0):
        return value is None or not least <= len(value) <= most

    def load(name, df, rules, held):
        let_in = []
        for row in by_id(df):
            for rule, broken in rules:
                if broken(row):
                    out.append((name, row["id"], rule))
                    break
            else:
                let_in.append(row)
                for seen, key in held:
                    seen.add(key(row))
        return let_in

    def repeated(seen, *cols):
        return lambda r: None not in [r[c] for c in cols] and tuple(r[c] for c in cols) in seen

    out = []
    ids, emails = set(), set()
    roles = ("system_admin", "normal_user", "store_owner")
    held = [(ids, lambda r: (r["id"],)), (emails, lambda r: (r["email"],))]
    users = load("users", t.users, [
        ("id_repeated", repeated(ids, "id")), ("name_length", lambda r: long(r["name"], 60, 20)),
        ("email_repeated", repeated(emails, "email")), ("email_length", lambda r: long(r["email"], 255)),
        ("address_length", lambda r: long(r["address"], 400)),
        ("role_invalid", lambda r: r["role"] not in roles)], held)
    people = {r["id"] for r in users} - {None}
    ids2, emails2 = set(), set()
    stores = load("stores", t.stores, [
        ("id_repeated", repeated(ids2, "id")), ("name_length", lambda r: long(r["name"], 255)),
        ("email_repeated", repeated(emails2, "email")), ("email_length", lambda r: long(r["email"], 255)),
        ("address_length", lambda r: long(r["address"], 400)),
        ("owner_missing", lambda r: r["owner_id"] is not None and r["owner_id"] not in people)],
        [(ids2, held[0][1]), (emails2, held[1][1])])
    shops = {r["id"] for r in stores} - {None}
    ids3, pairs = set(), set()
    load("ratings", t.ratings, [
        ("id_repeated", repeated(ids3, "id")), ("pair_repeated", repeated(pairs, "user_id", "store_id")),
        ("rating_range", lambda r: r["rating"] not in (1, 2, 3, 4, 5)),
        ("user_missing", lambda r: r["user_id"] not in people),
        ("store_missing", lambda r: r["store_id"] not in shops)],
        [(ids3, held[0][1]), (pairs, lambda r: (r["user_id"], r["store_id"]))])
    if not any(r["role"] == "system_admin" or r["email"] == "admin@system.com" for r in users):
        top = max((r["id"] for r in t.users.collect() if r["id"] is not None), default=0)
        out.append(("users", top + 1, "administrator_added"))
    return sorted(out, key=repr)


def made_up(spark):
    """Chains of repeated ids and emails, invented for this test, and no administrator."""
    like = load_tables(spark, data_dir("sf0.001"))
    name, place = "Somebody With A Long Name", "Street 1"

    def user(i, email, name=name, role="store_owner"):
        return (i, name, email, place, role, T0, T0)
    users = [user(1, "x"), user(1, "y"), user(2, "y"), user(2, "z"), user(3, "z"), user(4, "w", name="short"),
             user(5, "w"), user(6, None), user(7, "v", role="System_admin"), user(None, "q"), user(None, "q")]
    stores = [(i, "s", f"s{e}", place, o, T0, T0) for i, e, o in [
        (1, 1, 1), (2, 1, 1), (3, 3, 4), (4, 3, 5), (5, 5, None), (5, 5, None)]]
    ratings = [(i, u, s, r, None, T0, T0) for i, u, s, r in [
        (1, 1, 1, 9), (2, 1, 1, 4), (3, 1, 1, 5), (4, 4, 1, 3), (5, 1, 3, 3), (6, None, 1, 3), (6, 5, 4, 1)]]
    return Tables(*[spark.createDataFrame([dict(zip(cols, row)) for row in rows], df.schema)
                    for rows, df, cols in [
        (users, like.users, ["id", "name", "email", "address", "role", "created_at", "updated_at"]),
        (stores, like.stores, ["id", "name", "email", "address", "owner_id", "created_at", "updated_at"]),
        (ratings, like.ratings, ["id", "user_id", "store_id", "rating", "comment", "created_at",
                                 "updated_at"])]])


@pytest.mark.parametrize("source", ["made up", "odd", "sf0.001", "empty"])
def test_equals_loading_row_by_row(spark, source):
    t = made_up(spark) if source in ("made up", "empty") else load_tables(spark, data_dir(source))
    if source == "empty":
        t = Tables(t.users.limit(0), t.stores.limit(0), t.ratings.limit(0))
    restored = restore_snapshot(t)
    assert sorted(map(tuple, restored.report.collect()), key=repr) == one_by_one(t)
    assert audit_constraints(restored.tables).isEmpty()


def test_tables_and_quarantine_are_written(spark, scratch_dir):
    root = data_dir("odd")
    report = jobs.restore_snapshot(spark, root, scratch_dir).groupBy("table_name").count().collect()
    refused = {r["table_name"]: r["count"] for r in report}
    for name in ("stores", "ratings"):
        kept = spark.read.parquet(f"{scratch_dir}/restored/{name}.parquet").count()
        out = spark.read.parquet(f"{scratch_dir}/quarantine/refused_{name}.parquet")
        assert out.count() == refused.get(name, 0) and "outcome" in out.columns
        assert kept + out.count() == getattr(load_tables(spark, root), name).count()
