"""Ingest, export, audit, email identity, feed figures and quotas."""

import pytest
from pyspark.sql import functions as F
from starfold.plans import jobs
from tests import models
from tests.conftest import data_dir, rows_of_spark

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_canonical_email_matches_python_rules(spark, scale):
    root = data_dir(scale)
    got = {r["id"]: r["canonical"] for r in jobs.normalize_emails(spark, root).collect()}
    want = {u["id"]: models.canonical(u["email"]) for u in models.rows(root, "users")}
    assert got == want


def test_canonical_email_cases(spark):
    # made-up addresses for the test
    cases = {
        "A.B+news@GMail.com": "ab@gmail.com",
        "x.y@googlemail.com": "xy@gmail.com",
        "Me+tag@outlook.com": "me@outlook.com",
        "first-second-third@yahoo.com": "first-second@yahoo.com",
        "plain@example.org": "plain@example.org",
        "no-at-sign": "no-at-sign",
    }
    df = spark.createDataFrame([(k,) for k in cases], "email string")
    from starfold.functions.text import canonical_email
    got = {r[0]: r[1] for r in df.select("email", canonical_email("email")).collect()}
    assert got == cases


@pytest.mark.parametrize("scale", SCALES)
def test_email_collisions_and_resolution(spark, scale):
    root = data_dir(scale)
    users = models.rows(root, "users")
    groups = {}
    for u in users:
        if u["email"] is not None:
            groups.setdefault(models.canonical(u["email"]), []).append(u["id"])
    want = sorted((c, i, len(ids)) for c, ids in groups.items() if len(ids) > 1 for i in ids)
    got = sorted((r["canonical"], r["id"], r["group_size"])
                 for r in jobs.email_collisions(spark, root).collect())
    assert got == want
    lowest = {c: min(ids) for c, ids in groups.items()}
    want_res = {q["seq"]: (lowest.get(models.canonical(q["email"])) if q["email"] else None)
                for q in models.requests(root, "signups")}
    got_res = {r["seq"]: r["user_id"] for r in jobs.resolve_emails(spark, root).collect()}
    assert got_res == want_res


@pytest.mark.parametrize("scale", SCALES)
def test_approx_unique_raters_within_tolerance(spark, scale):
    root = data_dir(scale)
    exact = {}
    for q in models.rows(root, "rating_changes"):
        if q["action"] == "submit" and q["store_id"] is not None:
            exact.setdefault(q["store_id"], set()).add(q["user_id"])
    got = {r["store_id"]: r["approx_raters"] for r in jobs.approx_unique_raters(spark, root).collect()}
    assert got.keys() == exact.keys()
    for s, users in exact.items():
        n = len(users)
        assert got[s] >= 1
        assert abs(got[s] - n) <= (2 if n < 40 else 0.05 * n), (s, got[s], n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_and_export_round_trip(spark, scale, scratch_dir):
    root = data_dir(scale)
    counts = {r["table_name"]: r["rows"] for r in jobs.ingest_snapshot(spark, root, scratch_dir).collect()}
    assert counts == {n: len(models.rows(root, n)) for n in ("users", "stores", "ratings")}
    back = jobs.export_store_summary_json(spark, root, scratch_dir + "/json")
    summary = jobs.store_summary(spark, root).select(back.columns)
    assert rows_of_spark(back) == rows_of_spark(summary)
    raw = spark.read.text(scratch_dir + "/json/store_summary.json")
    assert raw.filter(F.col("value").contains('"owner_id":null')).count() == \
        summary.filter(F.col("owner_id").isNull()).count()


def test_missing_table_reads_empty(spark, scratch_dir):
    from starfold.sources.tables import load_tables
    t = load_tables(spark, scratch_dir)
    assert t.users.count() == 0 and t.ratings.columns[0] == "id"


@pytest.mark.parametrize("scale", SCALES)
def test_cascade_delete_matches_model(spark, scale, scratch_dir):
    root = data_dir(scale)
    users = models.rows(root, "users")
    stores = models.rows(root, "stores")
    ratings = models.rows(root, "ratings")
    del_users = {u["id"] for u in users if u["id"] % 97 == 0}
    del_stores = {s["id"] for s in stores if s["id"] % 89 == 0}
    refused = {s["owner_id"] for s in stores if s["id"] not in del_stores} & del_users
    gone_users = del_users - refused
    want = {("users", u, "refused" if u in refused else "deleted") for u in del_users}
    want |= {("stores", s, "deleted") for s in del_stores}
    want |= {("ratings", r["id"], "deleted") for r in ratings
             if r["user_id"] in gone_users or r["store_id"] in del_stores}
    got = {tuple(r) for r in jobs.cascade_delete(spark, root, scratch_dir).collect()}
    assert got == want
