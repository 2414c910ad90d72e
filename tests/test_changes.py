"""Set-based merges equal the one-request-at-a-time models in tests/models.py."""

import pytest

from starfold.plans import jobs
from tests import models
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_rating_merge_matches_model(spark, scale):
    root = data_dir(scale)
    table, rejects, inserts, touched = models.rating_model(root)
    m = jobs.merge_ratings(spark, root)
    cols = ["id", "user_id", "store_id", "rating", "comment", "created_at", "updated_at"]
    assert collect(m.table, cols) == sorted(tuple(r[c] for c in cols) for r in table.values())
    assert dict(collect(m.rejected, ["seq", "reason"])) == rejects
    assert collect(m.inserts, ["seq", "user_id", "store_id", "id", "created_at", "updated_at"]) \
        == sorted(inserts)
    assert {r[0] for r in collect(m.touched, ["store_id"])} == touched


@pytest.mark.parametrize("scale", SCALES)
def test_touched_store_stats(spark, scale):
    root = data_dir(scale)
    table, _, _, touched = models.rating_model(root)
    got = {r["store_id"]: (r["total_ratings"], r["average_rating"])
           for r in jobs.touched_store_stats(spark, root).collect()}
    want = {}
    for s in touched:
        vals = [r["rating"] for r in table.values() if r["store_id"] == s]
        want[s] = (len(vals), sum(vals) / len(vals) if vals else 0.0)
    assert got.keys() == want.keys()
    for s in want:
        assert got[s][0] == want[s][0] and abs(got[s][1] - want[s][1]) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_signups_match_model(spark, scale, scratch_dir):
    root = data_dir(scale)
    new, rejects = models.signup_model(root)
    table = jobs.apply_signups(spark, root, scratch_dir)
    cols = ["id", "name", "email", "address", "role", "created_at", "updated_at"]
    existing = {r[0] for r in collect(jobs.user_profiles(spark, root), ["id"])}
    got_new = [r for r in collect(table, cols) if r[0] not in existing]
    assert got_new == sorted(new)
    assert dict(collect(jobs.signup_rejects(spark, root), ["seq", "reason"])) == rejects


@pytest.mark.parametrize("scale", SCALES)
def test_store_requests_match_model(spark, scale, scratch_dir):
    root = data_dir(scale)
    new, rejects = models.store_request_model(root)
    table = jobs.apply_store_requests(spark, root, scratch_dir)
    cols = ["id", "name", "email", "address", "owner_id", "created_at", "updated_at"]
    existing = {r["id"] for r in models.rows(root, "stores")}
    got_new = [r for r in collect(table, cols) if r[0] not in existing]
    assert got_new == sorted(new)
    assert dict(collect(jobs.store_request_rejects(spark, root), ["seq", "reason"])) == rejects


@pytest.mark.parametrize("scale", SCALES)
def test_profiles_match_model(spark, scale, scratch_dir):
    root = data_dir(scale)
    users, rejects = models.profile_model(root)
    table = jobs.apply_profile_changes(spark, root, scratch_dir)
    cols = ["id", "name", "email", "address", "role", "created_at", "updated_at"]
    assert collect(table, cols) == sorted(tuple(u[c] for c in cols) for u in users.values())
    assert dict(collect(jobs.profile_change_rejects(spark, root), ["seq", "reason"])) == rejects


@pytest.mark.parametrize("scale", SCALES)
def test_validate_signups_match_model(spark, scale):
    root = data_dir(scale)
    want = {q["seq"]: models.signup_errors(q) for q in models.requests(root, "signups")}
    got = {r["seq"]: list(r["errors"]) for r in jobs.validate_signups(spark, root).collect()}
    assert got == want
