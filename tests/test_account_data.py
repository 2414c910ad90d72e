"""The export of everything under a user's account."""

import gzip
import json
import os

import pytest

from starfold.operators import account_data as ad
from starfold.plans import jobs
from starfold.schemas import struct_type
from starfold.sources.tables import empty_frame, load_tables, read_feed
from tests.conftest import data_dir, duck


def _by_user(rows):
    return {row["user_id"]: row for row in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_matches_sql(spark, scale, scratch_dir):
    root = data_dir(scale)
    got = _by_user(r.asDict(recursive=True) for r in jobs.user_data_export(spark, root, scratch_dir).collect())
    found = duck(root).execute(ad.USER_DATA_EXPORT_SQL)
    columns = [c[0] for c in found.description]
    want = _by_user(dict(zip(columns, row)) for row in found.fetchall())
    assert got.keys() == want.keys()
    for user, row in want.items():
        assert got[user] == row


def test_one_json_document_per_user_keeps_nulls(spark, scratch_dir):
    root = data_dir("sf0.001")
    exported = jobs.user_data_export(spark, root, scratch_dir)
    folder = next(path for path, _, files in os.walk(scratch_dir) if "_SUCCESS" in files)
    documents = [json.loads(line) for name in os.listdir(folder) if name.endswith(".json.gz")
                 for line in gzip.open(os.path.join(folder, name), "rt", encoding="utf-8")]
    assert len(documents) == load_tables(spark, root).users.count()
    assert all(list(d) == exported.columns for d in documents)
    assert any(r["comment"] is None for d in documents for r in d["ratings"])


def test_one_user(spark):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    feeds = [read_feed(spark, root, name) for name in ("rating_changes", "profile_changes", "request_log")]
    everyone = ad.user_data_export(t, *feeds)
    user = t.ratings.first()["user_id"]
    assert ad.user_data_export(t, *feeds, user_id=user).collect() == everyone.filter(
        everyone["user_id"] == user).collect()


def test_rows_without_user_or_store(spark):
    # Made-up rows: a user without entries, a rating of a store that is gone and one by nobody.
    t = load_tables(spark, data_dir("missing")).replace(
        users=spark.createDataFrame([(1, "A"), (2, None)], "id bigint, name string").selectExpr(
            "id", "name", "'' email", "'' address", "'' role", "timestamp_ntz'2024-01-01' created_at",
            "timestamp_ntz'2024-01-01' updated_at"),
        ratings=spark.createDataFrame(
            [(8, 1, 77, 5), (7, 1, 77, 4), (9, 3, 77, 1), (10, None, 77, 1)],
            "id bigint, user_id bigint, store_id bigint, rating int").selectExpr(
                "*", "' ' comment", "timestamp_ntz'2024-01-01' created_at", "timestamp_ntz'2024-01-01' updated_at"))
    feeds = [empty_frame(spark, struct_type(name)) for name in ("rating_changes", "profile_changes", "request_log")]
    rows = _by_user(ad.user_data_export(t, *feeds).collect())
    assert rows.keys() == {1, 2}
    assert [(r["id"], r["store_name"], r["comment"]) for r in rows[1]["ratings"]] == [(7, None, " "), (8, None, " ")]
    assert all(rows[2][name] == [] for name in (
        "stores", "ratings", "rating_requests", "profile_requests", "http_requests"))
