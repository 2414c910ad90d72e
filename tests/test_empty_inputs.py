"""Jobs over empty tables and empty feeds return empty or zero-filled results without failing."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from starfold.plans import jobs
from starfold.schemas import SCHEMAS
from tests.conftest import data_dir


def _empty_feeds(src, dest):
    # the snapshot as given, with every request feed present but empty
    for name in ("users", "stores", "ratings"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       os.path.join(dest, f"{name}.parquet"))
    for name in ("rating_changes", "signups", "store_requests", "profile_changes", "request_log"):
        schema = pq.read_schema(os.path.join(src, f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist([], schema=schema), os.path.join(dest, f"{name}.parquet"))


def test_empty_feeds_leave_tables_unchanged(spark, scratch_dir):
    src = data_dir("sf0.001")
    _empty_feeds(src, scratch_dir)
    m = jobs.merge_ratings(spark, scratch_dir)
    assert m.table.count() == pq.read_table(os.path.join(src, "ratings.parquet")).num_rows
    assert m.rejected.count() == 0 and m.inserts.count() == 0
    assert jobs.touched_store_stats(spark, scratch_dir).count() == 0
    assert jobs.signup_rejects(spark, scratch_dir).count() == 0
    assert jobs.request_quota(spark, scratch_dir).count() == 0
    assert jobs.validate_rating_changes(spark, scratch_dir).count() == 0


def test_missing_snapshot_gives_empty_figures(spark, scratch_dir):
    # no tables at all under the folder
    for job in (jobs.store_scorecard, jobs.store_performance, jobs.rating_ledger,
                jobs.recommend_stores, jobs.trending_stores, jobs.user_insights_report):
        assert job(spark, scratch_dir).count() == 0
    row = jobs.platform_totals(spark, scratch_dir).first()
    assert tuple(row) == (0, 0, 0, 0, 0)
    assert tuple(jobs.system_health(spark, scratch_dir).first()) == ("critical",) * 3
    assert set(SCHEMAS) >= {"users", "stores", "ratings"}
