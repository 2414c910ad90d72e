"""Streaming jobs end in the batch fold whatever the delivery order, batch sizes or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starfold.plans import jobs
from starfold.streaming import quota as qt
from starfold.streaming import rating_stream as rs
from tests.conftest import data_dir, rows_of_spark
from tests.test_rating_merge_cases import build


def _deliver(src_root, dest_root, parts):
    """Split the feed into files in delivery (received_at) order, as a feed folder would fill."""
    feed = pq.read_table(os.path.join(src_root, "rating_changes.parquet")).sort_by(
        [("received_at", "ascending"), ("seq", "ascending")])
    folder = os.path.join(dest_root, "rating_changes.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-feed.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, feed.slice(i * step, step)))
    return files


@pytest.mark.parametrize("scale", ["linked", "sf0.001", "odd"])
def test_stream_equals_batch_across_restart(spark, scale, scratch_dir):
    root = data_dir(scale)
    if scale == "linked":
        # Requests on rows made in the feed, the first of which arrives last and shifts all ids.
        os.makedirs(root := scratch_dir + "/in")
        build(root, late=1)
    files = _deliver(root, scratch_dir, 5)
    for path, part in files[:2]:
        pq.write_table(part, path)
    state_root, ckpt = scratch_dir + "/state", scratch_dir + "/ckpt"
    q, state = rs.start_rating_stream(spark, scratch_dir, root, state_root, ckpt,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    for path, part in files[2:]:
        pq.write_table(part, path)
    # restart from the checkpoint with the rest of the deliveries
    q, state = rs.start_rating_stream(spark, scratch_dir, root, state_root, ckpt,
                                      max_files_per_trigger=2)
    q.awaitTermination()
    assert len(state.files.committed()) >= 3

    batch = jobs.merge_ratings(spark, root)
    cols = ["user_id", "store_id", "rating", "comment", "created_at", "updated_at"]
    streamed = state.current_ratings()
    assert rows_of_spark(streamed.select(cols)) == rows_of_spark(batch.table.select(cols))
    ids = [r["id"] for r in streamed.select("id").collect()]
    assert len(ids) == len(set(ids))
    h = spark.read.parquet(os.path.join(root, "ratings.parquet")).agg(F.max("id")).first()[0]
    snapshot_ids = {r["id"] for r in spark.read.parquet(os.path.join(root, "ratings.parquet")).collect()}
    assert all(i > h for i in ids if i not in snapshot_ids)
    assert rows_of_spark(state.current_rejects()) == rows_of_spark(batch.rejected)

    # replaying a committed batch changes nothing
    before = rows_of_spark(state.current_ratings())
    last = state.latest()
    state.process(spark.read.parquet(files[0][0]), last)
    assert rows_of_spark(state.current_ratings()) == before

    stats = rs.final_store_stats(state)
    want = jobs.touched_store_stats(spark, root)
    assert rows_of_spark(stats) == rows_of_spark(want.select(stats.columns))


def test_stream_quota_equals_batch_with_late_files(spark, scratch_dir):
    log = pq.read_table(os.path.join(data_dir("sf0.001"), "request_log.parquet")).sort_by("ts")
    folder = os.path.join(scratch_dir, "request_log.parquet")
    os.makedirs(folder)
    step = -(-log.num_rows // 4)
    # The second quarter arrives after the third.
    for name, part in zip("acbd", range(4)):
        pq.write_table(log.slice(part * step, step), f"{folder}/{name}.parquet")
    streamed = jobs.stream_request_quota(spark, scratch_dir, scratch_dir + "/out")
    batch = qt.request_quota(spark.read.parquet(folder))
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_store_figures_are_kept_without_comments(spark, scratch_dir):
    root = data_dir("sf0.001")
    got = jobs.stream_store_stats(spark, root, scratch_dir)
    assert rows_of_spark(got) == rows_of_spark(jobs.touched_store_stats(spark, root))
    state = scratch_dir + "/store-stats/state"
    for name in ("log", "pairs"):
        table = spark.read.parquet(f"{state}/{name}")
        assert table.count() > 0 and table.filter("comment is not null").count() == 0
    with pytest.raises(ValueError, match="keeps no comments"):
        rs.RatingFeedState(spark, root, state, comments=False).current_ratings()
