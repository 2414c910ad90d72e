"""Turning points, words of complaints and visits, against SQL over the same tables."""

import datetime as dt

import pytest

from starfold.operators import reviews as rv
from starfold.operators import visits as vs
from starfold.plans import jobs
from starfold.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.store_turning_points, rv.STORE_TURNING_POINTS_SQL),
    (jobs.complaint_words, rv.COMPLAINT_WORDS_SQL),
    (jobs.visitor_sessions, vs.VISITOR_SESSIONS_SQL),
])
def test_equals_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_a_visit_ends_after_more_than_the_gap(spark):
    # Made-up requests: exactly 30 minutes apart, then a microsecond more.
    start, gap = dt.datetime(2024, 4, 1, 23, 45), dt.timedelta(minutes=30)
    times = [start, start + gap, start + 2 * gap, start + 3 * gap + dt.timedelta(microseconds=1)]
    log = spark.createDataFrame(
        [(i, t, c, "GET", "/api/stores/7") for c in ("a", None) for i, t in enumerate(times, 9 * (c is None))],
        "request_id long, ts timestamp_ntz, client string, method string, path string")
    stores = spark.createDataFrame([(7,)], "id long")
    got = {tuple(r) for r in vs.visitor_sessions(stores, log).collect()}
    assert got == {row for c in ("a", None) for row in (
        (c, times[0], times[2], 3, 0, 1, 0), (c, times[3], times[3], 1, 0, 1, 0))}


def test_equal_splits_give_the_earliest_day(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    ratings = spark.createDataFrame(
        [(1, 1, day[0]), (1, 3, day[1]), (1, 5, day[2]), (2, 4, day[0]), (2, 4, day[1]), (3, 1, day[0])],
        "store_id long, rating int, created_at timestamp_ntz")
    stores = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    got = rv.store_turning_points(Tables(users=None, stores=stores, ratings=ratings)).collect()
    assert [tuple(r) for r in got] == [(1, "a", day[1].date(), 1, 1.0, 2, 4.0)]
