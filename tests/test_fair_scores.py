"""Fair store scores against the direct solution of the same least squares."""

import numpy as np
import pytest

from starfold.operators.fair_scores import fair_store_scores
from starfold.sources.tables import Tables, load_tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_the_direct_solution(spark, scale):
    t = load_tables(spark, data_dir(scale))
    rows = [r for r in t.ratings.collect() if r["rating"] is not None]
    mean = np.mean([r["rating"] for r in rows])
    stores = {s: i for i, s in enumerate({r["store_id"] for r in rows})}
    users = {u: len(stores) + i for i, u in enumerate({r["user_id"] for r in rows})}
    left, right = 5.0 * np.eye(len(stores) + len(users)), np.zeros(len(stores) + len(users))
    for r in rows:
        both = [stores[r["store_id"]], users[r["user_id"]]]
        left[np.ix_(both, both)] += 1
        right[both] += r["rating"] - mean
    parts = np.linalg.solve(left, right)
    got = fair_store_scores(t).collect()
    assert len(got) == t.stores.count()
    for r in got:
        want = mean + (parts[stores[r["store_id"]]] if r["store_id"] in stores else 0)
        assert abs(r["fair_score"] - want) < 2e-5, r


def test_without_ratings(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    got = fair_store_scores(Tables(t.users, t.stores, t.ratings.limit(0))).collect()
    assert got and all(r[2:] == (0, 0.0, None) for r in map(tuple, got))
