"""Search demand against searches term by term, paged histories, and repeatable loads."""

import datetime as dt
import re
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from starfold.functions.text import like_regex
from starfold.operators import imports as im
from starfold.operators import listings as ls
from starfold.operators import visits as vs
from starfold.plans import jobs
from starfold.sources.tables import Tables, load_tables, read_feed
from tests.conftest import data_dir

T0 = dt.datetime(2024, 4, 1)


def plain_term(path):
    """The decoded search parameter of a request path, or None."""
    route, _, query = path.partition("?")
    values = [p[7:] for p in query.split("&") if p.startswith("search=")]
    if route != "/api/stores" or not values or not values[0]:
        return None
    spaced = values[0].replace("+", " ")
    if re.search("%(?![0-9A-Fa-f]{2})", spaced):
        return spaced
    try:
        return unquote_to_bytes(spaced).decode()
    except UnicodeDecodeError:
        return spaced


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_demand_counts_every_term(spark, scale):
    root = data_dir(scale)
    want = {}
    for r in read_feed(spark, root, "request_log").distinct().filter("method = 'GET'").collect():
        if term := plain_term(r["path"]):
            want.setdefault(term, []).append(r["client"])
    got = {r["term"]: r for r in jobs.search_demand(spark, root).collect()}
    assert {t: (r["searches"], r["clients"]) for t, r in got.items()} == {
        t: (len(c), len({x for x in c if x is not None})) for t, c in want.items()}
    small = {"İ": "i", "Σ": "σ"}
    texts = [["".join(small.get(ch) or ch.lower() for ch in x or "") for x in (r["name"], r["address"])]
             for r in load_tables(spark, root).stores.select("name", "address").collect()]
    for term, row in got.items():
        pattern = re.compile(like_regex(term))
        assert row["matching_stores"] == sum(any(map(pattern.fullmatch, x)) for x in texts), term


@pytest.mark.parametrize("most", [vs.BROADCAST_TERMS, 0])
def test_search_demand_wildcards_and_escapes(spark, monkeypatch, most):
    monkeypatch.setattr(vs, "BROADCAST_TERMS", most)
    stores = spark.createDataFrame([(1, "50% Off", "A"), (2, "Ab", None), (3, "x_y", "Straße 5")],
                                   "id long, name string, address string")
    values = ["%25", "a_", "50%5C%25", "x%5C_y", "stra%C3%9Fe+5", "%FF", "b%", "zz", "%EF%BF%BD", "_"]
    log = spark.createDataFrame(
        [(i, T0, "c", "GET", f"/api/stores?page=2&search={v}&search=no") for i, v in enumerate(values)],
        "request_id long, ts timestamp_ntz, client string, method string, path string")
    got = {r["term"]: r["matching_stores"] for r in vs.search_demand(stores, log).collect()}
    assert got == {"%": 3, "a_": 2, "50\\%": 1, "x\\_y": 1, "straße 5": 1, "%FF": 1, "b%": 1, "zz": 0,
                   "�": 0, "_": 3}


@pytest.mark.parametrize("most", [vs.BROADCAST_TERMS, 0])
def test_search_terms_go_to_the_stores(spark, monkeypatch, scratch_dir, most):
    """The letter runs of all stores are never broadcast, however small the stores' file is."""
    monkeypatch.setattr(vs, "BROADCAST_TERMS", most)
    spark.range(50).selectExpr("id", "'Corner Market' name", "'Main Street' address").write.parquet(
        scratch_dir + "/stores")
    spark.range(5000).selectExpr("'market ' || id || repeat('x', 5000) term").write.parquet(scratch_dir + "/terms")
    plan = vs.matching_stores(spark.read.parquet(scratch_dir + "/stores"), spark.read.parquet(
        scratch_dir + "/terms"))._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [re.search(r"[A-Za-z]", line).start() if line.strip() else 0 for line in plan]
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(plan)) if depth[j] <= depth[i]), len(plan))
            assert not any("Generate explode" in x for x in plan[i:below])


@pytest.mark.parametrize("sort", ls.USER_RATING_SORTS)
@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_pages_of_one_user_hold_each_rating_once(spark, sort, direction):
    t = load_tables(spark, data_dir("sf0.001"))
    user = t.ratings.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    pages = [ls.user_ratings_page(t, sort, direction, page, 7, user["user_id"]).orderBy("position")
             .collect() for page in (1, 2)]
    rows = t.ratings.filter(F.col("user_id") == user["user_id"]).join(
        t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name")), "store_id")
    order = ls.order_by_field(sort, direction, ls.USER_RATING_SORTS, "created_at")
    want = [r["id"] for r in rows.orderBy(*order).limit(14).collect()]
    assert [r["id"] for page in pages for r in page] == want


def test_a_repeated_import_inserts_nothing(spark):
    # Made-up people, stores and lines.
    people = spark.createDataFrame([(1, "a@example.com"), (2, "b@example.com")], "id long, email string")
    shops = spark.createDataFrame([(7, "s@example.com")], "id long, email string")
    ratings = spark.createDataFrame([(5, 1, 7, 3, None, T0, T0)], load_tables(
        spark, data_dir("sf0.001")).ratings.schema)
    lines = spark.createDataFrame([
        (1, T0, "a@example.com", "s@example.com", "5", None),
        (2, T0, "b@example.com", "s@example.com", "9", None),
        (3, T0, "b@example.com", "s@example.com", "4", ""),
        (3, T0, "b@example.com", "s@example.com", "4", ""),
        (4, T0, "b@example.com", "s@example.com", "2", "late"),
        (5, T0, "B@example.com", "s@example.com", "2", None), (6, T0, None, None, None, None),
    ], "seq long, ts timestamp_ntz, user_email string, store_email string, rating string, comment string")
    t = Tables(users=people, stores=shops, ratings=ratings)
    judged = im.judge_lines(t, lines)
    assert [r["outcome"] for r in judged.orderBy("seq").collect()] == [
        "exists", "invalid", "inserted", "exists", "unknown", "unknown"]
    after = im.with_imported(t, judged)
    assert sorted((r["id"], r["user_id"], r["rating"], r["comment"]) for r in after.collect()) == [
        (5, 1, 3, None), (6, 2, 4, None)]
    again = im.judge_lines(Tables(users=people, stores=shops, ratings=after), lines)
    assert again.filter("outcome = 'inserted'").count() == 0


def test_lines_of_an_import_are_shuffled_once_by_pair(spark, scratch_dir):
    root = data_dir("sf0.001")
    t = load_tables(spark, root)
    lines = spark.range(10).selectExpr("id seq", "timestamp_ntz'2024-04-01' ts", "'a' user_email", "'b' store_email",
                                       "'5' rating", "'' comment")
    lines.write.parquet(scratch_dir + "/lines")
    plan = im.judge_lines(t, spark.read.parquet(scratch_dir + "/lines"))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[seq", plan)) == 1
