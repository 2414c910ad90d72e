"""Boundary cases on small rows built here (names, emails and addresses are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfold.functions.measures import round_ratio
from starfold.functions.text import is_valid_email, matches_term, parse_star
from starfold.operators import listings as ls
from starfold.operators import platform as pf
from starfold.operators import store_analytics as sa
from starfold.operators import user_analytics as ua
from starfold.sources.tables import Tables

AS_OF = dt.datetime(2024, 4, 1)
USERS = "id long, name string, email string, address string, role string, created_at timestamp_ntz, updated_at timestamp_ntz"
STORES = "id long, name string, email string, address string, owner_id long, created_at timestamp_ntz, updated_at timestamp_ntz"
RATINGS = "id long, user_id long, store_id long, rating int, comment string, created_at timestamp_ntz, updated_at timestamp_ntz"


def tables(spark, users=(), stores=(), ratings=()):
    return Tables(spark.createDataFrame(list(users), USERS), spark.createDataFrame(list(stores), STORES),
                  spark.createDataFrame(list(ratings), RATINGS))


def user(i, role="normal_user"):
    return (i, f"Made Up Person Number {i:04d}", f"u{i}@example.com", "1 Road", role, AS_OF, AS_OF)


def store(i, name="Corner Market", address="2 Road"):
    return (i, name, f"s{i}@example.com", address, None, AS_OF, AS_OF)


def rating(i, u, s, r, when=AS_OF - dt.timedelta(hours=1)):
    return (i, u, s, r, None, when, when)


def test_round_half_away_on_exact_fraction(spark):
    df = spark.createDataFrame([(23, 20, 1), (23 * 100, 40, 0), (-3, 8, 2), (5, 4, 1), (1, 3, 2)],
                               "n long, d long, p int")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1)).collect()][:1]
    assert got == [1.2]
    assert df.select(round_ratio(F.col("n"), F.col("d"), 0)).collect()[1][0] == 58.0
    assert df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()[2][0] == -0.38
    assert df.select(round_ratio(F.col("n"), F.col("d"), 1)).collect()[3][0] == 1.3
    assert df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()[4][0] == 0.33


def test_very_long_emails_get_a_verdict(spark):
    # Made-up addresses of 10 MB, far beyond what a mail server takes.
    labels = "ab." * 3_300_000
    emails = [f"a@{labels}com", f"a@{labels}c", f"a@{'a-' * 5_000_000}b.com", "a" * 10_000_000 + "@b.com"]
    df = spark.createDataFrame(list(enumerate(emails)), "i int, email string")
    got = {r["i"]: r["ok"] for r in df.select("i", is_valid_email("email").alias("ok")).collect()}
    assert got == {0: True, 1: False, 2: True, 3: False}


@pytest.mark.parametrize("n,label", [(4, "low"), (5, "medium"), (9, "medium"), (10, "high")])
def test_confidence_thresholds(spark, n, label):
    t = tables(spark, [user(i) for i in range(1, n + 1)], [store(1)],
               [rating(i, i, 1, 4) for i in range(1, n + 1)])
    assert sa.store_scorecard(t, AS_OF).first()["rating_confidence"] == label


def test_growth_trend_last_minus_first_day(spark):
    def day(d):
        return AS_OF - dt.timedelta(days=d)

    rows = [rating(1, 1, 1, 5, day(3)), rating(2, 2, 1, 4, day(3)), rating(3, 3, 1, 1, day(2)),
            rating(4, 4, 1, 3, day(1))]
    t = tables(spark, [user(i) for i in range(1, 5)], [store(1)], rows)
    assert sa.store_scorecard(t, AS_OF).first()["growth_trend"] == -1.5


def test_trend_window_is_inclusive_without_upper_bound(spark):
    edge = AS_OF - dt.timedelta(days=30)
    rows = [rating(1, 1, 1, 5, edge), rating(2, 2, 1, 4, edge - dt.timedelta(seconds=1)),
            rating(3, 3, 1, 3, AS_OF + dt.timedelta(hours=2)), rating(4, 4, 1, 2, None)]
    t = tables(spark, [user(i) for i in range(1, 5)], [store(1)], rows)
    got = sorted(r["daily_ratings"] for r in sa.store_daily_trend(t, AS_OF, 30).collect())
    assert got == [1, 1]


@pytest.mark.parametrize("pos,neg,style", [(7, 3, "generous"), (6, 3, "critical"), (6, 2, "balanced")])
def test_rating_style_shares(spark, pos, neg, style):
    stars = [5] * pos + [1] * neg + [3] * (10 - pos - neg)
    t = tables(spark, [user(1)], [store(i) for i in range(1, 11)],
               [rating(i, 1, i, r) for i, r in enumerate(stars, start=1)])
    assert ua.user_insights(t).first()["rating_style"] == style


def test_unrated_user_and_store_defaults(spark):
    t = tables(spark, [user(1)], [store(1)], [])
    stats = ua.user_rating_stats(t).first()
    assert (stats["total_ratings"], stats["average_rating"], stats["min_rating"]) == (0, 0.0, None)
    ins = ua.user_insights(t).first()
    assert (ins["min_rating"], ins["rating_style"]) == (0, "new")
    assert ua.user_preferences(t).first()["average_rating"] == 3.5
    st = sa.store_statistics(t).first()
    assert (st["average_rating"], st["min_rating"], st["max_rating"]) == (0.0, 0, 0)
    perf = pf.store_performance(t).first()
    assert (perf["avg_rating"], perf["min_rating"], perf["total_ratings"]) == (None, None, 0)


@pytest.mark.parametrize("n,label", [(50, "critical"), (51, "warning"), (100, "warning"), (101, "good")])
def test_health_labels(spark, n, label):
    t = tables(spark, [user(i) for i in range(1, n + 1)], [store(1)], [rating(1, 1, 1, 5)])
    assert pf.system_health(t).first()["user_health"] == label


def test_health_is_critical_when_a_table_is_empty(spark):
    t = tables(spark, [user(i) for i in range(1, 102)], [store(i) for i in range(1, 22)], [])
    assert tuple(pf.system_health(t).first()) == ("critical", "critical", "critical")


@pytest.mark.parametrize("term", ["MARK", "m_rk", "%", "", "corner\\ market"])
def test_search_wildcards(spark, term):
    df = spark.createDataFrame([("Corner Market",), ("Bakery",), (None,)], "name string")
    got = [r[0] for r in df.filter(matches_term(["name"], term)).collect()]
    assert "Corner Market" in got
    if term not in ("%", ""):
        assert got == ["Corner Market"]


def test_search_escape_makes_wildcard_literal(spark):
    df = spark.createDataFrame([("100% Fresh",), ("100 Fresh",)], "name string")
    assert [r[0] for r in df.filter(matches_term(["name"], "100\\%")).collect()] == ["100% Fresh"]


def test_pages_are_disjoint_and_complete(spark):
    t = tables(spark, stores=[store(i, name=f"Shop {i % 7}") for i in range(1, 42)])
    pages = [ls.paginate_stores(t, page=p, limit=20).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 1, 0]
    ids = [r["id"] for p in pages for r in p]
    assert sorted(ids) == list(range(1, 42))
    assert {r["total_pages"] for p in pages for r in p} == {3}
    with pytest.raises(ValueError):
        ls.paginate_stores(t, page=0)


def test_name_length_and_star_rules(spark):
    from starfold.operators.validation import user_rule_checks
    names = ["x" * 19, "x" * 20, "x" * 60, "x" * 61]
    df = spark.createDataFrame([(n, "a@example.com", "Passw0rd!", "addr") for n in names],
                               "name string, email string, password string, address string")
    got = [("name_length" in r[0]) for r in df.select(user_rule_checks()).collect()]
    assert got == [True, False, False, True]
    texts = spark.createDataFrame([("0",), ("1",), ("5",), ("6",), ("4.5",), (None,), ("+3",),
                                   ("05",), (" 4",), ("-1",), ("2e0",), ("４",)], "r string")
    values = [r[0] for r in texts.select(parse_star(F.col("r"))).collect()]
    assert values == [None, 1, 5, None, None, None, 3, 5, None, None, None, None]


def test_email_rules(spark):
    ok = ["a.b@example.com", "o'neil@mail.example.org", "élève@example.fr"]
    bad = [".a@example.com", "a.@example.com", "a..b@example.com", "a@b", "a@@example.com",
           "a b@example.com", "a@example.c0m", "a@-example.com", None]
    df = spark.createDataFrame([(e,) for e in ok + bad], "email string")
    got = [r[0] for r in df.select(is_valid_email("email")).collect()]
    assert got == [True] * len(ok) + [False] * len(bad)


def test_numbering_within_keys_and_globally(spark):
    from starfold.operators.sequence import number_rows
    rows = [(i % 5, (i * 7) % 11, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, v long, id long").repartition(7)
    got = number_rows(df, [F.col("v").desc(), F.col("id").asc()], "pos", start=10, keys=["k"])
    want = {}
    for k in range(5):
        members = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: 10 + i for i, r in enumerate(members)})
    assert {r["id"]: r["pos"] for r in got.collect()} == want
    flat = number_rows(df, [F.col("id").asc()], "pos")
    assert sorted(r["pos"] for r in flat.collect()) == list(range(1, 201))


def test_pages_follow_each_other(spark):
    from starfold.operators import listings
    t = tables(spark, stores=[store(i, name=f"Shop {i % 7}") for i in range(1, 42)])
    pages = [listings.paginate_stores(t, page=p, limit=20).orderBy("position").collect()
             for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 1, 0]
    rows = [(r["name"], r["id"]) for p in pages for r in p]
    assert rows == sorted(rows)


def test_search_lowers_letters_one_by_one(spark):
    from starfold.operators import listings
    t = tables(spark, stores=[store(1, name="MİRK"), store(2, name="ΟΔΟΣ"), store(3, name="Mork")])
    def find(term):
        return {r["id"] for r in listings.search_stores(t, term).collect()}

    assert find("m_rk") == {1, 3} and find("οδοσ") == {2} and find("ΟΔΟΣ") == {2}
    assert find("mirk") == {1}
