"""What changed a store's standing: the day its ratings turned, and the words of its complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.measures import count_if, ratio, top_k_per_key
from starfold.operators.store_analytics import negative
from starfold.sources.tables import Tables

WORD = r"[\p{L}\p{M}\p{N}]+"


def _whole(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def _exact_order(num: Column, den: Column) -> Column:
    """A value that orders fractions exactly while ``den`` is below 10^18: the whole part and two
    digits to the base 10^18."""
    digits = []
    for _ in range(3):
        rest = F.pmod(num, den)
        digits.append(_whole((num - rest) / den))
        num = _whole(rest * _whole(F.lit(10**18)))
    return F.struct(*[d.alias(f"digit{i}") for i, d in enumerate(digits)])


def store_turning_points(t: Tables) -> DataFrame:
    """Per store the day that splits its ratings into the two most different parts.

    Ratings are summed by day first, so a store's running totals have one row per day however many
    ratings it has. The split with the greatest n1 * n2 * (m1 - m2)^2 wins, the earliest of equals;
    it is compared as an exact fraction for stores of up to a billion ratings. Stores rated on one
    day only, or with equal means at every split, have no turning point.
    """
    daily = t.ratings.filter(F.col("created_at").isNotNull()).groupBy(
        "store_id", F.to_date("created_at").alias("date")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    store = Window.partitionBy("store_id")
    earlier = store.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "store_id", "date", F.sum("n").over(earlier).alias("n1"), F.sum("stars").over(earlier).alias("s1"),
        F.sum("n").over(store).alias("n"), F.sum("stars").over(store).alias("s"),
    ).filter("n1 is not null").withColumns({"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    apart = split.withColumn("apart", _whole(_whole(F.col("s1")) * _whole(F.col("n2"))
                                             - _whole(F.col("s2")) * _whole(F.col("n1"))))
    size = _exact_order(_whole(F.col("apart") * F.col("apart")),
                        _whole(_whole(F.col("n1")) * _whole(F.col("n2"))))
    best = apart.filter("apart <> 0").groupBy("store_id").agg(F.max_by(
        F.struct("date", "n1", "s1", "n2", "s2"), F.struct(size, -F.unix_date("date"))).alias("at"))
    return t.stores.select(F.col("id").alias("store_id"), "name").join(best, "store_id").select(
        "store_id", "name", "at.date", F.col("at.n1").alias("ratings_before"),
        ratio("at.s1", "at.n1").alias("average_before"), F.col("at.n2").alias("ratings_after"),
        ratio("at.s2", "at.n2").alias("average_after"))


STORE_TURNING_POINTS_SQL = """
WITH d AS (SELECT store_id, CAST(created_at AS DATE) AS date, count(*) AS n, sum(rating) AS s
           FROM ratings WHERE created_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.store_id, a.date,
             CAST(sum(b.n) FILTER (WHERE b.date < a.date) AS HUGEINT) AS n1,
             CAST(sum(b.s) FILTER (WHERE b.date < a.date) AS HUGEINT) AS s1,
             CAST(sum(b.n) FILTER (WHERE b.date >= a.date) AS HUGEINT) AS n2,
             CAST(sum(b.s) FILTER (WHERE b.date >= a.date) AS HUGEINT) AS s2
      FROM d a JOIN d b ON a.store_id = b.store_id GROUP BY 1, 2),
q AS (SELECT *, (s1 * n2 - s2 * n1) * (s1 * n2 - s2 * n1) AS num, n1 * n2 AS den
      FROM p WHERE n1 IS NOT NULL AND s1 * n2 <> s2 * n1)
SELECT s.id AS store_id, s.name, q.date, CAST(n1 AS BIGINT) AS ratings_before, s1 / n1 AS average_before,
       CAST(n2 AS BIGINT) AS ratings_after, s2 / n2 AS average_after
FROM stores s JOIN q ON q.store_id = s.id
WHERE NOT EXISTS (SELECT 1 FROM q o WHERE o.store_id = q.store_id AND (
  o.num * q.den > q.num * o.den OR (o.num * q.den = q.num * o.den AND o.date < q.date)))
"""


def complaint_words(t: Tables, k: int = 10) -> DataFrame:
    """Per store the ``k`` words that stand more often in its complaints (1 or 2 stars) than in its other
    reviews, by the difference of the two shares.

    A review is a rating whose comment has a word, and each word counts once in it. All shares of a
    store have the same two denominators, so whole numbers decide the order.
    """
    words = F.array_distinct(F.transform(
        F.regexp_extract_all("comment", F.lit(WORD), F.lit(0)), lambda w: F.lower(w)))
    reviews = t.ratings.select("store_id", F.coalesce(negative(), F.lit(False)).alias("bad"),
                               words.alias("words")).filter(F.size("words") > 0)
    totals = reviews.groupBy("store_id").agg(count_if(F.col("bad")).alias("all_bad"),
                                             count_if(~F.col("bad")).alias("all_others"))
    found = reviews.select("store_id", "bad", F.explode("words").alias("word")).groupBy(
        "store_id", "word").agg(count_if(F.col("bad")).alias("complaints"),
                                count_if(~F.col("bad")).alias("others")).filter("complaints > 0")
    lead = F.when(F.col("all_others") == 0, _whole(F.col("complaints"))).otherwise(_whole(
        _whole(F.col("complaints")) * _whole(F.col("all_others"))
        - _whole(F.col("others")) * _whole(F.col("all_bad"))))
    ahead = found.join(totals, "store_id").withColumn("lead", lead).filter("lead > 0")
    top = top_k_per_key(ahead, ["store_id"], [F.col("lead").desc(), F.col("complaints").desc(),
                                              F.col("word").asc()], k)
    return t.stores.select(F.col("id").alias("store_id")).join(top, "store_id").select(
        "store_id", F.col("rank").cast("int").alias("rank"), "word", "complaints", "others",
        (ratio("complaints", "all_bad") - F.coalesce(ratio("others", "all_others"), F.lit(0.0)))
        .alias("excess"))


COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS n, store_id, coalesce(rating <= 2, false) AS bad,
                  regexp_extract_all(comment, '[\p{L}\p{M}\p{N}]+') AS words FROM ratings),
v AS (SELECT * FROM r WHERE len(words) > 0),
a AS (SELECT store_id, count(*) FILTER (WHERE bad) AS c, count(*) FILTER (WHERE NOT bad) AS o
      FROM v GROUP BY 1),
w AS (SELECT DISTINCT n, store_id, bad, lower(unnest(words)) AS word FROM v),
f AS (SELECT w.store_id, word, count(*) FILTER (WHERE bad) AS complaints,
             count(*) FILTER (WHERE NOT bad) AS others FROM w GROUP BY 1, 2),
x AS (SELECT f.*, c, o, CASE WHEN o = 0 THEN complaints ELSE complaints * o - others * c END AS lead
      FROM f JOIN a ON a.store_id = f.store_id WHERE complaints > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY lead DESC, complaints DESC, word) AS rank
      FROM x WHERE lead > 0)
SELECT s.id AS store_id, CAST(rank AS INT) AS rank, word, complaints, others,
       complaints / c - coalesce(others / nullif(o, 0), 0) AS excess
FROM stores s JOIN k ON k.store_id = s.id WHERE rank <= 10
"""
