"""Figures from the request log: what visitors look at, rate and search for.

Requests delivered twice share a request id and count once. They are filtered before copies are
removed, and figures are first summed per client, so a client or store behind a large share of all
requests is spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.measures import ratio
from starfold.functions.text import small_letters
from starfold.session import materialize

# Letters of a search term by which stores are looked up before the whole term is compared.
GRAM = 3
# Search terms up to this number are sent to the stores; beyond it, stores and terms are shuffled.
BROADCAST_TERMS = 100_000


def _route() -> Column:
    return F.substring_index("path", "?", 1)


def _is_view() -> Column:
    return (F.col("method") == "GET") & F.startswith(_route(), F.lit("/api/stores/"))


def _is_rating() -> Column:
    return (F.col("method") == "POST") & F.startswith(_route(), F.lit("/api/ratings/"))


def store_conversion(stores: DataFrame, request_log: DataFrame) -> DataFrame:
    """Each store's page views and visitors, and the visitors who rated it after their first view."""
    view, rate = _is_view(), _is_rating()
    requests = request_log.filter(view | rate).dropDuplicates(["request_id"]).select(
        "client", "ts", view.alias("view"), F.substring_index(_route(), "/", -1).alias("store"),
        F.size(F.split(_route(), "/")).alias("depth")).filter("depth = 4")
    visits = requests.groupBy("store", "client").agg(
        F.count_if("view").alias("views"),
        F.min(F.when(F.col("view"), F.col("ts"))).alias("first_view"),
        F.max(F.when(~F.col("view"), F.col("ts"))).alias("last_rating")).filter("views > 0")
    figures = visits.groupBy("store").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("last_rating") >= F.col("first_view")).alias("raters"))
    joined = stores.select(F.col("id").alias("store_id"), "name").join(
        figures, F.col("store_id").cast("string") == F.col("store"), "left")
    return joined.select("store_id", "name", *[F.coalesce(c, F.lit(0)).alias(c)
                                               for c in ("views", "visitors", "raters")],
                         ratio("raters", "visitors").alias("conversion"))


STORE_CONVERSION_SQL = """
WITH q AS (SELECT DISTINCT request_id, ts, client, method, split_part(path, '?', 1) AS route
           FROM request_log),
v AS (SELECT s.id, q.client, count(*) AS n, min(q.ts) AS first_view FROM q JOIN stores s
      ON q.method = 'GET' AND q.route = '/api/stores/' || s.id GROUP BY 1, 2),
r AS (SELECT s.id, q.client, max(q.ts) AS last_rating FROM q JOIN stores s
      ON q.method = 'POST' AND q.route = '/api/ratings/' || s.id GROUP BY 1, 2),
f AS (SELECT v.id, sum(n) AS views, count(*) AS visitors,
             count(*) FILTER (WHERE last_rating >= first_view) AS raters
      FROM v LEFT JOIN r ON r.id = v.id AND r.client = v.client GROUP BY 1)
SELECT s.id AS store_id, s.name, CAST(coalesce(views, 0) AS BIGINT) AS views,
       coalesce(visitors, 0) AS visitors, coalesce(raters, 0) AS raters,
       raters::DOUBLE / visitors AS conversion
FROM stores s LEFT JOIN f ON f.id = s.id
"""


def _search_value() -> Column:
    query = F.when(F.instr("path", "?") > 0, F.expr("substr(path, instr(path, '?') + 1)"))
    return F.regexp_extract(query, r"(?s)(?:^|&)search=([^&]*)", 1)


def _is_search() -> Column:
    return (F.col("method") == "GET") & (_route() == "/api/stores") & (_search_value() != "")


def decode_parameter(value: Column) -> Column:
    """A query parameter's text: ``+`` is a space and escapes are UTF-8 bytes. If one of the
    escapes cannot be decoded, all of them stay as written."""
    spaced = F.translate(value, "+", " ")
    decoded = F.try_url_decode(value)
    # Bytes that are no UTF-8 decode to the replacement character, which may also be meant.
    replaced = F.regexp_count(decoded, F.lit("�"))
    meant = F.regexp_count(value, F.lit("�|(?i:%EF%BF%BD)"))
    broken = value.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | (replaced != meant)
    return F.when(broken, spaced).otherwise(decoded)


def _patterns(terms: DataFrame) -> DataFrame:
    """Per term: the regular expression it stands for, and a run of its letters (``gram``), as long
    as possible up to ``GRAM``, that any match must hold."""
    signs = F.regexp_extract_all(small_letters("term"), F.lit(r"(?s)\\.|."), F.lit(0))
    literal = F.transform("signs", lambda s: F.when(~s.isin("%", "_"), F.right(s, F.lit(1))))
    regex = F.transform("signs", lambda s: F.when(s == "%", ".*").when(s == "_", ".").otherwise(
        F.concat(F.lit(r"\Q"), F.right(s, F.lit(1)), F.lit(r"\E"))))
    split = terms.withColumn("signs", signs).withColumn("letters", literal)
    grams = []
    for size in range(GRAM, 0, -1):
        # Joined by concat, a run with a wildcard in it is null.
        runs = F.transform("letters", lambda _, i: F.concat(
            *[F.get("letters", i + k) for k in range(size)]))
        grams.append(F.get(F.filter(runs, lambda r: r.isNotNull()), F.lit(0)))
    return split.select("term", F.concat(F.lit("(?s)"), F.array_join(regex, "")).alias("regex"),
                        F.coalesce(*grams, F.lit("")).alias("gram"))


def matching_stores(stores: DataFrame, terms: DataFrame) -> DataFrame:
    """For each ``term``, how many stores a search for it finds; terms that find none are absent.

    Stores are looked up by short runs of letters, so terms and stores are never all paired. The runs
    of all stores are many times as large as the stores and are never held in one place. ``terms`` is
    read several times and should be stored.
    """
    texts = stores.select("id", F.explode(F.array(
        small_letters("name"), small_letters("address"))).alias("body")).filter("body is not null")
    length = F.char_length("body")
    runs = [F.when(length >= size, F.transform(
        F.sequence(F.lit(1), F.greatest(length - (size - 1), F.lit(1))),
        lambda i: F.substring(F.col("body"), i, F.lit(size))))
        for size in range(1, GRAM + 1)]
    none = F.array().cast("array<string>")
    grams = F.array_distinct(F.concat(F.array(F.lit("")), *[F.coalesce(r, none) for r in runs]))
    places, patterns = texts.withColumn("gram", F.explode(grams)), _patterns(terms)
    if terms.count() <= BROADCAST_TERMS:
        patterns = F.broadcast(patterns)
    else:
        # Runs that no term asks for stay out of the shuffle.
        places = places.join(F.broadcast(patterns.select("gram").distinct()), "gram", "left_semi")
        patterns = patterns.hint("merge")
    found = places.join(patterns, "gram").filter(F.expr("body rlike regex"))
    return found.select("term", "id").distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("matching_stores"))


def search_demand(stores: DataFrame, request_log: DataFrame) -> DataFrame:
    """Every search term with its searches, its clients and the number of stores it finds."""
    searches = request_log.filter(_is_search()).dropDuplicates(["request_id"])
    by_client = searches.groupBy(decode_parameter(_search_value()).alias("term"), "client").agg(
        F.count(F.lit(1)).alias("n"))
    demand = materialize(by_client.groupBy("term").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("clients")), "search-terms")
    return demand.join(matching_stores(stores, demand.select("term")), "term", "left").select(
        "term", "searches", "clients",
        F.coalesce("matching_stores", F.lit(0)).alias("matching_stores"))


def visitor_sessions(stores: DataFrame, request_log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each client's visits: runs of requests that follow one another within ``gap``, with the number
    of requests and searches and of the different stores viewed and rated.

    Requests in one period as long as the gap always belong together, so they are summed by client
    and period first. Visits are runs of periods; a client behind a large share of all requests has
    no more rows there than there are periods. Requests without a time belong to no visit.
    """
    requests = request_log.dropDuplicates(["request_id"]).withColumn(
        "period", F.window("ts", gap)["start"])
    periods = requests.groupBy("client", "period").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_search()).alias("searches"))
    order = Window.partitionBy("client").orderBy("period")
    before = F.lag("last").over(order)
    begins = before.isNull() | (F.col("first") > before + F.expr(f"interval {gap}"))
    placed = periods.withColumn("begins", F.when(begins, F.col("first"))).withColumn(
        "started_at", F.last("begins", ignorenulls=True).over(order))
    visits = placed.groupBy("client", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("requests").alias("requests"),
        F.sum("searches").alias("searches"))
    # The same store in one period counts once before periods are put together.
    touched = requests.filter((_is_view() | _is_rating()) & (F.size(F.split(_route(), "/")) == 4)).groupBy(
        "client", "period", F.substring_index(_route(), "/", -1).alias("store")).agg(
            F.max(_is_view()).alias("viewed"), F.max(_is_rating()).alias("rated")).join(
                stores.select(F.col("id").cast("string").alias("store")).distinct(), "store").alias("t")
    seen = touched.join(placed.select("client", "period", "started_at").alias("p"), F.expr(
        "t.client <=> p.client and t.period = p.period")).groupBy(
            F.col("t.client").alias("client"), "started_at", "store").agg(
                F.max("viewed").alias("viewed"), F.max("rated").alias("rated")).groupBy(
                    "client", "started_at").agg(F.count_if("viewed").alias("viewed"),
                                                F.count_if("rated").alias("rated")).alias("s")
    return visits.alias("v").join(
        seen, F.expr("v.client <=> s.client and v.started_at = s.started_at"), "left").select(
            "v.client", "v.started_at", "ended_at", "requests", "searches",
            F.coalesce("viewed", F.lit(0)).alias("stores_viewed"),
            F.coalesce("rated", F.lit(0)).alias("stores_rated"))


VISITOR_SESSIONS_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) *, split_part(path, '?', 1) AS route FROM request_log),
b AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM q
      WINDOW w AS (PARTITION BY client ORDER BY ts, request_id)),
n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY client ORDER BY ts, request_id) AS visit FROM b)
SELECT n.client, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (WHERE method = 'GET' AND route = '/api/stores' AND
         regexp_extract(substr(path, length(route) + 2), '(?:^|&)search=([^&]*)', 1) <> '') AS searches,
       count(DISTINCT s.id) FILTER (WHERE method = 'GET' AND route LIKE '/api/stores/%') AS stores_viewed,
       count(DISTINCT s.id) FILTER (WHERE method = 'POST' AND route LIKE '/api/ratings/%') AS stores_rated
FROM n LEFT JOIN (SELECT DISTINCT id FROM stores) s
  ON n.route IN ('/api/stores/' || s.id, '/api/ratings/' || s.id)
GROUP BY n.client, visit
"""
