"""Searches, paged listings and lookups, for every key at once.

Numbered listings use ``number_rows`` (a distributed sort), so neither a whole listing nor a
hot user's or store's history is numbered in a single task. A page is a range of positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions.measures import mean_or, newest_first, top_k_per_key, with_one_row
from starfold.functions.text import matches_term
from starfold.operators.sequence import number_rows
from starfold.sources.tables import Tables

# Sort fields each listing accepts; anything else falls back to the listing's default.
STORE_SORTS = ("name", "address", "created_at")
ADMIN_STORE_SORTS = ("name", "email", "address", "created_at", "average_rating", "total_ratings")
USER_SORTS = ("name", "email", "address", "role", "created_at")
USER_RATING_SORTS = ("rating", "created_at", "store_name")
STORE_RATING_SORTS = ("rating", "created_at", "user_name")


def _rating_figures(t: Tables) -> DataFrame:
    agg = t.ratings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.sum("rating").alias("rating_sum")
    )
    return agg.select(
        "store_id", mean_or("rating_sum", "total_ratings", None).alias("_mean"), "total_ratings"
    )


def with_rating_figures(t: Tables, stores: DataFrame) -> DataFrame:
    """Add average_rating and total_ratings (0 and 0 when unrated) to rows keyed by ``id``."""
    figures = _rating_figures(t)
    return stores.join(figures, stores["id"] == figures["store_id"], "left").select(
        *[stores[c] for c in stores.columns],
        F.coalesce("_mean", F.lit(0.0)).alias("average_rating"),
        F.coalesce("total_ratings", F.lit(0)).cast("bigint").alias("total_ratings"),
    )


def order_by_field(field: str, direction: str, allowed: tuple[str, ...], default: str,
                   default_direction: str = "asc") -> list[Column]:
    """Allow-listed sort with any-case direction; unknown values fall back to the defaults.
    Strings sort in binary order; nulls sort last ascending and first descending; id breaks ties."""
    field = field if field in allowed else default
    direction = (direction or "").lower()
    direction = direction if direction in ("asc", "desc") else default_direction
    key = F.col(field).asc_nulls_last() if direction == "asc" else F.col(field).desc_nulls_first()
    return [key, F.col("id").asc()]


def search(df: DataFrame, term: str | None, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` matches ``%term%`` case-insensitively."""
    return df.filter(matches_term(columns, term))


def search_stores(t: Tables, term: str = "") -> DataFrame:
    """Stores whose name or address matches the term."""
    return search(t.stores, term, ["name", "address"]).select("id", "name", "address")


SEARCH_STORES_SQL = r"""
SELECT id, name, address FROM stores
WHERE lower(name) LIKE '%m_rk%' ESCAPE '\' OR lower(address) LIKE '%m_rk%' ESCAPE '\'
"""


def paginate(df: DataFrame, order: list[Column], page: int = 1, limit: int = 20) -> DataFrame:
    """One page of ``df`` in ``order`` with position, current_page, total_rows and total_pages.

    The order is numbered by the distributed ``number_rows`` and the page is a range of positions,
    so the first page and the millionth take the same work. total_rows is a one-row count.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    skip = (page - 1) * limit
    rows = number_rows(df, order).filter(F.col("position").between(skip + 1, skip + limit))
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return with_one_row(rows, total).withColumns({
        "current_page": F.lit(page).cast("int"),
        "total_pages": F.ceil(F.col("total_rows") / F.lit(limit)).cast("bigint"),
    })


def paginate_stores(t: Tables, sort_by: str = "name", sort_order: str = "asc",
                    page: int = 1, limit: int = 20) -> DataFrame:
    """A page of the store list, ordered by an allow-listed field, ties by id."""
    order = order_by_field(sort_by, sort_order, STORE_SORTS, "name")
    out = paginate(t.stores.select("id", "name", "address", "created_at"), order, page, limit)
    return out.select("position", "id", "name", "current_page", "total_rows", "total_pages")


PAGINATE_STORES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, id) AS position, id, name,
         3 AS current_page, count(*) OVER () AS total_rows,
         CAST(ceil(count(*) OVER () / 20.0) AS BIGINT) AS total_pages
  FROM stores) WHERE position BETWEEN 41 AND 60
"""


def list_stores(t: Tables, search_term: str = "", sort_by: str = "name",
                sort_order: str = "asc") -> DataFrame:
    """Public listing: matching stores, numbered in listing order, with mean and count."""
    matched = search(t.stores, search_term, ["name", "address"]).select(
        "id", "name", "address", "created_at"
    )
    numbered = number_rows(matched, order_by_field(sort_by, sort_order, STORE_SORTS, "name"))
    out = with_rating_figures(t, numbered)
    return out.select("position", "id", "name", "address", "created_at", "average_rating",
                      "total_ratings")


LIST_STORES_SQL = r"""
WITH m AS (
  SELECT id, name, address, created_at FROM stores
  WHERE lower(name) LIKE '%bakery%' ESCAPE '\' OR lower(address) LIKE '%bakery%' ESCAPE '\'
)
SELECT row_number() OVER (ORDER BY m.name ASC NULLS LAST, m.id) AS position, m.id, m.name, m.address,
       m.created_at, coalesce(a.s::DOUBLE / a.n, 0) AS average_rating, coalesce(a.n, 0) AS total_ratings
FROM m LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
  ON a.store_id = m.id
"""


def list_stores_admin(t: Tables, search_term: str = "", sort_by: str = "average_rating",
                      sort_order: str = "desc") -> DataFrame:
    """Administrators' listing: email and owner name too; sortable by the rating figures."""
    matched = search(t.stores, search_term, ["name", "email", "address"]).select(
        "id", "name", "email", "address", "owner_id", "created_at"
    )
    owners = t.users.select(F.col("id").alias("_owner"), F.col("name").alias("owner_name"))
    with_owner = matched.join(owners, matched["owner_id"] == owners["_owner"], "left").drop(
        "_owner"
    )
    figured = with_rating_figures(t, with_owner)
    order = order_by_field(sort_by, sort_order, ADMIN_STORE_SORTS, "name")
    numbered = number_rows(figured, order)
    return numbered.select("position", "id", "name", "email", "address", "owner_name",
                           "average_rating", "total_ratings")


LIST_STORES_ADMIN_SQL = r"""
WITH m AS (
  SELECT s.id, s.name, s.email, s.address, u.name AS owner_name,
         coalesce(a.s::DOUBLE / a.n, 0) AS average_rating, coalesce(a.n, 0) AS total_ratings
  FROM stores s
  LEFT JOIN users u ON u.id = s.owner_id
  LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a ON a.store_id = s.id
  WHERE lower(s.name) LIKE '%harbor%' ESCAPE '\' OR lower(s.email) LIKE '%harbor%' ESCAPE '\'
     OR lower(s.address) LIKE '%harbor%' ESCAPE '\'
)
SELECT row_number() OVER (ORDER BY average_rating DESC, id) AS position, * FROM m
"""


def list_users(t: Tables, search_term: str = "", role: str | None = None,
               sort_by: str = "name", sort_order: str = "asc") -> DataFrame:
    """Administrators' user listing: exact role filter, text search, allow-listed sort."""
    users = t.users if role is None else t.users.filter(F.col("role") == F.lit(role))
    matched = search(users, search_term, ["name", "email", "address"]).select(
        "id", "name", "email", "address", "role", "created_at"
    )
    numbered = number_rows(matched, order_by_field(sort_by, sort_order, USER_SORTS, "name"))
    return numbered.select("position", "id", "name", "email", "address", "role", "created_at")


LIST_USERS_SQL = """
SELECT row_number() OVER (ORDER BY email ASC NULLS LAST, id) AS position,
       id, name, email, address, role, created_at
FROM users WHERE role = 'store_owner'
"""


def user_profiles(t: Tables, user_id: int | None = None, email: str | None = None) -> DataFrame:
    """Users as the service shows them (no secrets), optionally by exact id or email."""
    out = t.users.select("id", "name", "email", "address", "role", "created_at", "updated_at")
    if user_id is not None:
        out = out.filter(F.col("id") == F.lit(user_id))
    if email is not None:
        out = out.filter(F.col("email") == F.lit(email))
    return out


USER_PROFILES_SQL = "SELECT id, name, email, address, role, created_at, updated_at FROM users"


def first_owned_store(t: Tables) -> DataFrame:
    """For each owner id, the store with the lowest id among the stores they own."""
    return (
        t.stores.filter(F.col("owner_id").isNotNull())
        .groupBy("owner_id")
        .agg(F.min_by(F.struct("id", "name", "email", "address"), F.col("id")).alias("store"))
        .select("owner_id", "store.*")
    )


def user_details(t: Tables, user_id: int | None = None) -> DataFrame:
    """Every user's profile and, for store owners, their lowest-id store's figures."""
    first = with_rating_figures(t, first_owned_store(t)).select(
        F.col("owner_id").alias("_owner"), F.col("id").alias("store_id"),
        F.col("name").alias("store_name"), F.col("email").alias("store_email"),
        F.col("address").alias("store_address"),
        F.col("average_rating").alias("store_average_rating"),
        F.col("total_ratings").alias("store_total_ratings"),
    )
    users = t.users.select("id", "name", "email", "address", "role", "created_at")
    cond = (users["id"] == first["_owner"]) & (users["role"] == F.lit("store_owner"))
    out = users.join(first, cond, "left").drop("_owner")
    return out if user_id is None else out.filter(F.col("id") == F.lit(user_id))


USER_DETAILS_SQL = """
WITH f AS (SELECT owner_id, min(id) AS sid FROM stores WHERE owner_id IS NOT NULL GROUP BY 1),
fs AS (
  SELECT f.owner_id, s.id, s.name, s.email, s.address,
         coalesce((SELECT avg(rating) FROM ratings r WHERE r.store_id = s.id), 0) AS m,
         (SELECT count(*) FROM ratings r WHERE r.store_id = s.id) AS n
  FROM f JOIN stores s ON s.id = f.sid
)
SELECT u.id, u.name, u.email, u.address, u.role, u.created_at, fs.id AS store_id,
       fs.name AS store_name, fs.email AS store_email, fs.address AS store_address,
       fs.m AS store_average_rating, fs.n AS store_total_ratings
FROM users u LEFT JOIN fs ON fs.owner_id = u.id AND u.role = 'store_owner'
"""


def store_details(t: Tables, store_id: int | None = None, viewer_id: int | None = None) -> DataFrame:
    """Every store's public figures; with a viewer, their own rating of it (lowest id if several)."""
    stores = with_rating_figures(t, t.stores.select("id", "name", "address", "created_at"))
    if viewer_id is not None:
        mine = (
            t.ratings.filter(F.col("user_id") == F.lit(viewer_id))
            .groupBy("store_id")
            .agg(F.min_by("rating", "id").alias("user_rating"))
        )
        stores = stores.join(mine, stores["id"] == mine["store_id"], "left").drop("store_id")
    else:
        stores = stores.withColumn("user_rating", F.lit(None).cast("int"))
    out = stores.select("id", "name", "address", "created_at", "average_rating", "total_ratings",
                        "user_rating")
    return out if store_id is None else out.filter(F.col("id") == F.lit(store_id))


STORE_DETAILS_SQL = """
SELECT s.id, s.name, s.address, s.created_at, coalesce(a.s::DOUBLE / a.n, 0) AS average_rating,
       coalesce(a.n, 0) AS total_ratings,
       (SELECT arg_min(rating, id) FROM ratings r WHERE r.store_id = s.id AND r.user_id = 4) AS user_rating
FROM stores s LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s FROM ratings GROUP BY 1) a
  ON a.store_id = s.id
"""


def scope_to_roles(t: Tables, df: DataFrame, roles: list[str], user_column: str = "user_id"
                   ) -> DataFrame:
    """Keep rows whose user exists and holds one of ``roles`` (exact match)."""
    allowed = t.users.filter(F.col("role").isin(*roles)).select(F.col("id").alias("_uid"))
    return df.join(allowed, df[user_column] == allowed["_uid"], "left_semi")


SCOPE_TO_ROLES_SQL = """
SELECT * FROM ratings WHERE user_id IN (SELECT id FROM users WHERE role IN ('store_owner', 'system_admin'))
"""


def _owners(t: Tables) -> DataFrame:
    return t.users.filter(F.col("role") == F.lit("store_owner")).select(
        F.col("id").alias("owner_id")
    ).distinct()


def owner_stores(t: Tables, owner_id: int | None = None) -> DataFrame:
    """For store owners, every store they own with mean, count and distinct customers."""
    owned = t.stores.join(_owners(t), "owner_id", "left_semi").select(
        "owner_id", "id", "name", "email", "address", "created_at"
    )
    pairs = t.ratings.groupBy("store_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    figures = pairs.groupBy("store_id").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("u")
    )
    out = owned.join(figures, owned["id"] == figures["store_id"], "left").select(
        "owner_id", "id", "name", "email", "address", "created_at",
        mean_or("s", "n", 0.0).alias("average_rating"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("total_ratings"),
        F.coalesce("u", F.lit(0)).cast("bigint").alias("unique_customers"),
    )
    return out if owner_id is None else out.filter(F.col("owner_id") == F.lit(owner_id))


OWNER_STORES_SQL = """
SELECT s.owner_id, s.id, s.name, s.email, s.address, s.created_at,
       coalesce(a.s::DOUBLE / a.n, 0) AS average_rating, coalesce(a.n, 0) AS total_ratings,
       coalesce(a.u, 0) AS unique_customers
FROM stores s
LEFT JOIN (SELECT store_id, count(*) n, sum(rating) s, count(DISTINCT user_id) u FROM ratings GROUP BY 1) a
  ON a.store_id = s.id
WHERE s.owner_id IN (SELECT id FROM users WHERE role = 'store_owner')
"""


def user_store_rating(t: Tables, pairs: DataFrame) -> DataFrame:
    """For each (user_id, store_id) pair, the current rating (lowest id if several) or nulls."""
    wanted = pairs.select("user_id", "store_id").distinct()
    current = t.ratings.join(wanted, ["user_id", "store_id"], "left_semi").groupBy(
        "user_id", "store_id").agg(
        F.min_by(F.struct(F.col("id").alias("rating_id"), "rating", "comment", "created_at",
                          "updated_at"), F.col("id")).alias("r")
    )
    return pairs.select("user_id", "store_id").join(current, ["user_id", "store_id"], "left").select(
        "user_id", "store_id", "r.rating_id", "r.rating", "r.comment", "r.created_at",
        "r.updated_at",
    )


USER_STORE_RATING_SQL = """
WITH p AS (SELECT DISTINCT user_id, store_id FROM rating_changes
           WHERE action = 'submit' AND store_id IS NOT NULL),
c AS (SELECT user_id, store_id, min(id) AS rid FROM ratings GROUP BY 1, 2)
SELECT p.user_id, p.store_id, r.id AS rating_id, r.rating, r.comment, r.created_at, r.updated_at
FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.store_id = p.store_id
LEFT JOIN ratings r ON r.id = c.rid
"""


def user_rating_history(t: Tables, user_id: int | None = None, detailed: bool = True) -> DataFrame:
    """Each user's ratings of known stores, numbered newest first within the user."""
    stores = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"),
                             F.col("address").alias("store_address"))
    ratings = t.ratings if user_id is None else t.ratings.filter(F.col("user_id") == user_id)
    rows = (ratings.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(stores.select("store_id"), "store_id", "left_semi"))
    numbered = number_rows(rows, newest_first(), keys=["user_id"]).join(stores, "store_id")
    cols = ["user_id", "position", "id", "rating", "comment", "created_at", "updated_at",
            "store_id", "store_name", "store_address"]
    if not detailed:
        cols = [c for c in cols if c not in ("id", "comment")]
    return numbered.select(*cols)


USER_RATING_HISTORY_SQL = """
SELECT r.user_id,
       row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC NULLS FIRST, r.id) AS position,
       r.id, r.rating, r.comment, r.created_at, r.updated_at, r.store_id, s.name AS store_name,
       s.address AS store_address
FROM ratings r JOIN stores s ON s.id = r.store_id WHERE r.user_id IN (SELECT id FROM users)
"""


def owner_store_ratings(t: Tables, owner_id: int | None = None,
                        store_id: int | None = None) -> DataFrame:
    """Ratings of store owners' stores with the rater's name and email, newest first per store."""
    owned = t.stores.join(_owners(t), "owner_id", "left_semi").select(
        "owner_id", F.col("id").alias("store_id")
    )
    if owner_id is not None:
        owned = owned.filter(F.col("owner_id") == owner_id)
    if store_id is not None:
        owned = owned.filter(F.col("store_id") == store_id)
    raters = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                            F.col("email").alias("user_email"))
    rows = t.ratings.select("id", "user_id", "store_id", "rating", "created_at").join(
        owned, "store_id").join(raters.select("user_id"), "user_id", "left_semi")
    numbered = number_rows(rows, newest_first(), keys=["store_id"]).join(raters, "user_id")
    return numbered.select("owner_id", "store_id", "position", "id", "rating", "created_at",
                           "user_name", "user_email")


OWNER_STORE_RATINGS_SQL = """
SELECT s.owner_id, r.store_id,
       row_number() OVER (PARTITION BY r.store_id ORDER BY r.created_at DESC NULLS FIRST, r.id) AS position,
       r.id, r.rating, r.created_at, u.name AS user_name, u.email AS user_email
FROM ratings r JOIN stores s ON s.id = r.store_id JOIN users u ON u.id = r.user_id
WHERE s.owner_id IN (SELECT id FROM users WHERE role = 'store_owner')
"""


def _page_per_key(rows: DataFrame, every: DataFrame, key: str, order: list[Column], page: int,
                  limit: int) -> DataFrame:
    """One page of each ``key``'s rows; the page counts cover all of its rows in ``every``."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    skip = (page - 1) * limit
    shown = number_rows(rows, order, keys=[key]).filter(
        F.col("position").between(skip + 1, skip + limit))
    totals = every.groupBy(key).agg(F.count(F.lit(1)).alias("total_ratings"))
    return shown.join(totals, key).withColumns({
        "current_page": F.lit(page).cast("int"),
        "total_pages": F.ceil(F.col("total_ratings") / F.lit(limit)).cast("bigint"),
    })


def user_ratings_page(t: Tables, sort_by: str = "created_at", sort_order: str = "desc",
                      page: int = 1, limit: int = 20, user_id: int | None = None) -> DataFrame:
    """One page of every user's ratings of known stores, or of one user's.

    Only the sort key travels through the numbering; names and addresses are joined to the page.
    """
    order = order_by_field(sort_by, sort_order, USER_RATING_SORTS, "created_at", "desc")
    ratings = t.ratings if user_id is None else t.ratings.filter(F.col("user_id") == user_id)
    stores = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"),
                             F.col("address").alias("store_address"))
    known = ratings.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        "user_id", "id", "rating", "created_at", "updated_at", "store_id")
    by_name = ["store_name"] if sort_by == "store_name" else []
    rows = known.join(stores.select("store_id", *by_name), "store_id")
    shown = _page_per_key(rows, ratings, "user_id", order, page, limit).drop("store_name")
    return shown.join(stores, "store_id").select(
        "user_id", "position", "id", "rating", "created_at", "updated_at", "store_id", "store_name",
        "store_address", "current_page", "total_ratings", "total_pages")


USER_RATINGS_PAGE_SQL = """
WITH n AS (SELECT user_id, count(*) AS total FROM ratings GROUP BY 1),
p AS (
  SELECT r.*, s.name AS store_name, s.address AS store_address,
         row_number() OVER (PARTITION BY r.user_id ORDER BY s.name ASC NULLS LAST, r.id) AS position
  FROM ratings r JOIN stores s ON s.id = r.store_id WHERE r.user_id IN (SELECT id FROM users)
)
SELECT p.user_id, position, p.id, rating, created_at, updated_at, store_id, store_name, store_address,
       2 AS current_page, total AS total_ratings, CAST(ceil(total / 20.0) AS BIGINT) AS total_pages
FROM p JOIN n ON n.user_id = p.user_id WHERE position BETWEEN 21 AND 40
"""


def store_ratings_page(t: Tables, sort_by: str = "created_at", sort_order: str = "desc",
                       page: int = 1, limit: int = 20, store_id: int | None = None) -> DataFrame:
    """One page of the ratings by known users of every owned store, or of one store's."""
    order = order_by_field(sort_by, sort_order, STORE_RATING_SORTS, "created_at", "desc")
    ratings = t.ratings if store_id is None else t.ratings.filter(F.col("store_id") == store_id)
    owned = t.stores.join(_owners(t), "owner_id", "left_semi").select(
        "owner_id", F.col("id").alias("store_id"))
    raters = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                            F.col("email").alias("user_email"))
    by_name = ["user_name"] if sort_by == "user_name" else []
    rows = ratings.select("store_id", "id", "rating", "created_at", "user_id").join(
        owned, "store_id").join(raters.select("user_id", *by_name), "user_id")
    shown = _page_per_key(rows, ratings, "store_id", order, page, limit).drop("user_name")
    return shown.join(raters, "user_id").select(
        "owner_id", "store_id", "position", "id", "rating", "created_at", "user_name", "user_email",
        "current_page", "total_ratings", "total_pages")


STORE_RATINGS_PAGE_SQL = """
WITH n AS (SELECT store_id, count(*) AS total FROM ratings GROUP BY 1),
p AS (
  SELECT s.owner_id, r.*, u.name AS user_name, u.email AS user_email,
         row_number() OVER (PARTITION BY r.store_id ORDER BY r.rating DESC NULLS FIRST, r.id) AS position
  FROM ratings r JOIN stores s ON s.id = r.store_id JOIN users u ON u.id = r.user_id
  WHERE s.owner_id IN (SELECT id FROM users WHERE role = 'store_owner')
)
SELECT owner_id, p.store_id, position, id, rating, created_at, user_name, user_email,
       2 AS current_page, total AS total_ratings, CAST(ceil(total / 20.0) AS BIGINT) AS total_pages
FROM p JOIN n ON n.store_id = p.store_id WHERE position BETWEEN 21 AND 40
"""


def recent_store_ratings(t: Tables, store_id: int | None = None, k: int = 50,
                         with_email: bool = False) -> DataFrame:
    """Each store's k newest ratings by known users, with the rater's name."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"))
    cands = (t.ratings.join(t.stores.select(F.col("id").alias("store_id")), "store_id", "left_semi")
             .join(users.select("user_id"), "user_id", "left_semi"))
    ranked = top_k_per_key(cands, ["store_id"], newest_first(), k)
    cols = ["store_id", F.col("rank").cast("int").alias("rank"), "id", "rating", "comment",
            "created_at", "user_name"] + (["user_email"] if with_email else [])
    out = ranked.join(users, "user_id").select(*cols)
    return out if store_id is None else out.filter(F.col("store_id") == F.lit(store_id))


RECENT_STORE_RATINGS_SQL = """
WITH c AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.store_id ORDER BY r.created_at DESC NULLS FIRST, r.id) rk
  FROM ratings r
  WHERE r.store_id IN (SELECT id FROM stores) AND r.user_id IN (SELECT id FROM users)
)
SELECT c.store_id, rk::INT AS rank, c.id, c.rating, c.comment, c.created_at, u.name AS user_name
FROM c JOIN users u ON u.id = c.user_id WHERE rk <= 50
"""


def recent_user_ratings(t: Tables, user_id: int | None = None, k: int = 5) -> DataFrame:
    """Each user's k newest ratings of known stores, as ``rating`` activity items."""
    stores = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    cands = (t.ratings.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
             .join(stores.select("store_id"), "store_id", "left_semi"))
    ranked = top_k_per_key(cands, ["user_id"], newest_first(), k)
    out = ranked.join(stores, "store_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), F.lit("rating").alias("type"),
        "rating", "created_at", "store_name",
    )
    return out if user_id is None else out.filter(F.col("user_id") == F.lit(user_id))


RECENT_USER_RATINGS_SQL = """
WITH c AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC NULLS FIRST, r.id) rk
  FROM ratings r
  WHERE r.store_id IN (SELECT id FROM stores) AND r.user_id IN (SELECT id FROM users)
)
SELECT c.user_id, rk::INT AS rank, 'rating' AS type, c.rating, c.created_at, s.name AS store_name
FROM c JOIN stores s ON s.id = c.store_id WHERE rk <= 5
"""


def rating_ledger(t: Tables) -> DataFrame:
    """Every rating of known users and stores with both names, numbered newest first."""
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    stores = t.stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"))
    rows = t.ratings.join(users.select("user_id"), "user_id", "left_semi").join(
        stores.select("store_id"), "store_id", "left_semi")
    numbered = number_rows(rows, newest_first()).join(users, "user_id").join(stores, "store_id")
    return numbered.select("position", "id", "rating", "comment", "user_id", "store_id",
                           "created_at", "user_name", "store_name")


RATING_LEDGER_SQL = """
SELECT row_number() OVER (ORDER BY r.created_at DESC NULLS FIRST, r.id) AS position, r.id, r.rating,
       r.comment, r.user_id, r.store_id, r.created_at, u.name AS user_name, s.name AS store_name
FROM ratings r JOIN users u ON u.id = r.user_id JOIN stores s ON s.id = r.store_id
"""
