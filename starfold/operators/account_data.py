"""Everything the service holds under a user's account, as people may ask for by law.

Entries of all tables go through one shuffle on the user's id together, so the tables are not joined
with each other. Requests without a user, most of the request log, are left out before it. Only a
user's own entries make a row longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.sources.tables import Tables

STORE_FIELDS = ("id", "name", "email", "address", "created_at", "updated_at")
RATING_FIELDS = ("id", "store_id", "store_name", "rating", "comment", "created_at", "updated_at")
RATING_REQUEST_FIELDS = ("seq", "ts", "received_at", "action", "rating_id", "store_id", "rating", "comment")
PROFILE_REQUEST_FIELDS = ("seq", "ts", "mode", "name", "address")
HTTP_REQUEST_FIELDS = ("request_id", "ts", "client", "method", "path", "user_agent")


def _entries(df: DataFrame, owner: str, fields: tuple[str, ...], name: str, user_id: int | None) -> DataFrame:
    """The rows of ``df`` that belong to a user (to ``user_id`` if given), each as one struct."""
    mine = F.col(owner).isNotNull() if user_id is None else F.col(owner) == F.lit(user_id)
    return df.filter(mine).select(F.col(owner).alias("user_id"), F.struct(*fields).alias(name))


def user_data_export(t: Tables, rating_changes: DataFrame, profile_changes: DataFrame,
                     request_log: DataFrame, user_id: int | None = None) -> DataFrame:
    """Per user, or for one: the profile and the lists ``stores``, ``ratings``, ``rating_requests``,
    ``profile_requests`` and ``http_requests``, each complete and sorted by its first field.

    Requests delivered twice are one entry. Ratings of a store that is gone have no store name. Lists
    without entries are empty, never null. Entries under ids that no user has are left out.
    """
    names = t.stores.groupBy(F.col("id").alias("store_id")).agg(F.min("name").alias("store_name"))
    rated = t.ratings.join(names, "store_id", "left")
    lists = {
        "stores": _entries(t.stores, "owner_id", STORE_FIELDS, "stores", user_id),
        "ratings": _entries(rated, "user_id", RATING_FIELDS, "ratings", user_id),
        "rating_requests": _entries(
            rating_changes, "user_id", RATING_REQUEST_FIELDS, "rating_requests", user_id),
        "profile_requests": _entries(
            profile_changes, "user_id", PROFILE_REQUEST_FIELDS, "profile_requests", user_id),
        "http_requests": _entries(request_log, "user_id", HTTP_REQUEST_FIELDS, "http_requests", user_id),
    }
    together, *others = lists.values()
    for other in others:
        together = together.unionByName(other, allowMissingColumns=True)
    # A request delivered again is equal in all fields, so a set of requests holds it once.
    held = together.groupBy("user_id").agg(*[
        F.array_sort((F.collect_set if name.endswith("requests") else F.collect_list)(name)).alias(name)
        for name in lists])
    users = t.users if user_id is None else t.users.filter(F.col("id") == F.lit(user_id))
    profile = users.select(F.col("id").alias("user_id"), "name", "email", "address", "role", "created_at",
                           "updated_at")
    return profile.join(held, "user_id", "left").select(
        *profile.columns, *[F.coalesce(name, F.array()).alias(name) for name in lists])


USER_DATA_EXPORT_SQL = """
WITH s AS (
  SELECT owner_id AS u, list({id: id, name: name, email: email, address: address,
    created_at: created_at, updated_at: updated_at} ORDER BY id) AS l FROM stores GROUP BY 1
), r AS (
  SELECT r.user_id AS u, list({id: r.id, store_id: r.store_id, store_name: s.name, rating: r.rating,
    comment: r.comment, created_at: r.created_at, updated_at: r.updated_at} ORDER BY r.id) AS l
  FROM ratings r LEFT JOIN stores s ON s.id = r.store_id GROUP BY 1
), c AS (
  SELECT user_id AS u, list({seq: seq, ts: ts, received_at: received_at, action: action,
    rating_id: rating_id, store_id: store_id, rating: rating, comment: comment} ORDER BY seq) AS l
  FROM (SELECT DISTINCT ON (seq) * FROM rating_changes) GROUP BY 1
), p AS (
  SELECT user_id AS u, list({seq: seq, ts: ts, mode: mode, name: name, address: address} ORDER BY seq) AS l
  FROM (SELECT DISTINCT ON (seq) * FROM profile_changes) GROUP BY 1
), h AS (
  SELECT user_id AS u, list({request_id: request_id, ts: ts, client: client, method: method, path: path,
    user_agent: user_agent} ORDER BY request_id) AS l
  FROM (SELECT DISTINCT ON (request_id) * FROM request_log) GROUP BY 1
)
SELECT id AS user_id, name, email, address, role, created_at, updated_at,
       coalesce(s.l, []) AS stores, coalesce(r.l, []) AS ratings, coalesce(c.l, []) AS rating_requests,
       coalesce(p.l, []) AS profile_requests, coalesce(h.l, []) AS http_requests
FROM users LEFT JOIN s ON s.u = id LEFT JOIN r ON r.u = id LEFT JOIN c ON c.u = id
  LEFT JOIN p ON p.u = id LEFT JOIN h ON h.u = id
"""
