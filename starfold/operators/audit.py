"""Constraint audit of a snapshot: one row per breaching row and rule.

Repetition rules are a ``count`` per key followed by a semi-join back, so a heavily repeated
value is counted with partial aggregation rather than gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.schemas import ROLES
from starfold.sources.tables import Tables


def _broken(df: DataFrame, table: str, **rules: Column) -> DataFrame:
    """Rows that break rules about a row's own values, once for each; all rules share one scan."""
    names = F.array_compact(F.array(*[
        F.when(F.coalesce(breach, F.lit(True)), F.lit(rule)) for rule, breach in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.explode(names).alias("rule"), F.col("id"))


def _repeated(df: DataFrame, table: str, rule: str, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` (all non-null) occur on more than one row."""
    non_null = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    dup = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return non_null.join(dup.select(*keys), keys, "left_semi").select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id"))


def _length_over(col: str, hi: int, lo: int | None = None) -> Column:
    n = F.length(F.col(col))
    return F.col(col).isNull() | (n > hi) | ((n < lo) if lo is not None else F.lit(False))


def own_rules(table: str) -> dict[str, Column]:
    """The rules about a row's own values: where each is broken. Null breaks a rule too."""
    if table == "users":
        return {"name_length": _length_over("name", 60, 20), "email_length": _length_over("email", 255),
                "address_length": _length_over("address", 400), "role_invalid": ~F.col("role").isin(*ROLES)}
    if table == "stores":
        return {"name_length": _length_over("name", 255), "email_length": _length_over("email", 255),
                "address_length": _length_over("address", 400)}
    return {"rating_range": ~F.col("rating").between(1, 5)}


def audit_constraints(t: Tables) -> DataFrame:
    """(table_name, rule, id) for every breach of the declared keys, uniqueness, lengths,
    allowed values and references; identical triples appear once."""
    u, s, r = t.users, t.stores, t.ratings
    user_ids = u.select(F.col("id").alias("_uid")).distinct()
    store_ids = s.select(F.col("id").alias("_sid")).distinct()
    parts = [
        _broken(u, "users", **own_rules("users")),
        _repeated(u, "users", "id_repeated", ["id"]),
        _repeated(u, "users", "email_repeated", ["email"]),
        _broken(s, "stores", **own_rules("stores")),
        _repeated(s, "stores", "id_repeated", ["id"]),
        _repeated(s, "stores", "email_repeated", ["email"]),
        s.filter(F.col("owner_id").isNotNull()).join(
            user_ids, F.col("owner_id") == F.col("_uid"), "left_anti").select(
            F.lit("stores").alias("table_name"), F.lit("owner_missing").alias("rule"), "id"),
        _broken(r, "ratings", **own_rules("ratings")),
        _repeated(r, "ratings", "id_repeated", ["id"]),
        _repeated(r, "ratings", "pair_repeated", ["user_id", "store_id"]),
        r.join(user_ids, F.col("user_id") == F.col("_uid"), "left_anti").select(
            F.lit("ratings").alias("table_name"), F.lit("user_missing").alias("rule"), "id"),
        r.join(store_ids, F.col("store_id") == F.col("_sid"), "left_anti").select(
            F.lit("ratings").alias("table_name"), F.lit("store_missing").alias("rule"), "id"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


AUDIT_SNAPSHOT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'id_repeated' AS rule, id FROM users
   WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'name_length', id FROM users
   WHERE name IS NULL OR length(name) < 20 OR length(name) > 60
  UNION ALL SELECT 'users', 'email_repeated', id FROM users
   WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'users', 'email_length', id FROM users WHERE email IS NULL OR length(email) > 255
  UNION ALL SELECT 'users', 'address_length', id FROM users WHERE address IS NULL OR length(address) > 400
  UNION ALL SELECT 'users', 'role_invalid', id FROM users
   WHERE role IS NULL OR role NOT IN ('system_admin', 'normal_user', 'store_owner')
  UNION ALL SELECT 'stores', 'id_repeated', id FROM stores
   WHERE id IN (SELECT id FROM stores GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'stores', 'name_length', id FROM stores WHERE name IS NULL OR length(name) > 255
  UNION ALL SELECT 'stores', 'email_repeated', id FROM stores
   WHERE email IN (SELECT email FROM stores GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'stores', 'email_length', id FROM stores WHERE email IS NULL OR length(email) > 255
  UNION ALL SELECT 'stores', 'address_length', id FROM stores WHERE address IS NULL OR length(address) > 400
  UNION ALL SELECT 'stores', 'owner_missing', id FROM stores
   WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings', 'id_repeated', id FROM ratings
   WHERE id IN (SELECT id FROM ratings GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'ratings', 'pair_repeated', r.id FROM ratings r
   JOIN (SELECT user_id, store_id FROM ratings GROUP BY 1, 2 HAVING count(*) > 1) d
     ON d.user_id = r.user_id AND d.store_id = r.store_id
  UNION ALL SELECT 'ratings', 'rating_range', id FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'ratings', 'user_missing', id FROM ratings
   WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'ratings', 'store_missing', id FROM ratings
   WHERE store_id IS NULL OR store_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL)
)
"""
