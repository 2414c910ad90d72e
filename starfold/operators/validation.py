"""Request validation as table jobs: every request gets the full list of rules it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.text import is_valid_email, parse_star
from starfold.schemas import ROLES

# Characters a password must contain at least one of, besides an ASCII capital.
PASSWORD_SPECIALS = "!@#$%^&*"


def distinct_requests(requests: DataFrame, *keys: str) -> DataFrame:
    """One row per request: repeated deliveries share ``keys``, by default ``seq``, and are identical
    copies."""
    return requests.dropDuplicates(list(keys) or ["seq"])


def _rules(*pairs: tuple[str, Column]) -> Column:
    """``array<string>`` of the names of the failed rules, in the given order."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in pairs]))


def _length_outside(col: str, lo: int | None, hi: int) -> Column:
    n = F.length(F.col(col))
    bad = n > hi if lo is None else (n < lo) | (n > hi)
    return F.col(col).isNull() | bad


def user_rule_checks(name: str = "name", email: str = "email", password: str | None = "password",
                     address: str = "address", role: Column | None = None) -> Column:
    """Errors of a user record: name 20-60 characters, valid email, password 8-16 characters
    with an ASCII capital and one of !@#$%^&*, address at most 400, known role."""
    pairs = [("name_length", _length_outside(name, 20, 60)),
             ("email_invalid", ~is_valid_email(F.col(email)))]
    if password is not None:
        pw = F.col(password)
        weak = (pw.isNull() | (F.length(pw) < 8) | (F.length(pw) > 16)
                | ~F.coalesce(pw.rlike("[A-Z]"), F.lit(False))
                | ~F.coalesce(pw.rlike("[!@#$%^&*]"), F.lit(False)))
        pairs.append(("password_invalid", weak))
    pairs.append(("address_length", _length_outside(address, None, 400)))
    if role is not None:
        pairs.append(("role_invalid", role))
    return _rules(*pairs)


def with_signup_errors(reqs: DataFrame) -> DataFrame:
    """Add ``errors`` to account requests: every failed rule in order (empty if valid).
    An administrator's request may name a role, which must be one of the three roles."""
    bad_role = ((F.col("via") == "admin") & F.col("role").isNotNull()
                & ~F.col("role").isin(*ROLES))
    return reqs.withColumn("errors", user_rule_checks(role=F.coalesce(bad_role, F.lit(False))))


def validate_signups(signups: DataFrame) -> DataFrame:
    """Per distinct account request: its failed rules (see ``with_signup_errors``)."""
    return with_signup_errors(distinct_requests(signups)).select("seq", "errors")


VALIDATE_SIGNUPS_SQL = r"""
SELECT seq, list_filter([
    CASE WHEN name IS NULL OR length(name) < 20 OR length(name) > 60 THEN 'name_length' END,
    CASE WHEN email IS NULL OR NOT regexp_full_match(email,
      '[\p{L}0-9._%+''\-]{1,64}@([A-Za-z0-9]([A-Za-z0-9\-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}')
      OR starts_with(email, '.') OR contains(email, '..') OR contains(email, '.@')
      THEN 'email_invalid' END,
    CASE WHEN password IS NULL OR length(password) < 8 OR length(password) > 16
      OR NOT regexp_matches(password, '[A-Z]') OR NOT regexp_matches(password, '[!@#$%^&*]')
      THEN 'password_invalid' END,
    CASE WHEN address IS NULL OR length(address) > 400 THEN 'address_length' END,
    CASE WHEN via = 'admin' AND role IS NOT NULL
      AND role NOT IN ('system_admin', 'normal_user', 'store_owner') THEN 'role_invalid' END
  ], lambda x: x IS NOT NULL) AS errors
FROM (SELECT DISTINCT * FROM signups)
"""


def store_rule_checks() -> Column:
    """Errors of a store record: name present, not empty, at most 255; valid email; address
    at most 400."""
    name = F.col("name")
    return _rules(
        ("name_invalid", name.isNull() | (F.length(name) == 0) | (F.length(name) > 255)),
        ("email_invalid", ~is_valid_email(F.col("email"))),
        ("address_length", _length_outside("address", None, 400)),
    )


def validate_store_requests(store_requests: DataFrame) -> DataFrame:
    """Per distinct store creation request: every failed store rule, in order."""
    return distinct_requests(store_requests).select("seq", store_rule_checks().alias("errors"))


VALIDATE_STORE_REQUESTS_SQL = r"""
SELECT seq, list_filter([
    CASE WHEN name IS NULL OR length(name) = 0 OR length(name) > 255 THEN 'name_invalid' END,
    CASE WHEN email IS NULL OR NOT regexp_full_match(email,
      '[\p{L}0-9._%+''\-]{1,64}@([A-Za-z0-9]([A-Za-z0-9\-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}')
      OR starts_with(email, '.') OR contains(email, '..') OR contains(email, '.@')
      THEN 'email_invalid' END,
    CASE WHEN address IS NULL OR length(address) > 400 THEN 'address_length' END
  ], lambda x: x IS NOT NULL) AS errors
FROM (SELECT DISTINCT * FROM store_requests)
"""


def validate_rating_changes(changes: DataFrame) -> DataFrame:
    """Per distinct submit or edit: whether the raw star text is valid and its value."""
    # Copies of a request are identical, so filtering first loses nothing and reaches the scan.
    reqs = distinct_requests(changes.filter(F.col("action").isin("submit", "edit")))
    value = parse_star(F.col("rating"))
    return reqs.select("seq", value.isNotNull().alias("valid"), value.alias("rating_value"))


VALIDATE_RATING_CHANGES_SQL = """
SELECT seq, coalesce(regexp_full_match(rating, '\\+?0*[1-5]'), false) AS valid,
       CASE WHEN regexp_full_match(rating, '\\+?0*[1-5]') THEN CAST(right(rating, 1) AS INT) END
         AS rating_value
FROM (SELECT DISTINCT * FROM rating_changes) WHERE action IN ('submit', 'edit')
"""
