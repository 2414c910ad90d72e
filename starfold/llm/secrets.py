"""Secret scan: credentials in texts, told apart by how many owners hold the same value.

Candidates come from patterns; their places are found by cutting each text at its matches and
summing the lengths of the pieces. The values' hashes are then counted over the whole corpus by
distinct repositories and distinct owners. A value that many owners hold is a copied example; one
that a few hold looks live. Assignments, access keys and long hex strings are always reported.
Unlabelled random-looking strings are so common that they are reported only if they look live.

Null text holds nothing. Null owners and repositories count as one unknown owner. Rows of one
(id, text) count as one document; ids may be null. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.uneven import join_facts
from starfold.llm.words import running_end
from starfold.session import materialize

# A value held by more owners than this is a published example.
MAX_OWNERS = 2


@dataclass(frozen=True)
class Kind:
    """A sort of secret: ``pattern`` finds it; group ``value`` must reach ``least`` characters."""

    name: str
    pattern: str
    value: int
    least: int
    always: bool = True


BASE_KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
KINDS = BASE_KINDS + (
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Kind("prefixed", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-|npm_)[A-Za-z0-9_-]{16,}", 0, 1),
    Kind("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    # Upper case, lower case and a digit in one run: a random string rather than a word.
    Kind("random", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*[0-9])(?=[a-z0-9_]*[A-Z])(?=[A-Z0-9_]*[a-z])"
                   r"[A-Za-z0-9_]{24,}", 0, 24, always=False),
)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of ``kind`` in order: length of the text before each since the last, own
    length, hash of the value, and whether the value is long enough."""
    gaps = F.split(text, kind.pattern)
    whole = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    found = F.transform(F.arrays_zip(whole.alias("whole"), value.alias("value"),
                                     gaps.alias("gap")), lambda m, i: F.struct(
        F.lit(number).alias("kind"), i.alias("i"), F.char_length(m["gap"]).alias("gap"),
        F.char_length(m["whole"]).alias("length"), F.sha2(m["value"], 256).alias("value"),
        (F.char_length(m["value"]) >= kind.least).alias("valid")))
    # The piece after the last match has no match of its own.
    return F.when(text.rlike(kind.pattern), F.slice(found, F.lit(1), F.size(gaps) - 1))


def candidates(docs: DataFrame, doc_id: str, text: str, repository: Column, owner: Column,
               kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per match with its place, and one row without a kind per document."""
    body = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("doc"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(text), F.lit("")).alias("body"))
    matches = F.array(*[F.coalesce(_matches(F.col("body"), n, k), F.lit(None))
                        for n, k in enumerate(kinds)])
    rows = body.select("doc", "repository", "owner", F.explode_outer(
        F.flatten(F.filter(matches, lambda m: m.isNotNull()))).alias("m"))
    rows = rows.select("doc", "repository", "owner", "m.*")
    end = running_end(F.col("gap") + F.col("length"), ["doc", "repository", "owner", "kind"], "i")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).filter(
        F.col("kind").isNull() | F.col("valid")).drop("i", "gap", "length", "valid")


def ownership(found: DataFrame) -> DataFrame:
    """Per value hash: matches, distinct repositories and distinct owners over the corpus."""
    owned = found.filter("kind is not null").groupBy("value", "repository", "owner").agg(
        F.count(F.lit(1)).alias("n"))
    by_owner = owned.groupBy("value", "owner").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(
        F.sum("n").alias("n"), F.sum("repositories").alias("repositories"),
        F.count(F.lit(1)).alias("owners"))


def _with_ownership(found: DataFrame) -> DataFrame:
    """Add ``repositories``, ``owners`` and ``live`` to each match; the documents' own rows have none."""
    counts = materialize(ownership(found).withColumn(
        "live", F.col("owners") <= MAX_OWNERS), "secret-owners")
    return join_facts(found.filter("kind is not null"), counts, ["value"], "n").unionByName(
        found.filter("kind is null"), allowMissingColumns=True)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
         repository: Column | None = None, owner: Column | None = None,
         kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Per document: ``doc_id`` and ``secrets``, sorted structs of ``start``, ``rank`` (place of
    the kind in ``kinds``), ``end`` (exclusive), ``kind``, ``live``, and the numbers of distinct
    ``repositories`` and ``owners`` that hold the value."""
    found = materialize(candidates(
        docs, doc_id, text, repository if repository is not None else F.lit(""),
        owner if owner is not None else F.lit(""), kinds), "secrets")
    judged = _with_ownership(found)
    names = F.array(*[F.lit(k.name) for k in kinds])
    always = F.col("kind").isin([n for n, k in enumerate(kinds) if k.always])
    secret = F.when(always | F.col("live"), F.struct(
        "start", F.col("kind").alias("rank"), "end", F.get(names, F.col("kind")).alias("kind"),
        "live", "repositories", "owners"))
    return judged.groupBy("doc").agg(F.sort_array(F.collect_set(secret)).alias("secrets")).select(
        F.col("doc.id").alias(doc_id), "secrets")
