"""Quality rules as a ledger: every rule is evaluated once per document, its verdict kept as one
bit and its measurement as a column. Policies are bit masks over the ledger, so a new policy
version, or the effect of dropping one rule, never touches a text again.

Null text counts as empty. Rows are judged one by one, so repeated rows and repeated or null ids
each get their own verdict, and an empty table gives an empty ledger. Nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.words import SPACE_GAP, split_words

WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """One rule: its bit in the ledger, its name and the condition that fails a document."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule(5, "capitals", "10 * n_capitals > 3 * word_chars"),
)
BASE_RULES = ("too_few_words", "repeated_passages")


def policy(*names: str) -> int:
    """The bit mask of the named rules; all rules when none is named."""
    known = {r.name: r.mask for r in RULES}
    return sum(known[n] for n in (names or known))


# Published policy versions; a version never changes once documents were filtered by it.
POLICIES = {"v1": policy(*BASE_RULES), "v2": policy()}
CURRENT = "v2"


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Turn ``words`` into one hash for each run of eight words, by doubling: 2, 4, then 8 words.

    Each doubling is a column of its own, so that it is computed once though used twice.
    """
    df = df.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        df = df.withColumn("words", F.zip_with(
            "words", F.slice("words", F.lit(step + 1), F.size("words")),
            lambda a, b: F.xxhash64(a, b)))
    return df.withColumn("words", F.slice(
        "words", F.lit(1), F.greatest(F.size("words") - F.lit(WINDOW - 1), F.lit(0))))


def _same_window(a: Column, b: Column) -> Column:
    return F.coalesce(a["h"] == b["h"], F.lit(False))


def _covered(starts: Column) -> Column:
    """How many words the eight-word windows at the ascending ``starts`` cover together."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            (s + F.lit(WINDOW)).alias("end"),
            (acc["total"] + F.lit(WINDOW) - F.greatest(F.lit(0), acc["end"] - s)).alias("total")),
        lambda acc: acc["total"])


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the whole input row), the measurements and ``failures`` (one bit per rule).

    Words are runs of non-space characters. ``n_repeat_words`` counts the words inside
    eight-word windows that occur at least twice in the document; ``n_dup_lines`` the lines
    holding a word that equal an earlier line.
    """
    raw = docs.select(F.struct("*").alias("doc"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = raw.select(
        "doc", "text", split_words(F.col("text"), SPACE_GAP).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = _with_window_hashes(split.select(
        "doc", "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )).withColumnRenamed("words", "windows")
    # Only documents in which some window repeats need their windows sorted.
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = hashed.withColumn("windows", F.when(some_repeat, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeats = F.filter("windows", lambda w, i: _same_window(w, F.get("windows", i + F.lit(1)))
                       | _same_window(w, F.get("windows", i - F.lit(1))))
    starts = F.sort_array(F.transform(repeats, lambda w: w["i"]))
    measured = ranked.withColumn(
        "n_repeat_words", F.coalesce(_covered(starts), F.lit(0)).cast("bigint")).drop("windows")
    bits = [F.when(F.expr(r.fails), F.lit(r.mask)).otherwise(F.lit(0)) for r in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(mask: int, failures: str = "failures") -> Column:
    """Whether a document of the ledger passes the policy ``mask``."""
    return F.col(failures).bitwiseAND(F.lit(mask)) == 0


def keep_passing(docs: DataFrame, version: str = CURRENT, text: str = "text") -> DataFrame:
    """The documents that pass a policy version, with their own columns only."""
    # A filter that needs the partition's number stays above the ledger. Otherwise the optimizer
    # would push it below and repeat every measurement wherever a rule mentions it.
    judged = rule_ledger(docs, text).withColumn("partition", F.spark_partition_id())
    return judged.filter(passes(POLICIES[version]) & (F.col("partition") >= 0)).select("doc.*")


def ablations(ledger: DataFrame, mask: int) -> DataFrame:
    """For each rule of a policy: documents it fails, and documents only it fails.

    The second figure is what dropping the rule would bring back. One pass, partial counts.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    rules = [r for r in RULES if r.mask & mask]
    counts = ledger.agg(*[
        F.struct(F.lit(r.name).alias("rule"),
                 F.count_if(failed.bitwiseAND(F.lit(r.mask)) != 0).alias("failed"),
                 F.count_if(failed == r.mask).alias("failed_alone")).alias(r.name)
        for r in rules])
    return counts.select(F.inline(F.array(*[F.col(r.name) for r in rules])))
