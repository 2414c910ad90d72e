"""Ready-to-run corpus jobs: each takes a SparkSession and the folder holding the corpus tables
(``documents``, ``benchmark``, ``pages``) and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import byte_bpe as bb
from starfold.llm import decontamination as dc
from starfold.llm import html_text as ht
from starfold.llm import jaccard_join as jj
from starfold.llm import licenses as lc
from starfold.llm import line_dedup as ld
from starfold.llm import minhash_dedup as md
from starfold.llm import quality_rules as qr
from starfold.llm import ranked_search as rk
from starfold.llm import secrets as sc
from starfold.llm import spelling as sp
from starfold.llm import token_counts as tc
from starfold.llm import token_files as tf
from starfold.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table with the columns it was written with."""
    return spark.read.parquet(table_path(root, name))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in passages of the evaluation set, and whose they are."""
    found = dc.contained_windows(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    ledger = qr.rule_ledger(read(spark, root, "documents"))
    return ledger.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~qr.passes(qr.policy(*qr.BASE_RULES))).alias("base_failed"),
        qr.passes(qr.POLICIES[qr.CURRENT]).alias("kept"), "failures")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(
        f"n_{kind}")


def _label_list(detections: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(
        F.transform(detections, lambda d: d["label"]))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document; a source owns its documents, each language one repository."""
    found = sc.scan(read(spark, root, "documents"), owner=F.col("source"),
                    repository=F.concat_ws("/", "source", "lang"))
    base = F.filter("secrets", lambda s: s["rank"] < len(sc.BASE_KINDS))
    return found.select(
        "doc_id", *[_count_kind(k.name) for k in sc.BASE_KINDS],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and grants in each document, with the surest detection's confidence."""
    found = lc.detect(read(spark, root, "documents"))
    base = F.filter("detections", lambda d: d["base"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["start"])).cast("bigint").alias("last_word"),
        _label_list(base).alias("base_labels"), _label_list(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])),
                   F.lit(0.0)).alias("score"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = bb.encode(read(spark, root, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return bb.decode(encoded.withColumn("ids_sha256", F.sha2(ids, 256)), ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_budget(spark: SparkSession, root: str, tokenizers: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counts = tc.count_tokens(read(spark, root, "documents"),
                             _tokenizer("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files."""
    manifest = tf.write_token_files(read(spark, root, "documents"),
                                    _tokenizer("word_bpe_49k.json", tokenizers))
    return tf.read_token_files(manifest).select(
        "doc_id", "start", F.expr("cast(octet_length(data) / 4 as bigint)").alias("n_tokens"),
        F.crc32("data").alias("ids_crc32"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return ht.extract(read(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jj.similar_documents(read(spark, root, "documents"), size=3, num=90, den=100)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document that keeps text of its own, without passages that stand in earlier ones."""
    return ld.dedup_lines(read(spark, root, "documents"), removed="n_removed_lines").select(
        "doc_id", "text", "n_removed_lines")


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles, and the one of each to keep."""
    return md.near_duplicates(read(spark, root, "documents"), size=3, num=85, den=100)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each item of the evaluation set best."""
    return rk.search(read(spark, root, "documents"), read(spark, root, "benchmark"), k=20)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Words of the documents with their near words and the form that is written most often."""
    return sp.spelling_variants(sp.letter_runs(read(spark, root, "documents")))
