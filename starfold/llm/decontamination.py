"""Benchmark decontamination: which documents hold passages of an evaluation set.

An item is cut into windows of ten consecutive words (an item of fewer words is one window), and
a document is contaminated where a whole window stands in it. The join is prefix-filtered: words
are ordered by how rare they are in the corpus, and since a window must be contained completely,
its single rarest word is a sufficient prefix. Only documents' occurrences of those rarest words
are looked at; the word's place in the window gives the one position where the window can start,
the window's length bounds it, and the words there are then compared exactly. Whose windows they are
is looked up for the matches only, so a passage that all items share is compared once.

Null text has no words. Rows of one (id, text) count as one document. Items without words have no
window. An empty table of either kind gives no hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.uneven import broadcast_if_small
from starfold.llm.words import fold_case, split_words
from starfold.session import materialize

WINDOW = 10
# Windows sent to every executor at once (about 300 bytes each); a larger evaluation set is
# joined in several such blocks.
BLOCK_ROWS = 200_000
# No word holds a space, so this marks the one extra row that each document always yields.
END = " "


def _windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Each item's windows, with a digest as their ``name``."""
    words = items.select(F.col(item_id).alias("item"),
                         split_words(fold_case(F.col(text))).alias("words"))
    count = F.size("words")
    cut = F.when(count <= size, F.array("words")).otherwise(F.transform(
        F.sequence(F.lit(1), count - F.lit(size - 1)), lambda i: F.slice("words", i, F.lit(size))))
    return words.filter(count > 0).select("item", F.explode(cut).alias("window")).withColumn(
        "name", F.unhex(F.sha2(F.array_join("window", " "), 256)))


def _exploded(docs: DataFrame, words) -> DataFrame:
    return docs.select("doc", "words", F.posexplode(words).alias("at", "word"))


def _blocks(table: DataFrame, rows: int, key: str) -> list[DataFrame]:
    """``table`` in parts of about ``BLOCK_ROWS`` rows, so that each may be broadcast."""
    n = max(1, -(-rows // BLOCK_ROWS))
    part = F.pmod(F.xxhash64(key), F.lit(n))
    return [table.filter(part == i) if n > 1 else table for i in range(n)]


def contained_windows(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", size: int = WINDOW,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window) and
    ``items`` (sorted ids, as strings, of the items whose windows occur)."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))
    corpus = docs.select(key.alias("doc"), split_words(fold_case(F.col(text))).alias("words"))
    owned = materialize(_windows(items, item_id, item_text, size), "windows")
    owners = materialize(owned.select("name", "item").distinct(), "window-owners")
    placed = owned.select("name", "window").distinct().select(
        "name", "window", F.posexplode("window").alias("offset", "word"))
    vocabulary = materialize(placed.select("word").distinct(), "window-words")
    n_words = vocabulary.count()
    seen = materialize(reduce(DataFrame.unionByName, [
        _exploded(corpus, F.col("words")).join(F.broadcast(part), "word").groupBy("word")
        .agg(F.count(F.lit(1)).alias("seen")) for part in _blocks(vocabulary, n_words, "word")]), "seen-words")
    rarest = F.min_by(F.struct("word", "offset"), F.struct(F.coalesce("seen", F.lit(0)), "offset"))
    prefixes = materialize(
        placed.join(broadcast_if_small(seen), "word", "left").groupBy("name", "window").agg(rarest.alias("first"))
        .select("first.*", "window", "name"), "window-prefixes")
    start = F.col("at") - F.col("offset")
    contained = F.when(start >= 0, F.slice("words", start + 1, F.size("window"))
                       == F.col("window")).otherwise(F.lit(False))
    found = []
    for i, part in enumerate(_blocks(prefixes, prefixes.count(), "word")):
        mark = docs.sparkSession.range(1 if i == 0 else 0).select(
            F.lit(END).alias("word"), F.lit(None).cast("int").alias("offset"),
            F.lit(None).cast("array<string>").alias("window"),
            F.lit(None).cast("binary").alias("name"))
        ended = _exploded(corpus, F.array_append("words", F.lit(END)))
        found.append(ended.join(F.broadcast(part.unionByName(mark)), "word")
                     .filter(F.col("window").isNull() | contained)
                     .select("doc", F.when(F.col("window").isNull(), F.size("words")).alias("n"),
                             F.when(F.col("window").isNotNull(), F.struct(
                                 start.alias("start"), (start + F.size("window")).alias("end"))
                             ).alias("span"), "name"))
    matched = materialize(reduce(DataFrame.unionByName, found).groupBy("doc").agg(
        F.max("n").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.collect_set("name").alias("names")), "window-matches")
    holders = matched.select("doc", F.explode("names").alias("name")).join(
        broadcast_if_small(owners), "name").groupBy("doc").agg(F.collect_set("item").alias("items"))
    per_doc = matched.join(holders, "doc", "left")
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["total"] + F.greatest(
                F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("total")),
        lambda acc: acc["total"])
    return per_doc.select(
        F.col("doc.id").alias(doc_id), "n_words", covered.cast("bigint").alias("n_hit"),
        F.sort_array(F.transform(F.coalesce("items", F.array()), lambda x: x.cast("string")))
        .alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """The documents in which no window of the evaluation set stands."""
    doc_id = columns.get("doc_id", "doc_id")
    hits = contained_windows(docs, items, **columns).filter("n_hit > 0").select(
        F.col(doc_id).alias("hit"))
    return docs.join(hits, docs[doc_id].eqNullSafe(hits["hit"]), "left_anti")
