"""Line dedup: passages of whole lines that stand elsewhere already are deleted.

The corpus is a set of sequences of line ids, and its suffixes are sorted by distributed prefix
doubling. First every line gets a rank, then every run of 2, 4, 8, ... lines gets one from the ranks of
its two halves; ranks follow the sorted order of the runs. Suffixes of equal rank form one interval
of the suffix array and have that many lines as common prefix. Two overlapping runs of known rank name
any run between two powers of two, which gives the intervals for every other common length. A run
that stands only once has no interval; it leaves the work at once, so later steps see repeated text only.

A maximal repeated passage of at least ``min_words`` words is exactly the union of its shortest runs
of that many words, taken forward from each line and backward from each line. Doubling therefore ends
at the longest of these, which has at most ``min_words`` lines whatever the length of the documents. In
each interval all runs but the first in the corpus, by document id and line, are deleted.

Lines without words belong to no passage, but go if they stand inside one. Null texts have no lines.
Documents of which nothing is left are dropped; those that were empty before stay. Rows that repeat
both id and text are one document and are treated alike. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.uneven import join_facts
from starfold.session import materialize

MIN_WORDS = 50


def line_sequence(text: str | None, min_words: int) -> dict[str, np.ndarray]:
    """The lines with words of a text that has ``min_words`` words or more, as columns.

    ``line`` is a line's number in the text and ``name``, ``check`` its id. The runs that start there
    and have just enough words, seen from their first or last line, are ``least`` to ``most`` lines long
    (0: none). ``depth`` is the length of the longest such run that holds the line.
    """
    import xxhash

    lines = (text or "").split("\n")
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    at = np.flatnonzero(words)
    upto = np.concatenate([[0], np.cumsum(words[at])])
    if upto[-1] < min_words:
        at = at[:0]
    n = len(at)
    first = np.arange(n)
    ends = np.searchsorted(upto, upto[:n] + min_words)
    following = np.minimum(np.append(ends[1:], n + 1), n + 1) - 1
    enough = ends <= n
    least = np.where(enough, ends - first, 0)
    most = np.where(enough, np.maximum(ends, following) - first, 0)
    depth = most.copy()
    for back in range(1, int(most.max(initial=0))):
        np.maximum(depth[back:], np.where(most[:-back] > back, most[:-back], 0), out=depth[back:])
    ids = b"".join(xxhash.xxh3_128_digest(lines[i]) for i in at)
    ids = np.frombuffer(ids, np.int64).reshape(n, 2)
    return {"at": first, "line": at, "least": least, "most": most, "depth": depth,
            "name": ids[:, 0], "check": ids[:, 1]}


def _sequences(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_sequence(text.as_py(), min_words) for text in batch.column(1)]
            if not found:
                continue
            rows = np.repeat(np.arange(len(found)), [len(f["at"]) for f in found])
            columns = {c: pa.array(np.concatenate([f[c] for f in found]).astype(
                np.int64 if c in ("name", "check") else np.int32)) for c in found[0]}
            yield pa.record_batch({"doc": batch.column(0).take(pa.array(rows)), **columns})
    return run


def _intervals(runs: DataFrame, keys: list[str]) -> DataFrame:
    """The runs of ``keys`` that stand at two places or more: their ``rank`` in sorted order, their
    ``first`` place and the number ``n`` of rows."""
    place = F.struct("doc", "at")
    found = runs.groupBy(*keys).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    # Numbers that grow along a sorted table, with gaps, are ranks; storing the table fixes them.
    return materialize(found.filter("first <> last").drop("last").orderBy(*keys).withColumn(
        "rank", F.monotonically_increasing_id()), "intervals")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Lines to delete: ``doc`` (id and hash of the text), ``start`` and ``end`` (exclusive)."""
    source = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("doc"),
        F.col(text).alias("text"))
    schema = f"doc {source.schema['doc'].dataType.simpleString()}, at int, line int, least int, " \
             "most int, depth int, name bigint, check bigint"
    lines = materialize(source.mapInArrow(_sequences(min_words), schema), "lines")
    sizes = ["least", "most", "depth"]
    ranked = join_facts(lines, _intervals(lines, ["name", "check"]).drop("first"),
                        ["name", "check"], "n")
    suffixes = materialize(ranked.select(
        "doc", "at", F.col("line").alias("start"), (F.col("line") + 1).alias("end"), *sizes, "rank",
    ).distinct(), "suffixes")
    found, half = [], 1
    while True:
        # Runs of half to twice as many lines: those asked for, and the next power of two.
        low, high = F.greatest("least", F.lit(half)), F.least("most", F.lit(2 * half - 1))
        none = F.array().cast("array<int>")
        lengths = F.concat(F.when(low <= high, F.sequence(low, high)).otherwise(none),
                           F.when(F.col("depth") >= 2 * half, F.array(F.lit(2 * half))).otherwise(none))
        left = suffixes.select("doc", "at", "start", *sizes, F.col("rank").alias("left"),
                               F.explode(lengths).alias("length")).withColumn(
                                   "second", F.col("at") + F.col("length") - half)
        right = suffixes.select("doc", F.col("at").alias("second"), "end", F.col("rank").alias("right"))
        runs = materialize(left.join(right, ["doc", "second"]).drop("second"), "runs")
        keys = ["length", "left", "right"]
        known = materialize(join_facts(runs, _intervals(runs, keys), keys, "n").filter(
            (F.col("length") == 2 * half) | (F.struct("doc", "at") != F.col("first"))), "known-runs")
        found.append(known.filter(F.col("length") < 2 * half).select("doc", "start", "end"))
        suffixes = known.filter(F.col("length") == 2 * half).select(
            "doc", "at", "start", "end", *sizes, "rank")
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, found)
        half *= 2


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                text: str = "text", removed: str | None = None) -> DataFrame:
    """The documents with later copies of passages deleted from ``text``; other columns stay.

    ``removed`` names a column to add with the number of deleted lines.
    """
    cut = repeated_passages(docs, min_words, doc_id, text)
    # What stays are the gaps between the deleted runs and the rest after the last.
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    gaps = cut.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
    kept = gaps.groupBy(F.col("doc").alias("_cut")).agg(
        F.sort_array(F.collect_set(F.when(F.col("start") > F.col("from"), F.struct(
            F.col("from").cast("int").alias("from"),
            (F.col("start") - F.col("from")).cast("int").alias("n"))))).alias("_gaps"),
        F.max("end").cast("int").alias("_end"))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(
        F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("_doc"))
    lines = F.split(F.col(f"_row.{text}"), "\n")
    joined = rows.join(kept, F.col("_doc").eqNullSafe(F.col("_cut")), "left").withColumn(
        "_left", F.when(F.col("_end").isNotNull(), F.concat(
            F.flatten(F.transform("_gaps", lambda g: F.slice(lines, g["from"] + 1, g["n"]))),
            F.slice(lines, F.col("_end") + 1, F.size(lines)))))
    joined = joined.filter(F.col("_left").isNull() | F.exists(
        "_left", lambda line: line.rlike(r"\S")))
    columns = [F.when(F.col("_left").isNull(), F.col(f"_row.{text}")).otherwise(
        F.array_join("_left", "\n")).alias(c) if c == text else F.col(f"_row.`{c}`").alias(c)
        for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)).cast("bigint")
                       .alias(removed))
    return joined.select(*columns)
