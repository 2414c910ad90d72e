"""Ranked lexical search: the best documents for every query, by sequential reads of impact lists.

A document's score is the sum over the query's terms, repeats included, of the term's weight times its
impact in the document, all in whole numbers (see ``term_weight`` and ``impacts``). Terms are runs of
letters and digits of any script with A to Z in lower case.

Each batch of documents has a list for each term, sorted by impact. For a query, its lists are read
from the top in blocks. What has been read gives a lower bound of each document's score; the next
impact of the lists in which a document has not been seen yet gives an upper bound. Once no document
that is still unseen can reach the best ones, the lists are read on for those alone whose upper bound
can, until their scores, and with them membership and ties, are settled. The best of all batches are
ranked by score and then by document id.

Queries are taken in blocks of ``QUERY_BYTES``, so the terms that every task holds are bounded, and each
block is searched in all documents. Null texts hold nothing. Rows equal in id and text are one query.
Rows that repeat a document id are ranked as documents of their own. Empty tables give no rows.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import materialize

QUERY_BYTES = 4_000_000
# Entries read from each list at first; later blocks are four times as long as the one before.
FIRST_BLOCK = 128

# ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates terms.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return (text or "").encode().translate(_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """Impact of a term that stands ``times`` in a document of ``length`` terms, where all documents
    hold ``terms``; it grows with ``times`` and is smaller in longer documents."""
    norm = 100 - 25 + 25 * length * documents // terms
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document: all its terms, and how often those of the vocabulary stand in it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, sizes, found, times = [], [0], [], []
            for text in batch.column(1):
                terms = split_terms(text.as_py())
                counts = Counter(map(vocabulary.get, terms))
                counts.pop(None, None)
                length.append(len(terms))
                found += counts.keys()
                times += counts.values()
                sizes.append(len(found))
            ends = pa.array(sizes, pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.array(length, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                names=["doc", "length", "terms", "times"])
    return run


class _Lists:
    """Impact-sorted lists of (document, impact), one for each term."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, docs: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.docs = doc[order], impact[order].astype(np.float64), docs
        self.first = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest score above 0, smaller numbers first among equals, and their
        scores. ``block`` entries of each list are read at first. Scores stay far below 2^53, so sums of doubles are exact."""
        at, end = self.first[terms], self.first[terms + 1]
        low, seen = np.zeros(self.docs), np.zeros((self.docs, len(terms)), bool)
        while True:
            for i, (start, stop) in enumerate(zip(at, np.minimum(at + block, end))):
                docs = self.doc[start:stop]
                low[docs] += weights[i] * self.impact[start:stop]
                seen[docs, i] = True
            at = np.minimum(at + block, end)
            open_lists = at < end
            # The most that each list can still add to a document.
            rest = np.where(open_lists, weights * self.impact[np.minimum(at, len(self.impact) - 1)], 0)
            reach = np.partition(low, -k)[-k] if self.docs > k else 0.0
            if rest.sum() < reach or not open_lists.any():
                break
            block *= 4
        possible = (low > 0) & (low + rest.sum() - seen @ rest >= reach)
        for i in np.flatnonzero(open_lists):
            docs = self.doc[at[i]:end[i]]
            mine = possible[docs]
            low[docs[mine]] += weights[i] * self.impact[at[i]:end[i]][mine]
        docs = np.flatnonzero(possible & (low > 0))
        docs = docs[np.lexsort((docs, -low[docs]))[:k]]
        return docs, low[docs].astype(np.int64)


def _search(queries: dict[int, Counter], weights: np.ndarray, documents: int, terms: int, k: int,
            first_block: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In order of id, so that of equal scores the smaller ids stay.
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_start"))
            sizes = batch.column(2).value_lengths().to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), sizes)
            times = batch.column(3).flatten().to_numpy()
            if not len(doc):
                continue
            length = batch.column(1).to_numpy()
            lists = _Lists(doc, batch.column(2).flatten().to_numpy(), impacts(
                times, length[doc], documents, terms), len(weights), batch.num_rows)
            for query, counts in queries.items():
                used = np.fromiter(counts, np.int64, len(counts))
                repeats = np.fromiter(counts.values(), np.int64, len(counts))
                docs, scores = lists.best(used, (weights[used] * repeats).astype(np.float64), k,
                                          first_block)
                yield pa.record_batch([pa.array([query] * len(docs), pa.int64()), batch.column(0).take(
                    pa.array(docs)), pa.array(scores)], names=["query", "doc", "score"])
    return run


def _search_block(source: DataFrame, texts: dict[int, str | None], k: int) -> DataFrame:
    """``query``, ``doc`` and ``score`` of the best documents of each batch for the queries' texts."""
    vocabulary: dict[bytes, int] = {}
    queries = {query: Counter(vocabulary.setdefault(t, len(vocabulary)) for t in split_terms(text))
               for query, text in texts.items()}
    id_type = source.schema["doc"].dataType.simpleString()
    counted = materialize(source.mapInArrow(
        _count_terms(vocabulary), f"doc {id_type}, length bigint, terms array<int>, "
                                  "times array<bigint>"), "term-counts")
    documents, terms = counted.filter("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in holders:
        weights[row["term"]] = term_weight(documents, row["count"])
    asked = {query: counts for query, counts in queries.items() if counts}
    return counted.mapInArrow(_search(asked, weights, documents, terms, k, FIRST_BLOCK),
                              f"query bigint, doc {id_type}, score bigint")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id",
           query_id: str = "item_id", text: str = "text") -> DataFrame:
    """Per query its ``k`` best documents with a score above 0: ``query_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; of equal scores the smaller id comes first."""
    asked = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).distinct()
    asked = materialize(asked.withColumn("query", F.xxhash64("id", "text")), "queries")
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [_search_block(source, {r["query"]: r["text"] for r in asked.filter(
        F.pmod("query", F.lit(blocks)) == block).collect()}, k) for block in range(blocks)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = functools.reduce(DataFrame.unionByName, found).withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked, "query").select(
        F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
