"""Exact set-similarity join of documents on word shingles, by partitioning the universe.

Two sets that are similar enough differ in at most H tokens, and H follows from their sizes. The
universe of tokens is cut by hash into more than H segments, so at least one segment of the two sets
is equal: equal segments are the only candidates. Sets are banded by size, so that similar sets fall
into the same or neighbouring bands and share a number of segments.

Each band's segments are allocated by cost. Either some spare segments are added and every set
leaves out that many of its emptiest ones, which say least; or, for small sets, fewer and larger
segments are used that may differ by one token, which is indexed by leaving out each token in turn.

Sets with an equal segment are grouped, and inside a group all pairs are decided exactly (see
``set_links``). No pairs are written: results are links that span each component.
Equal sets are one set from the start, so copies cost nothing more.

A text with fewer words than a shingle is one shingle. Null texts and texts without words are linked
with nothing. Rows that share a document id count as one document. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.set_links import exact_components, mix, shingle_set, smallest_ids
from starfold.llm.uneven import components
from starfold.session import materialize

# What one accidental candidate costs, in signatures.
CHANCE_COST = 100.0

_U = np.uint64


@dataclass(frozen=True)
class Allocation:
    """Segments of a band, how many of them may differ by one token, and how many are spare."""

    segments: int
    loose: int
    spare: int


@dataclass(frozen=True)
class Similarity:
    """Linked when ``den`` * intersection >= ``num`` * union."""

    num: int
    den: int

    @functools.cached_property
    def lowest(self) -> list[int]:
        """The smallest size of each band; similar sets are at most one band apart."""
        sizes = [1]
        while sizes[-1] < 1 << 40:
            sizes.append(sizes[-1] * self.den // self.num + 1)
        return sizes

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.lowest, size, "right")) - 1

    @functools.cache
    def allocation(self, band: int) -> Allocation | None:
        """The cheapest segments for sets of ``band`` and the next one; None if only equal sets
        can be similar."""
        low, middle, high = self.lowest[band:band + 3]
        differ = (middle + high - 2) * (self.den - self.num) // (self.den + self.num)
        if not differ:
            return None
        options = []
        for loose in range((differ + 1) // 2 + 1):
            segments, spare = differ + 1 - loose, 0
            if not loose:
                # As many spare segments as are likely to hold one token or none.
                for _ in range(8):
                    fill = low / (differ + 1 + spare)
                    spare = math.ceil((differ + 1 + spare) * (1 + fill) * math.exp(-fill))
                segments += spare
            fill = low / segments
            # Unrelated sets meet in a segment that both leave empty or, once the emptiest are
            # left out, in one where both hold only the same few common tokens.
            chance = math.exp(-2 * fill) * (fill ** 2 / segments if spare else segments)
            options.append((segments - spare + loose * fill + CHANCE_COST * chance, loose,
                            Allocation(segments, loose, spare)))
        return min(options)[2]


def signatures(tokens: np.ndarray, like: Similarity) -> np.ndarray:
    """Hashes of the segments under which a set is indexed."""
    found = []
    band = like.band(len(tokens))
    scrambled = mix(tokens + _U(7))
    for pair in (band - 1, band):
        plan = like.allocation(pair) if pair >= 0 else None
        if plan is None:
            continue
        # Tokens are sorted, so cutting their range keeps each segment together.
        segment = ((tokens >> _U(32)) * _U(plan.segments) >> _U(32)).astype(np.int64)
        counts = np.bincount(segment, minlength=plan.segments)
        filled = np.flatnonzero(counts)
        sums = np.zeros(plan.segments, _U)
        sums[filled] = np.add.reduceat(scrambled, (np.cumsum(counts) - counts)[filled])
        place = (_U(pair) << _U(32)) + np.arange(plan.segments, dtype=_U)
        chosen = np.lexsort((place, sums, counts))[plan.spare:] if plan.spare else slice(None)
        found.append(mix(sums[chosen] + mix(place[chosen])))
        if plan.loose:
            inside = segment < plan.loose
            found.append(mix((sums[segment] - scrambled + mix(place[segment]))[inside]))
    return np.concatenate(found) if found else np.zeros(0, _U)


def _index_sets(size: int, like: Similarity):
    """Per document: size and hashes of its set, and its signatures."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, lists = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py(), size)
                n.append(len(tokens))
                a.append(mix(tokens).sum(dtype=_U) if len(tokens) else _U(0))
                b.append(mix(tokens + _U(3)).sum(dtype=_U) if len(tokens) else _U(0))
                lists.append(signatures(tokens, like) if len(tokens) else np.zeros(0, _U))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
            flat = np.concatenate([np.zeros(0, _U), *lists]).view(np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(a, _U).view(np.int64)),
                 pa.array(np.array(b, _U).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["doc", "n", "node", "check", "signatures"])
    return run


def _heads(keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For sorted ``keys``, the node that comes first under the same key."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return nodes[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]


def _links(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys), pa.array(a), pa.array(b)], names=["key", "a", "b"])


def _meet_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per signature and batch (``b`` is 0), and the links of the sets that share it, so
    that a signature of very many sets reaches the shuffle only once per batch."""
    for batch in batches:
        lists = batch.column(1)
        keys = lists.flatten().to_numpy()
        nodes = np.repeat(batch.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        heads = _heads(keys, nodes)
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        yield _links(keys[first], nodes[first], np.zeros(first.sum(), np.int64))
        pairs = np.unique(np.stack([nodes, heads])[:, nodes != heads], axis=1)
        yield _links(pairs[0], pairs[0], pairs[1])


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each signature; rows come sorted by ``key``."""
    last_key, last_head = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys, a, b = (c.to_numpy() for c in batch.columns)
        linked = b != 0
        keys = np.concatenate([last_key, keys[~linked]])
        nodes = np.concatenate([last_head, a[~linked]])
        if len(keys):
            heads = _heads(keys, nodes)
            last_key, last_head = keys[-1:], heads[-1:]
            apart = nodes != heads
            a, b = np.concatenate([a[linked], nodes[apart]]), np.concatenate(
                [b[linked], heads[apart]])
        pairs = np.unique(np.stack([a, b]), axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def similar_documents(docs: DataFrame, size: int = 3, num: int = 90, den: int = 100,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    of similarity ``num`` / ``den`` or more reach from it."""
    like = Similarity(num, den)
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    id_type = source.schema["doc"].dataType.simpleString()
    indexed = materialize(source.mapInArrow(
        _index_sets(size, like), f"doc {id_type}, n bigint, node bigint, check bigint, "
                                 "signatures array<bigint>"), "shingle-sets")
    filled = indexed.filter("n > 0").select("doc", "n", "node", "check")
    # Equal sets have equal hashes; each distinct set is represented by one document.
    classes = materialize(filled.groupBy("node", "check").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")),
        "distinct-sets")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (indexed.filter("n > 0").select("node", "signatures")
           .mapInArrow(_meet_locally, "key bigint, a bigint, b bigint")
           .repartition(partitions, "key").sortWithinPartitions("key")
           .mapInArrow(_meet, "a bigint, b bigint"))
    groups = components(met)

    members = materialize(classes.join(groups, "node").select("node", "first", "n", "root"), "candidates")
    linked = exact_components(source, members, size, num, den)
    alone = indexed.filter("n = 0").select("doc", "n", F.col("doc").alias("component_id"))
    return smallest_ids(filled, classes, linked).unionByName(alone).select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of linked documents, the one of smallest id stays."""
    later = similar_documents(docs, size, num, den, doc_id, text).filter(
        F.col(doc_id) > F.col("component_id")).select(F.col(doc_id).alias("later"))
    return docs.join(later, docs[doc_id] == later["later"], "left_anti")
