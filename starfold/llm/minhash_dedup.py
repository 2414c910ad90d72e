"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

Each distinct set gets ``BANDS`` * ``ROWS`` minima of random orders of its shingles. Bands of minima
bring candidates together. Of every minimum only the lowest two bits are kept, packed into a short
signature. Unequal minima agree in them by chance, so the share of equal pairs of bits, counted for
many candidates at once and corrected for such collisions, estimates the similarity. Candidates whose
estimate is out of reach of the threshold are dropped; what is left is decided exactly.

At a similarity of 0.85 one link in 10^8 shares no band, and fewer than one in 10^7 is estimated
below ``Estimate.least``. Links are lost only if no other path connects the two documents.

Equal sets are one set from the start. A band that very many sets share connects them without
estimates, as that can only add candidates, so no group of rows is ever compared pair by pair.

A text with fewer words than a shingle is one shingle. Null texts and texts without words are linked
with nothing. Rows that share a document id count as one document. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.set_links import exact_components, mix, shingle_set, smallest_ids
from starfold.llm.uneven import components
from starfold.session import materialize

BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
KEPT_BITS = 2
# Sets of one band that are compared with each other; more are connected as they are.
COMPARED = 48
# Shingles of a long text that are hashed at a time.
CHUNK = 4096

_U = np.uint64
_LOW_BITS = _U(0x5555555555555555)
_RANDOM = np.random.default_rng(20240401)
_FACTORS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), _U) * _U(2) + _U(1)


def minima(tokens: np.ndarray) -> np.ndarray:
    """The smallest hash of a set that is not empty under each of ``HASHES`` random orders."""
    codes, least = (tokens >> _U(32)).astype(np.uint32), None
    for start in range(0, len(codes), CHUNK):
        found = (codes[start:start + CHUNK] * _FACTORS + _SHIFTS).min(axis=1)
        least = found if least is None else np.minimum(least, found)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima."""
    mixed = (mix(least.astype(_U) + _U(1)).reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1)
    return mix(mixed + np.arange(BANDS, dtype=_U))


def pack_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of the scrambled minima, 32 pairs in each 64-bit number."""
    bits = mix(least.astype(_U)) & _U((1 << KEPT_BITS) - 1)
    places = np.arange(32, dtype=_U) * _U(KEPT_BITS)
    return (bits.reshape(-1, 32) << places).sum(axis=1, dtype=_U)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of packed signatures (rows), corrected for chance agreement."""
    differ = a ^ b
    apart = np.bitwise_count((differ | (differ >> _U(1))) & _LOW_BITS).sum(axis=-1)
    chance = 2.0 ** -KEPT_BITS
    return (1 - apart / HASHES - chance) / (1 - chance)


def least_estimate(num: int, den: int) -> float:
    """The estimate that a pair at the threshold falls below with a chance of less than 10^-7."""
    chance = 2.0 ** -KEPT_BITS
    agree = num / den + (1 - num / den) * chance
    return num / den - 5.5 * math.sqrt(agree * (1 - agree) / HASHES) / (1 - chance)


def _sign_sets(size: int):
    """Per document: size and hashes of its shingle set, the keys of its bands and its signature."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n, sums = np.zeros(rows, np.int64), np.zeros((2, rows), _U)
            bands, bits = np.zeros((rows, BANDS), _U), np.zeros((rows, HASHES // 32), _U)
            for i, text in enumerate(batch.column(1)):
                tokens = shingle_set(text.as_py(), size)
                if len(tokens):
                    least = minima(tokens)
                    n[i], bands[i], bits[i] = len(tokens), band_keys(least), pack_bits(least)
                    sums[:, i] = [mix(tokens + _U(k)).sum(dtype=_U) for k in (1, 2)]
            yield pa.record_batch(
                [batch.column(0), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                 *(pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(
                     pa.list_(pa.int64())) for x in (bands, bits))],
                names=["doc", "n", "node", "check", "bands", "bits"])
    return run


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of sorted keys: the first row of its run of equal keys, and the run's length."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    run, first = np.cumsum(new) - 1, np.flatnonzero(new)
    return first[run], np.bincount(run)[run]


def _batch(key, node, crowded, bits, other) -> pa.RecordBatch:
    lists = pa.array(list(bits.view(np.int64)), pa.list_(pa.int64()))
    return pa.record_batch([pa.array(key), pa.array(node), pa.array(crowded), lists, pa.array(other)],
                           names=["key", "node", "crowded", "bits", "other"])


def _thin_bands(most: int):
    """One row per band and set, but for bands that more than ``most`` sets of a batch share: those
    connect to one of them (``other``), which goes on alone and marks the band as crowded."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), BANDS)
            order = np.argsort(keys, kind="stable")
            keys, row = keys[order], row[order]
            node = batch.column(0).to_numpy()[row]
            bits = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
            first, length = _runs(keys)
            crowded = length > most
            kept = ~crowded | (first == np.arange(len(keys)))
            yield _batch(keys[kept], node[kept], crowded[kept], bits[row[kept]],
                         np.zeros(kept.sum(), np.int64))
            pairs = np.unique(np.stack([node[~kept], node[first[~kept]]]), axis=1)
            yield _batch(pairs[0], pairs[0], np.zeros(pairs.shape[1], bool),
                         np.zeros((pairs.shape[1], 0), np.int64), pairs[1])
    return run


def _compare_bands(least: float, most: int):
    """Links between sets of one band whose estimate is ``least`` or more, or all sets of a band of
    more than ``most``. Rows come sorted by key, crowded ones first; the last band of a batch is held
    back for the next one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = HASHES // 32
        key, node, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        bits = np.zeros((0, width), _U)
        for batch in batches:
            other = batch.column(4).to_numpy()
            new = other == 0
            links = [np.stack([batch.column(1).to_numpy()[~new], other[~new]])]
            key = np.concatenate([key, batch.column(0).to_numpy()[new]])
            node = np.concatenate([node, batch.column(1).to_numpy()[new]])
            crowded = np.concatenate([crowded, batch.column(2).to_numpy(zero_copy_only=False)[new]])
            # Finished links have no bits, so the rest are the new rows' in order.
            bits = np.concatenate([bits, batch.column(3).flatten().to_numpy().view(_U).reshape(-1, width)])
            if len(key):
                first, length = _runs(key)
                many = crowded[first] | (length > most)
                links.append(np.stack([node, node[first]])[:, many])
                place = np.arange(len(key)) - first
                for back in range(1, most):
                    a = np.flatnonzero(~many & (place >= back))
                    if not len(a):
                        break
                    a = a[estimated_similarity(bits[a], bits[a - back]) >= least]
                    links.append(np.stack([node[a], node[a - back]]))
                held = slice(first[-1], first[-1] + 1 if many[-1] else None)
                key, node, bits = key[held], node[held], bits[held]
                crowded = np.full(len(key), many[-1])
            found = np.concatenate(links, axis=1)
            found = np.unique(found[:, found[0] != found[1]], axis=1)
            yield pa.record_batch([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id that links of
    similarity ``num`` / ``den`` or more reach from it, and ``kept``, true for that document.

    The bands are laid out for thresholds of 0.8 and above.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    id_type = source.schema["doc"].dataType.simpleString()
    signed = materialize(source.mapInArrow(
        _sign_sets(size), f"doc {id_type}, n bigint, node bigint, check bigint, bands array<bigint>, "
                          "bits array<bigint>"), "minhashes")
    filled = signed.filter("n > 0")
    # Equal sets have equal hashes; each distinct set is represented by one document.
    classes = materialize(filled.groupBy("node", "check").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")),
        "distinct-sets")
    distinct = filled.join(classes, (filled["doc"] == classes["first"]) & (filled["node"] == classes["node"])
                           ).select(filled["node"], "bands", "bits")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = distinct.mapInArrow(
        _thin_bands(COMPARED), "key bigint, node bigint, crowded boolean, bits array<bigint>, other bigint")
    links = banded.repartition(partitions, "key").sortWithinPartitions("key", F.desc("crowded")).mapInArrow(
        _compare_bands(least_estimate(num, den), COMPARED), "a bigint, b bigint")
    members = materialize(classes.join(components(links), "node").select(
        "node", "first", "n", "root"), "candidates")
    linked = exact_components(source, members, size, num, den)

    alone = signed.filter("n = 0").select("doc", "n", F.col("doc").alias("component_id"))
    return smallest_ids(filled, classes, linked).unionByName(alone).select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), "component_id",
        F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))
