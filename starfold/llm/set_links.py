"""Word-shingle sets, exact links between them inside groups of candidates, and their components.

A group may be large and its sets nearly equal, so pairs are not visited one by one. The tokens that
many sets of a group share become columns of a matrix, and one product counts them for all pairs of a
chunk; the holders of the other tokens are added. Sets that are connected already are not compared.
Groups beyond ``BLOCK_SETS`` sets or ``BLOCK_TOKENS`` tokens often hang together by chance, through
passages that many documents quote; they are first split by the rarest tokens of each set. What stays
that large is cut into blocks, and every pair of blocks is a task of its own. No pairs are written: the
result is links that span each component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.uneven import broadcast_if_small, components, join_facts
from starfold.session import materialize

REMEMBERED_WORDS = 500_000
BLOCK_TOKENS = 2_000_000
BLOCK_SETS = 4_000
# Texts whose tokens are listed at a time.
TEXTS_AT_ONCE = 200
# Cells of a matrix of sets by frequent tokens, and of sets by sets.
CELLS = 8_000_000

_U = np.uint64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_WORD_HASHES = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums and ranges of them behave like random ones."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A to Z in lower case."""
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_WORD_HASHES.__getitem__, words), _U, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = np.zeros(len(words) - size + 1, _U)
    for i in range(size):
        total += mix(hashes[i:len(words) - size + 1 + i] + _U(i + 1)) * _U(2 * i + 1)
    return np.unique(mix(total))


class _Overlaps:
    """Sizes of the intersections of many sets at a time."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Tokens in order of frequency: the first ones are columns, those of one set are left out.
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        token, counts = rank[token], -np.sort(-counts)
        columns = min(int((counts > 1).sum()), CELLS // len(sets))
        self.matrix = np.zeros((len(sets), columns), np.float32)
        often = token < columns
        self.matrix[owner[often], token[often]] = 1
        rest = ~often & (counts[token] > 1)
        self.token, self.owner = token[rest], owner[rest]
        self.by_token = np.argsort(self.token, kind="stable")
        self.first = np.searchsorted(self.token[self.by_token], np.arange(len(counts) + 1))

    def between(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Tokens that each of ``rows`` (ascending) shares with each of ``columns``."""
        shared = (self.matrix[rows] @ self.matrix[columns].T).astype(np.int64)
        if len(self.token):
            row = np.searchsorted(rows, self.owner)
            mine = np.flatnonzero(rows[np.minimum(row, len(rows) - 1)] == self.owner)
            row, token = row[mine], self.token[mine]
            sizes = self.first[token + 1] - self.first[token]
            at = np.arange(sizes.sum()) + np.repeat(self.first[token] - np.cumsum(sizes) + sizes, sizes)
            holder = self.owner[self.by_token[at]]
            cells = np.repeat(row, sizes) * len(self.sizes) + holder
            counted = np.bincount(cells, minlength=len(rows) * len(self.sizes))
            shared += counted.reshape(len(rows), -1)[:, columns]
        return shared


def link_sets(sets: list[np.ndarray], sides: np.ndarray, num: int, den: int) -> np.ndarray:
    """For each set, the first set of its component under links of ``den`` * intersection >= ``num``
    * union. Sets of one side are not compared if there are two sides."""
    overlaps, label = _Overlaps(sets), np.arange(len(sets))
    sizes, two_sided = overlaps.sizes, len(np.unique(sides)) > 1
    open_sets = np.arange(len(sets))
    while len(open_sets) and (label[open_sets] != label[open_sets[0]]).any():
        # Sets of one component are looked at together, so that its other sets can be left out.
        open_sets = open_sets[np.argsort(label[open_sets], kind="stable")]
        rows = np.sort(open_sets[:max(1, CELLS // 2 // len(sets))])
        others = open_sets
        if (label[rows] == label[rows[0]]).all():
            others = open_sets[label[open_sets] != label[rows[0]]]
        both = overlaps.between(rows, others)
        linked = (den + num) * both >= num * (sizes[rows][:, None] + sizes[others])
        if two_sided:
            linked &= sides[rows][:, None] != sides[others]
        # Each set with the first row it is linked to, and rows with those that share a set with them.
        hit = np.flatnonzero(linked.any(axis=0))
        head = linked[:, hit].argmax(axis=0)
        row, at = np.nonzero(linked[:, hit])
        rows_met = np.unique(row * len(rows) + head[at])
        a = np.concatenate([others[hit], rows[rows_met // len(rows)]])
        b = np.concatenate([rows[head], rows[rows_met % len(rows)]])
        while (apart := label[a] != label[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            least = np.arange(len(sets))
            np.minimum.at(least, high, low)
            label = least[label]
        open_sets = np.setdiff1d(open_sets, rows, assume_unique=True)
    return label


def _link_group(num: int, den: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(t.as_py(), _U) for t in table.column("tokens")]
        first = link_sets(sets, table.column("block").to_numpy(), num, den)
        return pa.table({"a": nodes, "b": nodes[first]})
    return run


def _token_sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tokens = shingle_set(batch.column(0)[i].as_py(), size).tobytes()
                yield pa.record_batch([*(c[i:i + 1] for c in batch.columns[1:]),
                                       pa.array([tokens], pa.binary())],
                                      names=[*batch.schema.names[1:], "tokens"])
    return run


def _token_rows(size: int):
    """One row per token of each set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                sets = [shingle_set(text.as_py(), size) for text in part.column(0)]
                owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                yield pa.record_batch(
                    [*(c.take(owner) for c in part.columns[1:]), pa.array(np.concatenate(sets).view(np.int64))],
                    names=[*part.schema.names[1:], "token"])
    return run


def rare_token_links(tokens: DataFrame, num: int, den: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of a group, but few others.

    ``tokens`` has one row per ``token`` of each set ``node`` of ``n`` tokens in the group ``root``. In
    any common order of the tokens, similar sets share one among the first 1 - ``num`` / ``den`` of
    each. In order of frequency these are the rarest, which a quoted passage is not.
    """
    holders, own = Window.partitionBy("root", "token"), Window.partitionBy("node")
    shared = tokens.withColumn("held", F.count(F.lit(1)).over(holders)).filter("held > 1")
    # Tokens that no other set holds come first.
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("held", "token"))
    rarest = shared.withColumn("place", place).filter(f"place <= n * {den - num} div {den} + 1")
    return rarest.select(F.col("node").alias("a"), F.min("node").over(holders).alias("b"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``blocks`` of their group and the ``block`` they are in."""
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_TOKENS, F.count(F.lit(1)) / BLOCK_SETS)).cast("int").alias(
            "blocks"), F.count(F.lit(1)).alias("members"))
    placed = join_facts(members, materialize(blocks, "candidate-groups"), ["root"], "members")
    return materialize(placed.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "candidates")


def _split_large_groups(docs: DataFrame, placed: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """``placed`` with every group of several blocks split into sets that may be similar."""
    large = placed.filter("blocks > 1").select("node", "first", "n", "root")
    if large.isEmpty():
        return placed
    tokens = docs.join(broadcast_if_small(large), docs["doc"] == large["first"]).select(
        "text", "node", "n", "root").mapInArrow(_token_rows(size), "node bigint, n bigint, root bigint, token bigint")
    groups = components(rare_token_links(tokens, num, den))
    split = large.drop("root").join(groups, "node").select(large.columns)
    return _in_blocks(materialize(
        placed.filter("blocks = 1").select(large.columns).unionByName(split), "candidates"))


def exact_components(docs: DataFrame, members: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """``node`` and ``root`` of all sets that are linked with another one.

    ``docs`` has ``doc`` and ``text``; ``members``, a stored table, has the ``node`` of each candidate
    set, the document ``first`` that holds it, its size ``n`` and its candidates' common ``root``.
    """
    placed = _split_large_groups(docs, _in_blocks(members), size, num, den)
    sets = docs.join(broadcast_if_small(placed), docs["doc"] == placed["first"]).select(
        "text", "node", "root", "block", "blocks").mapInArrow(
            _token_sets(size), "node bigint, root bigint, block int, blocks int, tokens binary")
    # Every block meets every other one, and itself, in one task each.
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "root", "block", "tokens", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    return components(paired.groupBy("root", "low", "high").applyInArrow(
        _link_group(num, den), "a bigint, b bigint"))


def smallest_ids(sets: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    """Per document of ``sets`` (``doc``, ``n``, ``node``, ``check``): ``doc``, ``n`` and
    ``component_id``, the smallest document that links reach from it.

    ``classes`` has one row per distinct set, with its smallest document ``first`` and its number of
    ``copies``; ``linked`` is the result of ``exact_components``.
    """
    known = materialize(classes.join(linked, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "linked-sets")
    smallest = materialize(known.groupBy("root").agg(
        F.min("first").alias("component_id"), F.count(F.lit(1)).alias("sets")), "components")
    named = join_facts(known.select("node", "check", "copies", "root"), smallest, ["root"], "sets")
    found = join_facts(sets.select("doc", "n", "node", "check"),
                       materialize(named.drop("root"), "components"), ["node", "check"], "copies")
    return found.select("doc", "n", "component_id")
