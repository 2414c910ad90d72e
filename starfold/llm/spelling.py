"""Spelling variants: words one edit apart, grouped under the form that is written most often.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such words
differ by at most one in surplus and one in deficit when their letters are counted, so words are
arranged in a trie by the counts of successive groups of letters, and a depth-first search for each
word may spend a surplus of one and a deficit of one on its way down. Words in the leaves it reaches
are compared letter by letter.

One edit leaves the first or the last half of a word alone. Words are therefore dealt out by their
halves, and every task has a trie of its own, below the halves that must agree. Halves that very many
words share are cut into blocks, and each pair of blocks is a task.

Null words are none. Words may hold any characters. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.uneven import join_facts
from starfold.llm.words import fold_case
from starfold.session import materialize

# Latin letters with and without accents, and the two signs among them.
LETTERS = r"A-Za-zÀ-ÿ"
# Levels of the trie; a character belongs to the group that its code gives.
GROUPS = 6
# Words that one trie holds, and pairs that are compared at once.
TRIE_WORDS = 40_000
PAIRS = 2_000_000


def letter_runs(docs: DataFrame, least: int = 6, doc_id: str = "doc_id", text: str = "text"
                ) -> DataFrame:
    """Every run of ``least`` letters or more in the texts, A to Z in lower case, as rows of
    ``doc_id`` and ``word``. Null texts have none."""
    runs = F.regexp_extract_all(fold_case(F.col(text)), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


class _Trie:
    """Words under the counts of their letter groups, below a half that must agree."""

    def __init__(self, words: list[str], halves: pa.Array):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.lengths)
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), self.lengths)
        self.counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(words) * GROUPS
                                  ).reshape(-1, GROUPS)
        # A child's number is its place among the sorted pairs of parent and count.
        self.width = int(self.counts.max(initial=0)) + 3
        self.top = node = halves.dictionary_encode().indices.to_numpy().astype(np.int64)
        self.children = []
        for level in range(GROUPS):
            pairs, node = np.unique(node * self.width + self.counts[:, level] + 1, return_inverse=True)
            self.children.append(pairs)
        self.members = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.members], np.arange(node.max(initial=-1) + 2))

    def near(self, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each of ``word`` with the words of equal or greater length that are one edit away."""
        for a, b in self._descend(0, word, self.top[word], 1, 1):
            longer = self.lengths[b] - self.lengths[a]
            a, b, longer = (x[(a != b) & (longer >= 0)] for x in (a, b, longer))
            shared = self._shared(a, b, 1) + self._shared(a, b, -1)
            near = shared >= self.lengths[a] - (longer == 0)
            yield a[near], b[near]

    def _descend(self, level: int, word: np.ndarray, node: np.ndarray, surplus: int, deficit: int
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow all ``word`` from their ``node`` at once; they have the same budget left."""
        if level == GROUPS:
            sizes = self.first[node + 1] - self.first[node]
            total = np.cumsum(sizes)
            cuts = np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))
            for part in np.split(np.arange(len(word)), cuts):
                size = sizes[part]
                skipped = self.first[node[part]] - np.cumsum(size) + size
                at = np.arange(size.sum()) + np.repeat(skipped, size)
                yield np.repeat(word[part], size), self.members[at]
            return
        pairs = self.children[level]
        for step in range(-deficit, surplus + 1):
            wanted = node * self.width + self.counts[word, level] + 1 + step
            child = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            found = pairs[child] == wanted
            if found.any():
                yield from self._descend(level + 1, word[found], child[found],
                                         surplus - (step > 0), deficit - (step < 0))

    def _shared(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Equal characters of each pair, counted from the front (1) or from the back (-1)."""
        first = [self.ends[x] - (self.lengths[x] if step > 0 else 1) for x in (a, b)]
        same, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for i in range(int(self.lengths[a].max(initial=0))):
            left = left[i < self.lengths[a[left]]]
            left = left[self.codes[first[0][left] + i * step] == self.codes[first[1][left] + i * step]]
            if not len(left):
                break
            same[left] += 1
        return same


def _near_in_trie(table: pa.Table) -> pa.Table:
    words = table.column("word").combine_chunks()
    size, block = table.column("size").to_numpy(), table.column("block").to_numpy()
    last = table.column("last").to_numpy(zero_copy_only=False)
    trie = _Trie(words.to_pylist(), table.column("half").combine_chunks())
    across = len(np.unique(block)) > 1
    found = [np.zeros((2, 0), np.int64)]
    # Halves are those of words of ``size`` characters, which look for others of that size and for
    # longer ones.
    for a, b in trie.near(np.flatnonzero(trie.lengths == size)):
        # A pair that shares both halves is found by the first one.
        keep = ~last[a] | (trie._shared(a, b, 1) < size[a] // 2)
        if across:
            keep &= block[a] != block[b]
        a, b = a[keep], b[keep]
        back = trie.lengths[b] > trie.lengths[a]
        found += [np.stack([a, b]), np.stack([b[back], a[back]])]
    a, b = np.concatenate(found, axis=1)
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)),
                     "near_n": pa.array(table.column("n").to_numpy()[b])})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Both directions of every pair of near words of a stored table (``word``, ``n``) of distinct
    words: ``word``, ``near`` and ``near_n``."""
    length = F.char_length("word")
    halved = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    halved = materialize(halved.select(
        "word", "n", "size", F.posexplode(F.array(F.left("word", half), F.right("word", half))).alias(
            "side", "half")).select("word", "n", "size", (F.col("side") == 1).alias("last"), F.concat_ws(
                " ", "side", "size", "half").alias("half")), "word-halves")
    sizes = materialize(halved.groupBy("half").agg(F.count(F.lit(1)).alias("words")).filter(
        "words > 1"), "word-halves")
    total = sizes.agg(F.sum("words")).first()[0] or 0
    blocks = F.ceil(F.col("words") / TRIE_WORDS).cast("int")
    # Rare halves share a trie by hash; a frequent one has tries of its own.
    together = F.pmod(F.xxhash64("half"), F.lit(total // (TRIE_WORDS // 2) + 1)).cast("string")
    placed = join_facts(halved, sizes.withColumns({
        "blocks": blocks, "trie": F.when(blocks > 1, F.col("half")).otherwise(together)}),
        ["half"], "words")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = placed.withColumn("other", other).select(
        "word", "n", "size", "last", "half", "block", "trie", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    return paired.groupBy("trie", "low", "high").applyInArrow(
        _near_in_trie, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Per word that has a form, the last form that following forms leads to. A form is written more
    often than its word, so there are no circles; each round doubles the steps taken."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots")
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        reached = moved.drop("moved")


def spelling_variants(words: DataFrame, least: int = 6, seen: int = 5, times: int = 5,
                      word: Column | str = "word") -> DataFrame:
    """Distinct words of ``least`` characters or more that occur ``seen`` times or more.

    ``words`` has a row for each occurrence. Per word: its occurrences ``n``, ``n_near`` near words,
    its ``form``, the near word that occurs most (of equals the first in code-point order) if that
    occurs ``times`` as often, ``form_n``, and the ``root`` that following forms leads to.
    """
    column = F.col(word) if isinstance(word, str) else word
    vocabulary = materialize(words.select(column.alias("word")).filter(
        F.char_length("word") >= least).groupBy("word").agg(
            F.count(F.lit(1)).alias("n")).filter(F.col("n") >= seen), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= times * F.col("n")
    judged = materialize(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
