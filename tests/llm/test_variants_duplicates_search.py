"""Spelling variants, b-bit MinHash duplicates and ranked search against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfold.llm import minhash_dedup, set_links, spelling
from tests.llm import models


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= times * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None)
            for w, n in counts.items()}


@pytest.mark.parametrize("trie_words", [40_000, 20])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, trie_words):
    # A small trie makes the ends that many words share span several tasks.
    monkeypatch.setattr(spelling, "TRIE_WORDS", trie_words)
    rng = random.Random(5)
    counts = Counter({"x" * 30_000: 9, "x" * 30_001: 90, "ünïcödé": 8, "unïcödé": 800, "short": 50, "seldom": 2})
    while len(counts) < 400:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 9)))
        counts[word] = rng.choice([5, 6, 30, 160, 900])
    rows = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")))
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == plain_variants({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert any(form and root != form for form, root, *_ in got.values())


def test_letter_runs(spark):
    df = spark.createDataFrame([(1, "ABCDEF-abcdeÉÉ 12 short Ωabcdefg_hijklmn"), (2, None), (None, "")],
                               "doc_id int, text string")
    assert [tuple(r) for r in spelling.letter_runs(df).collect()] == [
        (1, "abcdef"), (1, "abcdeÉÉ"), (1, "abcdefg"), (1, "hijklmn")]


@pytest.mark.parametrize("compared,block_sets", [(48, 4_000), (3, 20)])
def test_crowded_bands_and_blocks_lose_no_link(spark, monkeypatch, compared, block_sets):
    # Limits far below the usual ones, so that few texts make crowded bands and several blocks.
    monkeypatch.setattr(set_links, "BLOCK_SETS", block_sets)
    rng = random.Random(9)
    texts = {}
    for family in range(3):
        base = [f"w{family}x{i}" for i in range(120)]
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts[len(texts)] = " ".join(copy)
    sets = {i: models.shingles(t) for i, t in texts.items()}
    df = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(4)
    monkeypatch.setattr(minhash_dedup, "COMPARED", compared)
    got = {r["doc_id"]: r["component_id"] for r in minhash_dedup.near_duplicates(df, 3, 85, 100).collect()}
    assert got == models.components(sets, 85, 100)


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(3)
    for shared, total in ((85, 100), (30, 100), (0, 100)):
        found = []
        for _ in range(200):
            tokens = rng.integers(0, 2**64, total, np.uint64)
            own = (total - shared) // 2
            a, b = tokens[own:], tokens[:total - own]
            found.append(minhash_dedup.estimated_similarity(
                *(minhash_dedup.pack_bits(minhash_dedup.minima(x)) for x in (a, b))))
        assert abs(np.mean(found) - (total - 2 * own) / total) < 0.02


def test_links_inside_a_group_equal_brute_force(monkeypatch):
    rng = np.random.default_rng(1)
    for trial in range(60):
        monkeypatch.setattr(set_links, "CELLS", [8_000_000, 60, 400][trial % 3])
        base = rng.integers(0, 2**63, 40, np.uint64)
        sets = [np.unique(np.concatenate([rng.permutation(base)[rng.integers(0, 12):],
                                          rng.integers(0, 2**63, rng.integers(0, 8), np.uint64)]))
                for _ in range(rng.integers(1, 40))]
        want = models.components({i: frozenset(s.tolist()) for i, s in enumerate(sets)}, 85, 100)
        got = set_links.link_sets(sets, np.zeros(len(sets), int), 85, 100)
        assert dict(enumerate(got.tolist())) == want


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_a_quoted_passage_does_not_keep_sets_in_one_group(spark):
    # Sets of 40 tokens: 12 of a passage that all of them quote, the others their own.
    sets = {node: {*range(12), *range(1000 * node, 1000 * node + 28)} for node in range(1, 9)}
    sets[20] = sets[3] - {5, 3001} | {7}
    sets[21] = sets[3] - {3000, 3004, 3005} | {99_999}
    tokens = spark.createDataFrame([(node, len(s), 1, token) for node, s in sets.items() for token in s],
                                   "node long, n long, root long, token long")
    links = {(r["a"], r["b"]) for r in set_links.rare_token_links(tokens, 80, 100).filter("a <> b").collect()}
    assert links == {(20, 3), (21, 3)}
