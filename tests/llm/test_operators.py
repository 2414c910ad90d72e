"""Line dedup, HTML text, signatures, components, policies and the pipeline's stages."""

import os
import random
import re

import numpy as np
import pytest

from starfold.llm import decontamination, html_text, jaccard_join, licenses, secrets


def test_html_keeps_the_article_only():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Big &amp;
    bold</h1><p>First <b>para</b>graph<br>goes on.<p>Second.<div class="ad">Buy</div>
    <script>var t = "</p>";</script><form>Mail</form><p>Third is a longer paragraph of text.</article>
    <section id="comments"><p>Nice article, thank you all very much indeed!</section>
    <footer>&copy; us</footer>"""
    assert html_text.main_text(page) == (
        "Big & bold\nFirst paragraph goes on.\nSecond.\nThird is a longer paragraph of text.")
    assert html_text.main_text(None) == html_text.main_text("<p> </p>") == ""


LONG = "A long paragraph of running text that goes on for quite a while without any tag. " * 4
WHOLE = f"Title\n{LONG.strip()}\nShort end."
BODY = f"<h1>Title</h1><p>{LONG}</p><p>Short end.</p>"
MENU = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Aside</p></div>'


@pytest.mark.parametrize("page", [
    f'<div class="site has-sidebar">{MENU}<article>{BODY}</article></div>',
    f'<article class="post category-social tag-search">{BODY}</article>',
    f'<div class="layout sidebar"><div class="widget">{MENU}<main>{BODY}</main></div></div>',
    f'<div id="search"><div role="main" class="menu">{BODY}</div></div><div class="ad">Buy</div>',
])
def test_html_layout_names_do_not_hide_an_article(page):
    assert html_text.main_text(f"<body>{page}<footer>Us</footer></body>") == WHOLE


COMMENT = f'<article class="comment"><p>{LONG.replace("running", "angry")}</p></article>'


@pytest.mark.parametrize("page", [
    f'<form action="/page"><div>{MENU}</div><article>{BODY}</article></form>',
    f'<article>{BODY}</article>{COMMENT}{COMMENT}',
    f'<main>{BODY}<section id="comments">{COMMENT}</section></main>',
    f'<article>{BODY}<form><p>Mail us</p></form></article><div class="related"><article>{LONG}</article></div>',
    f'<div class="comments-open"><article>{BODY}</article></div>',
])
def test_html_forms_around_articles_and_articles_of_others(page):
    assert html_text.main_text(f"<body>{page}<footer>Us</footer></body>") == WHOLE


def test_html_names_made_from_text_do_not_hide_it():
    page = (f'<article><h2 id="related-work">Related work</h2><p class="text-navy">{LONG}</p>'
            '<h2 id="search">Search</h2><p id="comments">On comments.</p></article>')
    assert html_text.main_text(page) == f"Related work\n{LONG.strip()}\nSearch\nOn comments."


PARTS = "".join(f"<p>Part {i}.</p>" for i in range(9))


@pytest.mark.parametrize("page", [
    f"<main><h1>Title</h1><p>Intro</p><article><p>{LONG}</p>{PARTS}</article></main>",
    f"<article><h1>Title</h1><p>Intro</p></article><article><div><p>{LONG}</p></div></article>"
    f"<article>{PARTS}</article>",
    f"<div><a href=/>Home</a></div><div><h1>Title</h1><p>Intro</p><p>{LONG}</p>{PARTS}</div>",
])
def test_html_keeps_every_part_of_the_text(page):
    parts = [f"Part {i}." for i in range(9)]
    assert html_text.main_text(f"<body>{page}</body>").split("\n") == [
        "Title", "Intro", LONG.strip(), *parts]


def example(pattern, rng):
    """A text that ``pattern`` matches, with its options and alternatives drawn at random."""
    pattern = re.sub(r"\(\?<!.*?\)", "", pattern)
    pattern = re.sub(r"\(\?<?=", "(?:", pattern)
    pattern = re.sub(r"\[0-9\]\{2\}", "11", pattern)
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        words = rng.choice(group[1].split("|")) if not group[2] or rng.random() < 0.5 else ""
        # An option within the group is settled before the group itself may go.
        words = re.sub(r"(.)\?", lambda m: rng.choice((m[1], "")), words)
        pattern = pattern[:group.start()] + words + pattern[group.end():]
    return re.sub(r"(.)\?", lambda m: rng.choice((m[1], "")), pattern)


def test_every_license_rule_is_tried_on_its_own_examples():
    rng, trials = random.Random(3), licenses.trials()
    for rule in licenses.signatures():
        for _ in range(20):
            text = f" {example(rule.pattern, rng)} "
            assert re.search(rf"(?<= ){rule.pattern}(?= )", text), (rule, text)
            assert re.search(licenses.GATE, text), (rule, text)
            # Titles are tried only where the name is spelled out.
            assert (rule.label, rule.keyword) in licenses.TITLES or rule.keyword in text, (rule, text)
            assert re.search(trials[rule.keyword], text), (rule, text)


def test_license_headers_and_titles(spark):
    notices = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "Apache License, Version 2.0, January 2004": "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "Licensed under the Apache License.": "apache", "Released under the MPL.": "mpl",
        "Available under the Eclipse Public License": "epl", "Released under the GPLv3": "gpl-3.0",
        "distributed under LGPLv3": "lgpl-3.0", "Eclipse Public License - v 2.0": "epl-2.0",
        "GNU Lesser General Public License, Version 3, 29 June 2007": "lgpl-3.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2":
            "gpl-2.0",
        "Apache helicopters fly; see the map for more.": None,
        "Apache-2.0 OR MIT": "apache-2.0 mit", "MIT OR Apache-2.0": "apache-2.0 mit",
        "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": "bsd-3-clause gpl-2.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "This text: CC BY-NC-SA": "cc-by-nc-sa",
        "GPLv2+": "gpl-2.0", "You should have a copy of the GNU Lesser General Public License": "lgpl",
        "Er kam mit dem Rad or with a bus and mit einem Freund.": None,
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")
    found = {r["doc_id"]: {d["label"] for d in r["detections"] if not d["base"]}
             for r in licenses.detect(docs).collect()}
    assert found == {i: set((labels or "").split()) for i, labels in enumerate(notices.values())}


def test_secrets_tell_how_many_repositories_and_owners_hold_them(spark):
    # Made-up credentials that open nothing.
    rows = [(i, "password=copied-by-one-owner", "ann", f"ann/{i}") for i in range(4)]
    rows += [(4, "password=in-a-single-place", "ann", "ann/0")]
    rows += [(5 + i, "password=published-example", f"owner{i}", f"owner{i}/a") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, owner string, repository string")
    found = secrets.scan(docs, repository=docs.repository, owner=docs.owner).collect()
    got = {r["doc_id"]: [(s["repositories"], s["owners"], s["live"]) for s in r["secrets"]]
           for r in found}
    assert got == {**{i: [(4, 1, True)] for i in range(4)}, 4: [(1, 1, True)],
                   **{i: [(3, 3, False)] for i in range(5, 8)}}


def test_secrets_in_very_long_texts(spark):
    # Made-up key headers and values, repeated far beyond any real text.
    texts = ["-----BEGIN " + "AB " * 3_000_000 + "PRIVATE KEY-----", "-----BEGIN " + "AB " * 3_000_000,
             "password=" + "a1B" * 3_000_000, "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [(s["kind"], s["end"]) for s in r["secrets"]] for r in secrets.scan(docs).collect()}
    assert found[0] == [("private_key", len(texts[0]))] and found[1] == []
    assert found[2][0] == ("assign", len(texts[2])) and found[3] == [("private_key", 31)]


@pytest.mark.parametrize("num", [80, 90])
def test_similar_sets_share_a_signature(num):
    like, rng = jaccard_join.Similarity(num, 100), np.random.default_rng(0)
    linked = 0
    for _ in range(3000):
        n = int(np.exp(rng.uniform(0, 6))) + 1
        tokens = np.unique(rng.integers(0, 2**64, 2 * n, dtype=np.uint64))
        a, edits = np.sort(tokens[:n]), int(rng.integers(0, n // 5 + 2))
        b = np.unique(np.concatenate([rng.permutation(a)[edits // 2:], tokens[n:n + edits]]))
        both = len(np.intersect1d(a, b))
        if both < n and 100 * both >= num * (len(a) + len(b) - both):
            linked += 1
            assert np.intersect1d(jaccard_join.signatures(a, like),
                                  jaccard_join.signatures(b, like)).size
    assert linked > 300


def test_filters_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{i % 2}x{k}" for k in range(30)), 7, 8) for i in range(4)],
                                 "doc_id int, text string, _later int, hit int")
    kept = jaccard_join.keep_one_of_each(docs)
    assert sorted(tuple(r)[0::2] for r in kept.collect()) == [(0, 7), (1, 7)]
    items = spark.createDataFrame([(1, "w0x3 w0x4")], "item_id int, text string")
    clean = decontamination.drop_contaminated(docs.withColumnRenamed("_later", "later"), items)
    assert {r["doc_id"] for r in clean.collect()} == {1, 3} and clean.columns[2:] == ["later", "hit"]


def test_a_passage_of_all_items_names_each_of_them(spark):
    template = "answer the question below with one of the four letters given"
    items = spark.createDataFrame(
        [(i, f"{template} item{i}") for i in range(500)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"So {template}."), (2, "nothing of that"), (None, template)],
                                 "doc_id int, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"])
             for r in decontamination.contained_windows(docs, items).collect()}
    everyone = sorted(str(i) for i in range(500))
    assert found == {1: (11, everyone), 2: (0, []), None: (11, everyone)}
