"""Main text of web pages. All pages and their words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.llm import html_text

WORDS = "stone river winter light valley people gather across gentle water north field carry song bread".split()
LEGAL = "Copyright Example Media. All rights reserved. Terms of use."
REPLIES = ["Nice post, thanks for sharing! Reply", "Great read, thanks! Reply", "I disagree, sorry. Reply"]


def prose(pick, n=60):
    return " ".join(pick.choice(WORDS) for _ in range(n)).capitalize() + "."


def corpus():
    pick = random.Random(3)
    for _ in range(80):
        yield (
            f"<html><body><nav><a href=/>Home</a> <a href=/a>About</a></nav><article><h1>{prose(pick, 5)}</h1><p>{prose(pick)}</p></article>"
            f'<div class="comments"><p>{pick.choice(REPLIES)}</p></div><footer>{LEGAL}</footer></body></html>'
        )


@pytest.fixture(scope="module")
def model(spark):
    pages = spark.createDataFrame([(p,) for p in corpus()], "html string")
    return html_text.learn_text_model(pages)


@pytest.mark.parametrize("name", ["post-share-count", "header-image-layout", "content"])
def test_a_misleading_name_does_not_lose_the_article(model, name):
    text = prose(random.Random(5))
    page = f'<body><nav><a href=/>Home</a></nav><div class="{name}"><p>{text}</p><p>{text}</p></div><footer>{LEGAL}</footer>'
    assert html_text.main_text(page, model) == f"{text} {text}"


def test_unmarked_clutter_is_known_by_its_words(model):
    text = prose(random.Random(6))
    page = f'<body><div class="a"><p>{text}</p></div><div class="reader-talk"><p>{REPLIES[0]}</p></div><div class="legal">{LEGAL}</div>'
    assert html_text.main_text(page, model) == text


def test_comments_longer_than_a_marked_article_stay_out(model):
    text = prose(random.Random(7), 20)
    page = f'<article><p>{text}</p></article><div class="comments"><p>{prose(random.Random(8), 200)}</p></div>'
    assert html_text.main_text(page, model) == text


def test_neighbours_outweigh_weak_evidence():
    nodes = html_text.nodes_of("<div><section>one</section><section>two</section><section>three</section></div>")
    assert html_text.content_of(nodes, np.array([2.5, -0.2, 2.5])) == "one two three"
    assert html_text.content_of(nodes, np.array([2.5, -2.5, 2.5])) == "one three"


def test_pages_keep_their_other_columns(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "just text", "y"), (3, "just text", "y")]
    pages = spark.createDataFrame(rows, "kept long, html string, main_text string")
    found = html_text.with_main_text(pages)
    assert sorted(map(tuple, found.collect())) == [(1, ""), (2, ""), (3, "just text"), (3, "just text")]
    assert html_text.with_main_text(pages.limit(0)).count() == 0
