"""Tests for main-text extraction: exact inference, malformed HTML parsing and held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.dom import Page
from riskloom.llm.html_extraction import (
    extract_main_text,
    extract_main_text_batch,
    train_content_model,
)
from riskloom.llm.page_features import PageBatch
from riskloom.llm.page_layouts import generate_labelled_layouts
from riskloom.llm.queries import html_extraction, read_corpus_table
from riskloom.llm.tree_crf import Forest, sum_product
from tests.llm.samples import documents, prose

SCHEMA = "page_id bigint, url string, html string"
TITLE = "The title"
FIRST = prose(1, 60)
SECOND = prose(2, 45)
OTHER = prose(3, 25)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p>"
MENU_HTML = "<ul>" + '<li><a href="/x">Some section</a>' * 5 + "</ul>"
COMMENT_HTML = f"<div><b>Ann</b><p>{OTHER}</p></div>"
FRAGMENTS = "<p> </p> <li> <td> <tr> <a> </a> <div> </div> <h1> <!-- < x &".split()
# Synthetic pages, written independently of the model's training layouts.
PAGES = [
    f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main>{ARTICLE_HTML}</main><footer>{OTHER}</footer>",
    f'<div id="top">{MENU_HTML}</div><div class="x1">{ARTICLE_HTML}</div><div class="x2">© Someone 2020</div>',
    f'<article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>{f"<p>{OTHER}</p>" * 40}</article>',
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</table><p>All rights reserved.",
    f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><aside><p>{OTHER}</aside></div></form>',
    f'<div class="cookieNotice"><p>{OTHER}</p><button>OK</button></div>{ARTICLE_HTML}<nav>{MENU_HTML}</nav>',
    f'<div class="post"><h1>{TITLE}</h1><div><p>{FIRST}</p><div class="ad-slot"><p>{OTHER}</div>'
    f"<p>Short.</p><p hidden>{OTHER}</p><p>{SECOND}</p><div><h3>More</h3>{MENU_HTML}</div></div></div>",
    f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 9}</div></div>",
]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_content_model(read_corpus_table(spark, tiny_dir, "pages"))


def test_message_passing_matches_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    forest = Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1]))
    unary = rng.normal(size=7)
    pairwise = rng.normal(size=(7, 2, 2))
    nodes = np.arange(7)
    expected = np.zeros((7, 2, 2))
    for states in map(np.array, product([0, 1], repeat=7)):
        parent_states = np.where(forest.depths == 0, 1, states[parents])
        expected[nodes, parent_states, states] += np.exp(
            unary @ states + pairwise[nodes, parent_states, states].sum()
        )
    assert sum_product(forest, unary, pairwise) == pytest.approx(
        expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b<br>c<p> d\n\te </p>f", ["ab c", "d e", "f"]),
        (
            '<script>x="</p>"</SCRIPT><!-- <p>no --><p id="a>b">1 < &amp;lt; &#x41;',
            ["1 < &lt; A"],
        ),
        (
            "<div>a<span style='display: none'>b</span>c<hr>d</span></div></div>e",
            ["ac", "d", "e"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
    ids=["unclosed", "unseen", "hidden", "deep", "huge reference"],
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert Page(source).texts == blocks


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_returns_one_result(model, fragments):
    assert len(extract_main_text_batch(["".join(fragments)], model)["text"]) == 1


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_extracts_article_from_unseen_layouts(model, number):
    actual = extract_main_text_batch([PAGES[number]], model)["text"][0].as_py()
    assert actual.split("\n\n") == [TITLE, FIRST, "Short.", SECOND]


@pytest.mark.parametrize("n_replies", [100, 5_000])
@pytest.mark.parametrize(
    "layout",
    [
        '<article>{}<section id="comments"><h2>Replies</h2>{}</section></article>',
        '<div>{}</div><div id="comments">{}</div>',
        '<article>{}</article><div class="x9">{}</div>',
    ],
    ids=["inside", "after", "unnamed"],
)
def test_extracts_article_regardless_of_reply_count(model, layout, n_replies):
    page = layout.format(ARTICLE_HTML, f"<p>{OTHER}</p>" * n_replies)
    actual = extract_main_text_batch([page], model)["text"][0].as_py()
    assert actual.split("\n\n") == [TITLE, FIRST, "Short.", SECOND]


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ("", ""),
        ("<article></article>", ""),
        ("<article><p>Word</p></article>", "Word"),
        ("<article><h1>A</h1><p>Word</p></article>", "A\n\nWord"),
    ],
)
def test_excludes_boilerplate_when_article_is_short_or_missing(model, article, text):
    comments = f"<p>{OTHER}</p>" * 3
    boilerplate = f'<div class="comments">{comments}</div><aside>{comments}</aside><footer>{OTHER}'
    assert (
        extract_main_text_batch(
            [f"<nav>{MENU_HTML}</nav>{article}{boilerplate}"], model
        )["text"][0].as_py()
        == text
    )


def test_accuracy_on_held_out_layouts(model):
    batch = PageBatch(generate_labelled_layouts(300, seed=99))
    probabilities = model.marginals(batch.forest, batch.features, batch.kinds)
    assert ((probabilities >= 0.5) == batch.given_labels())[
        batch.is_text
    ].mean() >= 0.98


def test_extracts_exact_article_text_from_crawl(spark, small_dir):
    html_by_id = dict(
        read_corpus_table(spark, small_dir, "pages").select("page_id", "html").collect()
    )
    for row in html_extraction(spark, small_dir).collect():
        article = re.search(
            "<article>(.*)</article>", html_by_id.pop(row.page_id), re.S
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n\n".join(filter(None, blocks)),
            len(row.text),
        )
    assert not html_by_id


def test_extraction_handles_edge_case_rows(spark, model):
    rows = [(None, None, None), (1, "u", ""), *[(2, None, f"<p>{FIRST}")] * 2]
    rows.append((3, "u", f"<article>{f'<p>{FIRST}' * 5_000}"))
    actual = (
        extract_main_text(documents(spark, rows, SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "",
        "",
        FIRST,
        FIRST,
        "\n\n".join([FIRST] * 5_000),
    ]
    empty_df = documents(spark, [], SCHEMA)
    assert (
        extract_main_text(empty_df, train_content_model(empty_df, n_layouts=5)).count()
        == 0
    )
