"""Tests for main text extraction. The HTML pages are synthetic."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from hopboard.llm import boosting
from hopboard.llm.dom import DomForest
from hopboard.llm.extraction import (
    extract_main_text,
    generate_synthetic_pages,
    train_weakly_supervised_extractor,
)
from hopboard.llm.queries import page_main_texts
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import table

FIRST_PARAGRAPH = "The council met on Monday, and after a long debate it agreed to repair the old bridge before winter."
SECOND_PARAGRAPH = (
    "Work begins in May. Traffic will use the ferry, which runs every twenty minutes."
)
OTHER = "This has nothing to do with the story, although it is a long and well-formed sentence, with commas."
ARTICLE_HTML = f"<h1>Bridge to be repaired</h1><p>{FIRST_PARAGRAPH}</p><h2>Next steps</h2><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
PAGE_LAYOUTS = [
    f"<header><h1><a href='/'>Site</a></h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article><p>{OTHER * 9}</p></article></section></main><footer>{OTHER}</footer>",
    f"<div class='page has-sidebar'><div id='cookieBanner'>{OTHER}</div><div class='post-body'>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{OTHER}</div></div><div class='sidebar'><p>{OTHER}</p>{MENU_HTML}</div></div>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<p>All rights reserved.</p></div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    f"<article>{ARTICLE_HTML}<aside>{OTHER}</aside><form><p>{OTHER}</p><input></form><p hidden>{OTHER}</p></article>",
    f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer>{OTHER}</footer>",
    f"<article class='tag-ads'><ins class='adsbygoogle'><ins>Ad</ins>{OTHER}</ins>{ARTICLE_HTML}</article>",
    f"<div id='topnav'>{MENU_HTML}</div><div id='maincontent'>{ARTICLE_HTML}<div id='usercomments'><p>{OTHER}</div></div>",
    ARTICLE_HTML,
]


def make_pages_df(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


@pytest.fixture(scope="module")
def trees(spark):
    return train_weakly_supervised_extractor(make_pages_df(spark, []))


def test_extracts_article_from_handwritten_layouts(spark, trees):
    extracted = extract_main_text(
        make_pages_df(spark, [(n, "u", page) for n, page in enumerate(PAGE_LAYOUTS)]),
        trees,
    )
    expected_text = (
        f"Bridge to be repaired\n{FIRST_PARAGRAPH}\nNext steps\n{SECOND_PARAGRAPH}"
    )
    assert sorted(collect_rows(extracted, "page_id", "text")) == [
        (n, expected_text) for n in range(len(PAGE_LAYOUTS))
    ]


def test_generalizes_to_held_out_layouts(spark, trees):
    held_out_pages = generate_synthetic_pages(
        spark, 300, first_seed=10**6
    ).selectExpr("0 AS page_id", "main_text AS url", "html")
    assert (
        extract_main_text(held_out_pages, trees).filter("url = text").count()
        >= 0.95 * 300
    )


def test_handles_markup_and_edge_case_rows(spark, trees):
    cases = {
        None: "",
        "": "",
        "<title>t</title><script>a = '</p>'</script><style>p {}</style><!-- c --><![junk]>": "",
        f"<article><p> &lt;é&#x1F600;\n\t<b>bo</b>ld&nbsp;&amp; <br>{FIRST_PARAGRAPH}<p>End.": f"<é😀 bold &\n{FIRST_PARAGRAPH}\nEnd.",
        f"<nav><a href=/>Home</nav><article><p>{FIRST_PARAGRAPH}&#{'9' * 5000};": f"{FIRST_PARAGRAPH}�",
        f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>": "\n".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
        f"{'<div>' * 5000}<article><p>{FIRST_PARAGRAPH}</p></article>": FIRST_PARAGRAPH,
    }
    rows = [(None, None, page) for page in cases] * 2
    expected = Counter(
        (None, None, cases[page], len(cases[page])) for _, _, page in rows
    )
    assert (
        Counter(collect_rows(extract_main_text(make_pages_df(spark, rows), trees)))
        == expected
    )
    assert extract_main_text(make_pages_df(spark, []), trees).collect() == []


def test_decode_returns_highest_scoring_valid_node_mask():
    forest = DomForest(["<div><p>a</p>b</div><p>c", "d"])
    rng = np.random.default_rng(1)
    masks = [
        np.array(mask)
        for mask in itertools.product([False, True], repeat=len(forest.parent))
    ]
    valid_masks = [mask for mask in masks if (mask <= mask[forest.parent]).all()]
    for log_odds in rng.normal(size=(50, len(forest.parent))):
        assert (
            forest.decode(log_odds)
            == max(valid_masks, key=lambda mask: log_odds[mask].sum())
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(2).random((4, 4000))
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    trees = boosting.fit(features[:, :3000], labels[:3000], n_trees=20)
    assert (
        (boosting.predict_log_odds(trees, features[:, 3000:]) > 0) == labels[3000:]
    ).mean() > 0.95


def test_extracts_article_from_every_sample_page(spark, larger_sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(larger_sample_dir, "pages")
    }
    assert (
        dict(collect_rows(page_main_texts(spark, larger_sample_dir), "page_id", "text"))
        == expected
    )
