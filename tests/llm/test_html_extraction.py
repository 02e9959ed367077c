"""The pages and their reader comments are made up for the test."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platescore.llm.boosting import BoostedTrees
from platescore.llm.dom import parse
from platescore.llm.html_extraction import (
    decode,
    extract_pages,
    extract_main_text_batch,
    train_default_model,
    train,
)
from platescore.llm.node_features import Forest
from platescore.llm.page_layouts import generate_labelled_page
from tests.llm.support import prose
from tests.support import data_dir, collect_tuples

TITLE = prose(0, 6)
FIRST = prose(1, 60)
SECOND = prose(2, 9)
THIRD = prose(3, 45)
OTHER = prose(4, 50)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>About us</a></ul>"
LAYOUTS = [
    f"<header><p>Daily news</p><nav>{LINKS}</nav></header><main><article>{ARTICLE}</article></main><footer>{OTHER}",
    f"<div id=top>{LINKS}</div><div id=content>{ARTICLE}</div><div id=comments><p>{OTHER}<p>{OTHER}<p>{OTHER}</div>",
    f"<div class=a>{LINKS}</div><div class=b>{ARTICLE}</div><div class=c><a href=/>Terms</a> All rights reserved</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td colspan=2>&copy; 1999 <a href=/>Contact</a></table>",
    f"<form id=page><div class=menu>{LINKS}</div><div class=story>{ARTICLE}</div><div class=footer>Legal</div></form>",
    f"<div class=cookieNotice><p>{OTHER}</p><button>OK</button></div><main>{ARTICLE}</main><aside><p>{OTHER}</aside>",
    f"<article><h1>{TITLE}</h1><p>{FIRST}<div class=ad-slot>{OTHER}</div><p>{SECOND}<aside>{OTHER}</aside><p>{THIRD}",
    f"<article>{ARTICLE}<section class=comments><h2>Replies</h2><article class=comment><p>{OTHER}</article></section>",
    f"<nav>{LINKS}</nav><div class=post><h2>{TITLE}</h2><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div>",
    f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SECOND}<p>{THIRD}<form><p>Sign up today<input></form>",
    f"<nav>{LINKS}</nav>{ARTICLE}<footer><p>{OTHER}</p></footer>",
    ARTICLE,
]


@pytest.fixture(scope="module")
def model(spark) -> BoostedTrees:
    return train_default_model(spark)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["a bc d", "<e> é&amp;"],
        ),
        (
            "<title>t</title>a<script>'</p>'</script><!-- <p>x -->b<style>p{}</style><BR>c",
            ["ab", "c"],
        ),
        ('<div title="a>b">1 < 2</span></div>after', ["1 < 2", "after"]),
        (
            "<p hidden>x<p>y<span style='display: none'>z</span><svg/>!<select><option>o</select>",
            ["y!"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><a href='", ["a", "b", "c", "d"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(6),
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


@settings(deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <br> <!-- <a > ' x".split()
        )
    )
)
def test_extraction_handles_arbitrary_markup(model, parts):
    assert len(extract_main_text_batch(pa.array(["".join(parts), ""]), model)) == 2


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.7)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], trees=40, depth=3)
    assert np.mean((trees.logits(features[3000:]) > 0) == labels[3000:]) > 0.93


def test_decode_drops_descendants_of_dropped_nodes():
    forest = Forest(["<div><p>a</p></div><div><p>b</p></div>"])
    assert (
        decode(forest, np.array([1.0, -1, 2, 3, -9, 2, 3])).tolist()
        == [True] * 4 + [False] * 3
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_main_text_batch(pa.array([page]), model)[0].as_py().split("\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
    ]


def test_accuracy_on_held_out_layouts(model):
    pages = pa.RecordBatch.from_pylist(
        [generate_labelled_page(seed) for seed in range(10**6, 10**6 + 500)]
    )
    assert (
        np.mean(
            np.array(extract_main_text_batch(pages["html"], model))
            == np.array(pages["main_text"])
        )
        > 0.9
    )


def test_extracts_article_text_from_pages_dataset(spark, model):
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet")
    for row in extract_pages(
        pages.withColumn("source", pages["html"]), model
    ).collect():
        html_blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", row.source, re.DOTALL)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in html_blocks
        )
        assert row.text == "\n".join(filter(None, text_blocks))


def test_edge_case_rows(spark, model):
    long_html = f"<p>{FIRST}" * 5000
    nested_html = "<div>" * 5000
    rows = [(1, None), (2, ""), (None, "<p>é🙂"), (None, "<p>é🙂")]
    rows += [(3, f"<article>{long_html}"), (4, f"{nested_html}<article>{ARTICLE}")]
    pages = spark.createDataFrame(
        [(*row, 0, "") for row in rows],
        "page_id int, html string, text int, n_chars string",
    )
    texts = [
        "",
        "",
        "é🙂",
        "é🙂",
        "\n".join([FIRST] * 5000),
        "\n".join([TITLE, FIRST, SECOND, THIRD]),
    ]
    assert collect_tuples(extract_pages(pages, model)) == [
        (row[0], text, len(text)) for row, text in zip(rows, texts)
    ]
    assert extract_pages(pages.limit(0), model).collect() == []


def test_train_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train(spark.createDataFrame([("<p>a", None)], "html string, main_text string"))
