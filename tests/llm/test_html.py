"""Tests for main text extraction. The pages here are synthetic, some deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwork.llm import queries
from martwork.llm.crf import Chain, Crf, compute_pairwise_marginals
from martwork.llm.html_blocks import Page
from martwork.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    train_extractor,
)
from martwork.llm.html_features import extract_features
from martwork.llm.html_layouts import example_page
from martwork.llm.tables import SCHEMAS
from tests.llm.corpus import prose, read_sample_rows
from tests.support import make_df, sort_rows, collect_sorted_rows

ONE = prose(1, 60) + "."
TWO = prose(2, 35) + "."
NOISE = prose(3, 25) + "."
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Ok.</p><p>{TWO}</p>"
WANTED = f"Title {ONE} Ok. {TWO}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
COMMENTS = f"<h3>Comments</h3>{f'<div><span>Reader</span><p>{NOISE * 6}</p></div>' * 3}"
LAYOUTS = {
    "tags": f"<header>{MENU}</header><main>{BODY}</main><aside><p>{NOISE}</aside><footer>©</footer>",
    "classes": f"<div id=top class=navBar>{MENU}</div><div class='post'>{BODY}</div>"
    f"<div id=comments>{COMMENTS}</div><div class=cookie-bar><p>{NOISE}</div>",
    "bare": f"<div>{MENU}</div><div>{NOISE}</div><div class=x1>{BODY}</div><div>© {NOISE}</div>",
    "bare with comments": f"<div>{MENU}</div><div>{BODY}</div><div>{COMMENTS}</div><div>©</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOISE}<tr><td>© Site</table>",
    "nested furniture": f"<article>{BODY.replace('<p>Ok', f'<div class=ad>{NOISE}</div><p>Ok')}"
    f"<form><p>{NOISE}</p><input></form><section class=comments>{COMMENTS}</section></article>",
    "misleading wrapper": f"<form><div class='has-sidebar'><nav>{MENU}</nav><div>{BODY}</div>"
    f"<div class=sidebar><p>{NOISE}</p></div></div></form>",
    "hidden": f"<article>{BODY}<p hidden>{NOISE}<div style='display: none'>{NOISE}</div></article>",
    "no container": f"<body><nav>{MENU}</nav>{BODY}<footer>{NOISE}</footer>",
    "only the article": BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, SCHEMAS["pages"], []))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a<b>b</B>\n c<br>d<p>e &amp;lt; &#233;&#x20AC; 1 < 2",
            ["ab c d", "e &lt; é€ 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><style>p{}</style>a',
            ["a"],
        ),
        (
            '<div title="a>b">x<svg><text>no</text></svg>y<svg/></div></div></p>z<a hr',
            ["xy", "z"],
        ),
        ("<![odd<p>a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
    ],
    ids=range(5),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>a", "<a ", '<a b="', "<!--", "</b>", "<li><h2>a", "<script "]
)
def test_handles_repeated_markup_in_linear_time(model, unit):
    assert set(extract_page_text(unit * 20_000, model)) <= {"a", " "}


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(20):
        emissions = rng.normal(size=5)
        transitions = rng.normal(size=(2, 2, 2))
        transition_types = rng.integers(2, size=5)
        scores = transitions[transition_types] * (np.arange(5) > 0)[
            :, None, None
        ] + emissions[:, None, None] * [0, 1]
        weights = {
            labels: np.exp(scores[range(5), (0, *labels[:-1]), labels].sum())
            for labels in product((0, 1), repeat=5)
        }
        crf = Crf(dict(zip("abcde", emissions.tolist())), transitions.tolist())
        assert tuple(crf.decode(Chain("abcde", transition_types))) == max(
            weights, key=weights.get
        )
        pair_weight = sum(
            weight for labels, weight in weights.items() if labels[2:4] == (1, 0)
        )
        actual = compute_pairwise_marginals(scores[:, None])[3, 0, 1, 0]
        assert actual == pytest.approx(pair_weight / sum(weights.values()))


def test_label_accuracy_on_held_out_layouts(model):
    chains = [
        extract_features(Page(example_page(seed))) for seed in range(100_000, 100_300)
    ]
    is_correct = np.concatenate(
        [np.equal(model.decode(chain), chain.labels) for chain in chains]
    )
    assert is_correct.mean() > 0.97


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, name):
    assert extract_page_text(LAYOUTS[name], model) == WANTED


def test_model_learns_from_custom_labels(spark):
    template = "<article><p>{}</p></article><footer {}><p>wanted</p></footer>"
    labelled = [
        (template.format(prose(seed, 30), 'data-main-text="1"'),) for seed in range(20)
    ]
    custom_model = train_extractor(
        make_df(spark, "html string", labelled), n_examples=0
    )
    assert extract_page_text(template.format(ONE, ""), custom_model) == "wanted"


def test_returns_one_row_per_input_row(spark, model):
    cases = [
        (1, None, None, ""),
        (2, "b", "", ""),
        (3, "c", f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        (4, "d", f"<article>{f'<p>{ONE}' * 3000}", " ".join([ONE] * 3000)),
        *[(None, "e", "<article><p>😀 é</article>", "😀 é")] * 2,
    ]
    pages = make_df(spark, SCHEMAS["pages"], [case[:3] for case in cases])
    actual = collect_sorted_rows(
        extract_main_text(pages.withColumn("text", lit("own")), model)
    )
    assert actual == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir, model):
    pages = dict(read_sample_rows(sample_dir, "pages", "page_id", "html"))
    expected = {}
    for page_id, markup in pages.items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        expected[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(
            collect_sorted_rows(
                queries.page_main_texts(spark, sample_dir), "page_id", "text"
            )
        )
        == expected
    )
    assert {
        page_id: extract_page_text(markup, model) for page_id, markup in pages.items()
    } == expected
