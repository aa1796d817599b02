"""Main text extraction tests. The pages defined here, including malformed ones, are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm.crf import ChainModel, LabelledSequences
from cabledger.llm.html_blocks import Page
from cabledger.llm.html_features import Outline
from cabledger.llm.main_text import (
    extract_main_text,
    label_pages,
    extract_leaf_blocks,
    fit_extractor,
)
from cabledger.llm.page_labels import generate_synthetic_page
from cabledger.llm.queries import read_table
from tests.llm import corpus
from tests.llm.corpus import PAGES, generate_text
from tests.support import data_folder, create_dataframe, records, values

HEADLINE = "Ferry service returns"
FIRST_PARAGRAPH = "The ferry will sail again on Monday after repairs that lasted for most of the long winter."
SECOND_PARAGRAPH = "Tickets cost the same as last year, and the first crossing leaves the quay at seven."
READER_COMMENT = "I have waited for this for months, and I only hope that the coffee on board has improved."
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
STORY = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Prices</h2><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "landmarks": f"""<header><h1><a href=/>Harbour Post</a></h1><nav>{LINKS}</nav></header>
        <main><article>{STORY}<footer>Filed under boats.</footer></article>
        <section id=comments><h2>1 comment</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>© Harbour Post</footer>""",
    "insets": f"""<article><header><h1>{HEADLINE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy a boat today.</div><h2>Prices</h2><script>x = "<p>no</p>"</script>
        <p>{SECOND_PARAGRAPH}</p><form><p>Sign up for our letter.</p><button>Send</button></form>
        <div class="userComments"><p>{READER_COMMENT}</p></div></article>""",
    "inline marks": f"""<article><h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p>
        <ins class=adsbygoogle>Buy a boat today, at half of the price that it had last year.</ins>
        <h2><span id=Related_prices>Prices</span></h2>
        <p> <span class=sponsored>Our partner has <b>all</b> that a sailor needs.</span> </p>
        <p><span class=notice>{SECOND_PARAGRAPH[:7]}</span>{SECOND_PARAGRAPH[7:]}</p></article>""",
    "class names": f"""<div class=cookie-banner><p>We use cookies on this site.</p></div>
        <div class="page has-sidebar"><div id=menu>{LINKS}</div><div class=post>{STORY}</div>
        <div class=comments><div class=content><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>
        </div><div class=sidebar><p>{READER_COMMENT}</p></div></div><div id=footer>Imprint</div>""",
    "site name as h1": f"""<div class=masthead><h1>Harbour Post</h1><p>News of the coast.</p></div>
        <div class="entry tag-social">{STORY}</div><div id=replies>{f"<p>{READER_COMMENT}" * 9}</div>""",
    "teasers and nested comments": f"""<div><article><h2><a href=/x>Older</a></h2><p>{READER_COMMENT}</p>
        </article></div><article>{STORY}<div><article><p>{READER_COMMENT}</article></div></article>""",
    "no hints": f"""<div>{LINKS}</div><div>{STORY}</div>
        <div><h3>Most read</h3>{LINKS}</div><div><p>© Harbour Post</p></div>""",
    "table in a form": f"""<form><table><tr><td>{LINKS}<td>{STORY}
        <tr><td colspan=2>© Harbour Post</table></form>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        label_pages(read_table(spark, data_folder("sf0.001"), "pages"))
    )


def extract_texts(spark, model, htmls) -> list[str]:
    pages_df = create_dataframe(
        spark, PAGES, ((n, None, html) for n, html in enumerate(htmls))
    )
    return [
        text
        for _, text in values(extract_main_text(pages_df, model), "page_id", "text")
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d\n\te<p>&lt;f&gt; &amp;amp; &#x1F695;",
            ["a bc d e", "<f> &amp; 🚕"],
        ),
        ("<div>a<div>b</div>c</div></div></p>d", ["a", "b", "c", "d"]),
        (
            "<title>t</title><SCRIPT>'</p>'</SCRIPT ><!-- <p>x --><style>p{}</style>a",
            ["a"],
        ),
        ("<p title='a > b'>1 < 2 > 0<img alt=\">\"/>!", ["1 < 2 > 0!"]),
        (
            "<p>a<span hidden>x</span><svg><text>x</text></svg>b<i style='display: none'>x",
            ["ab"],
        ),
        ("<p>a<script>never closed", ["a"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000 + "<a " * 30_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_html_into_clean_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "html, wrappers",
    [
        ("<p> <i>a <b>b</b></i>&nbsp;<p><i><b>a</b> b</i><p><i><b>a", ["i", "i", "b"]),
        ("<p><i>a</i><i>b</i><p>a<i>b</i><p><i>a</i>b", ["p", "p", "p"]),
        ("<ins>a<div>b</div>c</ins><hr>d", ["ins", "div", "ins", "html"]),
    ],
    ids=range(3),
)
def test_wrapper_is_innermost_element_enclosing_block(html, wrappers):
    assert [block.wrapper.tag for block in Page(html).blocks] == wrappers


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from('< </ > /> p li td a h1 div svg script !-- " = & x'.split())
    )
)
def test_extracts_features_from_malformed_html(fragments):
    outline = Outline(Page("".join(fragments)))
    assert (
        len(outline.features()) == len(outline.relations()) == len(outline.page.blocks)
    )


def test_crf_decoding_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(7, 3))
    relations = rng.integers(2, size=7)
    labels = rng.integers(2, size=7)
    theta = rng.normal(size=11)

    def build_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:3], params[3:].reshape(2, 2, 2))

    def score_paths(params: np.ndarray, span: slice) -> dict[tuple, float]:
        crf = build_model(params)
        span_features = features[span]
        return {
            path: path @ span_features @ crf.weights
            + sum(
                crf.transitions[step]
                for step in zip(relations[span][1:], path, path[1:])
            )
            for path in product((0, 1), repeat=len(span_features))
        }

    def log_likelihood(params: np.ndarray) -> float:
        sequences = [
            (score_paths(params, span), labels[span])
            for span in (slice(5), slice(5, 7))
        ]
        return sum(
            scores[tuple(gold)] - np.logaddexp.reduce(list(scores.values()))
            for scores, gold in sequences
        )

    path_scores = score_paths(theta, slice(7))
    assert tuple(build_model(theta).decode(features, relations)) == max(
        path_scores, key=path_scores.get
    )
    gradient = build_model(theta).gradient(
        LabelledSequences(features, relations, labels, np.array([5, 2]))
    )
    numeric = [
        (log_likelihood(theta + h) - log_likelihood(theta - h)) / 2e-6
        for h in np.eye(11) * 1e-6
    ]
    assert np.append(gradient.weights, gradient.transitions) == pytest.approx(
        numeric, abs=1e-6
    )


def test_extracts_article_from_held_out_pages(spark, model):
    pages_df = read_table(spark, data_folder("sf0.1"), "pages")
    for row in records(extract_main_text(pages_df, model)):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        assert row["text"] == "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_from_handwritten_layouts(spark, model, layout):
    html = f"<title>{HEADLINE} | Harbour Post</title><body class=nav-open>{LAYOUTS[layout]}"
    assert extract_texts(spark, model, [html]) == [
        "\n\n".join([HEADLINE, FIRST_PARAGRAPH, "Prices", SECOND_PARAGRAPH])
    ]


def test_labels_blocks_accurately_on_unseen_synthetic_layouts(model):
    correct = []
    for seed in range(300):
        html, labels = generate_synthetic_page([generate_text(seed, 300)], seed)
        outline = Outline(Page(html))
        predictions = model.decode(outline.features(), outline.relations())
        correct += [
            pred == label for pred, label in zip(predictions, labels, strict=True)
        ]
    assert np.mean(correct) > 0.97


def test_training_labels_determine_extracted_blocks(spark):
    pages_df = create_dataframe(
        spark, PAGES, [(1, None, "<p>prose</p><pre>code</pre><p>more prose</p>")]
    )
    labelled_df = pages_df.withColumn("blocks", extract_leaf_blocks("html")).selectExpr(
        "html", "transform(blocks, block -> block = 'code') AS labels"
    )
    assert extract_texts(
        spark, fit_extractor(labelled_df), ["<p>a<pre>b</pre><p>c d"]
    ) == ["b"]


def test_handles_edge_case_pages_and_empty_input(spark, model):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    htmls = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        *["<article><p>" + "<p>".join(paragraphs)] * 2,
    ]
    pages_df = corpus.with_clashing_columns(
        create_dataframe(spark, PAGES, ((None, None, h) for h in htmls))
    )
    result_df = extract_main_text(
        pages_df, fit_extractor(label_pages(pages_df, layouts=300))
    )
    assert values(result_df, "text") == [("",)] * 3 + [("\n\n".join(paragraphs),)] * 2
    corpus.assert_clashing_columns_kept(result_df)
    empty_df = create_dataframe(spark, PAGES, [])
    assert extract_main_text(empty_df, fit_extractor(label_pages(empty_df))).isEmpty()
