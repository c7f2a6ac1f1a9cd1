"""Tests for main-text extraction from HTML. All pages, including their comments and notices, are synthetic."""

import html
import itertools
import re
from functools import partial

import numpy as np
import pytest

from chartmill.llm import queries
from chartmill.llm.dom import Page
from chartmill.llm.html_extraction import extract_main_text, train_content_model
from chartmill.llm.page_features import DomForest
from chartmill.llm.page_layouts import compose_page
from chartmill.llm.tree_model import (
    CONTENT,
    LAYOUT,
    PRIOR,
    STATES,
    Inference,
    loss_and_gradient,
    compute_potentials,
)
from tests.compare import LazyTables, make_df, collect_dicts, collect_tuples
from tests.llm.corpora import prose

ONE, TWO, OTHER = (" ".join(prose(seed, 60).split()) + "." for seed in range(3))
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
TEXT = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"
SECOND_LEVEL = BODY.replace("h1", "h2")
FOOTER = "<footer>Contact us</footer>"
PAGE_LAYOUTS = {
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main>{BODY}</main><aside><p>{OTHER}</aside><footer>f": TEXT,
    f"<article>{BODY}<section id=comments>{f'<article><p>{OTHER}</article>' * 30}</section></article>": TEXT,
    f"<div class='cookieBanner'>We use cookies.</div><div class=post>{BODY}<form><p>Sign up</form></div>": TEXT,
    f"<div><ul>{NAV_LINKS}</ul></div><div><div>{BODY}</div></div><div>&copy; Site. All rights reserved.</div>": TEXT,
    f"<form><div class='layout with-sidebar'><article>{BODY}</article><div class=sidebar>More</div></div></form>": TEXT,
    f"<article><header><h1>Title</h1></header><div>{ONE}<div class=ad>{OTHER}</div>Yes.</div>{TWO}</article>": TEXT,
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><pre>e\n  f</pre></article>": "a\n\nb\n\nc\n\nd\n\ne f",
    "<ARTICLE><P title='a>b'>x &amp;lt; <b>y</b>z<br>&#233;&#x1F600; 1 < 2<!-- <p>no --></P>": "x &lt; yz é😀 1 < 2",
    "<article><p>See <a href=/x>this</a><span hidden> <span>not</span> that</span>, now.": "See this, now.",
    "<title>no</title><article><p>a<script>x = '</p>'</script>b<style>p {}</style><p>cut <a href='": "ab\n\ncut",
    "<article>" + "<div>" * 3_000 + ONE + "</b></section>": ONE,
    f"<article><p>&#{'9' * 5_000};"
    + f"<p>{ONE}" * 3_000: "\n\n".join(["�", *[ONE] * 3_000]),
    f"<nav>{NAV_LINKS}</nav><article class='post category-social'>{SECOND_LEVEL}</article>": TEXT,
    f"<article class='post tag-advertising'>{BODY}</article><div id=comments>{f'<p>{OTHER}' * 40}</div>": TEXT,
    f"<nav>{NAV_LINKS}</nav><div class='layout has-sidebar'><article>{SECOND_LEVEL}</article></div>{FOOTER}": TEXT,
    f"<form><nav>{NAV_LINKS}</nav><article>{SECOND_LEVEL}</article>{FOOTER}</form>": TEXT,
    f"<nav>{NAV_LINKS}</nav><form method=post><article>{SECOND_LEVEL}</article></form><aside>{OTHER}</aside>": TEXT,
    f"<article>{BODY}<p>At <span class=share-price>42</span> after the <a class=related-link>merger</a> vote": (
        f"{TEXT}\n\nAt 42 after the merger vote"
    ),
    f"<article>{BODY}<section id=related-work><h2>Related work</h2><p>{OTHER}</section></article>{FOOTER}": (
        f"{TEXT}\n\nRelated work\n\n{OTHER}"
    ),
    f"<nav>{NAV_LINKS}</nav><article>{BODY}{f'<article><p>{OTHER}</p></article>' * 25}</article>{FOOTER}": TEXT,
    f"<article>{BODY}<section><h2>Replies</h2><article><h3>Reader</h3><p>{OTHER}</article></section></article>": TEXT,
    f"<aside><article><h3>Teaser</h3><p>{OTHER}</article></aside><main><article>{BODY}</article></main>": TEXT,
    f"<div id=content>{BODY}</div><ol class=comment-list>{f'<li><article><p>{OTHER}</article>' * 200}</ol>": TEXT,
    f"<nav>{NAV_LINKS}</nav><div class=ad>{OTHER}</div><article><h1>A</h1><p>b</article>{FOOTER}": "A\n\nb",
    f"<article>{BODY}<p>&copy; Author<ul>{NAV_LINKS}</ul></article>": f"{TEXT}\n\n© Author\n\nHome\n\nNews\n\nAbout",
    f"<div class='site right-sidebar'><main><article>{BODY}</article></main><aside>{OTHER}</aside>{FOOTER}</div>": TEXT,
    f"<nav>{NAV_LINKS}</nav><div class=content-sidebar-wrap><main>{BODY}</main><aside>{OTHER}</aside></div>{FOOTER}": TEXT,
    f"<nav>{NAV_LINKS}</nav><div class='page sidebar-right'><article>{SECOND_LEVEL}</article></div>{FOOTER}": TEXT,
    f"<nav>{NAV_LINKS}</nav><article><article>{BODY}</article></article>{FOOTER}": TEXT,
    f"<table><tr><td><ul>{NAV_LINKS}</ul></td><td>{BODY}</td></tr><tr><td>&copy; Site</td></tr></table>": TEXT,
    "<article>" + f"<div>{ONE}" * 300: "\n\n".join([ONE] * 300),
    ONE: ONE,
    f"<nav>{NAV_LINKS}</nav>": "",
    "": "",
    None: "",
}


def test_message_passing_marginals_match_brute_force_enumeration():
    forest = DomForest.of(
        [Page("<div><p>one</p><nav><a href=x>two</a></nav>three</div><h1>four")]
    )
    unary, pairwise = compute_potentials(
        np.random.default_rng(0).normal(size=PRIOR.shape) / 3, forest
    )
    states = np.array(
        [(LAYOUT, *rest) for rest in itertools.product(STATES, repeat=len(unary) - 1)]
    )
    edge_factors = pairwise[states[:, forest.parents], states, np.arange(len(unary))]
    unnormalized_probs = np.exp((states == CONTENT) @ unary) * edge_factors[:, 1:].prod(
        axis=1
    )
    inference = Inference(forest, unary, pairwise)
    assert inference.log_total == pytest.approx(np.log(unnormalized_probs.sum()))
    for state in STATES:
        assert inference.marginals[state] == pytest.approx(
            unnormalized_probs @ (states == state) / unnormalized_probs.sum()
        )


def test_gradient_matches_finite_differences():
    forest = DomForest.of([Page(page) for page in list(PAGE_LAYOUTS)[:6]])
    rng = np.random.default_rng(1)
    labels = forest.is_text * rng.choice([-1, 1], len(forest.parents))
    weights, direction = rng.normal(size=(2, *PRIOR.shape)) / 3
    loss_plus, loss_minus = (
        loss_and_gradient(weights + step * direction, forest, labels)[0]
        for step in (1e-5, -1e-5)
    )
    directional_derivative = np.vdot(
        loss_and_gradient(weights, forest, labels)[1], direction
    )
    assert (loss_plus - loss_minus) / 2e-5 == pytest.approx(
        directional_derivative, rel=1e-4
    )


@pytest.mark.parametrize("trained_on", ["generated pages", "these pages", "no pages"])
def test_extraction_handles_varied_layouts_malformed_html_and_edge_cases(
    spark, generated_dir, trained_on
):
    rows = [(None, page, "old", "old") for page in PAGE_LAYOUTS] * 2
    pages_df = make_df(
        spark, "page_id long, html string, text string, confidence string", rows
    ).coalesce(2)
    generated_df = spark.read.parquet(f"{generated_dir}/pages.parquet")
    weights = train_content_model(
        {"generated pages": generated_df, "these pages": pages_df}.get(
            trained_on, pages_df.limit(0)
        )
    )
    actual = collect_tuples(
        extract_main_text(pages_df, weights), "html", "text", "confidence"
    )
    assert len(actual) == len(rows)
    for page, text, confidence in actual:
        assert text == PAGE_LAYOUTS[page] and 0.5 < confidence < 1.001, page[:200]
    assert extract_main_text(pages_df.limit(0), weights).isEmpty()


def extraction_accuracy(pages_df, weights):
    return np.mean(
        [
            text == expected
            for text, expected in collect_tuples(
                extract_main_text(pages_df, weights), "text", "wanted"
            )
        ]
    )


def test_trained_model_outperforms_prior_on_held_out_pages(spark, generated_dir):
    weights = train_content_model(spark.read.parquet(f"{generated_dir}/pages.parquet"))
    synthetic_pages = map(
        partial(compose_page, prose(0, 9_000, 5_000).split()), range(10**6, 10**6 + 300)
    )
    for held_out, min_accuracy in ((synthetic_pages, 0.9), (PAGE_LAYOUTS.items(), 1)):
        pages_df = make_df(spark, "html string, wanted string", held_out)
        assert (
            extraction_accuracy(pages_df, PRIOR) + 0.2
            < min_accuracy
            <= extraction_accuracy(pages_df, weights)
        )


def test_labeled_training_learns_layout_missing_from_synthetic_pages(spark):
    def make_labeled_page(seed):
        story, teaser = (
            " ".join(prose(f"{seed} {part}", 30).split()) for part in range(2)
        )
        return (
            f"<article><p>{story}.</p><ul><li>{teaser}<li>more {teaser}</ul></article>",
            f"{story}.",
        )

    train_df, test_df = (
        make_df(spark, "html string, wanted string", map(make_labeled_page, seeds))
        for seeds in (range(60), "abc")
    )
    baseline_weights, supervised_weights = (
        train_content_model(train_df, label_col, composed_pages=30)
        for label_col in (None, "wanted")
    )
    assert (
        extraction_accuracy(test_df, baseline_weights),
        extraction_accuracy(test_df, supervised_weights),
    ) == (0, 1)


def test_page_texts_query_on_generated_pages(spark, generated_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(block) for block in blocks if block)

    expected = {
        row["page_id"]: (row["url"], extract_article_text(row["html"]))
        for row in LazyTables(generated_dir)["pages"]
    }
    rows = collect_dicts(queries.page_texts(spark, generated_dir))
    assert {row["page_id"]: (row["url"], row["text"]) for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
