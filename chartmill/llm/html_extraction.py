"""Extract the main text of web pages using a graphical model over the DOM tree, trained on labelled pages."""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.batches import map_text_batches
from chartmill.llm.corpus import sample_training_rows, sanitize_text
from chartmill.llm.dom import Page
from chartmill.llm.page_features import DomForest
from chartmill.llm.page_layouts import compose_page
from chartmill.llm.tree_model import PRIOR, content_marginals, fit_weights

# Minimum vocabulary size needed to avoid duplicate blocks within a synthetic page.
_TARGET_WORD_COUNT = 2_000


def train_content_model(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 300,
    composed_pages: int = 900,
    max_bytes: int = 200_000,
    max_depth: int = 100,
) -> np.ndarray:
    """Fit the model weights on a sample of up to ``max_pages`` pages, each no larger than ``max_bytes``.

    Words from the sample are used to generate ``composed_pages`` synthetic pages with random layouts, whose main text
    is known by construction. If ``label_col`` holds the main text of some pages, with blank lines between blocks, only
    those pages are sampled, and the ones within ``max_depth`` are added to the training set. If the sample is empty or
    has too few distinct words, the vocabulary is padded with numbers.
    """
    html = sanitize_text("html")
    examples = pages.select(
        html.alias("html"),
        (F.col(label_col) if label_col else F.lit("")).alias("label"),
    )
    eligible = examples.filter(
        F.isnotnull("label") & (F.octet_length("html") <= max_bytes)
    )
    sample = [
        (Page(html), text)
        for html, text in sample_training_rows(
            eligible, F.xxhash64("html"), max_pages
        ).collect()
    ]
    words = [
        word
        for page, _ in sample
        for _, _, text in page.leaves
        for word in text.split()
    ]
    if len(set(words)) < _TARGET_WORD_COUNT:
        words = [
            *dict.fromkeys(words),
            *(f"{number:05d}" for number in range(_TARGET_WORD_COUNT)),
        ]
    synthetic = [
        (Page(html), text)
        for html, text in (compose_page(words, seed) for seed in range(composed_pages))
    ]
    return fit_content_weights(
        synthetic
        + [
            (page, text)
            for page, text in sample
            if label_col and max(page.depths) <= max_depth
        ]
    )


def fit_content_weights(examples: Sequence[tuple[Page, str]]) -> np.ndarray:
    """Fit the model weights to ``(page, main_text)`` pairs, or return the prior weights if there are none."""
    if not examples:
        return PRIOR
    labels = np.concatenate([_label_text_nodes(page, text) for page, text in examples])
    return fit_weights(DomForest.of([page for page, _ in examples]), labels)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text``, the blocks of ``html`` with a content probability above 0.5, and the model's ``confidence``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with blank lines. The markup may be malformed, truncated or nested to any depth. A page that is null or has no
    content gives an empty text. The confidence is the mean probability of the predicted label over the page's text
    nodes, or 1 if it has none. Existing ``text`` and ``confidence`` columns are replaced and all others are preserved.
    Rows are processed independently, so there is no shuffle, duplicate rows get the same text, and empty input gives
    empty output.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        parsed_pages = [Page(html) for html in htmls.to_pylist()]
        forest = DomForest.of(parsed_pages)
        probs_per_page = np.split(
            content_marginals(weights, forest), forest.bounds[1:-1]
        )
        texts, confidences = [], []
        for page, content_probs in zip(parsed_pages, probs_per_page, strict=True):
            leaf_probs = content_probs[[node for node, _, _ in page.leaves]]
            texts.append(page.text(content_probs > 0.5))
            confidences.append(
                np.maximum(leaf_probs, 1 - leaf_probs).mean() if page.leaves else 1.0
            )
        return [pa.array(texts, pa.string()), pa.array(confidences, pa.float64())]

    return pages.withColumns(
        map_text_batches(
            extract_batch, sanitize_text("html"), "text string, confidence double"
        )
    )


def _label_text_nodes(page: Page, main_text: str) -> np.ndarray:
    """Return a label per node: 1 for text nodes in the main text, -1 for other text nodes, and 0 for elements.

    Each block is first matched in full, then with its control and hidden text removed.
    """
    target_blocks = [" ".join(block.split()) for block in main_text.split("\n\n")]
    full_blocks = page.blocks(page.leaves)
    target_set = set(target_blocks)
    in_control_or_hidden = [
        page.kinds[parent] in ("control", "hidden") for parent in page.parents
    ]
    leaves = [
        leaf
        for leaf in page.leaves
        if full_blocks.get(leaf[1]) in target_set or not in_control_or_hidden[leaf[0]]
    ]
    blocks = page.blocks(leaves)
    block_ids = list(blocks)
    matches = SequenceMatcher(
        None, list(blocks.values()), target_blocks
    ).get_matching_blocks()
    matched_ids = {
        block_id
        for start, _, size in matches
        for block_id in block_ids[start : start + size]
    }
    content_nodes = {node for node, block_id, _ in leaves if block_id in matched_ids}
    labels = np.zeros(len(page.parents))
    for node, _, _ in page.leaves:
        labels[node] = 1 if node in content_nodes else -1
    return labels
