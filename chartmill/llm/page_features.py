"""Vectorized extraction of the content model's per-node features from a batch of pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chartmill.llm.batches import sizes_to_offsets, find_run_offsets
from chartmill.llm.dom import NODE_KINDS, NAME_FLAGS, Page

# Nodes that signal main content. Per landmark type, features flag whether a node is an ancestor of the first, of all, or
# contains none. Landmarks inside likely boilerplate with no title are mostly teasers and comments, so they are ignored.
_LANDMARKS = ("article", "main", "named_content", "title")
_NUMERIC_FEATURES = (
    "bias",
    "share_of_page",
    "share_of_parent",
    "nearly_whole_page",
    "link_density",
    "length",
    "legal_share",
    "inner_article_share",
    "has_heading",
    "has_controls",
    "is_first_article",
    "plain_in_plain",
    "nothing_marked_elsewhere",
    "nearly_whole_parent",
)
FEATURES = (
    *NODE_KINDS,
    *NAME_FLAGS,
    *_NUMERIC_FEATURES,
    *(
        f"{relation}_{landmark}"
        for landmark in _LANDMARKS
        for relation in ("above_first", "above_every", "without")
    ),
)

_KIND_TO_INDEX = {kind: index for index, kind in enumerate(NODE_KINDS)}
_LEGAL_NOTICE_PATTERN = re.compile(
    "©|all rights reserved|privacy policy|uses? cookies", re.IGNORECASE
)
_MAX_LEGAL_NOTICE_CHARS = 300


@dataclass(frozen=True)
class DomForest:
    """The concatenated DOM nodes of several pages, with non-root nodes grouped by depth in ``levels``.

    ``features`` has one row of ``FEATURES`` per node, and ``own_share`` is a text node's fraction of its page's text.
    ``is_tied`` marks unnamed containers that wrap all of their parent's content and so add no information.
    """

    bounds: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    own_share: np.ndarray
    is_text: np.ndarray
    is_tied: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> DomForest:
        offsets = sizes_to_offsets([len(page.parents) for page in pages])
        roots = np.repeat(offsets[:-1], np.diff(offsets))
        parents = (
            np.maximum(np.concatenate([page.parents for page in pages]), 0) + roots
        )
        depths = np.concatenate([page.depths for page in pages])
        depth_order = np.argsort(depths, kind="stable")
        levels = np.split(depth_order, find_run_offsets(depths[depth_order])[1:-1])[1:]

        node_features = _compute_node_features(pages, offsets)
        node_features |= _compute_landmark_features(
            node_features, parents, levels, roots
        )
        subtree_totals = dict(
            zip(
                node_features,
                _subtree_sums(
                    np.column_stack(list(node_features.values())), parents, levels
                ).T,
                strict=True,
            )
        )

        all_features = node_features | _compute_subtree_features(
            node_features, subtree_totals, parents, levels, roots
        )
        is_tied = (node_features["plain"] > 0) & (
            subtree_totals["bias"] + 1 == subtree_totals["bias"][parents]
        )
        features = np.column_stack([all_features[name] for name in FEATURES])
        text_share = _safe_ratio(node_features["chars"], subtree_totals["chars"][roots])
        return cls(
            offsets,
            parents,
            levels,
            features,
            text_share,
            node_features["text"] > 0,
            is_tied,
        )


def _compute_node_features(
    pages: Sequence[Page], offsets: np.ndarray
) -> dict[str, np.ndarray]:
    kinds = np.array([_KIND_TO_INDEX[kind] for page in pages for kind in page.kinds])
    name_flags, (chars, legal_chars) = np.concatenate(
        [page.names for page in pages]
    ), np.zeros((2, len(kinds)))
    for offset, page in zip(offsets.tolist(), pages, strict=False):
        for node, _, text in page.leaves:
            length = chars[offset + node] = len(text.strip())
            legal_chars[offset + node] = (
                length
                if length < _MAX_LEGAL_NOTICE_CHARS
                and _LEGAL_NOTICE_PATTERN.search(text)
                else 0
            )
    prose_chars = np.maximum(
        chars - np.concatenate([page.link_chars for page in pages]), 0
    )
    features = {
        "bias": np.ones(len(kinds)),
        "chars": chars,
        "prose": prose_chars,
        "legal": legal_chars,
    }
    features |= {kind: 1.0 * (kinds == index) for kind, index in _KIND_TO_INDEX.items()}
    features |= {
        flag: 1.0 * (name_flags >> bit & 1) for bit, flag in enumerate(NAME_FLAGS)
    }
    return features | {"plain": features["box"] * (name_flags == 0)}


def _compute_landmark_features(
    node_features: dict[str, np.ndarray],
    parents: np.ndarray,
    levels: list[np.ndarray],
    roots: np.ndarray,
) -> dict[str, np.ndarray]:
    boilerplate_signals = node_features["furniture"] + sum(
        node_features[f"named_{group}"] for group in ("sidebar", "related", "comments")
    )
    boilerplate_signals *= (
        _subtree_sums(node_features["title"] + node_features["main"], parents, levels)
        == 0
    )
    boilerplate_signals = _accumulate_path_sums(boilerplate_signals, parents, levels)
    features = {}
    for landmark in _LANDMARKS:
        is_landmark = features[f"any_{landmark}"] = node_features[landmark] * (
            boilerplate_signals == 0
        )
        running_count = np.cumsum(is_landmark)
        features[f"first_{landmark}"] = is_landmark * (
            running_count - running_count[roots] == 1
        )
    return features


def _compute_subtree_features(
    node_features: dict[str, np.ndarray],
    subtree_totals: dict[str, np.ndarray],
    parents: np.ndarray,
    levels: list[np.ndarray],
    roots: np.ndarray,
) -> dict[str, np.ndarray]:
    """Derive features from each node's subtree totals, relative to those of its parent and its page."""
    chars = subtree_totals["chars"]
    prose_chars = subtree_totals["prose"]
    inner_article_chars = np.bincount(
        parents, prose_chars * node_features["inner_article"], len(parents)
    ) * (1 - node_features["article"])
    subtree_markers = (
        subtree_totals["article"]
        + subtree_totals["main"]
        + subtree_totals["named_content"]
    )
    # Content markers on a node's ancestors enclose it, so they don't count as being elsewhere.
    node_markers = (
        node_features["article"]
        + node_features["main"]
        + node_features["named_content"]
    )
    markers_elsewhere = (
        subtree_markers[roots]
        - subtree_markers
        + node_markers
        - _accumulate_path_sums(node_markers.copy(), parents, levels)
    )
    features = {
        "nothing_marked_elsewhere": (subtree_markers > 0) & (markers_elsewhere == 0),
        "share_of_page": _safe_ratio(prose_chars, prose_chars[roots]),
        "share_of_parent": _safe_ratio(prose_chars, prose_chars[parents]),
        "nearly_whole_page": chars >= 0.95 * chars[roots],
        "nearly_whole_parent": chars >= 0.95 * chars[parents],
        "link_density": _safe_ratio(chars - prose_chars, chars),
        "length": np.log(np.minimum(chars + 20, 1_000) / 200),
        "legal_share": _safe_ratio(subtree_totals["legal"], chars),
        "inner_article_share": _safe_ratio(inner_article_chars, prose_chars),
        "has_heading": subtree_totals["heading"] > 0,
        "has_controls": subtree_totals["control"] > 0,
        "is_first_article": node_features["first_article"],
        "plain_in_plain": node_features["plain"]
        * node_features["plain"][parents]
        * node_features["plain"][parents[parents]],
    }
    for landmark in _LANDMARKS:
        first_key = f"first_{landmark}"
        any_key = f"any_{landmark}"
        page_total = subtree_totals[any_key][roots]
        features[f"above_first_{landmark}"] = (
            subtree_totals[first_key] > node_features[first_key]
        )
        features[f"above_every_{landmark}"] = (
            subtree_totals[any_key] - node_features[any_key] == page_total
        ) & (page_total > 0)
        features[f"without_{landmark}"] = (subtree_totals[any_key] == 0) & (
            page_total > 0
        )
    return features


def _accumulate_path_sums(
    values: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Add each node's values to those of all its descendants, in place."""
    for nodes in levels:
        values[nodes] += values[parents[nodes]]
    return values


def _subtree_sums(
    values: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Add each node's values to those of all its ancestors, in place."""
    for nodes in reversed(levels):
        run_starts = find_run_offsets(parents[nodes])[:-1]
        values[parents[nodes[run_starts]]] += np.add.reduceat(values[nodes], run_starts)
    return values


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
