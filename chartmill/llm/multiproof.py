"""Merkle multiproofs for batches of leaves, based on the Octopus algorithm (Aumasson and Endignoux, 2018).

The paths from neighbouring leaves to the root merge quickly. Every node on those paths can be recomputed, so only the
siblings that are not on any path have to be fetched. This module runs inside a single task, on a bounded number of
leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from typing import NamedTuple

# ID of the top-level tree, whose leaves are the roots of all other trees.
TOP_TREE_ID = -1


class NodePosition(NamedTuple):
    """A node's location: its tree, its level above the leaves, its index in that level, and the level's width."""

    tree: int
    level: int
    position: int
    width: int


class Multiproof:
    """The union of the leaf-to-root paths for a set of leaves, in a forest of ``trees`` subtrees under a top tree."""

    def __init__(self, leaves: Iterable[NodePosition], trees: int, fan_out: int):
        self._trees, self._fan_out = trees, fan_out
        self.leaves = [self._lifted(leaf) for leaf in leaves]
        self._parents: dict[NodePosition, NodePosition] = {}
        self._children: dict[NodePosition, list[NodePosition]] = {}
        for node in self.leaves:
            while node.width > 1 and node not in self._parents:
                node = self._link_to_parent(node)

    def missing(self) -> list[NodePosition]:
        """Return the minimal set of nodes needed, in addition to the leaves, to compute the root."""
        return [
            child
            for children in self._children.values()
            for child in children
            if child not in self._parents
        ]

    def derive(
        self, known_digests: Mapping[NodePosition, str]
    ) -> dict[NodePosition, str]:
        """Extend the digests of the leaves and missing nodes with those of all path nodes, hashing each node once."""
        digests = dict(known_digests)

        def compute_digest(node: NodePosition) -> str:
            if node not in digests:
                digests[node] = hashlib.sha256(
                    "".join(map(compute_digest, self._children[node])).encode()
                ).hexdigest()
            return digests[node]

        for parent in self._children:
            compute_digest(parent)
        return digests

    def expand(
        self, digests: Mapping[NodePosition, str]
    ) -> tuple[list[tuple[str, str]], list[list[int]]]:
        """Return the distinct proof steps (concatenated left and right sibling digests) and each leaf's step indices."""
        steps, path_cache = [], {}

        def build_path(node: NodePosition) -> list[int]:
            if node in self._parents and node not in path_cache:
                parent = self._parents[node]
                child_index = node.position % self._fan_out
                child_digests = [digests[child] for child in self._children[parent]]
                steps.append(
                    (
                        "".join(child_digests[:child_index]),
                        "".join(child_digests[child_index + 1 :]),
                    )
                )
                path_cache[node] = [len(steps) - 1, *build_path(parent)]
            return path_cache.get(node, [])

        return steps, [build_path(leaf) for leaf in self.leaves]

    def subroot(self, tree: int) -> NodePosition:
        return NodePosition(TOP_TREE_ID, 0, tree, self._trees)

    def _lifted(self, node: NodePosition) -> NodePosition:
        """Map a subtree root to its leaf position in the top tree; return any other node unchanged."""
        return (
            self.subroot(node.tree)
            if node.width == 1 and node.tree != TOP_TREE_ID
            else node
        )

    def _link_to_parent(self, node: NodePosition) -> NodePosition:
        tree, level, position, width = node
        parent_position = position // self._fan_out
        parent_width = -(-width // self._fan_out)
        parent = self._parents[node] = self._lifted(
            NodePosition(tree, level + 1, parent_position, parent_width)
        )
        if parent not in self._children:
            positions = range(
                parent_position * self._fan_out,
                min((parent_position + 1) * self._fan_out, width),
            )
            self._children[parent] = [
                NodePosition(tree, level, sibling, width) for sibling in positions
            ]
        return parent
