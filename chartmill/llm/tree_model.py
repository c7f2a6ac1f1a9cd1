"""A conditional random field (CRF) that labels DOM nodes as layout, content or boilerplate (``FURNITURE``).

Each parent-child edge has a potential that is log-linear in the child's features and normalised per parent state.
Layout nodes wrap the content and may contain any state, content may contain content or boilerplate, and boilerplate
only boilerplate, so the edges propagate an informative tag or class name down to the text. A text node also has a
unary potential for being content, scaled by its share of the page, so that even a long comment thread cannot outweigh
its class name. The graph is a tree, so one upward and one downward pass of sum-product messages give exact marginals.
"""

from __future__ import annotations

import numpy as np

from chartmill.llm.dom import NAME_KEYWORDS
from chartmill.llm.page_features import FEATURES, DomForest

LAYOUT, CONTENT, FURNITURE = STATES = range(3)
# The weight matrix has one row per feature, and one column per transition followed by one for the unary text score.
STATE_TRANSITIONS = ((LAYOUT, CONTENT), (LAYOUT, FURNITURE), (CONTENT, FURNITURE))

TRAINING_STEPS = 80
PRIOR_PRECISION = 0.02
_HARD_EVIDENCE_SCORE = 200.0
_LBFGS_HISTORY_SIZE = 10

# Prior mean of the weights: content starts at an article or a paragraph, and ends at boilerplate.
_PRIOR_WEIGHTS_BY_FEATURE = {
    "bias": (-2.0, -2.0, -4.0, 1.0),
    **dict.fromkeys(("article", "paragraph", "title"), (5.0, 0.0, 0.0, 0.0)),
    **dict.fromkeys(("furniture", "form", "control", "hidden"), (0.0, 6.0, 8.0, 0.0)),
    **{
        f"named_{group}": (0.0, 6.0, 8.0, 0.0)
        for group in NAME_KEYWORDS
        if group != "content"
    },
}
PRIOR = np.array([_PRIOR_WEIGHTS_BY_FEATURE.get(name, (0.0,) * 4) for name in FEATURES])


def compute_potentials(
    weights: np.ndarray, forest: DomForest
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's unary content score, and the edge potentials indexed by (parent state, child state, node)."""
    *transition_scores, text_scores = (forest.features @ weights).T
    edge_potentials = np.repeat(
        np.eye(len(STATES))[:, :, None], len(forest.parents), axis=2
    )
    for transition, scores in zip(STATE_TRANSITIONS, transition_scores, strict=True):
        edge_potentials[transition] = np.exp(np.clip(scores, -40, 40)) * ~forest.is_tied
    edge_potentials[LAYOUT, LAYOUT, forest.is_text] = 0
    return text_scores * forest.own_share, edge_potentials / edge_potentials.sum(
        axis=1, keepdims=True
    )


class Inference:
    """Sum-product inference over a forest with roots fixed to layout. ``evidence`` is added to the content scores.

    ``marginals`` holds the state probabilities per node, ``pairs`` the pairwise marginals per edge, and ``log_total``
    the log partition function (the log of the sum over all labellings).
    """

    def __init__(
        self,
        forest: DomForest,
        unary_scores: np.ndarray,
        edge_potentials: np.ndarray,
        evidence: np.ndarray | float = 0.0,
    ):
        subtree_scores = np.zeros((len(STATES), len(unary_scores)))
        subtree_scores[CONTENT] = unary_scores + evidence
        self.pairs = np.zeros_like(edge_potentials)
        self.marginals = np.zeros_like(subtree_scores)
        for nodes in reversed(forest.levels):
            terms = np.where(
                edge_potentials[:, :, nodes] > 0, subtree_scores[:, nodes], -np.inf
            )
            max_terms = terms.max(axis=1, keepdims=True)
            terms = edge_potentials[:, :, nodes] * np.exp(terms - max_terms)
            sums = terms.sum(axis=1, keepdims=True)
            self.pairs[:, :, nodes] = terms / sums
            for state, message in enumerate(np.log(sums) + max_terms):
                np.add.at(subtree_scores[state], forest.parents[nodes], message[0])

        self.log_total = subtree_scores[LAYOUT, forest.bounds[:-1]].sum()
        self.marginals[LAYOUT, forest.bounds[:-1]] = 1
        for nodes in forest.levels:
            joint = self.pairs[:, :, nodes] = (
                self.pairs[:, :, nodes] * self.marginals[:, None, forest.parents[nodes]]
            )
            self.marginals[:, nodes] = joint.sum(axis=0)


def content_marginals(weights: np.ndarray, forest: DomForest) -> np.ndarray:
    return Inference(forest, *compute_potentials(weights, forest)).marginals[CONTENT]


def loss_and_gradient(
    weights: np.ndarray, forest: DomForest, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``labels``, with a Gaussian prior centred on ``PRIOR``, and its gradient.

    Labels are 1 for content, -1 for non-content and 0 for unknown. The likelihood term of the gradient is the
    difference between the feature expectations of the free model and of the model clamped to the labels.
    """
    unary_scores, edge_potentials = compute_potentials(weights, forest)
    free = Inference(forest, unary_scores, edge_potentials)
    clamped = Inference(
        forest, unary_scores, edge_potentials, _HARD_EVIDENCE_SCORE * labels
    )
    pairwise_diff = free.pairs - clamped.pairs
    edge_gradient = pairwise_diff - edge_potentials * pairwise_diff.sum(
        axis=1, keepdims=True
    )
    text_gradient = (
        free.marginals[CONTENT] - clamped.marginals[CONTENT]
    ) * forest.own_share
    gradient = forest.features.T @ np.column_stack(
        [
            *(edge_gradient[transition] for transition in STATE_TRANSITIONS),
            text_gradient,
        ]
    )
    loss = (
        free.log_total - clamped.log_total + _HARD_EVIDENCE_SCORE * (labels > 0).sum()
    )
    prior_diff = weights - PRIOR
    return (
        loss + PRIOR_PRECISION / 2 * (prior_diff**2).sum(),
        gradient + PRIOR_PRECISION * prior_diff,
    )


def fit_weights(forest: DomForest, labels: np.ndarray) -> np.ndarray:
    """Minimise :func:`loss_and_gradient` with L-BFGS, halving each step until it lowers the loss."""
    weights, history = PRIOR, []
    loss, gradient = loss_and_gradient(weights, forest, labels)
    step = -gradient / max(np.abs(gradient).max(), 1)
    for _ in range(TRAINING_STEPS):
        new_loss, new_gradient = loss_and_gradient(weights + step, forest, labels)
        if new_loss >= loss:
            step = step / 2
            continue
        if np.vdot(step, new_gradient - gradient) > 0:
            history = [*history, (step, new_gradient - gradient)][-_LBFGS_HISTORY_SIZE:]
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history) if history else step
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, gradient_diff in reversed(history):
        alphas.append(np.vdot(step, vector) / np.vdot(step, gradient_diff))
        vector = vector - alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    vector = (
        vector * np.vdot(step, gradient_diff) / np.vdot(gradient_diff, gradient_diff)
    )
    for step, gradient_diff in history:
        vector = vector + step * (
            alphas.pop() - np.vdot(gradient_diff, vector) / np.vdot(step, gradient_diff)
        )
    return vector
