"""Learn which candidates of an entity type are PII, without hand-labeled data.

The input is a corpus-wide histogram of candidate counts for each combination of votes and features.
Its size is bounded by the number of combinations, a few thousand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from routelint.llm.pii.kinds import LABELERS, FEATURES

# Prior vote distribution (negative, abstain, positive) per labeler, for non-PII and then for PII.
# The priors count as ``PRIOR_PSEUDOCOUNT`` candidates of each class. They make the classes
# identifiable and dominate on a small corpus.
VOTE_PRIORS = {
    "regex": [(0.50, 0.35, 0.15), (0.02, 0.35, 0.63)],
    "gazetteer": [(0.45, 0.50, 0.05), (0.03, 0.50, 0.47)],
    "context": [(0.28, 0.70, 0.02), (0.01, 0.70, 0.29)],
}
POSITIVE_CLASS_PRIOR = 0.35
PRIOR_PSEUDOCOUNT = 20

MAX_ITERATIONS = 200
TOLERANCE = 1e-7
L2_PENALTY = 1.0


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (``share``) and P(vote | class) by labeler, class and vote."""

    share: float
    reliabilities: np.ndarray

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds of PII for each row of votes."""
        weights = np.log(self.reliabilities[:, 1] / self.reliabilities[:, 0])
        log_likelihood_ratio = weights[np.arange(len(weights)), votes + 1].sum(axis=1)
        return log_likelihood_ratio + np.log(self.share / (1 - self.share))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over one-hot encoded votes and features."""

    weights: Mapping[tuple[str, int], float]

    def log_odds_sql(self) -> str:
        return " + ".join(
            f"if({feature} = {value}, {weight!r}D, 0D)"
            for (feature, value), weight in self.weights.items()
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, is_known_pii: np.ndarray
) -> LabelModel:
    """Fit a Dawid-Skene model by expectation-maximization, fixing known PII rows as positive."""
    priors = np.array([VOTE_PRIORS[labeler] for labeler in LABELERS])
    one_hot_votes = np.eye(3)[votes + 1]
    model = LabelModel(POSITIVE_CLASS_PRIOR, priors)
    posteriors = np.zeros(len(votes))
    for _ in range(MAX_ITERATIONS):
        prev_posteriors = posteriors
        posteriors = _soft_labels(model, votes, is_known_pii)
        class_counts = counts[:, None] * np.column_stack([1 - posteriors, posteriors])
        vote_counts = (
            np.einsum("rc,rlv->lcv", class_counts, one_hot_votes)
            + PRIOR_PSEUDOCOUNT * priors
        )
        positive_count = (
            class_counts[:, 1].sum() + PRIOR_PSEUDOCOUNT * POSITIVE_CLASS_PRIOR
        )
        positive_rate = positive_count / (counts.sum() + PRIOR_PSEUDOCOUNT)
        model = LabelModel(
            positive_rate, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        if np.abs(posteriors - prev_posteriors).max() < TOLERANCE:
            break
    return model


def train_classifier(histogram: Sequence[Mapping]) -> SpanClassifier:
    """Fit a classifier to the label model's soft labels using Newton's method.

    Each histogram row holds the votes, the features, ``is_base`` and ``count``. Only the weights
    for ``FEATURES`` are strongly regularized, so with little data the classifier reproduces the
    label model.
    """
    votes = np.array([[row[labeler] for labeler in LABELERS] for row in histogram])
    counts = np.array([row["count"] for row in histogram], dtype=float)
    is_base = np.array([row["is_base"] for row in histogram])
    soft_labels = _soft_labels(fit_label_model(votes, counts, is_base), votes, is_base)

    features = sorted(
        {(name, row[name]) for row in histogram for name in (*LABELERS, *FEATURES)}
    )
    design = np.array(
        [[row[name] == value for name, value in features] for row in histogram]
    )
    penalty = np.array(
        [L2_PENALTY if name in FEATURES else L2_PENALTY / 100 for name, _ in features]
    )
    weights = np.zeros(len(features))
    for _ in range(MAX_ITERATIONS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (predicted - soft_labels)) + penalty * weights
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return SpanClassifier(dict(zip(features, weights.tolist())))


def _soft_labels(
    model: LabelModel, votes: np.ndarray, is_known_pii: np.ndarray
) -> np.ndarray:
    return np.where(is_known_pii, 1.0, _sigmoid(model.log_odds(votes)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
