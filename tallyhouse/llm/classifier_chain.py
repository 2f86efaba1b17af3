"""Classifier chains (Read et al., 2009) of logistic regression models over sparse features.

Each model takes the features and the predicted probabilities of all earlier categories as input.
Training uses out-of-fold probabilities, so later models weight them according to how well they
generalize to unseen text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np

# G statistic thresholds above which a feature gets nonzero and full weight, respectively. The
# latter corresponds to a p-value of about 1e-6.
PLAUSIBLE, CONVINCING = 10.0, 24.0
MIN_LOG_RATIO = 1.5
PENALTY = 0.1
NEWTON_STEPS = 30
GRADIENT_STEPS = 20


@dataclass(frozen=True)
class Features:
    """A sparse matrix in coordinate (COO) format, with values in [0, 1] and one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights.take(self.rows), self.shape[1]
        )

    def column_squares(self) -> np.ndarray:
        return np.bincount(self.columns, self.values**2, self.shape[1])

    def of_rows(self, mask: np.ndarray) -> Features:
        return self._only(mask[self.rows])

    def of_columns(self, mask: np.ndarray) -> Features:
        return self._only(mask[self.columns])

    def apply_each(self, functions: Sequence[Callable]) -> list:
        return [
            function(FeatureBlocks([self], self.shape[1])) for function in functions
        ]

    def _only(self, mask: np.ndarray) -> Features:
        return Features(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


@dataclass(frozen=True)
class FeatureBlocks:
    """Vertically stacked matrices with ``width`` columns. Products are computed block by block."""

    blocks: list[Features]
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.empty(0), *(block.times(weights) for block in self.blocks)]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = (
            block.column_sums(weights)
            for block, weights in self._with_rows(row_weights)
        )
        return sum(sums, np.zeros(self.width))

    def column_squares(self) -> np.ndarray:
        return sum(
            (block.column_squares() for block in self.blocks), np.zeros(self.width)
        )

    def of_rows(self, mask: np.ndarray) -> FeatureBlocks:
        blocks = [
            block.of_rows(block_mask) for block, block_mask in self._with_rows(mask)
        ]
        return FeatureBlocks(blocks, self.width)

    def of_columns(self, mask: np.ndarray) -> FeatureBlocks:
        return FeatureBlocks(
            [block.of_columns(mask) for block in self.blocks], self.width
        )

    def _with_rows(self, values: np.ndarray) -> Iterator[tuple[Features, np.ndarray]]:
        for block in self.blocks:
            yield block, values[: block.shape[0]]
            values = values[block.shape[0] :]


class FeatureSource(Protocol):
    def apply_each(self, functions: Sequence[Callable]) -> list:
        """Apply each function to the :class:`FeatureBlocks`, wherever they are stored."""


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's weights for the features and the context (intercept and earlier categories)."""

    features: np.ndarray
    context: np.ndarray

    def predict(
        self, features: Features | FeatureBlocks, context: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(features.times(self.features) + context @ self.context)


def predict_chain(
    classifiers: list[CategoryClassifier], features: Features
) -> np.ndarray:
    """Return predicted probabilities, with one column per category."""
    context = np.ones((features.shape[0], 1))
    for classifier in classifiers:
        context = np.column_stack([context, classifier.predict(features, context)])
    return context[:, 1:]


def fit_chain(
    features: FeatureSource, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[CategoryClassifier], np.ndarray]:
    """Return a classifier per ``labels`` column (1, 0 or NaN) and the out-of-fold probabilities."""
    classifiers, context = [], np.ones((len(labels), 1))
    for label in labels.T:
        is_labeled, truth = ~np.isnan(label), label == 1
        holdout_masks = [folds == fold for fold in np.unique(folds)]
        train_masks = [is_labeled, *(is_labeled & ~mask for mask in holdout_masks)]
        fit_functions = [
            partial(_fit_and_predict, context, truth, mask) for mask in train_masks
        ]
        (classifier, _), *fold_results = features.apply_each(fit_functions)
        classifiers.append(classifier)
        out_of_fold_probs = np.empty(len(labels))
        for mask, (_, probs) in zip(holdout_masks, fold_results, strict=True):
            out_of_fold_probs[mask] = probs[mask]
        context = np.column_stack([context, out_of_fold_probs])
    return classifiers, context[:, 1:]


def compute_feature_evidence(
    pos_sum, neg_sum, sum_squares, num_pos: float, num_neg: float, log=np.log
):
    """Return a feature's log ratio of means in positive and negative rows, and its G statistic.

    Takes the feature's per-class sums and its sum of squares, which is used to convert them to
    effective counts. Inputs may be arrays, or Spark columns if ``log`` is Spark's log function.
    """
    count_scale = (pos_sum + neg_sum) / (sum_squares + 1e-12)
    pos_sum = pos_sum * count_scale
    neg_sum = neg_sum * count_scale
    prior = (num_pos + 1) / (num_pos + num_neg + 2)
    posterior = (pos_sum + prior) / (pos_sum + neg_sum + 1)
    pos_log_ratio = log(posterior / prior)
    neg_log_ratio = log((1 - posterior) / (1 - prior))
    return pos_log_ratio - neg_log_ratio, 2 * (
        pos_sum * pos_log_ratio + neg_sum * neg_log_ratio
    )


def _fit_and_predict(
    context: np.ndarray, truth: np.ndarray, used: np.ndarray, features: FeatureBlocks
) -> tuple[CategoryClassifier, np.ndarray]:
    classifier = _fit_link(features, context, truth, used)
    return classifier, classifier.predict(features, context)


def _fit_link(
    features: FeatureBlocks, context: np.ndarray, truth: np.ndarray, used: np.ndarray
) -> CategoryClassifier:
    """Fit L2-regularized logistic regression on the ``used`` rows with truncated Newton steps.

    Features are scaled by their evidence (Wang and Manning, 2012), so regularization is weak for
    rare, informative features and strong for those that may be noise.
    """
    features = features.of_rows(used)
    sums = (
        features.column_sums(truth),
        features.column_sums(~truth),
        features.column_squares(),
    )
    log_ratio, g_statistic = compute_feature_evidence(
        *sums, (used & truth).sum(), (used & ~truth).sum()
    )
    confidence = np.clip((g_statistic - PLAUSIBLE) / (CONVINCING - PLAUSIBLE), 0, 1)
    scale = np.where(log_ratio >= MIN_LOG_RATIO, log_ratio * confidence, 0)
    features, num_features = features.of_columns(scale > 0), len(scale)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            features.times(scale * weights[:num_features])
            + context @ weights[num_features:]
        )

    def transpose_dot(row_values: np.ndarray) -> np.ndarray:
        return np.append(scale * features.column_sums(row_values), row_values @ context)

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            np.logaddexp(0, logits) - truth * logits
        ) @ used + PENALTY / 2 * weights @ weights

    weights = np.zeros(num_features + context.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(compute_logits(weights))
        gradient = transpose_dot((probs - truth) * used) + PENALTY * weights
        if np.abs(gradient).max() < 0.05:
            break
        curvature = probs * (1 - probs) * used
        step = _solve_conjugate_gradient(
            lambda v: transpose_dot(curvature * compute_logits(v)) + PENALTY * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return CategoryClassifier(scale * weights[:num_features], weights[num_features:])


def _solve_conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(GRADIENT_STEPS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual <= 0.01 * (rhs @ rhs):
            break
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
