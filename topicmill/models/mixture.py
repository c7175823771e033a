"""Soft clustering with a full-covariance Gaussian mixture model, fitted by expectation-maximisation (EM)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from topicmill.models.exact_sums import Arrays
from topicmill.models.points import DenseLayout, DensePoints, with_scores
from topicmill.models.seeding import MicroClusters, summarise
from topicmill.models.training import TrainingSet

# Regularisation added to every variance, so that a component of identical vectors still has a finite density.
RIDGE = 1e-6

# A fit has converged when the mean L1 change in the points' posteriors over one step is below this threshold.
TOLERANCE = 0.008
MAX_PASSES = 500

_WARM_UP_STEPS = 60


def softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise softmax and log-sum-exp, avoiding underflow for extreme outliers."""
    row_max = logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits - row_max)
    row_sum = exp_logits.sum(axis=1, keepdims=True)
    return exp_logits / row_sum, (row_max + np.log(row_sum))[:, 0]


@dataclass(frozen=True)
class GaussianMixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def posteriors(self, points: DensePoints) -> np.ndarray:
        return self.score(points)[0]

    def score(self, points: DensePoints) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's posterior probability per component and its log density under the mixture."""
        log_joint = np.full((len(points), len(self.weights)), -np.inf)
        for component in np.flatnonzero(self.weights):
            variances, eigenvectors = np.linalg.eigh(self.covariances[component])
            variances = np.maximum(variances, RIDGE)
            whitened = DensePoints(
                (points.matrix - self.means[component])
                @ (eigenvectors / np.sqrt(variances))
            )
            log_density = (
                -(whitened.squared_norms() + np.log(2 * np.pi * variances).sum()) / 2
            )
            log_joint[:, component] = np.log(self.weights[component]) + log_density
        return softmax(log_joint)

    def moments(self, points: DensePoints, posteriors: np.ndarray) -> Arrays:
        """Return each component's posterior mass and its first and second moments about its current mean."""
        deviations = points.matrix - self.means[:, None]
        weighted = deviations * posteriors.T[:, :, None]
        return [
            posteriors.sum(axis=0),
            weighted.sum(axis=1),
            weighted.transpose(0, 2, 1) @ deviations,
        ]

    def estimated(
        self, mass: np.ndarray, first_moment: np.ndarray, second_moment: np.ndarray
    ) -> GaussianMixture:
        divisor = np.where(mass > 0, mass, 1)[:, None]
        shift = first_moment / divisor
        covariances = (
            second_moment / divisor[:, None]
            - shift[:, :, None] * shift[:, None]
            + RIDGE * np.eye(shift.shape[1])
        )
        return GaussianMixture(mass / mass.sum(), self.means + shift, covariances)


@dataclass(frozen=True)
class _EMState:
    """State of an EM iteration. ``following`` is the next mixture, estimated from the posteriors of ``mixture``."""

    following: GaussianMixture
    mixture: GaussianMixture | None = None
    settled: bool = False

    def statistics(self, points: DensePoints) -> Arrays:
        posteriors = self.following.posteriors(points)
        l1_change = (
            np.abs(posteriors - self.mixture.posteriors(points)).sum()
            if self.mixture
            else len(points)
        )
        return [*self.following.moments(points, posteriors), np.array([l1_change])]

    def updated(
        self,
        mass: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        l1_change: np.ndarray,
    ) -> _EMState:
        if l1_change[0] < TOLERANCE * mass.sum():
            return replace(self, settled=True)
        return _EMState(
            self.following.estimated(mass, first_moment, second_moment), self.following
        )


def fit(training_set: TrainingSet, num_components: int) -> GaussianMixture:
    """Fit a mixture to a non-empty training set, with components sorted by descending total posterior probability."""
    (state,) = training_set.fit(
        [
            _EMState(
                _initialize_mixture(
                    summarise(training_set, training_set.layout), num_components
                )
            )
        ],
        MAX_PASSES,
    )
    mixture = state.mixture
    order = np.argsort(-state.following.weights, kind="stable")
    return GaussianMixture(
        mixture.weights[order], mixture.means[order], mixture.covariances[order]
    )


def with_memberships(
    df: DataFrame, layout: DenseLayout, mixture: GaussianMixture
) -> DataFrame:
    """Add each point's ``probabilities`` of belonging to each component, and its ``log_density``."""
    output_columns = ("probabilities", "log_density")
    schema = "probabilities array<double>, log_density double"
    return with_scores(
        df,
        layout,
        lambda points: dict(zip(output_columns, mixture.score(points))),
        schema,
    )


def _initialize_mixture(summary: MicroClusters, num_components: int) -> GaussianMixture:
    """Fit an initial mixture to weighted micro-clusters, treating each as having an isotropic covariance."""
    points = DensePoints(summary.means)
    identity = np.eye(summary.means.shape[1])
    mixture = GaussianMixture(
        np.zeros(num_components),
        np.tile(summary.means.mean(axis=0), (num_components, 1)),
        identity,
    )
    posteriors = np.eye(num_components)[summary.partition(num_components)]
    for _ in range(_WARM_UP_STEPS):
        mass, first_moment, second_moment = mixture.moments(
            points, posteriors * summary.sizes[:, None]
        )
        within_scatter = (
            (summary.scatter @ posteriors)[:, None, None] * identity / len(identity)
        )
        mixture = mixture.estimated(mass, first_moment, second_moment + within_scatter)
        posteriors = mixture.posteriors(points)
    return mixture
