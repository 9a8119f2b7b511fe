"""Classifier configurations: decision tree, random forest and gradient-boosted trees.

They differ in the weighted target (`pull`) and the `weight` that each row contributes to the next
tree. A leaf's value is the ratio of their sums, and split gain is the increase in
`pull**2 / weight`. With class weights this is the decrease in Gini impurity; with the negative
gradient and Hessian of the logistic loss it is a Newton step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

import numpy as np

from tickerloom.functions.hashing import uniform

SEED = 42

# Probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class ClassifierConfig:
    """Base class for a classifier type and its hyperparameters.

    Every subclass defines `n_trees`, `max_depth` (None for unlimited) and `min_split`, the minimum
    number of rows required to split a node.
    """

    name: ClassVar[str]
    # Whether each tree fits the residuals of the previous trees rather than the labels.
    fits_residuals: ClassVar[bool] = False
    # L2 regularization term added to a leaf's weight, and the minimum leaf weight.
    damping: ClassVar[float] = 0.0
    min_leaf_weight: ClassVar[float] = 1e-9

    def __post_init__(self) -> None:
        if self.n_trees < 1 or (self.max_depth or 0) < 0 or self.min_split < 2:
            raise ValueError(
                f"{self} needs n_trees >= 1, max_depth >= 0 and min_split >= 2"
            )

    def describe(self) -> str:
        """Format the hyperparameters, e.g. `max_depth=unlimited, min_split=20`."""
        params = asdict(self).items()
        return ", ".join(
            f"{name}={'unlimited' if value is None else value}"
            for name, value in params
        )

    @property
    def family(self) -> tuple:
        """Grouping key for configs that build the same trees, up to tree count and pruning."""
        return (self.name,)

    @classmethod
    def covering(cls, configs: Sequence[ClassifierConfig]) -> ClassifierConfig:
        """Return a config whose ensemble can be pruned to match any of one family's `configs`."""
        depths = [config.max_depth for config in configs]
        overrides = {
            "n_trees": max(config.n_trees for config in configs),
            "max_depth": None if None in depths else max(depths),
            "min_split": min(config.min_split for config in configs),
        }
        params = asdict(configs[0])
        return replace(
            configs[0],
            **{name: value for name, value in overrides.items() if name in params},
        )

    def independent_parts(self) -> list[range]:
        """Return ranges of tree indices that can be trained in parallel with one another."""
        return [range(self.n_trees)]

    def features_per_split(self, n_features: int) -> int:
        """Return the number of candidate features to sample at each node."""
        return n_features

    def row_terms(
        self,
        labels: np.ndarray,
        keys: np.ndarray,
        raw_scores: np.ndarray,
        tree_index: int,
        positive_rate: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's weighted target and weight for tree `tree_index`.

        `raw_scores` is the summed output of the previous trees, and `positive_rate` is the
        fraction of all training rows with label 1.
        """
        weights = np.take([0.5 / (1 - positive_rate), 0.5 / positive_rate], labels)
        return weights * labels, weights

    def leaf_values(
        self, target_sums: np.ndarray, weight_sums: np.ndarray
    ) -> np.ndarray:
        """Compute each leaf's contribution to the raw score from its target and weight sums."""
        return target_sums / np.maximum(weight_sums, self.min_leaf_weight)

    def probabilities(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert the summed output of all trees to the probability of label 1."""
        return raw_scores / self.n_trees


@dataclass(frozen=True)
class Tree(ClassifierConfig):
    """A single decision tree with balanced class weights."""

    max_depth: int | None = 5
    min_split: int = 20

    name = "tree"
    n_trees = 1


@dataclass(frozen=True)
class Forest(ClassifierConfig):
    """A random forest with balanced class weights and a separate bootstrap sample per tree."""

    n_trees: int = 50
    max_depth: int | None = 5
    min_split: int = 10

    name = "forest"
    trees_per_part = 10

    def independent_parts(self) -> list[range]:
        tree_indices = range(self.n_trees)
        size = self.trees_per_part
        return [tree_indices[start : start + size] for start in tree_indices[::size]]

    def features_per_split(self, n_features: int) -> int:
        return math.ceil(math.sqrt(n_features))

    def row_terms(self, labels, keys, raw_scores, tree_index, positive_rate):
        sample_counts = _bootstrap_counts(uniform(keys, SEED + tree_index))
        targets, weights = super().row_terms(
            labels, keys, raw_scores, tree_index, positive_rate
        )
        return targets * sample_counts, weights * sample_counts


@dataclass(frozen=True)
class Boost(ClassifierConfig):
    """Second-order gradient-boosted trees with logistic loss and a reweighted positive class."""

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0

    name = "boost"
    min_split = 2
    fits_residuals = True
    damping = 1.0
    min_leaf_weight = 1.0

    @property
    def family(self) -> tuple:
        return self.name, self.max_depth, self.learning_rate, self.subsample

    def row_terms(self, labels, keys, raw_scores, tree_index, positive_rate):
        is_sampled = uniform(keys, SEED + tree_index) < self.subsample
        weights = (
            np.take([1.0, (1 - positive_rate) / positive_rate], labels) * is_sampled
        )
        predicted = self.probabilities(raw_scores)
        return weights * (labels - predicted), weights * predicted * (1 - predicted)

    def leaf_values(
        self, target_sums: np.ndarray, weight_sums: np.ndarray
    ) -> np.ndarray:
        return self.learning_rate * target_sums / (weight_sums + self.damping)

    def probabilities(self, raw_scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-raw_scores))


def _bootstrap_counts(draws: np.ndarray, search_cutoff: int = 4) -> np.ndarray:
    """Convert uniform draws to per-row Poisson bootstrap counts.

    Counts below `search_cutoff` use direct comparisons, which are much faster than binary search.
    """
    counts = sum(
        (draws > threshold).view(np.int8) for threshold in _POISSON_CDF[:search_cutoff]
    )
    tail_indices = np.flatnonzero(counts == search_cutoff)
    counts[tail_indices] = np.searchsorted(_POISSON_CDF, draws[tail_indices])
    return counts.astype(float)


CLASSIFIER_TYPES = {config_cls.name: config_cls for config_cls in (Tree, Forest, Boost)}
