"""Score explanations: per-feature Shapley (SHAP) values relative to a background sample.

For trees, the contributions to the margin against one background row have a closed form per leaf (Lundberg et
al., 2020). They are rescaled to the change in probability and averaged over the background.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from larkspur.functions.quoting import sql_literals, quote
from larkspur.learning.features import feature_array
from larkspur.learning.scoring import ScoringModel
from larkspur.plans.layout import spread
from larkspur.plans.matrices import map_batches, sample_matrix
from larkspur.plans.workspace import new_scratch_path

OTHER_FEATURES = "(other)"


def explain_scores(
    model: ScoringModel,
    df: DataFrame,
    id_column: str,
    top_n: int = 20,
    n_background: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `top_n` features by absolute `contribution`, with the rest summed as `OTHER_FEATURES`.

    Ties are broken by feature name. A row's `score` is the sum of its contributions and `base_value`, the mean
    background probability. Features the model does not use contribute 0. Explanations are computed within each
    partition, without a shuffle.
    """
    vectors = df.select(
        quote(id_column), feature_array(df, model.features).alias("vector")
    )
    background = sample_matrix(
        vectors, id_column, "vector", n_background, seed
    ).reshape(-1, len(model.features))
    leaves = list(_extract_leaves(df.sparkSession, model.classifier))
    base_margins = sum(leaf.value * leaf.reached(background) for leaf in leaves)
    name_order, top_n = np.argsort(model.features), min(top_n, len(model.features))

    def explain_batch(batch: np.ndarray) -> np.ndarray:
        """Return each row's score, reported contributions, and their indices into the sorted feature names."""
        margins = sum(leaf.value * leaf.reached(batch) for leaf in leaves)
        slopes = _secant_slopes(margins[:, None], base_margins) / len(background)
        contributions = np.zeros(batch.shape)
        for leaf in leaves:
            bitmasks, mask_indices = np.unique(
                leaf.patterns(batch), return_inverse=True
            )
            mask_contributions = np.tensordot(
                slopes, leaf.credits(bitmasks, background), axes=1
            )
            contributions[:, leaf.features] += mask_contributions[
                np.arange(len(batch)), mask_indices
            ]
        order = np.argsort(-np.abs(contributions[:, name_order]), axis=1, kind="stable")
        ranked = np.take_along_axis(contributions[:, name_order], order, axis=1)
        other_indices = np.full(len(batch), len(name_order))
        return np.column_stack(
            [
                _margin_to_probability(margins),
                ranked[:, :top_n],
                ranked[:, top_n:].sum(axis=1),
                order[:, :top_n],
                other_indices,
            ]
        )

    names_expr = f"array({sql_literals([*sorted(model.features), OTHER_FEATURES])})"
    base_value = _margin_to_probability(base_margins).sum() / max(len(background), 1)
    explanations = spread(vectors, id_column).withColumn(
        "figures", map_batches(explain_batch, "vector", most_rows=1000)
    )
    return explanations.selectExpr(
        "*", f"explode(sequence(1, {top_n + 1})) AS place"
    ).selectExpr(
        quote(id_column),
        "place",
        f"{names_expr}[int(figures[{top_n + 1} + place])] AS feature",
        "figures[place] AS contribution",
        f"{sql_literals([base_value])} AS base_value",
        "figures[0] AS score",
    )


class _Leaf(NamedTuple):
    """A tree leaf that adds `value` to the margin of rows whose `features` are all in the interval (`low`, `high`]."""

    value: float
    features: list[int]
    low: np.ndarray
    high: np.ndarray

    def patterns(self, vectors: np.ndarray) -> np.ndarray:
        """Return a bitmask of the leaf conditions that each row satisfies."""
        values = vectors[:, self.features]
        return ((values > self.low) & (values <= self.high)) @ (
            1 << np.arange(len(self.features))
        )

    def reached(self, vectors: np.ndarray) -> np.ndarray:
        return self.patterns(vectors) == 2 ** len(self.features) - 1

    def credits(self, bitmasks: np.ndarray, background: np.ndarray) -> np.ndarray:
        """Return per-feature Shapley values for each pair of background row and foreground (explained) row bitmask.

        A hybrid of the two rows reaches the leaf if it takes each feature from a row that satisfies its condition.
        """
        bits = 1 << np.arange(len(self.features))
        foreground_met = (bitmasks[:, None] & bits) > 0
        background_met = (self.patterns(background)[:, None, None] & bits) > 0
        gained = foreground_met & ~background_met
        lost = background_met & ~foreground_met
        n_gained = gained.sum(axis=2, keepdims=True)
        n_lost = lost.sum(axis=2, keepdims=True)
        factorials = np.array([math.factorial(n) for n in range(len(bits) + 1)], float)
        ordering_prob = (
            factorials[n_gained] * factorials[n_lost] / factorials[n_gained + n_lost]
        )
        weights = gained / np.maximum(n_gained, 1) - lost / np.maximum(n_lost, 1)
        return (
            self.value
            * ordering_prob
            * weights
            * (foreground_met | background_met).all(axis=2, keepdims=True)
        )


def _extract_leaves(
    spark: SparkSession, classifier: GBTClassificationModel
) -> Iterator[_Leaf]:
    """Yield the leaves of every tree by saving the model and reading back MLlib's node table."""
    model_path = new_scratch_path(spark, "explained-model")
    classifier.save(model_path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }
    for tree_id, weight in enumerate(classifier.treeWeights):
        queue = [(0, {})]
        for node_id, bounds in queue:
            node, features = nodes[tree_id, node_id], sorted(bounds)
            if node.leftChild < 0:
                low, high = (
                    np.array([bounds[feature] for feature in features]).reshape(-1, 2).T
                )
                yield _Leaf(weight * node.prediction, features, low, high)
                continue
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            low, high = bounds.get(feature, (-np.inf, np.inf))
            queue.append(
                (node.leftChild, bounds | {feature: (low, min(high, threshold))})
            )
            queue.append(
                (node.rightChild, bounds | {feature: (max(low, threshold), high)})
            )


def _margin_to_probability(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins)) / 2


def _secant_slopes(margins: np.ndarray, base_margins: np.ndarray) -> np.ndarray:
    """Return the change in probability per unit of margin between `margins` and `base_margins`."""
    deltas = np.maximum(np.abs(margins - base_margins), 1e-30)
    return np.sinh(deltas) / deltas / (2 * np.cosh(margins) * np.cosh(base_margins))
