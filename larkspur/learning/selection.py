"""Feature selection and feature importance."""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from larkspur.functions.quoting import sql_literals, named
from larkspur.functions.tails import binomial_cdf
from larkspur.learning.boosting import Boosting
from larkspur.learning.features import (
    as_vector,
    class_label,
    feature_array,
    build_training_table,
    with_prediction,
)
from larkspur.learning.metrics import REGRESSION_METRICS, auc_by
from larkspur.operators.custom import Metric
from larkspur.plans.bounded import inline_table
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.layout import repartition_for_training
from larkspur.plans.ordering import number_rows, shuffled_order
from larkspur.plans.workspace import materialize


def select_features_iteratively(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    auc_threshold: float = 0.7,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Select the features a model uses and refit on the rest, until the AUC no longer exceeds `auc_threshold`.

    Returns one row per `feature`: whether it is `kept`, its `last_round`, and that round's training `round_auc`.
    """
    labelled_df = df.where(named(label).isNotNull())
    train_df = build_training_table(
        labelled_df, id_column, features, class_label(named(label) == 1)
    )
    train_df = train_df.select(vector_to_array(col("features")).alias("own"), "label")
    remaining, results = np.arange(len(features)), []
    for iteration in count(1):
        subset_df = train_df.select(_assemble_vector({"own": remaining}), "label")
        model = boosting.classifier().fit(subset_df)
        scored_df = with_prediction(model, subset_df, "score").withColumn(
            "attempt", lit(iteration)
        )
        auc = auc_by(scored_df, "attempt", col("label") == 1, "score")[iteration]
        used = model.featureImportances.toArray() > 0
        keep = bool(auc is not None and auc > auc_threshold and used.any())
        results += [
            (features[index], keep, iteration, auc)
            for index in (remaining[used] if keep else remaining)
        ]
        remaining = remaining[~used]
        if not keep or not len(remaining):
            break
    return inline_table(
        df.sparkSession,
        results,
        "feature string, kept boolean, last_round int, round_auc double",
    )


def select_features_boruta(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    max_fits: int = 100,
    significance: float = 0.05,
    forest: Estimator | None = None,
    seed: int = 0,
) -> DataFrame:
    """Select features with Boruta (Kursa and Rudnicki, 2010), which compares them with shuffled shadow features.

    Returns one row per `feature` with `n_rounds`, `n_hits`, the `decision` of Bonferroni-corrected binomial tests,
    and a `ranking`: 1 if confirmed, 2 if tentative but above the best shadow in median importance, else 3 or more.
    """
    # For 0/1 labels, variance is equivalent to Gini impurity. MLlib's classifier would prune every split that leaves
    # a rare class in the minority, so use the regressor.
    forest = forest or RandomForestRegressor(
        numTrees=24, maxDepth=4, minWeightFractionPerNode=0.02
    )
    shuffled = _ShuffledRows(
        df.where(named(label).isNotNull()),
        id_column,
        features,
        class_label(named(label) == 1),
        seed,
    )
    decisions = np.full(len(features), "tentative")
    history = []
    shadow_maxima = []
    alpha = significance / len(features)

    def fit_round(iteration: int) -> tuple[np.ndarray, float]:
        active = np.flatnonzero(decisions != "rejected")
        train_df = shuffled.paired([iteration]).select(
            "place", _assemble_vector({"own": active, "other": active}), "label"
        )
        train_df = materialize(
            repartition_for_training(
                train_df, ["place"], 2 * len(active) * shuffled.n_rows
            )
        )
        scores = forest.fit(
            train_df, {forest.getParam("seed"): seed + iteration}
        ).featureImportances.toArray()
        importances = np.full(len(features), np.nan)
        importances[active] = scores[: len(active)]
        return importances, scores[len(active) :].max()

    hits = np.zeros(len(features), int)
    while len(history) < max_fits and len(
        tentative := np.flatnonzero(decisions == "tentative")
    ):
        # Rounds are independent up to the first one that could decide a feature, so run them concurrently.
        min_count = int(np.minimum(hits, len(history) - hits)[tentative].min())
        n_rounds = next(
            n
            for n in count(len(history) + 1)
            if n == max_fits or binomial_cdf(min_count, n) < alpha
        )
        for importances, shadow_max in map_concurrently(
            df.sparkSession, fit_round, range(len(history), n_rounds)
        ):
            history.append(importances)
            shadow_maxima.append(shadow_max)
            hits += importances > shadow_max
        for index in tentative:
            if (
                binomial_cdf(int(min(hits[index], n_rounds - hits[index])), n_rounds)
                < alpha
            ):
                decisions[index] = (
                    "confirmed" if 2 * hits[index] > n_rounds else "rejected"
                )

    round_counts = (~np.isnan(history)).sum(axis=0)
    ranking = _rank_features(decisions, np.array(history), shadow_maxima)
    results = zip(
        features,
        round_counts.tolist(),
        hits.tolist(),
        decisions.tolist(),
        ranking.tolist(),
    )
    return inline_table(
        df.sparkSession,
        results,
        "feature string, n_rounds int, n_hits int, decision string, ranking int",
    )


def permutation_importance(
    model: Model,
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    metric: Metric = REGRESSION_METRICS["r_squared"],
    n_repeats: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Measure the drop in a fitted model's score when each feature is permuted across all rows.

    Returns one row per `feature` with `n_rows`, `base_score`, the `mean_drop` over the repeats, and its square root
    as `importance` (0 for a negative drop). All features and repeats are scored in a single pass.
    """
    shuffled = _ShuffledRows(df, id_column, features, named(label).alias("label"), seed)
    trials_df = shuffled.paired(range(n_repeats)).selectExpr(
        "*", f"explode(sequence(-1, {len(features) - 1})) AS swapped"
    )
    permuted = expr(
        f"array({', '.join(f'IF(swapped = {i}, other[{i}], own[{i}])' for i in range(len(features)))})"
    )
    scored_df = with_prediction(
        model,
        trials_df.select(
            "shuffle", "swapped", "label", as_vector(permuted, len(features))
        ),
        "p",
    )
    scores = np.full((len(features) + 1, n_repeats), np.nan)
    for row in (
        scored_df.groupBy("swapped", "shuffle")
        .agg(metric(col("label"), col("p")).alias("score"))
        .collect()
    ):
        scores[row.swapped, row.shuffle] = row.score
    *permuted_scores, base_score = scores.mean(axis=1).tolist()
    results = [
        (name, shuffled.n_rows, base_score, base_score - score)
        for name, score in zip(features, permuted_scores)
    ]
    result_df = inline_table(
        df.sparkSession,
        results,
        "feature string, n_rows bigint, base_score double, mean_drop double",
    )
    return result_df.replace(np.nan, None).withColumn(
        "importance", expr("sqrt(IF(mean_drop < 0, 0, mean_drop))")
    )


class _ShuffledRows:
    """Rows numbered in random order, so that a cyclic shift permutes the whole table without another sort."""

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        label: Column,
        seed: int,
    ) -> None:
        features_col = feature_array(df, features).alias("own")
        numbered_df = number_rows(
            df.select(named(id_column), features_col, label),
            [],
            shuffled_order(seed, [id_column]),
        )
        self.rows = materialize(numbered_df.select("place", "own", "label"))
        self.n_rows, self.seed = self.rows.count(), seed

    def paired(self, shuffle_ids: Sequence[int]) -> DataFrame:
        """For each `shuffle`, pair every row's features (`own`) and label with a shifted row's features (`other`)."""
        size = max(self.n_rows, 1)
        shifts = [
            int(np.random.default_rng([self.seed, shuffle_id]).integers(size))
            for shuffle_id in shuffle_ids
        ]
        shifted_df = self.rows.selectExpr(
            "place",
            "own AS other",
            f"posexplode(array({sql_literals(shifts)})) AS (shuffle, turn)",
        )
        return self.rows.join(
            shifted_df.selectExpr(
                f"(place + turn) % {size} + 1 AS place", "shuffle", "other"
            ),
            "place",
        )


def _assemble_vector(indices_by_column: dict[str, np.ndarray]) -> Column:
    """Assemble a feature vector from the given indices of each array column."""
    array_exprs = ", ".join(
        f"transform(array({sql_literals(indices.tolist())}), i -> {name}[i])"
        for name, indices in indices_by_column.items()
    )
    return as_vector(
        expr(f"concat({array_exprs})"), sum(map(len, indices_by_column.values()))
    )


def _rank_features(
    decisions: np.ndarray, history: np.ndarray, shadow_maxima: Sequence[float]
) -> np.ndarray:
    weak_support = (decisions == "tentative") & (
        np.nanmedian(history, axis=0) > np.median(shadow_maxima)
    )
    ranks = np.array(
        [
            np.where(np.isnan(row), np.nan, np.searchsorted(np.sort(-row), -row))
            for row in history
        ]
    )
    ranking = np.where(decisions == "confirmed", 1, 2)
    unselected = (decisions != "confirmed") & ~weak_support
    ranking[unselected] = (
        3 + np.unique(np.nanmedian(ranks, axis=0)[unselected], return_inverse=True)[1]
    )
    return ranking
