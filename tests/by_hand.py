"""Brute-force reference implementations used to verify the distributed evaluation metrics."""

import numpy as np
import pandas as pd


def auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[is_positive, None] - scores[~is_positive]).mean()) / 2


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((axis[:, None] - axis) ** 2 for axis in points.T))


def standardise(points: np.ndarray) -> np.ndarray:
    return (points - points.mean(axis=0)) / points.std(axis=0)


def silhouette(points: np.ndarray, labels) -> float:
    membership = pd.get_dummies(np.asarray(labels)).to_numpy()
    distance_sums = pairwise_distances(points) @ membership
    sizes = membership.sum(axis=0)
    n_others = membership @ sizes - 1
    intra_dist = distance_sums[membership] / np.maximum(n_others, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.mean(
        (n_others > 0) * (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    )


def adjusted_rand(labels_a, labels_b) -> float:
    pair_indices = np.triu_indices(len(labels_a), 1)
    same_a, same_b = (
        (codes[:, None] == codes)[pair_indices]
        for codes in (pd.factorize(labels_a)[0], pd.factorize(labels_b)[0])
    )
    expected_index = same_a.mean() * same_b.mean()
    return ((same_a & same_b).mean() - expected_index) / (
        (same_a.mean() + same_b.mean()) / 2 - expected_index
    )


def nearest_centroid_accuracy(points: np.ndarray, labels) -> float:
    centroids = pd.DataFrame(points).groupby(np.asarray(labels)).mean()
    nearest = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(axis=1)
    return np.mean(centroids.index[nearest] == np.asarray(labels))
