"""Least-squares regression from cross-product matrices, which can be computed per chunk and summed."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larkspur.plans.matrices import iter_batch_slices
from larkspur.series.panel import SeriesChunk

# A column is collinear if the preceding columns leave less than this fraction of its sum of squares unexplained.
COLLINEAR = 1e-12


def lag_matrix(values: np.ndarray, start: int, n_lags: int) -> np.ndarray:
    """Return a view of the `n_lags` preceding values for each index from `start` onwards, most recent first."""
    if start >= len(values):
        return np.zeros((0, n_lags))
    return sliding_window_view(values[start - n_lags : -1], n_lags)[:, ::-1]


def cross_products(*blocks: np.ndarray) -> np.ndarray:
    """Compute X'X for the column-stacked `blocks` in batches, without materialising all of X."""
    n_columns = sum(1 if block.ndim == 1 else block.shape[1] for block in blocks)
    gram = np.zeros((n_columns, n_columns))
    for row_slice in iter_batch_slices(len(blocks[0]), n_columns):
        design = np.column_stack([block[row_slice] for block in blocks])
        gram += design.T @ design
    return gram


def get_owned_points(chunk: SeriesChunk, start: int, count: int) -> np.ndarray:
    """Return `count` points from series index `start`, zero-filling those that the chunk does not own."""
    indices = np.arange(start, start + count)
    is_owned = (indices >= chunk.owned) & (indices < chunk.start + len(chunk.values))
    points = np.zeros((count, chunk.values.shape[1]))
    points[is_owned] = chunk.values[indices[is_owned] - chunk.start]
    return points


def triangular_factor(products: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor of X'X, or of each matrix in a stack. A factor is all NaN if columns are collinear.

    With the response as the last column, the squared entries of the last row are the sequential sums of squares of
    the predictors, followed by the residual sum of squares. A perfect fit counts as collinear.
    """
    norms = np.sqrt(np.diagonal(products, axis1=-2, axis2=-1))[..., None]
    scale = np.where(norms > 0, norms, 1.0)
    try:
        factor = np.linalg.cholesky(products / scale / np.swapaxes(scale, -1, -2))
    except np.linalg.LinAlgError:
        return (
            np.stack(list(map(triangular_factor, products)))
            if products.ndim > 2
            else products * np.nan
        )
    is_full_rank = (np.diagonal(factor, axis1=-2, axis2=-1) ** 2 > COLLINEAR).all(
        axis=-1
    )
    return np.where(is_full_rank[..., None, None], factor * scale, np.nan)
