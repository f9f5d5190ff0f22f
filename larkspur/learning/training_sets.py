"""Build model-ready train, validation and test sets in one call."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from larkspur.operators.sampling import sample_rows, split_rows
from larkspur.operators.scaling import SCALERS, Scaler
from larkspur.plans.workspace import materialize


class TrainingSets(NamedTuple):
    """The scaled sample with its split in `role`, and the fitted scaler, which can inverse-transform predictions."""

    rows: DataFrame
    scaler: Scaler


def training_sets(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    target: str,
    split_ratios: Mapping[str, float],
    fraction: float = 1.0,
    scaling: str = "standard",
    scale_target: bool = True,
    seed: int = 0,
) -> TrainingSets:
    """Sample a `fraction` of the rows, split them with `split_rows`, and apply a scaler fitted on 'train' only.

    `scaling` is a key of `SCALERS`.
    """
    sampled_df = (
        df
        if fraction == 1
        else sample_rows(df, [id_column], fraction=fraction, seed=2 * seed).drop("draw")
    )
    split_df = materialize(
        split_rows(sampled_df, [id_column], split_ratios, seed=2 * seed + 1)
    )
    scaler = SCALERS[scaling](
        split_df.where("role = 'train'"), [*features, *[target] * scale_target]
    )
    return TrainingSets(scaler.transform(split_df).drop("class_size"), scaler)
