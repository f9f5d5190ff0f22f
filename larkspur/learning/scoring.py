"""Persistence and batch scoring for a fitted classifier and its feature list."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larkspur.functions.quoting import literal, named, quote
from larkspur.learning.boosting import Boosting
from larkspur.learning.features import (
    class_label,
    feature_vector,
    build_training_table,
    with_prediction,
)
from larkspur.operators.aggregation import aggregate
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import collect_bounded, inline_table, collect_aggregates
from larkspur.sources.folders import mark_committed, next_version, resolve_read_path

_FEATURE_LIST_SCHEMA = "features array<string>"


@dataclass(frozen=True)
class ScoringModel:
    """A gradient-boosted tree classifier and its ordered feature list. Input columns are matched by name."""

    features: Sequence[str]
    classifier: GBTClassificationModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_column: str,
        features: Sequence[str],
        label_column: str,
        boosting: Boosting = Boosting(),
    ) -> Self:
        """Fit a binary classifier on rows with a non-null 0/1 label. Rows with null features are kept."""
        train_df = build_training_table(
            df.where(named(label_column).isNotNull()),
            id_column,
            features,
            class_label(named(label_column) == 1),
        )
        return cls(list(features), boosting.classifier().fit(train_df))

    def save(self, spark: SparkSession, output_path: str) -> None:
        """Save the model as a new version under `output_path`."""
        version_path = next_version(spark, output_path)
        self.classifier.write().session(spark).save(f"{version_path}/classifier")
        inline_table(spark, [[list(self.features)]], _FEATURE_LIST_SCHEMA).write.json(
            f"{version_path}/features"
        )
        mark_committed(spark, version_path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at `path`."""
        version_path = resolve_read_path(spark, path)
        (features,) = (
            spark.read.schema(_FEATURE_LIST_SCHEMA)
            .json(f"{version_path}/features")
            .first()
        )
        return cls(
            features,
            GBTClassificationModel.read()
            .session(spark)
            .load(f"{version_path}/classifier"),
        )

    def score(self, df: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the probability of class 1. Raise an error naming any missing feature column."""
        vectors = df.select("*", feature_vector(df, self.features))
        return with_prediction(self.classifier, vectors, output_column).drop("features")

    def what_if(self, df: DataFrame, id_column: str, edits: DataFrame) -> DataFrame:
        """Rescore rows after applying `edits`, a DataFrame of the id, `scenario`, `feature` and its new `value`.

        Values are clipped to the feature's range in `df`, and an edit with a null `feature` is a no-op. The result
        has one edited row per id and scenario, with `base_score`, `new_score` and the change in percentage points.
        """
        edited_features = (
            edits.where("feature IS NOT NULL").select("feature").distinct()
        )
        names = [
            name
            for (name,) in collect_bounded(
                edited_features, len(self.features), "edited features"
            )
        ]
        if unknown := set(names) - set(self.features):
            raise ValueError(
                f"edits to features that the model does not have: {', '.join(sorted(unknown))}"
            )
        range_exprs = [
            f"array(double(min({quote(name)})), double(max({quote(name)})))"
            for name in names
        ]
        _, *ranges = collect_aggregates(df, ["count(*)", *range_exprs])

        def build_edit_expr(name: str, low: float | None, high: float | None) -> str:
            value = f"_edits[{literal(name)}]"
            clipped = f"IF({value} IS NULL, NULL, least(greatest({value}, {literal(low)}), {literal(high)}))"
            return f"IF(map_contains_key(_edits, {literal(name)}), {clipped}, {quote(name)})"

        edit_map_expr = "map_from_entries(collect_set(struct(feature, double(value))) FILTER (WHERE feature IS NOT NULL))"
        scenarios = self.score(df, "base_score").join(
            aggregate(edits, [id_column, "scenario"], {"_edits": edit_map_expr}),
            id_column,
        )
        edited_df = derive(
            scenarios,
            {
                name: build_edit_expr(name, *bounds)
                for name, bounds in zip(names, ranges)
            },
        ).drop("_edits")
        return self.score(edited_df, "new_score").withColumn(
            "change_points", expr("100 * (new_score - base_score)")
        )
