"""The three image classification stages. Each reads the previous stage's saved output, so it can run independently.

Intermediate data is stored as `label;[f1,f2,...]` text. A trailing `origin` column links each vector to its image.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larkspur.images.pixels import ThumbnailTransformer
from larkspur.learning.decomposition import fit_pca
from larkspur.learning.features import as_vector
from larkspur.operators.sampling import split_rows
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import repartition_for_training
from larkspur.plans.workspace import materialize
from larkspur.settings import CATEGORIES
from larkspur.sources.folders import is_committed, latest_version, mark_committed
from larkspur.sources.vectors import read_vectors, write_vectors


def preprocess(
    images: DataFrame,
    output_path: str,
    transformer: ThumbnailTransformer = ThumbnailTransformer(),
) -> DataFrame:
    """Write a greyscale vector for each valid image, partitioned by label, and return the vectors."""
    vectors = materialize(transformer.grey_vectors(images))
    write_vectors(
        vectors.select("label", "features", "origin"), output_path, by_label=True
    )
    return vectors


def reduce_vectors(
    spark: SparkSession, input_path: str, output_path: str, n_components: int = 100
) -> DataFrame:
    """Write the PCA scores of the stored vectors and return them with each input vector's `centred_norm`."""
    vectors = materialize(read_vectors(spark, input_path, ["origin"]))
    pca = fit_pca(vectors, "features", n_components)
    scores = pca.scores("features")
    norm = pca.distance_from_mean("features")
    reduced_df = materialize(
        vectors.select(
            "origin", "label", scores.alias("features"), norm.alias("centred_norm")
        )
    )
    write_vectors(reduced_df.select("label", "features", "origin"), output_path)
    return reduced_df


def classify(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    test_fraction: float = 0.4,
    n_trees: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit a random forest on a training split of the stored vectors and return predictions for all rows.

    Test rows are written to `{output_path}/predictions-accuracy=0.00`, where the suffix is the test accuracy.
    """
    vectors = materialize(read_vectors(spark, input_path, ["origin"]))
    n_rows, n_labels, n_features = collect_aggregates(
        vectors, ["count(*)", "count(DISTINCT label)", "max(size(features))"]
    )
    if not 0 < n_labels <= CATEGORIES.of(vectors):
        raise ValueError(f"cannot train a forest on {n_labels} labels")
    split_df = split_rows(
        vectors.withColumnRenamed("features", "scores"),
        ["origin"],
        {"test": test_fraction},
        seed=seed,
    )
    dataset = materialize(
        repartition_for_training(
            split_df.select("*", as_vector("scores", n_features)),
            ["origin"],
            n_rows * n_features,
        )
    )

    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(dataset)
    forest = RandomForestClassifier(
        labelCol="label_index", numTrees=n_trees, maxDepth=8, seed=seed
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    predictions = (
        Pipeline(stages=[indexer, forest, decoder])
        .fit(dataset.where("role = 'train'"))
        .transform(dataset)
    )

    test_df = predictions.where("role = 'test'")
    (accuracy,) = collect_aggregates(test_df, ["avg(int(label = predicted_label))"])
    output_df = test_df.selectExpr("label", "predicted_label", "scores AS features")
    write_vectors(
        output_df,
        f"{output_path}/predictions-accuracy={'none' if accuracy is None else format(accuracy, '.2f')}",
    )
    result = predictions.selectExpr(
        "origin", "label", "int(label_index) AS label_index", "role", "predicted_label"
    )
    return result.withColumn("test_accuracy", lit(accuracy).cast("double"))


def run_all(images: DataFrame, output_path: str) -> DataFrame:
    """Run all stages under `output_path`, resuming an interrupted run after its last completed stage."""
    spark = images.sparkSession
    reduced_path = f"{output_path}/reduced"
    # Stage completion markers are stored alongside the run's input vectors.
    vectors_path = latest_version(spark, f"{output_path}/vectors")
    if vectors_path is None or is_committed(spark, f"{vectors_path}/_classified"):
        preprocess(images, f"{output_path}/vectors")
        vectors_path = latest_version(spark, f"{output_path}/vectors")
    if not is_committed(spark, f"{vectors_path}/_reduced"):
        reduce_vectors(spark, vectors_path, reduced_path)
        mark_committed(spark, f"{vectors_path}/_reduced")
    predictions = classify(spark, reduced_path, output_path)
    mark_committed(spark, f"{vectors_path}/_classified")
    return predictions
