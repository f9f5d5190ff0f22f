"""Modelling jobs for products with in-range nutrients. Rows with missing nutrients are dropped unless imputed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, zip_with

from larkspur.catalog.products import (
    ENERGY,
    GRADE,
    GROUP,
    NUTRIENTS,
    NUTRITION_SCORE,
    ROW_ID,
    SUBGROUP,
    load_products,
    filter_valid_nutrients,
)
from larkspur.functions.arrays import array_sum
from larkspur.functions.quoting import sql_array
from larkspur.learning import decomposition, knn, selection
from larkspur.learning.cluster_scores import Clusterings, adjusted_rand
from larkspur.learning.embedding import neighbor_embedding
from larkspur.learning.features import build_training_table, with_prediction
from larkspur.learning.metrics import REGRESSION_METRICS, squared_log_error
from larkspur.learning.reduction import KERNEL_GAMMA, reduce_dimensions
from larkspur.learning.regression import MeanRegressor, Ridge, leaderboard
from larkspur.learning.training_sets import training_sets
from larkspur.learning.tuning import one_vs_rest, random_search
from larkspur.operators.aggregation import group_aggregate
from larkspur.operators.filters import range_filter
from larkspur.operators.scaling import SCALERS, fit_standard
from larkspur.operators.sets import union_tagged
from larkspur.plans.bounded import inline_table
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.quantiles import melt
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import append_rows, write_table

N_COMPONENTS = 5
LABEL_COLUMNS = (GROUP, SUBGROUP, GRADE)
GRADES = ("a", "b", "c", "d", "e")
MAX_ENERGY_KJ = 4000
SAMPLE_PERCENTS = (100, 50)

_RAW_NUTRIENTS_EXPR = sql_array(NUTRIENTS)


def _load_valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_nutrients(load_products(spark, data_dir))


def _load_scaled_vectors(
    spark: SparkSession, data_dir: str, scaling: str = "standard"
) -> DataFrame:
    """Load each product's nutrients as two arrays: unscaled in `raw` and scaled in `vector`."""
    products = _load_valid_products(spark, data_dir).selectExpr(
        ROW_ID, *NUTRIENTS, f"{_RAW_NUTRIENTS_EXPR} AS raw"
    )
    return (
        SCALERS[scaling](products, NUTRIENTS)
        .transform(products)
        .selectExpr(ROW_ID, "raw", f"{_RAW_NUTRIENTS_EXPR} AS vector")
    )


def _load_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nutrient vectors with one row per product and `labelling`, excluding rows with a null `cluster`."""
    labelled_df = melt(
        _load_valid_products(spark, data_dir),
        [ROW_ID, GRADE, *NUTRIENTS],
        LABEL_COLUMNS,
        "string",
    ).where("value IS NOT NULL")
    return labelled_df.withColumnsRenamed(
        {"column_name": "labelling", "value": "cluster"}
    ).withColumn("vector", expr(_RAW_NUTRIENTS_EXPR))


def _add_missing_labellings(scores: DataFrame) -> DataFrame:
    """Add a row with zero counts for each labelling missing from `scores`."""
    labellings = inline_table(
        scores.sparkSession, ([name] for name in LABEL_COLUMNS), "labelling string"
    )
    return labellings.join(scores, "labelling", "left").fillna(0, ["n", "k"])


def _load_valid_energy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_valid_products(spark, data_dir).where(
        col(ENERGY).between(0, MAX_ENERGY_KJ)
    )


def _split_energy_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split products with valid energy into a training set with a `fold` column and a test set (every fifth row id)."""
    products = _load_valid_energy_products(spark, data_dir)
    is_test = expr(f"{ROW_ID} % 5 = 0")
    return products.where(~is_test).withColumn(
        "fold", expr(f"pmod(floor({ROW_ID} / 5), 5)")
    ), products.where(is_test)


def _build_energy_training_table(products: DataFrame, *others: str) -> DataFrame:
    return build_training_table(
        products, ROW_ID, NUTRIENTS, col(ENERGY).alias("label"), *others
    )


def nutrient_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a five-component PCA on the standardised nutrients and return the loadings and explained variance.

    The `scores` table holds each product's component scores and the uncentred projection of its raw nutrients.
    """
    vectors = _load_scaled_vectors(spark, data_dir)
    report = inline_table(spark, [], decomposition.COMPONENT_REPORT)
    if len(vectors.take(len(NUTRIENTS) + 1)) > len(NUTRIENTS):
        components = decomposition.fit_pca(vectors, "vector", N_COMPONENTS)
        score_columns = components.scores("vector").alias("scores"), components.scores(
            "raw", centre=False
        ).alias("raw_scores")
        write_table(
            vectors.select(ROW_ID, *score_columns),
            f"{output or new_scratch_path(spark, 'nutrient-pca')}/scores",
        )
        report = components.report(spark, NUTRIENTS)
    return report.withColumnRenamed("column_name", "nutrient")


def nutrient_imputed_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing nutrients from nearest neighbours, then compute five principal component scores per product."""
    products = range_filter(
        load_products(spark, data_dir), NUTRIENTS, 0, 100, keep_nulls=True
    )
    return reduce_dimensions(products, ROW_ID, NUTRIENTS, N_COMPONENTS)


def nutrient_factor_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run factor analysis on the nutrients with five latent factors; write each product's factor scores to `scores`."""
    vectors = _load_scaled_vectors(spark, data_dir)
    factors = decomposition.fit_factor_analysis(vectors, "vector", N_COMPONENTS)
    scores = vectors.select(ROW_ID, factors.scores("vector").alias("scores"))
    write_table(
        scores, f"{output or new_scratch_path(spark, 'nutrient-factors')}/scores"
    )
    report = [
        (
            name,
            factors.n,
            loadings.tolist(),
            loadings @ loadings,
            min(noise_variance, 1.0),
        )
        for name, loadings, noise_variance in zip(
            NUTRIENTS, factors.loadings, factors.noise_variances
        )
    ]
    schema = "nutrient string, n bigint, loadings array<double>, communality double, noise_variance double"
    return inline_table(spark, report, schema)


def nutrient_nmf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a five-component NMF and return per-product weights and reconstructions; write components to `profiles`."""
    vectors = _load_scaled_vectors(spark, data_dir, "minmax")
    if vectors.isEmpty():
        array_exprs = (
            f"vector AS {name}" for name in ("scaled", "weights", "reconstruction")
        )
        return vectors.selectExpr(ROW_ID, *array_exprs, "0D AS squared_error")
    model = decomposition.fit_nmf(vectors, ROW_ID, "vector", N_COMPONENTS)
    profiles = inline_table(
        spark,
        enumerate(model.profiles.tolist(), start=1),
        "profile int, scaled array<double>",
    )
    write_table(
        profiles.coalesce(1),
        f"{output or new_scratch_path(spark, 'nutrient-nmf')}/profiles",
    )
    weights_df = vectors.select(
        ROW_ID, col("vector").alias("scaled"), model.weights("vector").alias("weights")
    )
    squared_errors = zip_with(
        "scaled",
        "reconstruction",
        lambda actual, reconstructed: (actual - reconstructed) ** 2,
    )
    return weights_df.withColumn(
        "reconstruction", model.reconstruction("weights")
    ).withColumn("squared_error", array_sum(squared_errors))


def nutrient_kernel_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product onto five kernel PCA components, which capture tight clusters of products."""
    vectors = _load_scaled_vectors(spark, data_dir)
    if vectors.isEmpty():
        return vectors.selectExpr(ROW_ID, "vector AS scores")
    components = decomposition.fit_kernel_pca(
        vectors, ROW_ID, "vector", N_COMPONENTS, KERNEL_GAMMA
    )
    return vectors.select(ROW_ID, components.scores("vector").alias("scores"))


def nutrient_neighbor_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D embedding that places products with similar nutrients close together."""
    embedding = neighbor_embedding(
        _load_scaled_vectors(spark, data_dir), ROW_ID, "vector", dimensions=2
    )
    return embedding.selectExpr(ROW_ID, "position[0] AS x", "position[1] AS y")


def cluster_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cluster quality metrics for group, subgroup and grade; write the cluster means to `profiles`."""
    labelled_df = _load_labelled_vectors(spark, data_dir)
    profiles = group_aggregate(
        labelled_df, ["labelling", "cluster"], dict.fromkeys(NUTRIENTS, ["mean"])
    )
    write_table(
        profiles, f"{output or new_scratch_path(spark, 'cluster-quality')}/profiles"
    )
    ari_scores = adjusted_rand(labelled_df, ["labelling"], "cluster", GRADE).drop("n")
    return _add_missing_labellings(
        Clusterings.of(labelled_df, "labelling", ROW_ID).separation()
    ).join(ari_scores, "labelling", "left")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate silhouette scores using group, subgroup and grade as cluster labels."""
    return _add_missing_labellings(
        Clusterings.of(
            _load_labelled_vectors(spark, data_dir), "labelling", ROW_ID
        ).silhouette()
    )


def regression_training_sets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scaling: str = "standard",
) -> DataFrame:
    """Build scaled train, validation and test sets for energy regression, from all products and from a 50% sample.

    Each sample's scaler is saved to `scaler_PERCENT` so predictions can be converted back to kilojoules.
    """
    output, split_fractions = output or new_scratch_path(spark, "training-sets"), {
        "test": 0.1,
        "validation": 0.1,
    }
    products = _load_valid_energy_products(spark, data_dir).select(
        ROW_ID, *NUTRIENTS, ENERGY
    )

    def prepare_sample(percent: int) -> DataFrame:
        splits = training_sets(
            products, ROW_ID, NUTRIENTS, ENERGY, split_fractions, percent / 100, scaling
        )
        splits.scaler.save(spark, f"{output}/scaler_{percent}")
        sampled_df = splits.rows.selectExpr(
            ROW_ID, "role", f"{_RAW_NUTRIENTS_EXPR} AS features", f"{ENERGY} AS target"
        )
        columns = (
            f"{sampled_df.count()}L AS n_drawn",
            "nvl(role, 'undrawn') AS role",
            "features",
            "target",
        )
        return (
            products.select(ROW_ID)
            .join(sampled_df, ROW_ID, "left")
            .selectExpr(ROW_ID, *columns)
        )

    return union_tagged(
        dict(
            zip(
                SAMPLE_PERCENTS,
                map_concurrently(spark, prepare_sample, SAMPLE_PERCENTS),
            )
        ),
        "sample_pct",
    )


def regression_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare four regressors that predict energy from nutrients; append their metrics and timings to `score_board`."""
    regressors = {
        "mean": MeanRegressor(),
        "linear": Ridge(),
        "forest": RandomForestRegressor(
            numTrees=20, maxDepth=6, featureSubsetStrategy="0.6", seed=0
        ),
        "boosted": GBTRegressor(maxIter=8, maxDepth=3, stepSize=0.3, seed=0),
    }
    leaderboard_df = leaderboard(
        *map(_build_energy_training_table, _split_energy_train_test(spark, data_dir)),
        regressors,
    )
    entries = leaderboard_df.withColumn("finished_at", current_timestamp()).coalesce(1)
    append_rows(
        entries, f"{output or new_scratch_path(spark, 'leaderboard')}/score_board"
    )
    return leaderboard_df.drop("seconds")


def regression_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 10 randomly sampled ridge penalties for energy regression, then refit and test the best model."""
    train, test = _split_energy_train_test(spark, data_dir)
    param_grid = {"penalty": [10 ** (step / 4) for step in range(25)]}
    search = random_search(
        Ridge(),
        param_grid,
        _build_energy_training_table(train, "fold"),
        squared_log_error,
        n_trials=10,
    )
    predictions = with_prediction(
        search.model, _build_energy_training_table(test), "predicted"
    )
    (test_rmse,) = predictions.agg(
        REGRESSION_METRICS["rmse"](col("label"), col("predicted"))
    ).first()
    report = [
        (
            trial_number,
            trial.settings["penalty"],
            trial.cv_error,
            trial is search.best,
            test_rmse if trial is search.best else None,
        )
        for trial_number, trial in enumerate(search.trials, start=1)
    ]
    return inline_table(
        spark,
        report,
        "trial int, penalty double, cv_error double, best boolean, test_rmse double",
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nutrient's permutation importance on the test set for a linear model of energy."""
    train, test = _split_energy_train_test(spark, data_dir)
    importances = selection.permutation_importance(
        Ridge().fit(_build_energy_training_table(train)),
        test,
        ROW_ID,
        NUTRIENTS,
        ENERGY,
    )
    return importances.toDF(
        "nutrient", "n_test", "base_r_squared", "mean_drop", "importance"
    )


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grade and score for products missing either, from the 10 nearest neighbours that have both."""
    products = _load_valid_products(spark, data_dir)
    is_labelled = col(GRADE).isNotNull() & col(NUTRITION_SCORE).isNotNull()
    predictions = knn.knn_predict(
        products.where(~is_labelled),
        products.where(is_labelled),
        ROW_ID,
        NUTRIENTS,
        [GRADE],
        [NUTRITION_SCORE],
    )
    return predictions.toDF(ROW_ID, "predicted_grade", "predicted_score")


def knn_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best k for KNN grade classification over 10 rotating 80/20 train/test splits."""
    graded_df = _load_valid_products(spark, data_dir).where(col(GRADE).isNotNull())
    test_predicates = [
        expr(f"pmod({ROW_ID} + {offset}, 10) < 2") for offset in range(10)
    ]
    errors_by_k = knn.choose_k(
        knn.knn_errors(
            graded_df, ROW_ID, NUTRIENTS, GRADE, test_predicates, range(2, 30)
        )
    )
    return errors_by_k.selectExpr(
        "k",
        f"{graded_df.count()}L AS n_rows",
        "least_error_pct",
        "mean_error_pct",
        "best",
    )


def multiclass_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a one-vs-rest logistic regression per nutrition grade and evaluate ROC AUC on a 30% test set."""
    graded_df = _load_valid_products(spark, data_dir).where(col(GRADE).isin(*GRADES))
    is_test = expr(f"pmod({ROW_ID}, 10) < 3")
    scaled_df = fit_standard(graded_df.where(~is_test), NUTRIENTS).transform(graded_df)
    features_df = build_training_table(
        scaled_df, ROW_ID, NUTRIENTS, GRADE, expr(f"pmod({ROW_ID}, 3) AS fold")
    )
    estimator = LogisticRegression(maxIter=12, tol=1e-3)
    scored_df = one_vs_rest(
        estimator,
        {"regParam": (0.003, 0.1)},
        features_df.where(~is_test),
        features_df.where(is_test),
        GRADE,
    )
    return scored_df.selectExpr(
        ROW_ID,
        "candidate AS grade",
        "is_class AS is_grade",
        "score",
        "class_auc AS grade_auc",
        "micro_auc",
        "macro_auc",
    )
