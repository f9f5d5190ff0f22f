import numpy as np
import pytest

from larkspur.catalog import exploration_jobs, model_jobs
from larkspur.catalog.products import (
    ENERGY,
    EXPORT_SCHEMA,
    GRADE,
    GROUP,
    NUTRIENTS,
    ROW_ID,
    SUBGROUP,
    load_products,
    filter_valid_nutrients,
)
from larkspur.learning.knn import apply_imputations, knn_imputations
from larkspur.operators.filters import range_filter
from larkspur.operators.scaling import Scaler
from larkspur.plans.bounded import inline_table
from larkspur.sources.tables import read_table
from tests import by_hand
from tests.support import assert_rows, write_data_folder, collect_rows


@pytest.fixture(scope="module", params=["made up", "large"])
def catalog(request, spark, tmp_path_factory, large_data) -> str:
    """Return the data directory for either the large dataset or a synthetic one.

    The synthetic dataset has three product clusters with duplicates, nulls, zeros and out-of-range values.
    """
    if request.param == "large":
        return large_data
    rng = np.random.default_rng(0)
    clusters = rng.integers(3, size=400)
    centroids = rng.uniform(5, 60, (3, 7))
    grams = abs(
        centroids[clusters] + rng.normal(size=(400, 7)) * (1 + clusters[:, None])
    ).round(1)
    grams[300:], clusters[300:], grams[0], grams[1, 0], grams[2, 3] = (
        grams[9],
        clusters[9],
        0,
        100.5,
        -1,
    )
    energies = (grams @ [9, 0, 4, 0, 2, 4, 0] + 3 * rng.random(400)).tolist()
    records = [
        {
            ROW_ID: i,
            ENERGY: energy,
            GROUP: "abc"[cluster],
            SUBGROUP: str(i % 4),
            GRADE: "ace"[cluster],
        }
        | dict(zip(NUTRIENTS, values))
        for i, (values, cluster, energy) in enumerate(
            zip(grams.tolist(), clusters, energies)
        )
    ]
    for record, overrides in zip(
        records[3:],
        [
            {"salt_100g": None},
            {ENERGY: None},
            {ENERGY: 9e3},
            {GROUP: None},
            {GRADE: "A "},
        ],
    ):
        record.update(overrides)
    return write_data_folder(
        tmp_path_factory.mktemp("catalog"),
        food_products=inline_table(spark, records, EXPORT_SCHEMA),
    )


@pytest.fixture(scope="module")
def products(spark, catalog):
    return (
        filter_valid_nutrients(load_products(spark, catalog))
        .toPandas()
        .sort_values(ROW_ID)
    )


@pytest.fixture(scope="module")
def nutrients(products):
    return products[list(NUTRIENTS)].to_numpy()


@pytest.fixture(scope="module")
def energy_split(products):
    valid_pdf = products[products[ENERGY].between(0, 4000)]
    return valid_pdf[valid_pdf[ROW_ID] % 5 != 0], valid_pdf[valid_pdf[ROW_ID] % 5 == 0]


def collect_matrix(df, column):
    return np.stack(df.toPandas().sort_values(ROW_ID)[column])


def fit_ridge(train, penalty=0.0):
    """Fit a ridge regression and return its coefficients and a prediction function."""
    x = train[list(NUTRIENTS)].to_numpy()
    y = train[ENERGY].to_numpy()
    centred = x - x.mean(axis=0)
    coefs = np.linalg.solve(centred.T @ centred + penalty * np.eye(7), centred.T @ y)
    return (
        coefs,
        lambda pdf: y.mean()
        + (pdf[list(NUTRIENTS)].to_numpy() - x.mean(axis=0)) @ coefs,
    )


def mean_squared_log_error(pdf, predicted):
    return ((np.log1p(pdf[ENERGY]) - np.log1p(np.maximum(predicted, 0))) ** 2).mean()


def test_knn_imputation_preserves_non_null_values(spark, tiny_data, tmp_path):
    imputations_pdf = exploration_jobs.knn_impute(
        spark, tiny_data, str(tmp_path)
    ).toPandas()
    original_pdf = (
        load_products(spark, tiny_data)
        .select(ROW_ID, *NUTRIENTS)
        .toPandas()
        .set_index(ROW_ID)
    )
    expected = original_pdf.fillna(
        imputations_pdf.pivot(index=ROW_ID, columns="nutrient", values="imputed")
    )
    assert_rows(
        read_table(spark, str(tmp_path / "completed")).select(ROW_ID, *NUTRIENTS),
        expected.itertuples(),
    )


def test_power_scaling_standardises_and_preserves_order(spark, small_data):
    for _, group_pdf in (
        exploration_jobs.power_scale(spark, small_data).toPandas().groupby("nutrient")
    ):
        assert (group_pdf.scaled.mean(), group_pdf.scaled.std(ddof=0)) == pytest.approx(
            (0, 1), abs=1e-9
        )
        assert group_pdf.sort_values("original").scaled.is_monotonic_increasing


def test_pca(spark, catalog, nutrients, tmp_path):
    variances, components = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(by_hand.standardise(nutrients).T))
    )
    components = (
        components * np.sign(components[abs(components).argmax(axis=0), range(7)])
    )[:, :5]
    variance_ratios = variances / variances.sum()
    expected = [
        (
            c + 1,
            name,
            len(nutrients),
            components[i, c],
            variances[c],
            variance_ratios[c],
            variance_ratios[: c + 1].sum(),
        )
        for c in range(5)
        for i, name in enumerate(NUTRIENTS)
    ]
    assert_rows(model_jobs.nutrient_pca(spark, catalog, str(tmp_path)), expected)
    scores_df = read_table(spark, str(tmp_path / "scores"))
    assert np.allclose(
        collect_matrix(scores_df, "scores"), by_hand.standardise(nutrients) @ components
    )
    assert np.allclose(collect_matrix(scores_df, "raw_scores"), nutrients @ components)


def test_pca_with_missing_values_matches_pca_of_imputed_table(spark, tiny_data):
    products_df = range_filter(
        load_products(spark, tiny_data), NUTRIENTS, 0, 100, keep_nulls=True
    )
    imputed_pdf = apply_imputations(
        products_df, ROW_ID, NUTRIENTS, knn_imputations(products_df, ROW_ID, NUTRIENTS)
    ).toPandas()
    u, singular_values, _ = np.linalg.svd(
        by_hand.standardise(imputed_pdf.sort_values(ROW_ID)[list(NUTRIENTS)].to_numpy())
    )
    scores = collect_matrix(model_jobs.nutrient_imputed_pca(spark, tiny_data), "scores")
    assert np.allclose(abs(scores), abs(u[:, :5] * singular_values[:5]))


def test_factor_analysis_reproduces_correlation_matrix(spark, catalog, nutrients):
    factors_pdf = model_jobs.nutrient_factor_analysis(spark, catalog).toPandas()
    loadings = np.stack(factors_pdf.loadings)
    assert np.allclose(
        loadings @ loadings.T + np.diag(factors_pdf.noise_variance),
        np.corrcoef(nutrients.T),
        atol=0.005,
    )


def test_rank_5_nmf_has_lower_reconstruction_error_than_rank_3_svd(
    spark, catalog, tmp_path
):
    nmf_df = model_jobs.nutrient_nmf(spark, catalog, str(tmp_path))
    scaled = collect_matrix(nmf_df, "scaled")
    weights = collect_matrix(nmf_df, "weights")
    components = np.array(
        [
            values
            for _, values in sorted(
                collect_rows(read_table(spark, str(tmp_path / "profiles")))
            )
        ]
    )
    assert min(weights.min(), components.min()) >= 0
    assert np.allclose(
        collect_matrix(nmf_df, "squared_error"),
        ((scaled - weights @ components) ** 2).sum(axis=1),
    )
    assert ((scaled - weights @ components) ** 2).sum() < (
        np.linalg.svdvals(scaled)[3:] ** 2
    ).sum() / 2


def test_kernel_pca_approximates_exact_solution(spark, catalog, nutrients):
    kernel = np.exp(
        -np.minimum(
            10 * by_hand.pairwise_distances(by_hand.standardise(nutrients)) ** 2, 200
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel - kernel.mean(axis=0) - kernel.mean(axis=1)[:, None] + kernel.mean()
    )
    scores = collect_matrix(model_jobs.nutrient_kernel_pca(spark, catalog), "scores")
    assert scores.mean(axis=0) == pytest.approx(np.zeros(5), abs=1e-9)
    assert scores.var(axis=0) == pytest.approx(
        eigenvalues[:-6:-1] / len(scores), rel=0.1
    )
    assert abs(np.corrcoef(scores[:, 0], eigenvectors[:, -1])[0, 1]) > 0.95


def test_embedding_has_higher_neighbour_recall_than_pca(
    spark, catalog, large_data, nutrients
):
    def find_neighbours(points, k):
        return np.argsort(
            by_hand.pairwise_distances(points) + np.diag(np.full(len(points), np.inf)),
            kind="stable",
        )[:, :k]

    standardised = by_hand.standardise(nutrients)
    true_neighbours = find_neighbours(standardised, 10)

    def recall(embedding):
        return (
            (true_neighbours[:, :, None] == find_neighbours(embedding, 30)[:, None])
            .any(axis=2)
            .mean()
        )

    embedding_pdf = (
        model_jobs.nutrient_neighbor_embedding(spark, catalog)
        .toPandas()
        .sort_values(ROW_ID)[["x", "y"]]
    )
    recall_gain = recall(embedding_pdf.to_numpy()) - recall(
        standardised @ np.linalg.eigh(np.cov(standardised.T))[1][:, -2:]
    )
    # With only a few hundred rows, any embedding recovers most of the 10 true neighbours in its top 30.
    assert recall_gain > (0.2 if catalog == large_data else 0)


def test_silhouette_estimate_approximates_exact_score(spark, catalog, products):
    for row in model_jobs.cluster_silhouette(spark, catalog).collect():
        labelled_pdf = products.dropna(subset=row.labelling)
        exact_score = by_hand.silhouette(
            labelled_pdf[list(NUTRIENTS)].to_numpy(), labelled_pdf[row.labelling]
        )
        assert row[1:] == pytest.approx(
            (len(labelled_pdf), labelled_pdf[row.labelling].nunique(), exact_score),
            abs=0.005,
        )


def test_leaderboard(spark, catalog, energy_split, tmp_path):
    train, test = energy_split
    leaderboard = {
        row.model: row
        for row in model_jobs.regression_leaderboard(
            spark, catalog, str(tmp_path)
        ).collect()
    }
    for name, predicted in {
        "mean": train[ENERGY].mean(),
        "linear": fit_ridge(train)[1](test),
    }.items():
        mse = ((test[ENERGY] - predicted) ** 2).mean()
        metrics = (
            mse**0.5,
            mean_squared_log_error(test, predicted) ** 0.5,
            1 - mse / test[ENERGY].var(ddof=0),
        )
        assert leaderboard[name][1:6] == pytest.approx(
            (len(train), len(test), *metrics)
        )
    assert min(leaderboard["forest"].r_squared, leaderboard["boosted"].r_squared) > 0.7
    assert sorted(leaderboard, key=lambda name: leaderboard[name].rmse) == sorted(
        leaderboard, key=lambda name: leaderboard[name].place
    )
    assert (
        read_table(spark, str(tmp_path / "score_board")).where("seconds > 0").count()
        == 4
    )


def test_random_search(spark, catalog, energy_split):
    train, test = energy_split
    folds = [train[ROW_ID] // 5 % 5 == fold for fold in range(5)]
    trials = model_jobs.regression_random_search(spark, catalog).collect()
    assert len({trial.penalty for trial in trials}) == 10
    for trial in trials:
        errors = [
            mean_squared_log_error(
                train[f], fit_ridge(train[~f], trial.penalty)[1](train[f])
            )
            for f in folds
        ]
        assert trial.cv_error == pytest.approx(np.mean(errors), rel=1e-9)
    (best,) = (trial for trial in trials if trial.best)
    assert best.cv_error == min(trial.cv_error for trial in trials)
    assert best.test_rmse == pytest.approx(
        ((test[ENERGY] - fit_ridge(train, best.penalty)[1](test)) ** 2).mean() ** 0.5
    )


def test_permutation_importance_approximates_expected_value(
    spark, catalog, energy_split
):
    train, test = energy_split
    coefs, predict = fit_ridge(train)
    residuals = test[ENERGY] - predict(test)
    for row, coef in zip(
        model_jobs.permutation_importance(spark, catalog).collect(), coefs, strict=True
    ):
        x = test[row.nutrient]
        r2_drop = (
            2
            * (coef**2 * x.var(ddof=0) + coef * np.cov(x, residuals, ddof=0)[0, 1])
            / test[ENERGY].var(ddof=0)
        )
        assert row.base_r_squared == pytest.approx(
            1 - (residuals**2).mean() / test[ENERGY].var(ddof=0)
        )
        assert row.importance == pytest.approx(max(r2_drop, 0) ** 0.5, abs=0.03)


def test_multiclass_roc(spark, catalog):
    scores_pdf = model_jobs.multiclass_roc(spark, catalog).toPandas()
    auc_by_grade = {
        grade: by_hand.auc(pdf.is_grade, pdf.score)
        for grade, pdf in scores_pdf.groupby("grade")
    }
    assert np.allclose(scores_pdf.grade_auc, scores_pdf.grade.map(auc_by_grade))
    assert np.allclose(
        scores_pdf.micro_auc, by_hand.auc(scores_pdf.is_grade, scores_pdf.score)
    )
    assert np.allclose(scores_pdf.macro_auc, np.mean(list(auc_by_grade.values())))
    assert scores_pdf.macro_auc[0] > 0.75


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            model_jobs.nutrient_nmf,
            ["scaled", "weights", "reconstruction", "squared_error"],
        ),
        (model_jobs.nutrient_kernel_pca, ["scores"]),
        (model_jobs.nutrient_neighbor_embedding, ["x", "y"]),
    ],
)
def test_model_jobs_return_empty_result_without_valid_products(
    spark, tiny_data, tmp_path, job, columns
):
    products_df = load_products(spark, tiny_data)
    invalid_df = products_df.withColumn(NUTRIENTS[0], products_df[NUTRIENTS[0]] + None)
    result_df = job(spark, write_data_folder(tmp_path, food_products=invalid_df))
    assert (result_df.columns, result_df.count()) == ([ROW_ID, *columns], 0)


def test_splits_have_exact_sizes_and_are_scaled_with_training_statistics(
    spark, small_data, tmp_path
):
    products_pdf = (
        filter_valid_nutrients(load_products(spark, small_data))
        .toPandas()
        .set_index(ROW_ID)
    )
    products_pdf = products_pdf.loc[
        products_pdf[ENERGY].between(0, 4000), [*NUTRIENTS, ENERGY]
    ]
    splits_pdf = (
        model_jobs.regression_training_sets(spark, small_data, str(tmp_path))
        .toPandas()
        .set_index(ROW_ID)
    )
    for percent, group_pdf in splits_pdf.groupby("sample_pct"):
        n = len(products_pdf) * percent // 100
        sizes = {
            "test": n // 10,
            "validation": n // 10,
            "train": n - 2 * (n // 10),
            "undrawn": len(products_pdf) - n,
        }
        assert {
            split: (group_pdf.role == split).sum() for split in sizes
        } == sizes and set(group_pdf.n_drawn) == {n}
        sampled = group_pdf.dropna()
        train = products_pdf.loc[group_pdf.index[group_pdf.role == "train"]]
        scaled = (products_pdf.loc[sampled.index] - train.mean()) / train.std(ddof=0)
        assert len(sampled) == n and np.allclose(
            np.column_stack([np.stack(sampled.features), sampled.target]), scaled
        )
        inverse_expr = (
            Scaler.load(spark, str(tmp_path / f"scaler_{percent}"))
            .scales[ENERGY]
            .restored("0D")
        )
        assert spark.range(1).selectExpr(inverse_expr).first()[0] == pytest.approx(
            train[ENERGY].mean()
        )
