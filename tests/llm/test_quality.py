import numpy as np

from larkspur.llm import queries
from larkspur.llm.quality import assess_quality, keep_quality
from larkspur.llm.robust_covariance import fit_mcd
from larkspur.plans.bounded import inline_table
from tests.llm.by_hand import text_counts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import assert_rows, collect_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(rows: list[tuple]) -> list[tuple]:
    counts = [(doc_id, *text_counts(text)) for doc_id, text in rows]
    return [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]


def test_mcd_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1, 0.8, 0.2], [0.8, 1, 0], [0.2, 0, 0.5]])
    clean = rng.multivariate_normal([1, 2, 3], true_cov, 6000)
    contaminated = np.vstack([clean[:4000], rng.normal([6, -3, 3], 0.3, (1000, 3))])
    rows = [
        (name, vector.tolist())
        for name, vectors in (("clean", clean), (None, contaminated))
        for vector in vectors
    ]
    estimates_df = fit_mcd(
        inline_table(spark, rows, "name string, vector array<double>"),
        ["name"],
        [0.01] * 3,
        0.7,
    )
    for estimate in estimates_df.collect():
        whitener = np.zeros((3, 3))
        whitener[np.tril_indices(3)] = estimate.whitener
        fitted_cov = np.linalg.inv(whitener.T @ whitener)
        assert np.isclose(estimate.log_determinant, np.linalg.slogdet(fitted_cov)[1])
        assert np.allclose(estimate.center, [1, 2, 3], atol=0.1)
        assert np.allclose(
            fitted_cov if estimate.name else fitted_cov / fitted_cov[0, 0],
            true_cov,
            atol=0.12,
        )


def test_baseline_is_fitted_per_source_and_robust_to_duplicates(spark):
    rows = [(i, generate_text(i), "en", "books") for i in range(150)]
    rows += [(i, generate_text(i).upper(), "en", "telegrams") for i in range(200, 260)]
    rows += [
        (300, generate_text(300), "en", "rare"),
        (301, generate_text(301), None, None),
    ]
    outliers = [
        (400, generate_text(400).upper(), "en", "books"),
        (401, generate_text(401).replace(" ", " | "), "en", "rare"),
    ]
    outliers += [
        (i, generate_text(0).replace(" ", "$$$ "), "en", "books")
        for i in range(500, 800)
    ]
    rejected_df = assess_quality(documents(spark, rows + outliers)).where("NOT kept")
    assert_rows(
        rejected_df.select("doc_id", "base_failed"),
        [(row[0], False) for row in outliers],
    )


def test_same_text_can_pass_in_one_source_and_fail_in_another(spark):
    rows = [(i, generate_text(i), "en", "books") for i in range(150)]
    rows += [(i, generate_text(i).upper(), "en", "telegrams") for i in range(200, 260)]
    rows += [
        (None, generate_text(400).upper(), "en", source)
        for source in ("telegrams", "books")
    ]
    docs_df = documents(spark, rows)
    filtered_df = keep_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows[:-1])


def test_only_base_rules_apply_when_too_few_rows_to_fit_baseline(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = ["a a a a a a", "x\n \nx\n \nx\r\n\n", "a b c d e f a b c d e f #*$%&|<>"]
    texts += [boundary_text, boundary_text + " x"]
    rows = [
        *enumerate(
            [
                *texts,
                f"a b c d e {generate_text(1, 39)} a b c d e",
                generate_text(2, 9),
                generate_text(2, 10),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    assessed_df = assess_quality(documents(spark, rows)).select(*COUNT_COLUMNS, "kept")
    assert_rows(assessed_df, [(*row, not row[-1]) for row in expected_counts(rows)])


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_quality_query_matches_reference_counts_and_held_out_labels(spark, small_data):
    results = collect_rows(queries.quality_verdicts(spark, small_data))
    assert_rows(
        [row[:7] for row in results],
        expected_counts(read_table_rows(small_data, "documents", "doc_id", "text")),
    )
    labels = dict(read_table_rows(small_data, "labels", "doc_id", "quality"))
    kept_by_label = {
        label: [row[7] for row in results if labels.get(row[0]) == label and not row[6]]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.1
