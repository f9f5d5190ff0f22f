import numpy as np
import pytest

from larkspur.plans.bounded import inline_table
from larkspur.sources.tables import load_table, read_table
from larkspur.text import bag_of_words, cleaning, jobs
from larkspur.text.encoders import ModelInput, encode
from larkspur.text.evaluation import project_sparse_pca
from larkspur.text.messages import (
    ROW_ID,
    SENTIMENT,
    embed_with_word_vectors,
    load_message_lemmas,
)
from larkspur.text.word_vectors import train_word_vectors
from tests import by_hand
from tests.support import assert_rows

# Synthetic test messages.
MESSAGES = [
    "@Air THE Bags+bag/lost #Late\thttp://x.example/a-b a@b",
    "mice\nand CAFÉS 😀 the mice",
    "",
    None,
]


@pytest.fixture
def tokenized(spark):
    return cleaning.with_tokens(
        inline_table(spark, enumerate(MESSAGES), "row_id int, text string"),
        stop_words=["the"],
    )


@pytest.fixture
def lemmas(tokenized):
    return cleaning.explode_lemmas(
        tokenized, ROW_ID, cleaning.build_plural_lexicon(tokenized)
    )


def test_clean_text_applies_custom_stop_words_and_lexicon(spark, tokenized):
    cleaned_df = cleaning.clean_text(
        tokenized,
        ROW_ID,
        inline_table(spark, [("mice", "mouse")], "form string, base string"),
    )
    expected = [
        (0, "the bags bag lost late a b", "bags bag lost late", 7),
        (1, "mice and cafés the mice", "mouse and cafés mouse", 5),
        (2, "", "", 0),
        (3, "", "", 0),
    ]
    assert_rows(
        cleaned_df.select(ROW_ID, "sentence_dl", "sentence_bow_lem", "n_tokens"),
        expected,
    )


def test_token_sequences_left_truncate_long_messages(lemmas):
    expected = [
        (0, 4, [1, 6, 5]),
        (1, 4, [3, 4, 2]),
        (2, 0, [0, 0, 0]),
        (3, 0, [0, 0, 0]),
    ]
    assert_rows(bag_of_words.token_sequences(lemmas, ROW_ID, 3), expected)


def test_term_counts_drop_terms_with_high_document_frequency(spark):
    rows = [(i, 1, 0, "common") for i in range(19)] + [(19, 0, None, None)]
    lemmas_df = inline_table(
        spark, rows, "id int, n_lemmas int, position int, lemma string"
    )
    assert bag_of_words.term_counts(lemmas_df, "id").count() == 19
    assert bag_of_words.term_counts(lemmas_df.dropna(), "id").count() == 0


def test_out_of_vocabulary_words_count_as_zero_vectors(spark, lemmas):
    vectors_df = inline_table(
        spark,
        [("bag", [2.0, 4.0]), ("unused", [1.0, 1.0])],
        "lemma string, vector array<double>",
    )
    expected = [
        (0, 4, 2, [1.0, 2.0]),
        (1, 4, 0, [0.0, 0.0]),
        (2, 0, 0, None),
        (3, 0, 0, None),
    ]
    assert_rows(
        embed_with_word_vectors(lemmas, vectors_df, 2),
        [(*row, 1 / 6) for row in expected],
    )


def test_word_vectors_factorize_ppmi_matrix(spark):
    sentences = [["a", "b", "c"], ["a", "b"], ["c", "d", "d"], ["e"]]
    rows = [
        (i, position, word)
        for i, words in enumerate(sentences)
        for position, word in enumerate(words)
    ]
    cooccurrence = np.array([[0, 4, 1, 0], [4, 0, 2, 0], [1, 2, 0, 3], [0, 0, 3, 4]])
    matrix = np.eye(5)
    lift = cooccurrence * cooccurrence.sum() / np.outer(*[cooccurrence.sum(axis=0)] * 2)
    matrix[:4, :4] += np.log(np.maximum(lift, 1)) * cooccurrence / (cooccurrence + 10)
    vectors_df = train_word_vectors(
        inline_table(spark, rows, "id int, position int, lemma string"),
        "id",
        size=8,
        window=2,
    )
    vectors = np.stack(vectors_df.toPandas().sort_values("lemma").vector)
    assert np.allclose(vectors @ vectors.T, matrix @ matrix)


def test_sparse_pca_matches_dense_pca_on_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr("larkspur.plans.sparse._TILE_ENTRIES", 10_000)
    matrix = np.random.default_rng(0).poisson(np.arange(8)[:, None] / 10, (8, 40_000))
    nonzero_indices = np.argwhere(matrix).tolist()
    weights_df = inline_table(
        spark,
        [(i, f"t{j}", int(matrix[i, j])) for i, j in nonzero_indices],
        "id long, term string, n int",
    )
    projection = np.stack(
        project_sparse_pca(spark.range(8), "id", weights_df, "n")
        .toPandas()
        .sort_values("id")
        .vector
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert np.allclose(
        np.abs(projection), np.abs(left_vectors * singular_values)[:, :2]
    )


def test_encode_pools_all_tokens_except_padding_and_special_tokens(spark):
    class FakeEncoder:
        def windows(self, texts, max_tokens):
            token_ids = [list(map(int, text.split())) for text in texts]
            chunked_ids = [
                [
                    ids[i : i + max_tokens - 1]
                    for i in range(0, len(ids) or 1, max_tokens - 1)
                ]
                for ids in token_ids
            ]
            return [
                [ModelInput([99, *ids], [1] + [0] * len(ids)) for ids in chunks]
                for chunks in chunked_ids
            ]

        def states(self, ids, mask):
            return np.where(mask & (ids.shape[1] <= 3), ids, np.nan)[:, :, None]

    texts_df = inline_table(
        spark, enumerate(["1 2 3 4 5 6 21", "8", None]), "id int, text string"
    ).coalesce(1)
    embeddings_df = texts_df.select(
        "id", encode("text", FakeEncoder, max_tokens=3, batch_size=3).alias("e")
    )
    assert_rows(
        embeddings_df.select("id", "e.*"), [(0, 7, [6.0]), (1, 1, [8.0]), (2, 0, [])]
    )


def test_words_with_same_sentiment_have_higher_cosine_similarity(spark, large_data):
    words_pdf = jobs.tweet_word_vectors(spark, large_data).toPandas().set_index("word")
    tweets_df = load_table(spark, large_data, "tweets")
    lemmas_pdf = (
        load_message_lemmas(spark, large_data)
        .join(tweets_df, ROW_ID)
        .select("lemma", SENTIMENT)
        .toPandas()
    )
    assert words_pdf.occurrences.to_dict() == lemmas_pdf.lemma.value_counts().to_dict()
    assert np.isfinite(np.stack(words_pdf.vector)).all()
    assert np.stack(words_pdf.vector).any(axis=1).all()

    top_words_pdf = words_pdf.nlargest(100, "occurrences")
    vectors = np.stack(top_words_pdf.vector) - np.stack(top_words_pdf.vector).mean(
        axis=0
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sentiments = (
        lemmas_pdf.value_counts()
        .unstack()
        .idxmax(axis=1)[top_words_pdf.index]
        .to_numpy()
    )
    similarity = unit_vectors @ unit_vectors.T
    same_sentiment = sentiments[:, None] == sentiments
    assert vectors.shape == (100, 300)
    assert (
        similarity[same_sentiment & ~np.eye(100, dtype=bool)].mean()
        > similarity[~same_sentiment].mean() + 0.05
    )


def test_tfidf_clusters_recover_sentiment_labels(spark, large_data, tmp_path):
    projections = dict(
        list(
            jobs.tweet_embedding_evaluation(spark, large_data, str(tmp_path))
            .toPandas()
            .groupby("representation")
        )
    )
    assert (
        len({frozenset(points_pdf[ROW_ID]) for points_pdf in projections.values()}) == 1
    )
    for points_pdf in projections.values():
        assert set(points_pdf.ari) == {
            round(by_hand.adjusted_rand(points_pdf.cluster, points_pdf[SENTIMENT]), 4)
        }
        assert (
            by_hand.nearest_centroid_accuracy(
                points_pdf[["x", "y"]].to_numpy(), points_pdf.cluster
            )
            >= 0.97
        )
    assert projections["tfidf"].ari.min() >= 0.3
    assert read_table(spark, str(tmp_path / "scores")).count() == len(projections) == 3
