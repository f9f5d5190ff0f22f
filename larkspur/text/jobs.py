"""Text processing jobs for the airline tweets dataset."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr

from larkspur.functions.quoting import literal
from larkspur.operators.sampling import balanced_sample
from larkspur.operators.sets import union_tagged
from larkspur.plans.bounded import inline_table
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.workspace import new_scratch_path, materialize
from larkspur.sources.delimited import read_delimited, write_delimited
from larkspur.sources.tables import load_table, write_table
from larkspur.text import bag_of_words, cleaning, evaluation
from larkspur.text.encoders import encode, onnx_encoder
from larkspur.text.messages import (
    FULL_CONFIDENCE_FILTER,
    POLARITY_LABELS,
    ROW_ID,
    SENTIMENT,
    SEQUENCE_LENGTH,
    load_message_lemmas,
    load_tokenized_messages,
)
from larkspur.text.word_vectors import pooled_embedding, train_word_vectors

MESSAGES_PER_CLASS = 1500


def tweet_clean_text(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = cleaning.STOP_WORDS
) -> DataFrame:
    """Return three cleaned variants of each message for use by encoders and bag-of-words models."""
    messages = materialize(
        load_tokenized_messages(spark, data_dir, stop_words).select(
            ROW_ID, "tokens", "content"
        )
    )
    return cleaning.clean_text(
        messages, ROW_ID, cleaning.build_plural_lexicon(messages)
    )


def tweet_corpus_prepare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a class-balanced `corpus` of cleaned messages with full-confidence labels to CSV and read it back.

    Also write a `lengths` table with the maximum token count of each text variant, used to size model inputs.
    """
    output = output or new_scratch_path(spark, "tweet-corpus")
    confident_messages = (
        load_table(spark, data_dir, "tweets")
        .where(FULL_CONFIDENCE_FILTER)
        .select(ROW_ID, SENTIMENT, "text")
    )
    sampled = cleaning.with_tokens(
        balanced_sample(
            confident_messages, SENTIMENT, POLARITY_LABELS, [ROW_ID], MESSAGES_PER_CLASS
        )
    )
    corpus = cleaning.clean_text(
        sampled,
        ROW_ID,
        cleaning.build_plural_lexicon(load_tokenized_messages(spark, data_dir)),
    )
    stored = read_delimited(
        spark,
        write_delimited(corpus, f"{output}/corpus"),
        corpus.schema,
        line_breaks=True,
    )
    max_length_exprs = (
        "max(n_tokens) AS sentence_dl",
        "max(n_content) AS sentence_bow",
        "max(n_content) AS sentence_bow_lem",
    )
    write_table(stored.selectExpr(*max_length_exprs), f"{output}/lengths")
    return stored.select(
        ROW_ID, SENTIMENT, "sentence_dl", "sentence_bow", "sentence_bow_lem"
    )


def tweet_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts and TF-IDF weights for each message's lemmas."""
    counts = bag_of_words.term_counts(load_message_lemmas(spark, data_dir), ROW_ID)
    return bag_of_words.with_tfidf(counts, ROW_ID).select(
        ROW_ID, "term", "term_count", "doc_freq", "weight"
    )


def tweet_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a fixed-length sequence of token ids for an embedding layer."""
    return bag_of_words.token_sequences(
        load_message_lemmas(spark, data_dir), ROW_ID, SEQUENCE_LENGTH
    )


def tweet_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word vector for each lemma, so that words used in similar contexts have similar vectors."""
    return train_word_vectors(
        load_message_lemmas(spark, data_dir), ROW_ID
    ).withColumnRenamed("lemma", "word")


def embed_with_encoder(
    spark: SparkSession, data_dir: str, model: str, tokenizer: str
) -> DataFrame:
    """Embed every cleaned message with a pretrained encoder, given as an ONNX file and its `tokenizer.json`."""
    embedding = encode(
        array_join("tokens", " "), onnx_encoder(spark, model, tokenizer), max_tokens=64
    )
    return (
        load_tokenized_messages(spark, data_dir)
        .select(ROW_ID, embedding.alias("embedding"))
        .select(ROW_ID, "embedding.*")
    )


def tweet_embedding_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare term counts, TF-IDF and word vectors by clustering full-confidence negative and positive messages.

    Also write a `scores` table with each representation's adjusted Rand index and elapsed time.
    """
    is_eligible = (
        expr(FULL_CONFIDENCE_FILTER) & col(SENTIMENT).isin(*POLARITY_LABELS)
    ).alias("is_clear")
    messages = materialize(
        load_tokenized_messages(spark, data_dir).select(
            ROW_ID, SENTIMENT, "content", is_eligible
        )
    )
    eligible = messages.where("is_clear")
    vector_size = 32
    documents = eligible.select(ROW_ID, SENTIMENT)
    lemmas = cleaning.explode_lemmas(
        eligible, ROW_ID, cleaning.build_plural_lexicon(messages)
    )
    counts = bag_of_words.term_counts(lemmas, ROW_ID)

    def project_word_vectors() -> DataFrame:
        embeddings = pooled_embedding(
            lemmas, ROW_ID, train_word_vectors(lemmas, ROW_ID, vector_size), vector_size
        )
        return evaluation.project_dense_pca(documents, ROW_ID, embeddings, vector_size)

    projections = {
        "counts": lambda: evaluation.project_sparse_pca(
            documents, ROW_ID, counts, "term_count"
        ),
        "tfidf": lambda: evaluation.project_sparse_pca(
            documents, ROW_ID, bag_of_words.with_tfidf(counts, ROW_ID), "weight"
        ),
        "word_vectors": project_word_vectors,
    }

    def evaluate(name: str) -> tuple[DataFrame, tuple]:
        start_time = time.monotonic()
        points, ari = evaluation.cluster_and_evaluate(
            projections[name](), ROW_ID, SENTIMENT, len(POLARITY_LABELS)
        )
        ari_expr = f"round(double({literal(ari)}), 4) AS ari"
        result = points.selectExpr(
            ROW_ID, SENTIMENT, "vector[0] AS x", "vector[1] AS y", "cluster", ari_expr
        )
        return result, (name, ari, time.monotonic() - start_time)

    results, scores = zip(*map_concurrently(spark, evaluate, projections))
    scores_df = inline_table(
        spark, scores, "representation string, ari double, seconds double"
    )
    write_table(
        scores_df.coalesce(1),
        f"{output or new_scratch_path(spark, 'tweet-evaluation')}/scores",
    )
    return union_tagged(dict(zip(projections, results)), "representation")
