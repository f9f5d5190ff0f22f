"""Load and embed airline tweets. Each message has a crowdsourced sentiment label and a confidence score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larkspur.plans.layout import spread
from larkspur.plans.workspace import materialize
from larkspur.sources.tables import load_table
from larkspur.text.bag_of_words import truncate_lemmas
from larkspur.text.cleaning import (
    STOP_WORDS,
    explode_lemmas,
    build_plural_lexicon,
    with_tokens,
)
from larkspur.text.word_vectors import pooled_embedding, vocabulary_coverage

ROW_ID = "row_id"
SENTIMENT = "airline_sentiment"
POLARITY_LABELS = ("negative", "positive")
FULL_CONFIDENCE_FILTER = "airline_sentiment_confidence = 1"

# Input length of the embedding layer, in words.
SEQUENCE_LENGTH = 24


def load_tokenized_messages(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Load all messages with their tokens and content words."""
    return with_tokens(
        spread(load_table(spark, data_dir, "tweets"), ROW_ID), stop_words=stop_words
    )


def load_message_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages and convert them to lemma rows with `explode_lemmas`."""
    messages = materialize(
        load_tokenized_messages(spark, data_dir).select(ROW_ID, "content")
    )
    return explode_lemmas(messages, ROW_ID, build_plural_lexicon(messages))


def embed_with_word_vectors(
    lemmas: DataFrame, vectors: DataFrame, size: int
) -> DataFrame:
    """Mean-pool the given word vectors over each truncated message and add the vocabulary `coverage`."""
    vectors = materialize(vectors)
    pooled = pooled_embedding(
        truncate_lemmas(lemmas, SEQUENCE_LENGTH), ROW_ID, vectors, size
    )
    return pooled.withColumn(
        "coverage", lit(vocabulary_coverage(lemmas, vectors)).cast("double")
    )
