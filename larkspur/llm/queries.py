"""Predefined queries, each applying one corpus operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from larkspur.llm import byte_bpe, mixing
from larkspur.llm.extraction import extract_main_text
from larkspur.llm.licenses import find_licenses
from larkspur.llm.minhash import MinHashConfig
from larkspur.llm.near_duplicates import find_near_duplicate_groups
from larkspur.llm.quality import assess_quality
from larkspur.llm.repeats import remove_repeats
from larkspur.llm.secrets import PATTERN_KINDS, find_secrets
from larkspur.llm.sharding import assign_shards, text_dimensions
from larkspur.llm.vector_search import quantize, top_inner_products
from larkspur.sources.tables import load_table

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget_share=1.0, epochs=3)
RANK_FILE = "byte_bpe_50k.tiktoken"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in each document and list their spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size. Changing the shard count may move any document."""
    sharded = assign_shards(
        load_table(spark, data_dir, "documents"), text_dimensions(), n_shards=8
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on the base rules and its distance from the baseline for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(load_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and report removal statistics."""
    return remove_repeats(
        load_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("removed_starts").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, comma-separated, with their category and the ids of the matching sentences."""
    return find_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 up to the corpus word count, and report sampled words per document."""
    return mixing.count_sampled_words(
        mixing.build_schedule(load_table(spark, data_dir, "documents"), MIX_CONFIG)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on 3-word shingles, marking each group's smallest id as kept."""
    config = MinHashConfig(shingle_words=3, percent=85)
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), config
    ).drop("text_hash")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded bytes."""
    return token_digests(load_table(spark, data_dir, "documents"), rank_file).drop(
        "ids"
    )


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, digests of the token ids and decoded bytes, and packed `ids`.

    The rank file defaults to `RANK_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    vocabulary = byte_bpe.Vocabulary.read(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    tokenized = byte_bpe.encode(docs, vocabulary, round_trip=True)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return tokenized.select("doc_id", "n_tokens", *digests, "ids")
