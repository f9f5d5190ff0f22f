"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and consumes the previous stage's output. Outputs are written to the shared
directory and read back, so upstream stages are never recomputed. All stages except the last preserve the input schema.
Every stage accepts an empty table, and extra columns are passed through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from larkspur.llm.minhash import MinHashConfig
from larkspur.llm.mixing import mix
from larkspur.llm.near_duplicates import drop_near_duplicates
from larkspur.llm.quality import keep_quality
from larkspur.llm.queries import MIX_CONFIG, token_digests
from larkspur.llm.secrets import redact_secrets
from larkspur.plans.workspace import store
from larkspur.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers within their language and source."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Documents with no words or no id are always kept."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match the source weights. Documents with no words are dropped."""
    return mix(docs, MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and decode it as a round-trip check. Null text produces no tokens."""
    return token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
