"""Shared helpers for corpus operators: the word pattern, column casts, and joining decisions back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from larkspur.functions.quoting import named
from larkspur.plans.lookup import join_lookup

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def as_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string. Null becomes an empty string, and malformed bytes become U+FFFD."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit(""))


def as_bytes(column: str) -> Column:
    """Cast the column to binary (UTF-8 for strings). Null becomes empty bytes."""
    return coalesce(named(column).cast("binary"), lit(b""))


def as_id(column: str) -> Column:
    """Cast the column to a 64-bit id."""
    return named(column).cast("long")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        as_id(id_column).alias("doc_id"), as_text(text_column).alias("text")
    )


def row_keys(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite key (`doc_id`, `text_hash`), which distinguishes documents with null or duplicate ids."""
    return {"doc_id": as_id(id_column), "text_hash": xxhash64(named(text_column))}


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Nest each document in a `document` struct and join it to `decisions`, which must have one row per key.

    `join_keys` maps each key column of `decisions` to the expression that computes it from a document.
    """
    nested_df = docs.select(
        struct("*").alias("document"),
        *(key.alias(name) for name, key in join_keys.items())
    )
    return join_lookup(nested_df, decisions, list(join_keys), how)
