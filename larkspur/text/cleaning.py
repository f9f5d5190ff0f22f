"""Tokenization, stop word removal and lemmatization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
)

from larkspur.functions.arithmetic import as_column
from larkspur.functions.quoting import quote
from larkspur.operators.aggregation import aggregate
from larkspur.plans.lookup import join_lookup

# The most common English words of three or more letters. `StopWordsRemover.loadDefaultStopWords` has longer lists.
STOP_WORDS = (
    "the",
    "and",
    "for",
    "you",
    "was",
    "with",
    "this",
    "that",
    "have",
    "not",
    "but",
    "are",
)

MIN_CONTENT_WORD_LENGTH = 3

_MENTION_OR_LINK = r"(?<!\S)(?:@|http)\S*"
_LETTERS_AND_NUMBERS = r"[\p{L}\p{N}]+"


def tokenize(text: Column | str) -> Column:
    """Lowercase the text, strip mentions and links, and extract alphanumeric tokens."""
    cleaned = regexp_replace(
        lower(coalesce(as_column(text), lit(""))), _MENTION_OR_LINK, ""
    )
    return regexp_extract_all(cleaned, lit(_LETTERS_AND_NUMBERS), 0)


def content_words(
    tokens: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Remove short tokens and stop words, preserving order and duplicates."""
    return F.filter(
        as_column(tokens),
        lambda token: (length(token) >= MIN_CONTENT_WORD_LENGTH)
        & ~token.isin(*stop_words),
    )


def with_tokens(
    documents: DataFrame, text: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the `tokens` and `content` array columns."""
    return documents.withColumn("tokens", tokenize(text)).withColumn(
        "content", content_words("tokens", stop_words)
    )


def build_plural_lexicon(tokenized: DataFrame) -> DataFrame:
    """Build a `form` to `base` lexicon that strips a trailing "s" if the result is a content word in the corpus."""
    words = tokenized.selectExpr("explode_outer(content) AS base").distinct()
    plurals = words.where("endswith(base, 's')").selectExpr(
        "base AS form", "left(base, length(base) - 1) AS base"
    )
    return plurals.join(words, "base", "semi").select("form", "base")


def explode_lemmas(
    tokenized: DataFrame, id_column: str, lexicon: DataFrame
) -> DataFrame:
    """Return one row per content word, with the document ID, `n_lemmas`, zero-based `position` and `lemma`.

    A document without content words gets one row with a null lemma so that it is preserved downstream. The lexicon
    must have one `base` per `form`.
    """
    words = tokenized.selectExpr(
        quote(id_column), "size(content) AS n_lemmas", "content"
    ).selectExpr(
        quote(id_column), "n_lemmas", "posexplode_outer(content) AS (position, form)"
    )
    joined = join_lookup(words, lexicon.select("form", "base"), ["form"])
    return joined.selectExpr(
        quote(id_column), "n_lemmas", "position", "coalesce(base, form) AS lemma"
    )


def with_lemmas(tokenized: DataFrame, id_column: str, lexicon: DataFrame) -> DataFrame:
    """Add the `lemmas` array column. Only words matched in the lexicon are regrouped by document."""
    words = tokenized.selectExpr(
        quote(id_column), "explode_outer(array_distinct(content)) AS form"
    )
    matched = join_lookup(words, lexicon.select("form", "base"), ["form"], "inner")
    lemma_maps = aggregate(
        matched,
        [id_column],
        {"_bases": "map_from_entries(collect_list(struct(form, base)))"},
    )
    lemmas = expr("transform(content, word -> coalesce(_bases[word], word))")
    return (
        tokenized.join(lemma_maps, id_column, "left")
        .withColumn("lemmas", lemmas)
        .drop("_bases")
    )


def clean_text(tokenized: DataFrame, id_column: str, lexicon: DataFrame) -> DataFrame:
    """Replace the token arrays with three text columns and the counts `n_tokens` and `n_content`.

    `sentence_dl` keeps every token, for encoders. `sentence_bow` contains the content words and `sentence_bow_lem`
    their lemmas, for bag-of-words models.
    """
    columns = {
        "sentence_dl": array_join("tokens", " "),
        "sentence_bow": array_join("content", " "),
        "sentence_bow_lem": array_join("lemmas", " "),
        "n_tokens": size("tokens"),
        "n_content": size("content"),
    }
    return (
        with_lemmas(tokenized, id_column, lexicon)
        .withColumns(columns)
        .drop("tokens", "content", "lemmas")
    )
