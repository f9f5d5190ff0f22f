"""Term counts, TF-IDF and token IDs from `explode_lemmas` output. The vocabulary is a DataFrame with no size limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, sqrt

from larkspur.functions.arrays import pad_end
from larkspur.functions.quoting import quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.sampling import fraction_of_count_sql
from larkspur.plans.lookup import join_lookup
from larkspur.plans.ordering import number_rows
from larkspur.plans.workspace import materialize


def ranked_vocabulary(lemmas: DataFrame) -> DataFrame:
    """Return each `lemma` with its `occurrences` and a one-based `word_id` ranked by descending frequency.

    Ties are broken by code point order.
    """
    counts = aggregate(
        lemmas.where("lemma IS NOT NULL"), ["lemma"], {"occurrences": "count(*)"}
    )
    return number_rows(counts, [], [desc("occurrences"), "lemma"], "word_id").drop(
        "word_id_total"
    )


def term_counts(
    lemmas: DataFrame,
    id_column: str,
    max_doc_fraction: float = 0.95,
    min_doc_freq: int = 1,
) -> DataFrame:
    """Compute `term_count` per document and `term`, with the term's `doc_freq` and the corpus size `n_documents`.

    Terms in more than `max_doc_fraction` of the documents, or in fewer than `min_doc_freq` documents, are dropped.
    """
    aggregations = {"term_count": "count(*)", "opens": "coalesce(min(position), 0) = 0"}
    counts = materialize(
        aggregate(
            lemmas.withColumnRenamed("lemma", "term"), [id_column, "term"], aggregations
        )
    )
    n_documents = counts.where("opens").count()
    terms = counts.where("term IS NOT NULL").drop("opens")
    doc_freqs = aggregate(terms, ["term"], {"doc_freq": "count(*)"})
    vocab = doc_freqs.where(
        f"doc_freq BETWEEN {min_doc_freq} AND {fraction_of_count_sql(str(n_documents), max_doc_fraction)}"
    )
    return join_lookup(terms, vocab, ["term"], "inner").withColumn(
        "n_documents", lit(n_documents).cast("bigint")
    )


def with_tfidf(counts: DataFrame, id_column: str) -> DataFrame:
    """Add the smoothed TF-IDF `weight`, L2-normalized per document, to the output of `term_counts`."""
    tfidf = expr("term_count * (ln((1 + n_documents) / (1 + doc_freq)) + 1)")
    return counts.withColumn(
        "weight",
        tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(quote(id_column)))),
    )


def truncate_lemmas(lemmas: DataFrame, max_length: int) -> DataFrame:
    """Keep the last `max_length` lemmas of each document so that it fits the model input."""
    return lemmas.where(f"position IS NULL OR position >= n_lemmas - {max_length}")


def token_sequences(lemmas: DataFrame, id_column: str, length: int) -> DataFrame:
    """Return each document's `n_lemmas` and the `token_ids` of its last lemmas, zero-padded to `length`."""
    encoded = join_lookup(
        truncate_lemmas(lemmas, length),
        ranked_vocabulary(lemmas).drop("occurrences"),
        ["lemma"],
    )
    ordered_ids = "sort_array(collect_list(struct(position, word_id)) FILTER (WHERE word_id IS NOT NULL)).word_id"
    sequences = aggregate(encoded, [id_column, "n_lemmas"], {"token_ids": ordered_ids})
    return sequences.withColumn("token_ids", pad_end("token_ids", length, expr("0L")))
