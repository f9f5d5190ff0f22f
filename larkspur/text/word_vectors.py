"""Word vector training and mean-pooled document embeddings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, expr, lead, log

from larkspur.functions.quoting import quote
from larkspur.operators.aggregation import aggregate
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import map_batches
from larkspur.plans.sparse import SparseMatrix, leading_eigenvectors
from larkspur.plans.workspace import materialize

# PMI is biased towards rare pairs (Pantel and Lin, 2002), so it is discounted: by half at this co-occurrence count.
_HALF_CONFIDENCE_COUNT = 5


def train_word_vectors(
    lemmas: DataFrame,
    id_column: str,
    size: int = 300,
    window: int = 5,
    n_iterations: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train word vectors on the output of `explode_lemmas`, returning `lemma`, `occurrences` and `vector`.

    Each document is treated as one sentence. The vectors factorize the PPMI matrix of words that co-occur within `window`
    positions, as skip-gram training does implicitly (Levy and Goldberg, 2014). Co-occurrences are counted once and the
    vectors stay in a DataFrame, so every lemma is trained the same way regardless of vocabulary size.
    """
    words = materialize(
        lemmas.where("lemma IS NOT NULL").select(quote(id_column), "position", "lemma")
    )
    counts = materialize(aggregate(words, ["lemma"], {"occurrences": "count(*)"}))
    # Add diagonal entries so that a word with no co-occurrences still gets a vector.
    diagonal = counts.selectExpr("lemma", "lemma", "1D")
    matrix = SparseMatrix.of(
        _compute_ppmi(words, id_column, window).union(diagonal), size
    )
    eigenvectors, scales = leading_eigenvectors(
        matrix.times, counts.selectExpr("lemma AS key"), size, n_iterations, seed
    )
    vectors = eigenvectors.select(
        "key", map_batches(lambda batch: batch * scales, "vector")
    )
    return counts.join(vectors.toDF("lemma", "vector"), "lemma")


def _compute_ppmi(words: DataFrame, id_column: str, window: int) -> DataFrame:
    """Compute symmetric positive pointwise mutual information (PPMI) for lemma pairs, weighting closer pairs higher."""
    document_window = Window.partitionBy(quote(id_column)).orderBy("position")
    next_lemmas = array(
        *(
            lead("lemma", distance).over(document_window)
            for distance in range(1, window + 1)
        )
    )
    forward_pairs = words.withColumn("following", next_lemmas).selectExpr(
        "lemma", "posexplode(following) AS (gap, other)"
    )
    symmetric_pairs = forward_pairs.dropna().selectExpr(
        "gap", "stack(2, lemma, other, other, lemma) AS (lemma, other)"
    )
    cooccurrences = materialize(
        aggregate(
            symmetric_pairs,
            ["lemma", "other"],
            {"together": f"double(sum({window} - gap))"},
        )
    )
    marginals = materialize(
        aggregate(cooccurrences, ["lemma"], {"own": "sum(together)"})
    )
    (total,) = collect_aggregates(marginals, ["sum(own)"])
    joined = join_lookup(
        join_lookup(cooccurrences, marginals, ["lemma"]),
        marginals.toDF("other", "others"),
        ["other"],
    )
    pmi = log(col("together") * total / (col("own") * col("others")))
    discount = col("together") / (col("together") + _HALF_CONFIDENCE_COUNT * window)
    return joined.select("lemma", "other", (discount * pmi).alias("weight")).where(
        "weight > 0"
    )


def pooled_embedding(
    lemmas: DataFrame, id_column: str, vectors: DataFrame, size: int
) -> DataFrame:
    """Return each document's lemma count (`n_used`), in-vocabulary lemma count (`n_known`) and mean `vector`.

    Out-of-vocabulary lemmas count as zero vectors. A document without lemmas has a null vector.
    """
    words = join_lookup(lemmas, vectors.select("lemma", "vector"), ["lemma"])
    sums = ", ".join(f"sum(get(vector, {i}))" for i in range(size))
    aggregations = {
        "n_used": "int(count(lemma))",
        "n_known": "int(count(vector))",
        "vector": f"array({sums})",
    }
    mean = expr(
        "IF(n_used > 0, transform(vector, total -> nvl(total, 0D) / n_used), NULL)"
    )
    return aggregate(words, [id_column], aggregations).withColumn("vector", mean)


def vocabulary_coverage(lemmas: DataFrame, vectors: DataFrame) -> float | None:
    """Return the fraction of distinct lemmas that have a vector."""
    words = lemmas.where("lemma IS NOT NULL").select("lemma").distinct()
    return collect_aggregates(
        words.join(vectors.selectExpr("lemma", "1 AS known"), "lemma", "left"),
        ["avg(nvl(known, 0))"],
    )[0]
