"""Evaluate text representations by how well k-means clusters match the labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, lit, zip_with

from larkspur.errors import NoRowsError
from larkspur.functions.quoting import quote
from larkspur.learning.cluster_scores import adjusted_rand
from larkspur.learning.clustering import kmeans_per_space
from larkspur.learning.decomposition import fit_pca
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.sparse import SparseMatrix, leading_eigenvectors
from larkspur.plans.workspace import materialize

# Subspace iteration settings for computing the top two principal components.
_SUBSPACE_DIM = 12
_N_ITERATIONS = 4


def project_sparse_pca(
    documents: DataFrame,
    id_column: str,
    weights: DataFrame,
    weight_column: str,
    seed: int = 0,
) -> DataFrame:
    """Add a `vector` column projecting each document's `term` weights onto the first two principal components.

    The components are stored in a DataFrame with one row per term, so there is no limit on vocabulary size.
    """
    n_documents = documents.count()
    if not n_documents:
        raise NoRowsError("there are no documents")
    entries = materialize(
        weights.selectExpr(
            f"{quote(id_column)} AS id",
            "term",
            f"double({quote(weight_column)}) AS weight",
        )
    )
    doc_term_matrix = SparseMatrix.of(entries, _SUBSPACE_DIM)
    term_doc_matrix = SparseMatrix.of(
        entries.select("term", "id", "weight"), _SUBSPACE_DIM
    )

    def project(components: DataFrame) -> tuple[DataFrame, list[float]]:
        """Return the centred scores of non-empty documents and the score vector for an empty document."""
        scores = materialize(doc_term_matrix.times(components))
        totals = collect_aggregates(
            scores, [f"sum(vector[{i}])" for i in range(_SUBSPACE_DIM)]
        )
        offsets = [-(total or 0.0) / n_documents for total in totals]
        centred = zip_with("vector", lit(offsets), lambda score, offset: score + offset)
        return scores.withColumn("vector", centred), offsets

    terms = entries.selectExpr("term AS key").distinct()
    components, _ = leading_eigenvectors(
        lambda basis: term_doc_matrix.times(project(basis)[0]),
        terms,
        _SUBSPACE_DIM,
        _N_ITERATIONS,
        seed,
    )
    scores, offsets = project(components)
    projected = documents.join(
        scores.withColumnRenamed("key", id_column), id_column, "left"
    )
    return projected.withColumn(
        "vector", F.slice(coalesce("vector", lit(offsets)), 1, 2)
    )


def project_dense_pca(
    documents: DataFrame, id_column: str, embeddings: DataFrame, size: int
) -> DataFrame:
    """Project each document's `vector` onto the first two principal components, filling missing vectors with zeros."""
    filled = coalesce("vector", array_repeat(lit(0.0), size))
    joined = documents.join(
        embeddings.select(quote(id_column), "vector"), id_column, "left"
    )
    dense = materialize(joined.withColumn("vector", filled))
    return dense.withColumn(
        "vector", fit_pca(dense, "vector", 2).padded(2).scores("vector")
    )


def cluster_and_evaluate(
    projected: DataFrame, id_column: str, label_column: str, k: int
) -> tuple[DataFrame, float | None]:
    """Return the points with a k-means `cluster` column, and the adjusted Rand index against the labels."""
    points = materialize(projected.withColumn("space", lit(0)))
    clustered = materialize(kmeans_per_space(points, id_column, 1, k).drop("space"))
    return (
        clustered,
        adjusted_rand(clustered, [], "cluster", label_column).first().adjusted_rand,
    )
