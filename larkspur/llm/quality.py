"""Quality filtering by robust outlier detection per language and source, using only DataFrame functions.

Fixed thresholds only suit one kind of text. Instead, each language and source gets its own baseline, a minimum
covariance determinant (MCD) estimate that is robust to low-quality documents. Documents with a large Mahalanobis
distance from their baseline are rejected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    max_by,
    size,
    sqrt,
    try_divide,
    when,
)

from larkspur.functions.quoting import named
from larkspur.llm.documents import row_keys, as_text, join_decisions
from larkspur.llm.robust_covariance import (
    ESTIMATE_COLUMNS,
    fit_mcd,
    squared_mahalanobis_distance,
)
from larkspur.llm.text_statistics import text_statistics
from larkspur.plans.layout import spread
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize

# Feature expressions, transformed to reduce skewness, each mapped to a floor on its standard deviation.
FEATURE_EXPRS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "n_stutters / n_words": 0.025,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (`least_words` and `most_repeat_percent`) and for outlier detection.

    A document that passes the base rules is an outlier if its distance exceeds `most_distance`. Statistics of short
    texts are noisy, so the squared distance of a text with n words is scaled by n / (n + `noise_words`). A group with
    fewer than `least_documents` falls back to the next broader scope: language and source, then language, then the
    whole corpus. If the corpus is also too small, only the base rules apply.
    """

    group_columns: Sequence[str] = ("lang", "source")
    least_words: int = 10
    most_repeat_percent: int = 20
    most_distance: float = 8.0
    noise_words: int = 30
    least_documents: int = 50
    support: float = 0.6


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns `doc_id`, `text_hash`, the counts from `text_statistics`, `base_failed`, `distance` and `kept`.

    Null or empty texts have no words and fail the base rules; `distance` is null whenever those rules fail. A null
    language or source forms its own group. Rows with null or duplicate ids are evaluated normally, and other columns
    are ignored. Duplicate texts count once towards their group's baseline so that they cannot dominate it.
    """
    return _evaluate_rules(docs, rules, id_column, text_column).drop(
        *_group_keys(rules)
    )


def keep_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns."""
    keys = row_keys(id_column, text_column) | _group_keys(rules)
    rejected = (
        _evaluate_rules(docs, rules, id_column, text_column)
        .where("NOT kept")
        .select(*keys)
        .distinct()
    )
    return join_decisions(docs, rejected, keys, "anti").select("document.*")


def _group_keys(rules: QualityRules) -> dict[str, Column]:
    return {
        f"group_{i}": named(column).cast("string")
        for i, column in enumerate(rules.group_columns)
    }


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, id_column: str, text_column: str
) -> DataFrame:
    """Return the `assess_quality` columns plus the group keys, since each row's result depends on its group."""
    group_keys = list(_group_keys(rules))
    stats = spread(docs).select(
        *(
            key.alias(name)
            for name, key in (
                row_keys(id_column, text_column) | _group_keys(rules)
            ).items()
        ),
        inline(array(text_statistics(as_text(text_column)))),
    )
    too_short = col("n_words") < max(rules.least_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    features = materialize(stats).withColumn("base_failed", too_short | too_repetitive)
    features = features.withColumn(
        "vector", when(~col("base_failed"), array(*map(expr, FEATURE_EXPRS)))
    )

    length_weight = try_divide("n_words", col("n_words") + rules.noise_words)
    distance = sqrt(length_weight * squared_mahalanobis_distance(len(FEATURE_EXPRS)))
    scored = join_lookup(
        features, _estimate_group_baselines(features, group_keys, rules), group_keys
    ).withColumn("distance", distance)
    passes_rules = ~col("base_failed") & coalesce(
        col("distance") <= rules.most_distance, lit(True)
    )
    return scored.withColumn("kept", passes_rules).drop("vector", *ESTIMATE_COLUMNS)


def _estimate_group_baselines(
    features: DataFrame, group_keys: list[str], rules: QualityRules
) -> DataFrame:
    """Return each group's MCD estimate from the narrowest enclosing scope that has enough documents."""
    samples = materialize(
        features.where("NOT base_failed")
        .select(*group_keys, "text_hash", "vector")
        .distinct()
    )
    group_path = array(*group_keys).cast("array<string>")
    scope = explode(
        array(*(F.slice(group_path, 1, depth) for depth in range(len(group_keys) + 1)))
    ).alias("scope")
    estimates = fit_mcd(
        samples.select(scope, "vector"),
        ["scope"],
        list(FEATURE_EXPRS.values()),
        rules.support,
    )
    eligible = estimates.where(col("n_rows") >= rules.least_documents)
    candidates = join_lookup(
        samples.select(*group_keys).distinct().select(*group_keys, scope),
        eligible,
        ["scope"],
        "inner",
    )
    return candidates.groupBy(*group_keys).agg(
        *(max_by(name, size("scope")).alias(name) for name in ESTIMATE_COLUMNS)
    )
