"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents in a seeded random order, repeated for a few epochs. A document's virtual finish
time is its source's cumulative word count divided by the source's target weight. Sorting by finish time interleaves
the sources in their target proportions throughout the stream, which is truncated at the total word budget.

All running sums are computed over range-partitioned blocks, so no source has to fit in a single task, and the
per-source table is never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from larkspur.functions.hashing import seeded_hash
from larkspur.functions.quoting import named
from larkspur.llm.documents import WORD_PATTERN, row_keys, as_text, join_decisions
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import spread
from larkspur.plans.lookup import join_lookup
from larkspur.plans.ordering import number_rows, running_totals
from larkspur.plans.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping from source to weight, where unlisted sources get weight 0, or a sequence that is
    cycled over the sources in code point order, nulls last. The word budget is `budget_share` times the total word
    count. Each source is capped at `epochs` times its size; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget_share: float = 1.0
    epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget_share < 0 or self.epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )


def build_schedule(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the sampling schedule, with one row per input `row` and `epoch`.

    `served` marks the sampled rows and `position` is their word offset in the stream. The output also includes
    `doc_id`, `text_hash`, `source`, `size` in words, `source_size`, the source's `target` in words and the virtual
    `finish` time. A null source is treated as its own source. Null or empty texts have size 0 and are never sampled.
    Rows with null or duplicate ids are scheduled normally, ties are broken by a hash of id, text and source, and
    other columns are ignored.
    """
    keys = _join_keys(id_column, text_column, source_column)
    word_count = regexp_count(as_text(text_column), lit(WORD_PATTERN)).cast("long")
    word_counts = spread(docs).select(
        *(key.alias(name) for name, key in keys.items()), word_count.alias("size")
    )
    sort_key = seeded_hash(config.seed, *keys)
    doc_sizes = materialize(
        word_counts.withColumns(
            {"turn": sort_key, "row": monotonically_increasing_id()}
        )
    )
    budget = config.budget_share * (
        collect_aggregates(doc_sizes, ["sum(size)"])[0] or 0
    )

    queues = running_totals(
        doc_sizes, ["source"], ["turn", "row"], {"queued": col("size")}
    )
    with_epochs = join_lookup(
        queues, _allocate_source_targets(doc_sizes, config, budget), ["source"]
    ).withColumn("epoch", explode(sequence(lit(0), lit(config.epochs - 1))))
    cumulative_words = col("epoch") * col("source_size") + col("queued")
    with_finish = with_epochs.withColumn(
        "finish", try_divide(cumulative_words, try_divide("target", lit(budget)))
    )

    order = [asc_nulls_last("finish"), "turn", "row", "epoch"]
    stream = running_totals(with_finish, [], order, {"sent": col("size")})
    is_sampled = (col("sent") <= budget) & (col("size") > 0) & col("finish").isNotNull()
    position = when(is_sampled, col("sent") - col("size"))
    output_columns = ["row", *keys, "size", "source_size", "target", "epoch", "finish"]
    return stream.select(
        *output_columns, is_sampled.alias("served"), position.alias("position")
    )


def count_sampled_words(schedule: DataFrame) -> DataFrame:
    """Sum the words sampled from each input row across all epochs of a `build_schedule` result.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (the sampled word count) and `source`.
    """
    doc_columns = ["doc_id", "size", "source_size", "target"]
    sampled_words = F.sum(when(col("served"), col("size")).otherwise(0))
    per_row = schedule.groupBy("row", *doc_columns, "source").agg(
        sampled_words.alias("taken")
    )
    return per_row.select(*doc_columns, "taken", "source")


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each document, with all its columns, once for every time `build_schedule` samples it.

    Rows with the same id, text and source are indistinguishable, so each gets their mean sample count, rounded.
    """
    keys = _join_keys(id_column, text_column, source_column)
    schedule = build_schedule(docs, config, id_column, text_column, source_column)
    n_copies = F.round(config.epochs * avg(col("served").cast("int"))).cast("int")
    sampled = schedule.groupBy(*keys).agg(n_copies.alias("turns")).where("turns > 0")
    copies = join_decisions(docs, sampled, keys, "inner").withColumn(
        "copy", explode(sequence(lit(1), "turns"))
    )
    return copies.select("document.*")


def _join_keys(
    id_column: str, text_column: str, source_column: str
) -> dict[str, Column]:
    return {
        **row_keys(id_column, text_column),
        "source": named(source_column).cast("string"),
    }


def _allocate_source_targets(
    doc_sizes: DataFrame, config: MixConfig, budget: float
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, returning `source_size` and `target` per `source`."""
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        config.weights,
    )
    cap = config.epochs * col("source_size")
    weight = col("weight")
    # Sources reach their caps in order of cap / weight. Each source gives a candidate level (words per unit weight)
    # by assuming that only the preceding sources are capped. No candidate exceeds the true level and one equals it.
    totals = running_totals(
        sources.where(weight > 0),
        [],
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    candidate_level = try_divide(
        budget - (col("caps") - cap), col("weights_total") - col("weights") + weight
    )
    level = totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        least(cap.cast("double"), level * weight).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in weights])
    numbered = number_rows(sources, [], [asc_nulls_last("source")])
    return numbered.withColumn(
        "weight", weight_cycle[((col("place") - 1) % len(weights)).cast("int")]
    )
