"""Schema-driven baseline features: row counts, column means and category proportions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from larkspur.credit.blocks import FeatureBlock, join_blocks
from larkspur.credit.tables import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    FOREIGN_KEYS,
    TARGET,
    CreditTables,
)
from larkspur.functions.quoting import literal, sql_literals, quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.columns import clean_names, columns_of_type
from larkspur.operators.encoding import OneHot, with_ordinals
from larkspur.plans.concurrency import map_concurrently, run_concurrently


@dataclass(frozen=True)
class MeanRollup:
    """Applications with ordinal-encoded string columns, joined to aggregate features from each history table.

    Each history table contributes 'count', the mean of each numeric column under the column's name, and the
    proportion of each category as 'COLUMN=VALUE'. Monthly bureau records are aggregated per loan, then averaged
    across loans.
    """

    block: FeatureBlock
    history_features: dict[str, list[str]]

    @classmethod
    def build(cls, tables: CreditTables) -> Self:
        """Aggregate each history table and join it to the applications. The wide and long formats share the result."""

        def fit_encoder(name: str) -> OneHot:
            return OneHot.fit(tables[name], columns_of_type(tables[name], "text"))

        applications = tables["applications"]
        spark = tables["applications"].sparkSession
        encoded_df, encoders = run_concurrently(
            spark,
            lambda: with_ordinals(applications, columns_of_type(applications, "text")),
            lambda: dict(
                zip(FOREIGN_KEYS, map_concurrently(spark, fit_encoder, FOREIGN_KEYS))
            ),
        )
        blocks, feature_names = [], {}
        for source in FOREIGN_KEYS:
            agg_exprs = _build_agg_exprs(tables[source], encoders[source])
            feature_names[source] = list(agg_exprs)
            features = {
                f"{source}.{name}": f"get({source}, {i})"
                for i, name in enumerate(agg_exprs)
            }
            blocks.append(
                FeatureBlock(
                    _aggregate_by_applicant(tables, source, agg_exprs), features
                )
            )
        return cls(join_blocks(encoded_df, blocks), feature_names)

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of feature names to wide-format column names. History features are keyed as 'source.feature'."""
        features = [name for name in self.block.features if name != TARGET]
        return dict(zip(features, clean_names(features, taken=[APPLICANT_ID, TARGET])))

    def wide_form(self) -> DataFrame:
        """Return one row per application, with nulls where a history table has no matching rows."""
        select_exprs = (
            f"{self.block.features[feature]} AS {column}"
            for feature, column in self.columns.items()
        )
        return self.block.rows.selectExpr(APPLICANT_ID, TARGET, *select_exprs)

    def long_form(self) -> DataFrame:
        """Return one row per applicant, `source` table and `feature`, omitting null means and zero proportions."""
        feature_keys = [
            (source, name)
            for source, names in self.history_features.items()
            for name in names
        ]
        arrays_sql = ", ".join(
            f"nvl({source}, array_repeat(double(NULL), {len(names)}))"
            for source, names in self.history_features.items()
        )
        is_proportion = (
            f"array({sql_literals('=' in name for _, name in feature_keys)})[position]"
        )
        return (
            self.block.rows.selectExpr(
                APPLICANT_ID,
                f"posexplode(concat({arrays_sql})) AS (position, feature_value)",
            )
            .where(
                f"feature_value IS NOT NULL AND NOT (feature_value = 0 AND {is_proportion})"
            )
            .selectExpr(
                APPLICANT_ID,
                f"array({sql_literals(source for source, _ in feature_keys)})[position] AS source",
                f"array({sql_literals(name for _, name in feature_keys)})[position] AS feature",
                "feature_value",
            )
        )


def _build_agg_exprs(history_df: DataFrame, encoder: OneHot) -> dict[str, str]:
    num_cols = [
        name for name in columns_of_type(history_df) if not name.startswith("sk_id_")
    ]
    proportions = {
        f"{name}={value}": f"avg(int({quote(name)} <=> {literal(value)}))"
        for name, values in encoder.levels.items()
        for value in values
    }
    return {
        "count": "double(count(*))",
        **{name: f"avg(double({quote(name)}))" for name in num_cols},
        **proportions,
    }


def _aggregate_by_applicant(
    tables: CreditTables, source: str, agg_exprs: dict[str, str]
) -> DataFrame:
    packed_aggs = {source: f"array({', '.join(agg_exprs.values())})"}
    if APPLICANT_ID in tables[source].columns:
        return aggregate(tables[source], [APPLICANT_ID], packed_aggs)
    loans_df = aggregate(tables[source], [BUREAU_LOAN_ID], packed_aggs).join(
        tables["bureau"], BUREAU_LOAN_ID
    )
    means_sql = ", ".join(f"avg({source}[{i}])" for i in range(len(agg_exprs)))
    return aggregate(loans_df, [APPLICANT_ID], {source: f"array({means_sql})"})
