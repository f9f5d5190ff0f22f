"""Jobs that prepare the credit tables for modelling: scaling, encoding, sampling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larkspur.credit.tables import APPLICANT_ID, LOAN_ID, TARGET
from larkspur.operators import sampling
from larkspur.operators.columns import columns_of_type
from larkspur.operators.encoding import NULL_LEVEL, UNKNOWN_CODE, CategoryCodes, OneHot
from larkspur.operators.scaling import SCALERS, Scaler
from larkspur.operators.sets import union_tagged
from larkspur.plans.concurrency import map_concurrently, run_concurrently
from larkspur.plans.workspace import new_scratch_path
from larkspur.sources.tables import load_table, write_table

SCALED_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "ext_source_1",
    "days_birth",
    "cnt_children",
    "flag_mobil",
)

SAMPLES = {
    "fraction": {"fraction": 0.1, "seed": 1},
    "size": {"size": 1000, "seed": 2},
    "replacement": {"fraction": 0.5, "with_replacement": True, "seed": 3},
}


def scale_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale all applications with standard, min-max and robust scalers fitted on the labelled rows.

    The fitted scalers are saved, and the result includes the inverse transform of the standard scaler.
    """
    output, applications_df = output or new_scratch_path(spark, "scalers"), load_table(
        spark, data_dir, "applications"
    )

    def fit_and_save(method: str) -> Scaler:
        scaler = SCALERS[method](
            applications_df.where(col(TARGET).isNotNull()), SCALED_COLUMNS
        )
        scaler.save(spark, f"{output}/{method}")
        return scaler

    methods = ("standard", "minmax", "robust")
    scalers = dict(zip(methods, map_concurrently(spark, fit_and_save, methods)))

    def build_struct_expr(name: str) -> str:
        scaled_exprs = {
            method: scaler.scales[name].scaled(name)
            for method, scaler in scalers.items()
        }
        inverse_expr = (
            scalers["standard"].scales[name].restored(scaled_exprs["standard"])
        )
        fields = {
            "column_name": f"'{name}'",
            "original": f"double({name})",
            **scaled_exprs,
            "restored": inverse_expr,
        }
        return f"struct({', '.join(f'{expr} AS {field}' for field, expr in fields.items())})"

    return applications_df.selectExpr(
        APPLICANT_ID,
        f"inline(array({', '.join(map(build_struct_expr, SCALED_COLUMNS))}))",
    )


def category_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the applications' string columns with encoders fitted on labelled rows, and write the `one_hot` table."""
    output, applications_df = output or new_scratch_path(spark, "encoded"), load_table(
        spark, data_dir, "applications"
    )
    string_columns = columns_of_type(applications_df, "text")
    labelled_df = applications_df.where(col(TARGET).isNotNull())
    encoded_df, _ = run_concurrently(
        spark,
        lambda: CategoryCodes.fit(
            labelled_df, string_columns, order=APPLICANT_ID
        ).encode_cells(applications_df, [APPLICANT_ID], string_columns),
        lambda: write_table(
            OneHot.fit(labelled_df, string_columns).transform(applications_df),
            f"{output}/one_hot",
        ),
    )
    indicator_expr = f"concat(column_name, '_', nvl(category, '{NULL_LEVEL}'))"
    return encoded_df.withColumn(
        "indicator",
        F.expr(
            f"IF(category IS NULL OR label_index != {UNKNOWN_CODE}, {indicator_expr}, NULL)"
        ),
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw three reproducible samples of previous applications: 10%, 1,000 rows, and 50% with replacement."""
    previous_df = load_table(spark, data_dir, "previous_applications").select(
        LOAN_ID, APPLICANT_ID, "amt_credit"
    )
    samples = map_concurrently(
        spark,
        lambda options: sampling.sample_rows(previous_df, [LOAN_ID], **options),
        SAMPLES.values(),
    )
    return union_tagged(dict(zip(SAMPLES, samples)), "method")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled applications into 10% test, 10% validation and five training folds, stratified by target."""
    labelled_df = (
        load_table(spark, data_dir, "applications")
        .select(APPLICANT_ID, TARGET)
        .where(col(TARGET).isNotNull())
    )
    return sampling.split_rows(
        labelled_df,
        [APPLICANT_ID],
        {"test": 0.1, "validation": 0.1},
        stratify=[TARGET],
        n_folds=5,
    )
