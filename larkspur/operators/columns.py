"""Column selection and renaming. These functions only inspect the schema."""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from larkspur.functions.quoting import quote

TYPE_FAMILIES = {
    "number": NumericType,
    "integer": IntegralType,
    "float": FractionalType,
    "text": StringType,
    "boolean": BooleanType,
    "time": DateType | TimestampType | TimestampNTZType,
}


def columns_of_type(
    df: DataFrame, *families: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns in any of the given `TYPE_FAMILIES` (numeric by default)."""
    types = tuple(TYPE_FAMILIES[family] for family in families or ("number",))
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def select_by_type(df: DataFrame, *families: str) -> DataFrame:
    """Select the columns returned by `columns_of_type`."""
    return df.selectExpr(*map(quote, columns_of_type(df, *families)))


def project(
    df: DataFrame,
    columns: Collection[str] = (),
    containing: str | None = None,
    drop: bool = False,
) -> DataFrame:
    """Select the listed columns and any whose name includes `containing`, or drop them if `drop` is set."""
    require_columns(df, columns)
    matched = {
        name
        for name in df.columns
        if name in columns or (containing is not None and containing in name)
    }
    return df.selectExpr(
        *(quote(name) for name in df.columns if (name in matched) != drop)
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def rename_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None, prefix: str = ""
) -> DataFrame:
    """Rename the listed columns and prepend `prefix` to the rest. Raise a ValueError if the new names collide."""
    renames = renames or {}
    require_columns(df, renames)
    names = [renames.get(name, prefix + name) for name in df.columns]
    duplicates = [
        name
        for name, occurrences in Counter(map(str.lower, names)).items()
        if occurrences > 1
    ]
    if duplicates:
        raise ValueError(f"renaming would repeat the names: {', '.join(duplicates)}")
    return df.toDF(*names)


def clean_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Replace each run of non-word characters with an underscore.

    A name that collides with an earlier or `taken` name gets a numeric suffix. As in Spark, names are case-insensitive.
    """
    used = {name.lower() for name in taken}
    cleaned = []
    for name in names:
        base_name = re.sub(r"\W+", "_", name, flags=re.ASCII)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        cleaned.append(
            next(candidate for candidate in candidates if candidate.lower() not in used)
        )
        used.add(cleaned[-1].lower())
    return cleaned


def clean_column_names(df: DataFrame) -> DataFrame:
    """Sanitize all column names with `clean_names`."""
    return df.toDF(*clean_names(df.columns))
