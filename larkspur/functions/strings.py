"""String helpers for cleaning labels, tag lists and paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    try_element_at,
)

from larkspur.functions.arithmetic import as_column


def normalise_label(text: Column | str, separator: str = "_") -> Column:
    """Normalise case and whitespace by lowercasing the words and joining them with `separator`."""
    return array_join(
        regexp_extract_all(lower(as_column(text)), lit(r"\S+"), 0), separator
    )


def split_tags(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, non-empty tags, preserving order."""
    tags = split(as_column(text), re.escape(separator))
    return array_remove(transform(tags, lambda tag: trim(tag)), "")


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory name, or null for a bare file name."""
    return try_element_at(split(as_column(path), "/"), lit(-2))


def file_stem(path: Column | str) -> Column:
    """Return the file name without its directory or final extension."""
    return regexp_replace(substring_index(as_column(path), "/", -1), r"\.[^.]*\z", "")


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the text contains a match for the regex; return false for null."""
    return coalesce(as_column(text).rlike(pattern), lit(False))
