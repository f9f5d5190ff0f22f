"""Small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larkspur.plans.bounded import inline_table

_SYLLABLES = "ba be bo da de di ka ke ko la le li lu ma me mi na ne no ra re ri ro sa se si ta te to va ve zo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    band bucket document epoch kept n_words node origin place rank root row score shard size spans text_hash turns
    vector _block _other_0
""".split() + ["odd.name"]

# Null, empty, blank, tiny, non-ASCII and very long texts; a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n\x0b\x0c\r"),
    (1004, "one"),
    (1005, "é 😀     \x00 \x1c 漢字 İ " * 6),
    (1006, " ".join(f"w{i * i % 7919}" for i in range(30_000))),
    (1007, "a" * 70_000),
    (None, "a row without an id, which is long enough to hold a passage"),
    (1008, "a row that comes twice, and is long enough to hold a passage"),
    (1008, "a row that comes twice, and is long enough to hold a passage"),
    (-5, "the first of two texts that have the same id"),
    (-5, "and here is the second one of them"),
]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = inline_table(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS` that is not already present."""
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
