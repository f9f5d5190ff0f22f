"""Utilities for processing text in size-bounded Arrow batches within Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield the columns of `schema`, using None for an all-null one.

    Spark's default of 10,000 rows per batch is too large for long texts, so this sets a batch byte limit on the
    session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "8m")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            n_rows = max(len(column) for column in columns if column is not None)
            if n_rows:
                arrays = (
                    pa.nulls(n_rows) if column is None else column for column in columns
                )
                yield pa.record_batch(
                    list(map(_to_arrow_array, arrays, arrow_schema.types)),
                    schema=arrow_schema,
                )
        # Python workers are reused, and the next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def split_batches(batches: Batches, column: str, max_bytes: int = 1 << 20) -> Batches:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in iter_run_bounds((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, stop - start)


def groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Yield one batch per run of consecutive rows with equal, non-null keys. The caller must bound the run size."""
    buffered, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, stop in iter_run_bounds(*key_columns):
            key = [column[start] for column in key_columns]
            if buffered and key != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, stop - start))
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) indices of each run of equal rows."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's data buffer, and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by slicing `data` at `offsets`, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column by slicing `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offset into those hashes."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects many output bits."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. `combine` merges two windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` 64-bit values."""
    return reduce_windows(values, width, lambda left, right: mix64(mix64(left) + right))


def _to_arrow_array(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
