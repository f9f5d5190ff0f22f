"""NumPy operations on array columns: batch-wise transforms and sums of small matrices across batches."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, spark_partition_id

from larkspur.functions.arithmetic import as_column
from larkspur.functions.hashing import random_uniform, seeded_hash

# Maximum number of partial sums merged by one task or by the driver.
_FAN_IN = 32

_MAX_BATCH_ROWS = 10_000


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not (pa.types.is_list(column.type) or pa.types.is_large_list(column.type)):
        return column.to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if column.null_count or (lengths != lengths[:1]).any():
        raise ValueError("every row must hold an array of the same length")
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), lengths.max(initial=0))
    )


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow column, or a matrix to an array column."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))


def ragged_to_numpy(column: pa.Array) -> list[np.ndarray]:
    """Convert a column of variable-length arrays to one vector per row."""
    offsets = column.offsets.to_numpy()
    return np.split(
        column.flatten().to_numpy(zero_copy_only=False), offsets[1:] - offsets[0]
    )[:-1]


def ragged_to_arrow(vectors: Sequence[np.ndarray]) -> pa.Array:
    """Convert variable-length vectors to an array column with one vector per row."""
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(vectors) if vectors else np.zeros(0))
    )


def map_batches(
    func: Callable[..., np.ndarray],
    *columns: Column | str,
    returns: str = "array<double>",
    most_rows: int = _MAX_BATCH_ROWS,
    convert: Callable[[pa.Array], object] = to_numpy,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of up to `most_rows` rows. It must return one value per row."""

    @arrow_udf(returns)
    def apply(*batch: pa.Array) -> pa.Array:
        return to_arrow(
            np.concatenate(
                [
                    func(*map(convert, chunk))
                    for chunk in _iter_column_chunks(batch, most_rows)
                ]
            )
        )

    return apply(*map(as_column, columns))


def expand_array_column(
    df: DataFrame, column: str, func: Callable[[np.ndarray], np.ndarray], most_rows: int
) -> DataFrame:
    """Replace an array column with the much longer arrays `func` returns for chunks of up to `most_rows` rows.

    Each chunk is yielded as soon as it is computed, whereas `map_batches` buffers the results of a whole Arrow batch.
    """
    passthrough_df = df.drop(column)
    names = passthrough_df.columns

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *passthrough, values in _iter_column_chunks(
                batch.select([*names, column]).columns, most_rows
            ):
                yield pa.record_batch(
                    [*passthrough, to_arrow(np.asarray(func(to_numpy(values)), float))],
                    [*names, column],
                )

    return df.mapInArrow(
        expand_batches,
        passthrough_df.withColumn(column, lit(None).cast("array<double>")).schema,
    )


def sum_over_batches(
    df: DataFrame,
    columns: Sequence[Column | str],
    batch_func: Callable[..., Sequence[np.ndarray]],
    most_rows: int = _MAX_BATCH_ROWS,
    convert: Callable[[pa.Array], object] = to_numpy,
) -> list[np.ndarray] | None:
    """Return the element-wise sums of the arrays `batch_func` produces per batch, or None if `df` is empty.

    Array shapes must be the same for every batch, so the result size is independent of the row count. Partial
    sums are merged by tree aggregation, so the amount collected is also bounded for any number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _iter_column_chunks(batch.columns, most_rows)
        )
        return _sum_and_serialize(batch_func(*map(convert, chunk)) for chunk in chunks)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_serialize(
            _deserialize_arrays(blob.as_py())
            for batch in batches
            for blob in batch.column(0)
        )

    input_df = df.select(
        *(as_column(column).alias(f"c{i}") for i, column in enumerate(columns))
    )
    sums_df = input_df.mapInArrow(sum_partition, "sums binary")
    n_partitions = sums_df.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        tagged_df = sums_df.withColumn("source", spark_partition_id())
        sums_df = tagged_df.repartitionById(n_partitions, "source").mapInArrow(
            merge_partials, "sums binary"
        )
    return _sum_partials(_deserialize_arrays(row.sums) for row in sums_df.collect())


def sample_matrix(
    df: DataFrame, id_column: str, vector_column: str, size: int, seed: int = 0
) -> np.ndarray:
    """Collect up to `size` randomly sampled vectors as a matrix, used to initialize a fit on the full dataset."""
    # Prefilter so that each task does not send `size` rows to the final merge.
    subset_df = df.where(
        random_uniform(seed, id_column) < (2 * size + 64) / max(df.count(), 1)
    )
    return to_numpy(
        subset_df.orderBy(seeded_hash(seed, id_column))
        .limit(size)
        .select(vector_column)
        .toArrow()[0]
    )


def iter_batch_slices(
    n_rows: int, values_per_row: int, budget: int = 2_000_000
) -> Iterator[slice]:
    """Yield row slices of a batch, sized so that each intermediate matrix holds about `budget` values."""
    chunk_size = max(1, budget // max(values_per_row, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `x` and `y` with one matrix product."""
    sq_distances = x @ (-2 * y.T)
    sq_distances += np.einsum("ij,ij->i", x, x)[:, None]
    sq_distances += np.einsum("ij,ij->i", y, y)
    return np.maximum(sq_distances, 0, out=sq_distances)


def _iter_column_chunks(
    columns: Sequence[pa.Array], most_rows: int
) -> Iterator[list[pa.Array]]:
    return (
        [column.slice(start, most_rows) for column in columns]
        for start in range(0, len(columns[0]), most_rows)
    )


def _sum_partials(partials: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray] | None:
    totals = None
    for arrays in partials:
        totals = (
            list(arrays)
            if totals is None
            else [total + array for total, array in zip(totals, arrays)]
        )
    return totals


def _sum_and_serialize(
    partials: Iterable[Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals = _sum_partials(partials)
    if totals is not None:
        buffer = io.BytesIO()
        np.savez(buffer, *totals)
        yield pa.record_batch({"sums": [buffer.getvalue()]})


def _deserialize_arrays(blob: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(blob)).values())
