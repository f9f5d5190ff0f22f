"""A streaming file source and an exactly-once Parquet sink."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larkspur.operators.ranking import latest_per_group
from larkspur.operators.sets import union_all, union_tagged
from larkspur.plans.bounded import inline_table
from larkspur.plans.lookup import join_null_safe
from larkspur.sources.folders import list_child_names, latest_version
from larkspur.sources.tables import write_table


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the files in a directory as a stream, oldest first."""
    return spark.readStream.load(
        input_path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


@dataclass(frozen=True)
class StreamTable:
    """A sink that writes the `changes` stream to the table at `path`. Rows are upserted if `keys` is set.

    Each micro-batch writes only its own rows to a directory named by its batch ID, so replays after a failure are
    idempotent. Every `snapshot_every` batches are compacted into a snapshot, the same number of snapshots into a
    larger one, and so on. Write amplification and the number of directories merged on read therefore grow
    logarithmically with the number of batches.
    """

    changes: DataFrame
    path: str
    keys: Sequence[str] = ()
    snapshot_every: int = 20

    def __post_init__(self):
        if self.snapshot_every < 2:
            raise ValueError("a snapshot merges at least two batches")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers at an `interval` such as '1 minute'."""
        writer = self.changes.writeStream.outputMode(
            "update" if self.keys else "append"
        ).foreachBatch(self.store)
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.path}/progress"
        ).start()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch and compact if a snapshot is due. A replay writes a newer version of the same batch."""
        write_table(batch_df, f"{self.path}/batches/{batch_id:012d}")
        n_merged = 1
        while (batch_id + 1) % (n_merged * self.snapshot_every) == 0:
            n_merged *= self.snapshot_every
        if n_merged > 1:
            first_id = batch_id + 1 - n_merged
            write_table(
                self._merged(self._folders(first_id)),
                f"{self.path}/snapshots/{first_id:012d}-{batch_id:012d}",
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self._folders(0))

    def _merged(self, directories: Sequence[str]) -> DataFrame:
        spark = self.changes.sparkSession
        schema = self.changes.schema

        def read_parquet(*paths: str) -> DataFrame:
            return (
                spark.read.schema(schema).parquet(*paths)
                if paths
                else inline_table(spark, [], schema)
            )

        if not self.keys or len(directories) < 2:
            return read_parquet(*directories)
        base, *deltas = map(read_parquet, directories)
        versions = union_tagged(dict(enumerate(deltas)), "_batch")
        upserts = latest_per_group(versions, self.keys, ["_batch"]).drop("_batch")
        return union_all(
            [
                upserts,
                join_null_safe(base, versions.select(*self.keys), self.keys, "anti"),
            ]
        )

    def _folders(self, min_batch_id: int) -> list[str]:
        """List, in order, the committed directories that cover each batch from `min_batch_id` onwards exactly once.

        Outputs already covered by a snapshot are skipped without checking their versions.
        """
        directories = []
        for first_id, last_id, output_path in sorted(
            self._outputs(), key=lambda entry: (entry[0], -entry[1])
        ):
            if first_id >= min_batch_id and (
                directory := latest_version(self.changes.sparkSession, output_path)
            ):
                directories.append(directory)
                min_batch_id = last_id + 1
        return directories

    def _outputs(self) -> Iterator[tuple[int, int, str]]:
        """Yield each output's first batch ID, last batch ID and path. A snapshot named by a single ID starts at 0."""
        for kind in ("snapshots", "batches"):
            for name in list_child_names(
                self.changes.sparkSession, f"{self.path}/{kind}"
            ):
                if match := re.fullmatch(r"(?:([0-9]+)-)?([0-9]+)", name):
                    last_id = int(match[2])
                    yield (
                        last_id if kind == "batches" else int(match[1] or 0)
                    ), last_id, f"{self.path}/{kind}/{name}"


def process_available_files(*tables: StreamTable) -> None:
    """Run the tables' streaming queries concurrently until all available files have been processed."""
    queries = [table.start() for table in tables]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
