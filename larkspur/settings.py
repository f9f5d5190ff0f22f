"""Size thresholds used to select query plans. Each can be overridden in the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer setting with its default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# A group with more rows than this is never processed entirely by a single task.
GROUP_ROWS = Limit("spark.larkspur.groupRows", 32_768)

# A lookup table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Limit("spark.larkspur.broadcastBytes", 32 * 1024 * 1024)

# Maximum number of skewed keys (oversized groups) to track. Above this, every group is treated as oversized.
HEAVY_KEYS = Limit("spark.larkspur.heavyKeys", 10_000)

# When a lookup table is too large to broadcast, its skewed-key rows are broadcast only if they fit in this many bytes.
HEAVY_BYTES = Limit("spark.larkspur.heavyBytes", 128 * 1024 * 1024)

# Maximum cardinality accepted by operators that turn distinct values into columns or model entries.
CATEGORIES = Limit("spark.larkspur.categories", 5_000)
