"""Join helpers for size-aware broadcasting and skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_SETTING = "spark.tallyloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 8
_BYTES_PER_ROW_HEADER = 16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, row_count: int, payload_bytes: int = 0) -> bool:
    """Return whether ``row_count`` rows of ``df`` are estimated to fit within the session's broadcast threshold.

    Fields are assumed to be fixed-width; ``payload_bytes`` is an upper bound on any additional bytes per row.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = (
        _BYTES_PER_ROW_HEADER + _BYTES_PER_FIELD * len(df.columns) + payload_bytes
    )
    return row_count * row_bytes <= threshold_bytes


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` fixed-width rows fit the threshold; otherwise return ``df`` unchanged."""
    return broadcast(df) if fits_broadcast(df, row_count) else df


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``summary`` that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition across tasks only when both join inputs come directly
    from a shuffle. The summary is already partitioned by the join key and would not be shuffled again, which silently
    disables skew join optimisation. Rebalancing the summary, the smaller side, re-enables it.
    """
    return df.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )
