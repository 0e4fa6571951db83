"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension table may have to be broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# Largest measured size a dimension table may have to be broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def measured_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """``(rows, bytes)`` of at most the first ``max_rows + 1`` rows of ``df``.

    Bytes are the length of each row written as JSON, which for the
    numbers, dates and strings of these tables is no smaller than the row's
    binary size. Reading stops after ``max_rows + 1`` rows, so the check
    stays cheap on a table that turns out to be large.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    rows, size = (df.limit(max_rows + 1)
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(row)), F.lit(0)))
                  .first())
    return int(rows), int(size)


def has_at_most(df: DataFrame, max_rows: int,
                max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows and ``max_bytes`` bytes."""
    rows, size = measured_size(df, max_rows)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its rows and bytes are proven small.

    Larger tables are left to the planner, which shuffles both sides and
    lets adaptive execution split skewed partitions.
    """
    return F.broadcast(df) if has_at_most(df, max_rows, max_bytes) else df
