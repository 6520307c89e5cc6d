"""Join helpers: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task, in rows and in estimated bytes; larger
# sides use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_WIDTHS = {"string": 32, "binary": 64, "array": 128, "map": 128, "struct": 64, "variant": 128}


def row_width(df: DataFrame) -> int:
    """A rough width of one row in bytes, from the schema."""
    total = 8
    for field in df.schema.fields:
        name = field.dataType.typeName()
        total += _WIDTHS.get(name, 8)
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its measured size fits the budget.

    The rows are counted (a cheap scan of a small table, stopping past the
    limit) and multiplied by an estimated row width, so the hint is only given
    to sides whose size is known; bigger sides are left to a shuffle join that
    adaptive execution can still convert.
    """
    limit = max(1, min(max_rows, max_bytes // row_width(df)))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> "F.Column":
    """A 96-bit fingerprint of all columns, to tell distinct rows apart cheaply."""
    cols = [F.col(c) for c in df.columns if c not in exclude]
    cols += [c.isNull() for c in cols]  # the hashes skip nulls
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))
