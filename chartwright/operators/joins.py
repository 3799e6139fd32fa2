"""Joins whose strategy follows a measured size.

A side is broadcast only after one cheap aggregation has proved that it fits
under the broadcast limit. Beyond the limit the join stays a shuffle join,
where adaptive execution splits a hot key on either side into several tasks.
The large side of a shuffle join is sorted only when a task could not hold its
share of the small one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    ShortType,
    StringType,
)

# Upper bound on what we broadcast when the session sets no threshold of its own.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Upper bound on what one task holds in memory of a side that is too large to broadcast.
TASK_SHARE_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed on top of the field widths (row header, null bits, hash entry).
ROW_OVERHEAD_BYTES = 32


def broadcast_limit(spark: SparkSession, override: int | None = None) -> int:
    """Bytes a broadcast side may take: the override, else the session threshold."""
    if override is not None:
        return override
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    if str(raw).strip().startswith("-"):
        return 0
    value = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(str(raw))   # reads units as Spark does
    # A non-positive threshold means the session forbids broadcasting.
    return max(int(value), 0)


def _field_width(field) -> Column:
    dt = field.dataType
    c = F.col(f"`{field.name}`")
    if isinstance(dt, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)).cast("long") + F.lit(8)
    if isinstance(dt, (BooleanType, ByteType)):
        return F.lit(1)
    if isinstance(dt, (ShortType,)):
        return F.lit(2)
    if isinstance(dt, DateType):
        return F.lit(4)
    return F.lit(8)


# Measurements by input signature: the same plan over the same files has the same size.
_MEASURED: dict[tuple, tuple[int, int]] = {}


def _signature(df: DataFrame) -> tuple | None:
    """Plan hash and input files; None when the frame does not read files."""
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return None
    return df.semanticHash(), files


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of in-memory bytes, in one aggregation.

    A frame read from files is measured once per process: its signature
    covers the plan and the file names, and Spark writes new files under
    new names, so rewritten input is measured again.
    """
    key = _signature(df)
    if key is not None and key in _MEASURED:
        return _MEASURED[key]
    widths = [_field_width(f) for f in df.schema.fields] or [F.lit(0)]
    row_bytes = reduce(lambda a, b: a + b, widths) + F.lit(ROW_OVERHEAD_BYTES)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    result = int(row["n"]), int(row["b"] or 0)
    if key is not None:
        _MEASURED[key] = result
    return result


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``df`` is proven small enough to broadcast."""
    limit = broadcast_limit(df.sparkSession, max_bytes)
    if limit <= 0:
        return False
    _, nbytes = measure(df)
    return nbytes <= limit


def fits_tasks(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether a task can hold its share of ``df`` after a shuffle; never where broadcasting is off."""
    spark = df.sparkSession
    if broadcast_limit(spark, max_bytes) <= 0:
        return False
    _, nbytes = measure(df)
    return nbytes <= TASK_SHARE_BYTES * int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_small_side(large: DataFrame, small: DataFrame, on: Column | str | Sequence[str],
                    how: str = "inner", max_bytes: int | None = None) -> DataFrame:
    """Join ``large`` to ``small``, broadcasting ``small`` only when measured to fit.

    The measurement reads only the columns ``small`` keeps, so it costs one
    pass over the small side. When it does not fit, the join is pinned to a
    shuffle join (the planner's own estimate from compressed file sizes
    could otherwise still pick a broadcast), and adaptive skew handling
    splits oversized partitions, such as one key holding a third of the rows.
    Each task then holds its share of ``small`` and reads ``large`` past it, so
    its memory does not grow with ``large``; both are sorted if the share is too big.
    """
    keeps_large = how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti")
    if keeps_large and fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    elif keeps_large and fits_tasks(small, max_bytes):
        small = small.hint("shuffle_hash")
    else:
        small = small.hint("merge")
    return large.join(small, on, how)


def join_large_sides(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two sides that both grow with the data, by a shuffle whatever the planner estimates.

    The planner takes a side's size from its compressed files and does not see rows that
    are multiplied on the way. A broadcast side passes through the driver and stays
    there as long as its frame is in use, so many of medium size add up.
    """
    return left.join(right.hint("merge"), on, how)


def equi_condition(left: str, right: str, pairs: Sequence[tuple[str, str]]) -> Column:
    """``left.a = right.b AND ...`` over aliased frames."""
    conds = [F.col(f"{left}.{a}") == F.col(f"{right}.{b}") for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)
