"""Top-k operators with explicit tie-breaking.

A global top-k is ``orderBy().limit()``, which Spark plans as one
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those meet in the final merge. A per-group top-k is a ranking window
filtered to k; Spark inserts a partial ``WindowGroupLimit`` before the
shuffle, so a group holding a large share of the rows still sends at most k
rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order``; list tie-breakers last to make the cut deterministic."""
    return df.orderBy(*order).limit(k)


def top_groups(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], order: Sequence[Column],
               k: int) -> DataFrame:
    """Aggregate per group, then keep the k best groups."""
    return top_k(df.groupBy(*keys).agg(*measures), order, k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``position``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
