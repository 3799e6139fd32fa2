"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartwright.session import checkpoint_root


_blocks: list[list[str]] = []     # the folders that each open block of temporary_tables has made


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under the shared checkpoint folder, not created yet."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if _blocks:
        _blocks[-1].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[str], None]]:
    """A block that can clear up after itself: the function it gets removes all folders made in it so far but one."""
    made: list[str] = []

    def clear(keep: str) -> None:
        for path in made:
            if path != keep:
                place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        made[:] = [keep]

    _blocks.append(made)
    try:
        yield clear
    finally:
        _blocks.pop()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    work behind them is done once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
