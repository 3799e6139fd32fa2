"""Readers for raw inputs: landed CSV files and columnar raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructType

from chartwright.schemas import RAW_CHARTS, RAW_TRACKS
from chartwright.sources.tables import SchemaMismatch

RAW_TRACKS_TABLE = "alltime_tracks"
RAW_CHARTS_TABLE = "chart_positions"
CSV_LINES_TABLE = "landed_csv_lines"


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False) -> DataFrame:
    """Read header CSV files with a fixed schema.

    Cells bind to columns by position; a cell that does not parse as its
    column's type, or is missing, becomes NULL. Quoted cells may hold commas,
    and a doubled quote inside a quoted cell reads as one quote. With
    ``line_breaks`` they may hold line breaks too; each file is then read by one task.
    """
    return (spark.read
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("quote", '"')
            .option("escape", '"')
            .option("enforceSchema", True)
            .options(**({"multiLine": "true", "lineSep": "\n"} if line_breaks else {}))
            .schema(schema)
            .csv(path))


# Rows in a CSV file, so that reading a file stays one task's work.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: str | None = None, compression: str = "none") -> None:
    """Write header CSV files that :func:`read_csv` reads back unchanged, but for empty text, which becomes NULL.

    With ``partition_by``, each file holds rows of one value of that column and its path names the value.
    """
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
    (writer.option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n")
     .option("compression", compression)
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .csv(path))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """The frame as it is, or :class:`SchemaMismatch` if a declared column is missing or of another type.

    Whole numbers may be stored wider than declared, and further columns may follow.
    """
    held = {f.name: f.dataType for f in df.schema}
    missing = [f.name for f in schema if f.name not in held]
    retyped = [f.name for f in schema if f.name in held and held[f.name] != f.dataType
               and (f.dataType, held[f.name]) != (IntegerType(), LongType())]
    if missing or retyped:
        raise SchemaMismatch(f"raw table: missing {missing}, retyped {retyped}")
    return df


def raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_raw(spark, data_dir, RAW_TRACKS_TABLE), RAW_TRACKS)


def raw_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_raw(spark, data_dir, RAW_CHARTS_TABLE), RAW_CHARTS)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, CSV_LINES_TABLE)
