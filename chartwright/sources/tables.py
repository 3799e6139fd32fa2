"""Layer databases and tables in the session catalog: create, write, drop.

Each layer is one database named ``<prefix>_<layer>``; tables are Parquet
data-source tables, so partition filters and column pruning reach the files.

Writes never change a declared table's schema or layout by accident:
:func:`overwrite_table` checks the frame against the table and binds columns
by name before an ``insertInto``, which (unlike an overwriting
``saveAsTable``) keeps the declared partitioning. Partition-level writes
replace only the partitions they name, which keeps incremental loads and
reruns idempotent.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartwright.schemas import BRONZE_CHARTS, BRONZE_TRACKS, GOLD, SILVER

LAYERS = ("raw", "bronze", "silver", "golden", "exploratory")

# The four layer tables: (layer, table, schema, partition columns).
LAYER_TABLES = (
    ("bronze", "tracks", BRONZE_TRACKS, ()),
    ("bronze", "charts", BRONZE_CHARTS, ("snapshot_date",)),
    ("silver", "chart_tracks", SILVER, ("snapshot_date",)),
    ("golden", "snapshot_summary", GOLD, ("snapshot_date",)),
)

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaMismatch(ValueError):
    """A frame's columns do not match the table it was meant for."""


def ident(name: str) -> str:
    """Validate a database, table or column name before it goes into DDL."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def database(prefix: str, layer: str) -> str:
    return f"{ident(prefix)}_{ident(layer)}"


def table_name(prefix: str, layer: str, table: str) -> str:
    return f"{database(prefix, layer)}.{ident(table)}"


def create_layers(spark: SparkSession, prefix: str, location: str | None = None) -> list[str]:
    """Create the five layer databases if missing, optionally under a storage root."""
    made = []
    for layer in LAYERS:
        db = database(prefix, layer)
        where = f" LOCATION '{location.rstrip('/')}/{layer}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
        made.append(db)
    return made


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"{ident(f.name)} {f.dataType.simpleString().upper()}" for f in schema.fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def layer_location(spark: SparkSession, prefix: str, layer: str) -> str:
    """The folder that holds a layer's tables."""
    return spark.catalog.getDatabase(database(prefix, layer)).locationUri.rstrip("/")


def _default_location(spark: SparkSession, table: str) -> str:
    db, name = table.split(".")
    return f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{name}"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    return next(x.data_type for x in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if x.col_name == "Location")


def storage_id(spark: SparkSession, table: str) -> str:
    """An id that lies as an empty hidden file beside a table's data, made on first use."""
    location = table_location(spark, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(path(f"{location}/_storage_id_*"))
    if found:
        return min(x.getPath().getName() for x in found).removeprefix("_storage_id_")
    name = uuid.uuid4().hex
    store.create(path(f"{location}/_storage_id_{name}"), False).close()
    return name


def create_table(spark: SparkSession, table: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty typed Parquet table if it does not exist.

    A session catalog without a metastore forgets its tables when the
    session ends, while their folders stay in the warehouse. When the table
    is unknown but its folder is there, the table is registered over that
    folder (and its partitions recovered) instead of failing, so a job can
    run again in a new session on the same warehouse.
    """
    if spark.catalog.tableExists(table):
        return
    parts = f" PARTITIONED BY ({', '.join(ident(c) for c in partition_by)})" if partition_by else ""
    ddl = f"CREATE TABLE {table} ({_ddl_columns(schema)}) USING parquet{parts}"
    location = _default_location(spark, table)
    if path_exists(spark, location):
        spark.sql(f"{ddl} LOCATION '{location}'")
        # A folder kept by a streaming file sink is read through the sink's
        # log, which lists partitions itself; only plain folders need recovery.
        if partition_by and partition_columns(spark, table):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    else:
        spark.sql(ddl)


def create_tables(spark: SparkSession, prefix: str) -> list[str]:
    """Create the four layer tables (bronze tracks and charts, silver, gold)."""
    made = []
    for layer, name, schema, parts in LAYER_TABLES:
        full = table_name(prefix, layer, name)
        create_table(spark, full, schema, parts)
        made.append(full)
    return made


def setup(spark: SparkSession, prefix: str, location: str | None = None) -> None:
    create_layers(spark, prefix, location)
    create_tables(spark, prefix)


def read_table(spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table, columns in the given order (partition columns otherwise come last)."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def _types(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match ``expected`` (any order)."""
    got, want = _types(df.schema), _types(expected)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise SchemaMismatch(f"missing {missing}, unexpected {extra}, retyped {retyped}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's partition columns, from its description."""
    names, in_section = [], False
    for row in spark.sql(f"DESCRIBE TABLE {table}").collect():
        name = (row.col_name or "").strip()
        if name == "# Partition Information":
            in_section = True
        elif in_section and name and not name.startswith("#"):
            names.append(name)
        elif in_section and not name:
            break
    return names


def _aligned(df: DataFrame, table: str) -> DataFrame:
    """The frame checked against the table, in its column order, ready for ``insertInto``.

    For a partitioned table the rows are rebalanced on the partition columns
    first: each task then writes few partitions, so the write makes
    files of the advisory size instead of one small file per partition per
    task, and adaptive execution splits a partition that holds a large
    share of the rows.
    """
    spark = df.sparkSession
    target = spark.table(table)
    check_schema(df, target.schema)
    aligned = df.select(*target.columns)
    parts = partition_columns(spark, table)
    return aligned.hint("rebalance", *parts) if parts else aligned


# Writes that set the session's overwrite mode run one at a time, so that
# concurrent writes (a streaming batch beside a batch job) never see each
# other's mode.
_WRITE_LOCK = threading.RLock()


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Set the partition overwrite mode for one write, restoring the session's value after.

    ``insertInto`` takes the mode from the session, not from writer options.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    with _WRITE_LOCK:
        before = spark.conf.get(key)
        spark.conf.set(key, mode)
        try:
            yield
        finally:
            spark.conf.set(key, before)


def overwrite_table(df: DataFrame, table: str, partition_by: Sequence[str] = (),
                    replace_schema: bool = False) -> None:
    """Replace every row of ``table``.

    By default the table keeps its declared schema and layout: the frame must
    match it by name and type. With ``replace_schema`` the frame defines the
    table anew, laid out by ``partition_by``.
    """
    if replace_schema:
        spark = df.sparkSession
        if not spark.catalog.tableExists(table) and path_exists(spark, _default_location(spark, table)):
            create_table(spark, table, df.schema, partition_by)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    with _overwrite_mode(df.sparkSession, "static"):
        _aligned(df, table).write.insertInto(table, overwrite=True)


def guarded_write(df: DataFrame, table: str, expected: StructType) -> None:
    """Overwrite ``table`` only if the frame has exactly the expected columns and types.

    On a mismatch nothing is written, the table keeps its rows, and
    :class:`SchemaMismatch` is raised so that the job fails visibly.
    """
    check_schema(df, expected)
    overwrite_table(df, table)


def replace_partitions(df: DataFrame, table: str, within: DataFrame | None = None) -> None:
    """Replace the partitions that ``df`` has rows for; leave every other partition alone.

    ``within`` lists partition values that ``df`` stands for: stored partitions
    of these values that got no rows are emptied.
    """
    stale, column = [], ""
    if within is not None:
        (column,) = partition_columns(df.sparkSession, table)
        stale = (df.sparkSession.table(table).select(column).distinct().join(within, column, "left_semi")
                 .join(df.select(column).distinct(), column, "left_anti").collect())   # at most one row per partition
    with _overwrite_mode(df.sparkSession, "dynamic"):
        _aligned(df, table).write.insertInto(table, overwrite=True)
    for row in stale:
        replace_partition(df, table, column, str(row[0]))


def replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace exactly one partition with the rows of ``df``, even when it has none."""
    spark = df.sparkSession
    target = spark.table(table)
    data_cols = [c for c in target.columns if c != column]
    view = f"_chartwright_part_{uuid.uuid4().hex}"
    _aligned(df, table).createOrReplaceTempView(view)
    try:
        cols = ", ".join(ident(c) for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({ident(column)} = '{value}') "
                  f"SELECT {cols} FROM {view} WHERE {ident(column)} = DATE '{value}'")
    finally:
        spark.catalog.dropTempView(view)


def append(df: DataFrame, table: str) -> None:
    _aligned(df, table).write.insertInto(table, overwrite=False)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table and its rows; a missing table is not an error.

    A table found again by a later session counts as external, and dropping
    one of these leaves its files. So the rows are overwritten with none first.
    """
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "VIEW":
        with _overwrite_mode(spark, "static"):
            spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
        spark.sql(f"DROP TABLE {table}")
    else:
        spark.sql(f"DROP VIEW {table}")


def drop_tables(spark: SparkSession, prefix: str) -> None:
    """Drop the layer tables with their rows, also those that only an earlier session knew."""
    for layer, name, schema, parts in LAYER_TABLES:
        table = table_name(prefix, layer, name)
        if spark.catalog.databaseExists(database(prefix, layer)):
            if path_exists(spark, _default_location(spark, table)):
                create_table(spark, table, schema, parts)
            drop_table(spark, table)


def drop_layers(spark: SparkSession, prefix: str) -> None:
    """Drop every layer database of ``prefix`` with all its tables and their rows."""
    create_layers(spark, prefix)     # a session without a metastore may not know the layers yet
    drop_tables(spark, prefix)
    for layer in LAYERS:
        name = database(prefix, layer)
        for table in spark.catalog.listTables(name):
            if not table.isTemporary:
                drop_table(spark, f"{name}.{ident(table.name)}")
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
