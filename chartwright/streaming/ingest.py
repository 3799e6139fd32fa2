"""Streaming versions of the ingest, silver and gold jobs.

Sources are folders (or files) of landed Parquet rows read with Spark's file
stream source, which takes new files in modification-time order. Progress
lives in a checkpoint under the shared checkpoint folder, so a stopped query
resumes where it left off:

* appends (bronze charts, silver, parsed CSV rows and their quarantine) use
  Spark's file sink, whose commit log makes each micro-batch land exactly
  once even when a batch is retried after a failure;
* the gold summary is a stateful aggregation keyed by snapshot date, with
  no watermark, so rows arriving late still update their snapshot. Each
  micro-batch replaces the gold partitions of the snapshots it touched,
  which is idempotent when a batch is replayed.

State is one row per snapshot date, so it stays small however many chart
rows pass through.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartwright.plans import layers as L
from chartwright.plans import pipeline as P
from chartwright.plans.catalog import SONG_KEY
from chartwright.plans.songs import song_debuts, song_keys
from chartwright.schemas import BRONZE_CHARTS, CSV_QUARANTINE, GOLD, SILVER, SONG_DEBUTS
from chartwright.session import checkpoint_root
from chartwright.sources import csv_lines as CL
from chartwright.sources import tables as T


# Bytes of files per micro-batch: a backlog is worked off in bounded batches, each a
# point a restarted query resumes from. What a task sorts to join or write its share of
# a batch stays the same however much has landed.
MAX_BYTES_PER_TRIGGER = 256 * 1024 * 1024
# Files per micro-batch of song debuts: the first row of a song is found within a batch.
MAX_FILES_PER_TRIGGER = 1000


def source_prefix(prefix: str, source: str) -> str:
    """A table prefix bound to one source, so two sources never share tables or progress.

    The source counts by its full address, whichever folder the job runs in.
    """
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{prefix}_{hashlib.sha1(whole.encode()).hexdigest()[:8]}"


def checkpoint_dir(spark: SparkSession, prefix: str, name: str, table: str) -> str:
    """Progress folder of the stream that feeds ``table``.

    Progress only means something next to the rows it was made for, so the
    folder is named after an id that lies with the table's files. A table
    created anew is filled from the beginning; one that a later session finds
    again, with or without a metastore, goes on where its stream stopped.
    """
    return os.path.join(checkpoint_root(spark), "streams", prefix, f"{name}_{T.storage_id(spark, table)}")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return T.path_exists(spark, path) and fs.getFileStatus(hpath).isFile()


def read_landed(spark: SparkSession, path: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet rows landing under ``path``, a folder or a single file.

    A single file is watched through its folder, filtered to its name.
    Without a schema, the schema of the rows already there is used. A batch takes
    up to :data:`MAX_BYTES_PER_TRIGGER`, or the given number of files instead.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


# The table that each append query feeds. A session remembers a table's files, so it has to look again after a run.
_FED_TABLES: dict[str, str] = {}


def append_to_table(rows: DataFrame, table: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append a stream to the files of a catalog table through the exactly-once file sink.

    The layout is always ``partition_by``, whatever the catalog knows of it: a later
    session without a metastore finds the table's folder but not its partitioning,
    and rows written elsewhere in the folder would never be read.
    """
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = _trigger(writer, available_now, interval).start(T.table_location(rows.sparkSession, table))
    _FED_TABLES[query.id] = table
    return query


def start_chart_ingest(spark: SparkSession, source: str, prefix: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Conform landed chart rows and append them to bronze charts, laid out by snapshot.

    Each row is stamped with the time of the micro-batch that loads it.
    """
    T.create_layers(spark, prefix)
    table = P.charts_table(prefix)
    T.create_table(spark, table, BRONZE_CHARTS, ("snapshot_date",))
    rows = L.bronze_charts(read_landed(spark, source, max_files_per_trigger=max_files_per_trigger))
    return append_to_table(rows, table, checkpoint_dir(spark, prefix, "bronze_charts", table),
                           ("snapshot_date",), available_now)


def _silver_stream(spark: SparkSession, source: str, prefix: str, as_of: str | None,
                   max_files_per_trigger: int | None) -> DataFrame:
    charts = L.bronze_charts(read_landed(spark, source, max_files_per_trigger=max_files_per_trigger))
    tracks = T.read_table(spark, P.tracks_table(prefix))
    return L.silver(charts, tracks, as_of=as_of)


def start_silver(spark: SparkSession, source: str, prefix: str, as_of: str | None = None,
                 available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join each arriving chart row to the stored track table and append its silver rows.

    The bronze track table of ``prefix`` must exist. It is read as a table;
    the join is a stream-static join, so no state is kept for it.
    """
    table = P.silver_table(prefix)
    T.create_table(spark, table, SILVER, ("snapshot_date",))
    rows = _silver_stream(spark, source, prefix, as_of, max_files_per_trigger)
    return append_to_table(rows, table, checkpoint_dir(spark, prefix, "silver", table), ("snapshot_date",),
                           available_now)


def start_gold(spark: SparkSession, source: str, prefix: str, as_of: str | None = None,
               available_now: bool = True,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the gold summary current: each batch rewrites the snapshots it touched."""
    table = P.gold_table(prefix)
    T.create_table(spark, table, GOLD, ("snapshot_date",))
    summary = L.gold(_silver_stream(spark, source, prefix, as_of, max_files_per_trigger), presummarize=False)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        T.replace_partitions(batch, table)

    writer = (summary.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir(spark, prefix, "gold", table))
              .foreachBatch(upsert))
    return _trigger(writer, available_now, None).start()


def debuts_table(prefix: str) -> str:
    return T.table_name(prefix, "silver", "song_debuts")


def start_song_debuts(spark: SparkSession, source: str, prefix: str, available_now: bool = True,
                      max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> StreamingQuery:
    """Announce each song once, with its first landed chart row.

    The table of announced songs is the stream's memory: a batch adds only songs
    that are not in it. So a batch that is run again after a failure adds nothing twice.
    """
    T.create_layers(spark, prefix)
    table = debuts_table(prefix)
    T.create_table(spark, table, SONG_DEBUTS)

    def announce(batch: DataFrame, _batch_id: int) -> None:
        known = song_keys(batch.sparkSession.table(table).select("song_title", "artist")).select(*SONG_KEY)
        T.append(song_debuts(batch).join(known, list(SONG_KEY), "left_anti").drop(*SONG_KEY), table)

    writer = (read_landed(spark, source, max_files_per_trigger=max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir(spark, prefix, "song_debuts", table)).foreachBatch(announce))
    query = _trigger(writer, available_now, None).start()
    _FED_TABLES[query.id] = table
    return query


def start_csv_lines(spark: SparkSession, source: str, prefix: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None,
                    ) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse landed chart CSV lines into typed rows and a quarantine, as two exactly-once streams."""
    T.create_layers(spark, prefix)
    rows_table = T.table_name(prefix, "bronze", "charts_csv_rows")
    q_table = T.table_name(prefix, "bronze", "charts_csv_quarantine")
    lines = read_landed(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows, rejected = CL.parse_chart_lines(lines)
    T.create_table(spark, rows_table, rows.schema)
    T.create_table(spark, q_table, CSV_QUARANTINE)
    return (append_to_table(rows, rows_table, checkpoint_dir(spark, prefix, "csv_rows", rows_table), (),
                            available_now),
            append_to_table(rejected, q_table, checkpoint_dir(spark, prefix, "csv_quarantine", q_table), (),
                            available_now))


def parsed_rows_table(prefix: str) -> str:
    return T.table_name(prefix, "bronze", "charts_csv_rows")


def run(*queries: StreamingQuery) -> None:
    """Wait for queries started with an available-now trigger to finish their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        if q.id in _FED_TABLES:
            SparkSession.active().catalog.refreshTable(_FED_TABLES[q.id])
