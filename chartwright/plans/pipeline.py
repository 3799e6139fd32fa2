"""Jobs that maintain the layer tables: ingest, build silver and gold, refresh.

Stages hand over through stored tables, as scheduled tasks do: each stage
reads what the previous one wrote, so a failed stage reruns alone and a
written table cuts the lineage Spark would otherwise recompute after a lost
executor. Every write replaces whole tables or whole partitions, so running
a stage again with the same inputs and clock gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampType

from chartwright.functions import classify as C
from chartwright.operators.clean import drop_empty_rows
from chartwright.plans import layers as L
from chartwright.plans import quality as Q
from chartwright.schemas import (
    BRONZE_CHARTS, BRONZE_TRACKS, CHART_DATA_COLUMNS, RAW_CHARTS, RAW_TRACKS, SILVER, SILVER_REJECTS, TRACK_DATA_COLUMNS, column_names)
from chartwright.session import checkpoint_root
from chartwright.sources import raw as R
from chartwright.sources import tables as T

Clock = dt.datetime | str | None


def tracks_table(prefix: str) -> str:
    return T.table_name(prefix, "bronze", "tracks")


def charts_table(prefix: str) -> str:
    return T.table_name(prefix, "bronze", "charts")


def silver_table(prefix: str) -> str:
    return T.table_name(prefix, "silver", "chart_tracks")


def rejects_table(prefix: str) -> str:
    return T.table_name(prefix, "silver", "chart_tracks_rejected")


def gold_table(prefix: str) -> str:
    return T.table_name(prefix, "golden", "snapshot_summary")


def setup_environment(spark: SparkSession, prefix: str, location: str | None = None) -> None:
    """Create the layer databases and the four layer tables, idempotently."""
    T.setup(spark, prefix, location)


def ingest_tracks(spark: SparkSession, raw: DataFrame, prefix: str, at: Clock = None,
                  replace_columns: bool = False) -> DataFrame:
    """Raw all-time rows to bronze tracks, behind a schema guard; returns the stored rows.

    With ``replace_columns``, a stored table with other columns takes on the new ones.
    """
    rows = L.bronze_tracks(raw, at)
    if replace_columns:
        T.check_schema(rows, BRONZE_TRACKS)
        T.overwrite_table(rows, tracks_table(prefix), replace_schema=True)
    else:
        T.guarded_write(rows, tracks_table(prefix), BRONZE_TRACKS)
    return T.read_table(spark, tracks_table(prefix), column_names(BRONZE_TRACKS))


def ingest_charts(spark: SparkSession, raw: DataFrame, prefix: str, snapshot=None,
                  at: Clock = None) -> DataFrame:
    """Raw chart rows to bronze charts, replacing the table, laid out by snapshot date."""
    T.overwrite_table(L.bronze_charts(raw, snapshot, at), charts_table(prefix))
    return T.read_table(spark, charts_table(prefix), column_names(BRONZE_CHARTS))


def ingest_snapshot(spark: SparkSession, raw: DataFrame, prefix: str, snapshot_date: str,
                    at: Clock = None) -> DataFrame:
    """Replace only the bronze chart partition of ``snapshot_date`` with that snapshot's raw rows."""
    day = F.to_date(F.lit(snapshot_date))
    rows = L.bronze_charts(raw.where(F.col("snapshot_date") == day), at=at)
    T.replace_partition(rows, charts_table(prefix), "snapshot_date", snapshot_date)
    return (T.read_table(spark, charts_table(prefix), column_names(BRONZE_CHARTS))
            .where(F.col("snapshot_date") == day))


def build_silver(spark: SparkSession, prefix: str, as_of: str | None = None,
                 cutoff: str = C.CUTOFF_DATE) -> DataFrame:
    """Stored bronze to stored silver; returns the stored silver rows."""
    tracks = T.read_table(spark, tracks_table(prefix))
    charts = T.read_table(spark, charts_table(prefix))
    T.overwrite_table(L.silver(charts, tracks, cutoff=cutoff, as_of=as_of), silver_table(prefix))
    return T.read_table(spark, silver_table(prefix), column_names(SILVER))


def build_gold(spark: SparkSession, prefix: str) -> DataFrame:
    """Stored silver to the stored gold summary; returns it newest snapshot first."""
    T.overwrite_table(L.gold(T.read_table(spark, silver_table(prefix))), gold_table(prefix))
    return L.gold_sorted(T.read_table(spark, gold_table(prefix)))


def refresh_all_layers(spark: SparkSession, raw_tracks: DataFrame, raw_charts: DataFrame, prefix: str,
                       at: Clock = None, as_of: str | None = None, location: str | None = None,
                       replace_columns: bool = False) -> DataFrame:
    """Setup, both ingests, silver and gold, each through its stored table."""
    setup_environment(spark, prefix, location)
    ingest_tracks(spark, raw_tracks, prefix, at, replace_columns)
    ingest_charts(spark, raw_charts, prefix, at=at)
    build_silver(spark, prefix, as_of)
    return build_gold(spark, prefix)


def write_silver_rejects(spark: SparkSession, raw_charts: DataFrame, raw_tracks: DataFrame, prefix: str,
                         cutoff: str = C.CUTOFF_DATE) -> DataFrame:
    """Write the chart rows silver leaves out, with reasons, to a quarantine table beside silver."""
    T.create_layers(spark, prefix)
    table = rejects_table(prefix)
    T.create_table(spark, table, SILVER_REJECTS)
    T.overwrite_table(Q.silver_rejects(raw_charts, raw_tracks, cutoff), table)
    return T.read_table(spark, table, column_names(SILVER_REJECTS))


def land_csv_files(spark: SparkSession, raw_tracks: DataFrame, raw_charts: DataFrame, prefix: str) -> tuple[str, str]:
    """Put the raw rows into the raw layer as gzipped header CSV files; the folders of the all-time and the chart files.

    A chart file holds one snapshot, and its path names the date. Each landing gets folders of its own.
    """
    T.create_layers(spark, prefix)
    landing = f"{T.layer_location(spark, prefix, 'raw')}/landing_{uuid.uuid4().hex}"
    R.write_csv(raw_tracks.select(*TRACK_DATA_COLUMNS), f"{landing}/alltime", compression="gzip")
    R.write_csv(raw_charts.select(*CHART_DATA_COLUMNS, "snapshot_date"), f"{landing}/charts", "snapshot_date", "gzip")
    return f"{landing}/alltime", f"{landing}/charts"


def refresh_from_files(spark: SparkSession, tracks_path: str, charts_path: str, prefix: str,
                       track_schema: StructType = RAW_TRACKS, chart_schema: StructType = RAW_CHARTS,
                       at: Clock = None, as_of: str | None = None) -> DataFrame:
    """Refresh every layer from header CSV files; returns the stored silver rows.

    Chart files lie in folders named ``snapshot_date=YYYY-MM-DD``. Rows without a single value are dropped.
    """
    dated = StructType([*chart_schema.fields, StructField("snapshot_date", DateType())])
    tracks = drop_empty_rows(R.read_csv(spark, tracks_path, track_schema, line_breaks=True))
    charts = drop_empty_rows(R.read_csv(spark, charts_path, dated, line_breaks=True), chart_schema.fieldNames())
    refresh_all_layers(spark, tracks, charts, prefix, at, as_of)
    return T.read_table(spark, silver_table(prefix), column_names(SILVER))


# Incremental loads.
#
# A load takes the chart rows that landed within a time range, appends them to
# bronze charts, and rebuilds silver and gold for the snapshots they carry. A log
# keeps the loaded ranges, so time that is already covered is not loaded again and a
# repeated load changes nothing. A load that stopped halfway is in the log as begun
# only: the next one first takes back the rows it had appended, which its load time
# tells apart.

LOAD_LOG = StructType([StructField("landed_from", LongType()), StructField("landed_before", LongType()),
                       StructField("ingestion_date", TimestampType()), StructField("finished", BooleanType())])


def loads_table(prefix: str) -> str:
    """The log of incremental loads; its ranges count microseconds since 1970 (UTC), NULL where open."""
    return T.table_name(prefix, "bronze", "chart_loads")


def _micros(instant: str) -> int:
    return round(dt.datetime.fromisoformat(instant).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def uncovered(ranges: list[tuple[float, float]], start: float, end: float) -> list[tuple[float, float]]:
    """The parts of [start, end) that no range covers."""
    parts = []
    for low, high in sorted(ranges):
        if low > start:
            parts.append((start, min(low, end)))
        start = max(start, high)
    parts.append((start, end))
    return [(low, high) for low, high in parts if low < high]


def _take_back(spark: SparkSession, prefix: str, load_time: dt.datetime) -> None:
    """Remove the rows that an unfinished load has appended to bronze charts."""
    table = charts_table(prefix)
    charts = T.read_table(spark, table)
    touched = [r[0] for r in charts.where(F.col("ingestion_date") == F.lit(load_time)).select("snapshot_date").distinct().collect()]   # dates
    if touched:
        checkpoint_root(spark)
        kept = charts.where(F.col("snapshot_date").isin(touched) & (F.col("ingestion_date") != F.lit(load_time))).checkpoint()   # the table is both read and written
        T.replace_partitions(kept, table, _dates(spark, touched))


def _dates(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "snapshot_date date")


def load_landed_rows(spark: SparkSession, raw_charts: DataFrame, prefix: str, landed_from: str | None = None,
                     landed_before: str | None = None, at: dt.datetime | None = None, as_of: str | None = None,
                     cutoff: str = C.CUTOFF_DATE) -> DataFrame:
    """Load the chart rows that landed in a range of time and rebuild only the snapshots they touch.

    The bounds are UTC instants written ``YYYY-MM-DD HH:MM:SS``, the first included; rows
    without a landing time belong to no range. Returns the stored gold table, newest snapshot first.
    """
    log = loads_table(prefix)
    T.create_table(spark, log, LOAD_LOG)
    loads = spark.table(log).collect()   # two rows per load
    finished = {r.ingestion_date for r in loads if r.finished}
    for load_time in {r.ingestion_date for r in loads} - finished:
        _take_back(spark, prefix, load_time)
    bounds = [_micros(landed_from) if landed_from else -math.inf, _micros(landed_before) if landed_before else math.inf]
    covered = [(-math.inf if r.landed_from is None else r.landed_from, math.inf if r.landed_before is None else r.landed_before)
               for r in loads if r.finished]
    parts = uncovered(covered, *bounds)
    if parts:
        at = max([at or dt.datetime.now(), *(r.ingestion_date + dt.timedelta(microseconds=1) for r in loads)])   # no two loads share a time
        for low, high in parts:
            _load_range(spark, raw_charts, prefix, low, high, at, as_of, cutoff)
            at += dt.timedelta(microseconds=1)
    return L.gold_sorted(T.read_table(spark, gold_table(prefix)))


def _load_range(spark: SparkSession, raw_charts: DataFrame, prefix: str, low: float, high: float, at: dt.datetime,
                as_of: str | None, cutoff: str) -> None:
    entry = (None if low == -math.inf else int(low), None if high == math.inf else int(high), at)

    def note(finished: bool) -> None:
        T.append(spark.createDataFrame([(*entry, finished)], LOAD_LOG).coalesce(1), loads_table(prefix))

    rows = raw_charts.where(F.col("landed_at").isNotNull())
    if entry[0] is not None:
        rows = rows.where(F.col("landed_at") >= F.timestamp_micros(F.lit(entry[0])))
    if entry[1] is not None:
        rows = rows.where(F.col("landed_at") < F.timestamp_micros(F.lit(entry[1])))
    touched = [r[0] for r in rows.select("snapshot_date").distinct().collect()]   # at most one per calendar day
    note(finished=False)
    if touched:
        T.append(L.bronze_charts(rows, at=at), charts_table(prefix))
        inside, dates = F.col("snapshot_date").isin(touched), _dates(spark, touched)
        charts, tracks = T.read_table(spark, charts_table(prefix)).where(inside), T.read_table(spark, tracks_table(prefix))
        T.replace_partitions(L.silver(charts, tracks, cutoff=cutoff, as_of=as_of), silver_table(prefix), dates)
        T.replace_partitions(L.gold(T.read_table(spark, silver_table(prefix)).where(inside)), gold_table(prefix), dates)
    note(finished=True)


def incremental_refresh(spark: SparkSession, raw_tracks: DataFrame, raw_charts: DataFrame, prefix: str,
                        split_at: str, at: dt.datetime | None = None, as_of: str | None = None) -> DataFrame:
    """Two loads split by landing time: rows landed before ``split_at``, then the rest.

    ``split_at`` is a UTC instant written ``YYYY-MM-DD HH:MM:SS``. Tracks
    load once. The second load appends late and resent files and rebuilds
    only the snapshots they carry; the final gold equals a full rebuild over
    all rows.
    """
    # The first load replaces whatever an earlier run, maybe of other data, has left.
    T.create_layers(spark, prefix)
    T.drop_tables(spark, prefix)
    T.create_table(spark, loads_table(prefix), LOAD_LOG)
    T.drop_table(spark, loads_table(prefix))
    setup_environment(spark, prefix)
    ingest_tracks(spark, raw_tracks, prefix, at)
    load_landed_rows(spark, raw_charts, prefix, None, split_at, at, as_of)
    return load_landed_rows(spark, raw_charts, prefix, split_at, None, at, as_of)
