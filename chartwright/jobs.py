"""Runnable queries: each takes a session and the folder holding the raw tables.

The raw tables are ``alltime_tracks``, ``chart_positions`` and
``landed_csv_lines``, one Parquet dataset each under ``data_dir``. Read-only
reports build silver lazily from the raw tables, so Catalyst prunes every
column a report does not need down to the scan. Jobs that maintain the
layer tables write them in the session catalog and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.plans import approx as A
from chartwright.plans import catalog as CA
from chartwright.plans import credits as CR
from chartwright.plans import dashboard as D
from chartwright.plans import history as H
from chartwright.plans import layers as L
from chartwright.plans import matching as M
from chartwright.plans import pipeline as P
from chartwright.plans import quality as Q
from chartwright.plans import snapshots as S
from chartwright.plans import songs as SO
from chartwright.plans import views as V
from chartwright.schemas import (
    BRONZE_CHARTS, CHART_DATA_COLUMNS, CSV_QUARANTINE, RAW_CHARTS, SILVER, SNAPSHOT_REACH, SONG_DEBUTS, TRACK_DATA_COLUMNS, column_names)
from chartwright.sources import csv_lines as CL
from chartwright.sources import raw as R
from chartwright.sources import tables as T
from chartwright.session import apply_runtime_conf
from chartwright.streaming import ingest as ST

# Fixed evaluation date of the reports, so that day counts are reproducible.
AS_OF = "2026-01-10"
# Load time of the packaged reproducible runs (a UTC instant): the full
# refresh and the single-snapshot reload give identical tables when rerun.
LOAD_TIME = "2026-01-10T00:00:00Z"


def silver_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver computed from the raw tables (nothing is stored)."""
    apply_runtime_conf(spark)
    tracks = L.bronze_tracks(R.raw_tracks(spark, data_dir))
    charts = L.bronze_charts(R.raw_charts(spark, data_dir))
    return L.silver(charts, tracks, as_of=as_of)


def all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row with all 19 columns, repeats included: the base dataset of the dashboard."""
    return D.ds_all_rows(silver_rows(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 silver rows with the most streams: title, artist and streams rounded to two places."""
    return D.ds_top_tracks(silver_rows(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 artist credits with the greatest rounded total streams, with their silver row counts."""
    return D.ds_top_artists(silver_rows(spark, data_dir))


def explicit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per raw explicit value (true, false, NULL), labelled after grouping."""
    return D.ds_explicit_split(silver_rows(spark, data_dir))


def popularity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per popularity band."""
    return D.ds_popularity_split(silver_rows(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean streams and row count per market type."""
    return D.ds_market_comparison(silver_rows(spark, data_dir))


def energy_danceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded danceability, energy and streams of the 20 rows with the most (rounded) streams."""
    return D.ds_energy_danceability(silver_rows(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row: rows, greatest streams, rounded mean streams, distinct countries."""
    return D.ds_summary_stats(silver_rows(spark, data_dir))


def market_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (market type, country) pairs, sorted by market type."""
    return D.ds_market_countries(silver_rows(spark, data_dir))


def chart_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per (artist country, artist credit)."""
    return L.chart_appearances(silver_rows(spark, data_dir))


def total_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline count of silver rows."""
    return D.kpi_total_tracks(silver_rows(spark, data_dir))


def top_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline title of the most-streamed silver row; no row when no streams are known."""
    return D.kpi_top_track(silver_rows(spark, data_dir))


def top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline artist credit with the greatest rounded total streams."""
    return D.kpi_top_artist(silver_rows(spark, data_dir))


def avg_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline mean of silver streams, unrounded."""
    return D.kpi_avg_streams(silver_rows(spark, data_dir))


def top_tracks_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data: the top-20 rows summed by title, after the cut."""
    return D.chart_top_tracks(silver_rows(spark, data_dir))


def top_artists_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data: total streams of the top-10 artist credits."""
    return D.chart_top_artists(silver_rows(spark, data_dir))


def explicit_share_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: explicit rows against all others."""
    return D.chart_explicit_share(silver_rows(spark, data_dir))


def energy_danceability_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter-chart data: rounded danceability and energy of the top-20 rows."""
    return D.chart_energy_danceability(silver_rows(spark, data_dir))


def popularity_share_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: titled rows per popularity band, under an open duration filter."""
    return D.chart_popularity_share(silver_rows(spark, data_dir))


def market_counts_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data: rows with known streams per market type."""
    return D.chart_market_counts(silver_rows(spark, data_dir))


def tracks_by_year_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data: distinct titles per release year."""
    return D.chart_tracks_by_year(silver_rows(spark, data_dir))


def country_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total streams and distinct artist credits per artist country."""
    return D.country_stream_totals(silver_rows(spark, data_dir))


def release_year_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total streams per release year."""
    return D.release_year_streams(silver_rows(spark, data_dir))


def category_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category split of the dashboard, from one pass over silver."""
    return D.category_splits(silver_rows(spark, data_dir))


def danceability_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per danceability class."""
    return D.danceability_split(silver_rows(spark, data_dir))


def energy_danceability_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean streams per cell of tenths of danceability and energy."""
    return D.energy_danceability_grid(silver_rows(spark, data_dir))


def silver_by_song_key(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver with chart rows matched to tracks of the same title and artist, not rank."""
    apply_runtime_conf(spark)
    tracks = L.bronze_tracks(R.raw_tracks(spark, data_dir))
    charts = L.bronze_charts(R.raw_charts(spark, data_dir), extra=("song_title", "artist"))
    return L.silver(charts, tracks, on=L.SONG_KEY, as_of=as_of)


def top_tracks_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every snapshot, its 20 rows with the most streams, numbered by position."""
    return S.top_tracks_per_snapshot(silver_rows(spark, data_dir))


def top_artists_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every snapshot, its 10 artist credits with the greatest rounded total streams."""
    return S.top_artists_per_snapshot(silver_rows(spark, data_dir))


def market_comparison_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean streams and row count per snapshot and market type."""
    return S.market_comparison_per_snapshot(silver_rows(spark, data_dir))


def popularity_split_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per snapshot and popularity band."""
    return S.popularity_split_per_snapshot(silver_rows(spark, data_dir))


def explicit_split_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per snapshot, explicit against all others."""
    return S.explicit_split_per_snapshot(silver_rows(spark, data_dir))


def summary_stats_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per snapshot: rows, greatest and rounded mean streams, countries."""
    return S.summary_stats_per_snapshot(silver_rows(spark, data_dir))


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row with a sketch-based count of distinct countries."""
    return A.approx_summary_stats(silver_rows(spark, data_dir))


def approx_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct titles per release year."""
    return A.approx_titles_by_year(silver_rows(spark, data_dir))


def streams_quantiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of streams per market type."""
    return A.streams_quantiles_by_market(silver_rows(spark, data_dir))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 artist credits by total (unrounded) streams."""
    return A.approx_top_artists(silver_rows(spark, data_dir))


def _charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw chart rows, with the session's adaptive settings applied."""
    apply_runtime_conf(spark)
    return R.raw_charts(spark, data_dir)


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: snapshots on chart, best position, first and last snapshot, total streams."""
    return H.track_chart_runs(_charts(spark, data_dir))


def artist_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist credit: chart rows, snapshots present, best position, total streams."""
    return H.artist_chart_history(_charts(spark, data_dir))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's best position per snapshot against the snapshot before, and the change."""
    return H.rank_movement(_charts(spark, data_dir))


def new_entries_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs charting for the first time in each snapshot."""
    return H.new_entries_per_snapshot(_charts(spark, data_dir))


def landing_report_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: files, rows, first and last landing, largest delay in days."""
    return H.landing_report_per_snapshot(_charts(spark, data_dir))


def duration_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart row labelled long or standard by its duration (ten-minute threshold)."""
    return H.duration_classes(_charts(spark, data_dir))


def dedup_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and resent chart rows collapsed to one, with the earliest landing and the copies."""
    return Q.dedup_chart_rows(_charts(spark, data_dir))


def chart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: missing keys and values, repeats, shared ranks, ranks without a track."""
    return Q.chart_quality_report(_charts(spark, data_dir), R.raw_tracks(spark, data_dir))


def track_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of fault counts for the all-time rows."""
    apply_runtime_conf(spark)
    return Q.track_quality_report(R.raw_tracks(spark, data_dir))


def duplicate_track_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time ranks claimed by more than one row; each multiplies the silver rows it joins."""
    apply_runtime_conf(spark)
    return Q.duplicate_track_ranks(R.raw_tracks(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows silver leaves out, with the reason (computed, not stored)."""
    return Q.silver_rejects(_charts(spark, data_dir), R.raw_tracks(spark, data_dir))


# Jobs that write the layer tables. Each keeps its tables under its own
# prefix, so the jobs can run side by side in one catalog.

def ingest_alltime_tracks(spark: SparkSession, data_dir: str, prefix: str = "cw_ingest") -> DataFrame:
    """Raw all-time rows to bronze tracks behind the schema guard; the stored rows."""
    apply_runtime_conf(spark)
    P.setup_environment(spark, prefix)
    return P.ingest_tracks(spark, R.raw_tracks(spark, data_dir), prefix)


def ingest_chart_positions(spark: SparkSession, data_dir: str, prefix: str = "cw_ingest") -> DataFrame:
    """Raw chart rows to bronze charts laid out by snapshot date; the stored rows."""
    apply_runtime_conf(spark)
    P.setup_environment(spark, prefix)
    return P.ingest_charts(spark, R.raw_charts(spark, data_dir), prefix)


def build_silver(spark: SparkSession, data_dir: str, prefix: str = "cw_layers") -> DataFrame:
    """Both ingests, then silver from the stored bronze tables; the stored silver rows."""
    apply_runtime_conf(spark)
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, data_dir), prefix)
    P.ingest_charts(spark, R.raw_charts(spark, data_dir), prefix)
    return P.build_silver(spark, prefix, AS_OF)


def build_gold_summary(spark: SparkSession, data_dir: str, prefix: str = "cw_layers") -> DataFrame:
    """Silver, then gold from the stored silver table; gold newest snapshot first."""
    build_silver(spark, data_dir, prefix)
    return P.build_gold(spark, prefix)


def refresh_all_layers(spark: SparkSession, data_dir: str, prefix: str = "cw_refresh") -> DataFrame:
    """The whole refresh from raw rows to the stored gold summary."""
    apply_runtime_conf(spark)
    return P.refresh_all_layers(spark, R.raw_tracks(spark, data_dir), R.raw_charts(spark, data_dir),
                                prefix, at=LOAD_TIME, as_of=AS_OF)


def reset_all_layers(spark: SparkSession, data_dir: str, prefix: str = "cw_reset") -> DataFrame:
    """Drop all layers with their rows, create them empty, refill them; row counts per table after each step."""
    apply_runtime_conf(spark)
    T.drop_layers(spark, prefix)
    T.setup(spark, prefix)
    names = [(layer, name, T.table_name(prefix, layer, name)) for layer, name, _, _ in T.LAYER_TABLES]
    emptied = [spark.table(table).count() for _, _, table in names]
    refresh_all_layers(spark, data_dir, prefix)
    rows = [(layer, name, n, spark.table(table).count()) for (layer, name, table), n in zip(names, emptied)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_after_reset bigint, rows_after_refill bigint")


def silver_from_unique_chart_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Silver in which a chart row that was repeated or sent again counts once."""
    apply_runtime_conf(spark)
    charts = Q.dedup_chart_rows(R.raw_charts(spark, data_dir))
    return L.silver(L.bronze_charts(charts), L.bronze_tracks(R.raw_tracks(spark, data_dir)), as_of=as_of).select(*column_names(SILVER))


def artist_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams per individual artist, joint credits split, beside the artist's own credit."""
    return CR.artist_credit_totals(silver_rows(spark, data_dir))


def market_type_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market type per country as written, exact and without regard to case and outer blanks."""
    return CR.market_type_normalized(silver_rows(spark, data_dir))


def build_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song of the all-time ranking or the charts, spelling variants merged."""
    apply_runtime_conf(spark)
    return CA.song_catalog(R.raw_tracks(spark, data_dir), R.raw_charts(spark, data_dir))


def gold_summary_versions(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The gold figures of each snapshot as they stood after each day on which rows of it landed."""
    apply_runtime_conf(spark)
    charts = L.bronze_charts(R.raw_charts(spark, data_dir), extra=("landed_at",))
    tracks = L.bronze_tracks(R.raw_tracks(spark, data_dir))
    return H.gold_versions(L.silver(charts, tracks, as_of=as_of, extra=("landed_at",)))


def build_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 songs with the most streams of each calendar year, made from the periodic charts."""
    apply_runtime_conf(spark)
    return SO.yearly_ranking(R.raw_charts(spark, data_dir))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of a song on the charts, with the gap before each re-entry."""
    apply_runtime_conf(spark)
    return SO.chart_streaks(R.raw_charts(spark, data_dir))


def artist_concurrent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs that each artist had on the charts at once, and when."""
    apply_runtime_conf(spark)
    return SO.concurrent_songs(R.raw_charts(spark, data_dir))


def match_chart_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time track of every charted song, found despite typos and title suffixes."""
    apply_runtime_conf(spark)
    return M.match_songs(R.raw_charts(spark, data_dir), R.raw_tracks(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of artists that joint credits link, over both raw tables."""
    apply_runtime_conf(spark)
    return CR.collaboration_groups(R.raw_tracks(spark, data_dir).select("artist").unionByName(R.raw_charts(spark, data_dir).select("artist")))


def reach_by_snapshot_range(spark: SparkSession, data_dir: str, prefix: str = "cw_reach") -> DataFrame:
    """Rows and approximate distinct titles, artists and countries of every range of snapshots.

    One summary per snapshot is stored in the gold layer, and all ranges are answered from these.
    """
    silver = silver_rows(spark, data_dir)
    T.create_layers(spark, prefix)
    table = T.table_name(prefix, "golden", "snapshot_reach")
    T.create_table(spark, table, SNAPSHOT_REACH)
    T.overwrite_table(A.snapshot_reach(silver), table)
    return A.reach_of_ranges(T.read_table(spark, table, column_names(SNAPSHOT_REACH)))


# Landing time that splits the two loads of the incremental refresh (UTC).
INCREMENTAL_SPLIT = "2026-01-01 00:00:00"


def incremental_snapshot_refresh(spark: SparkSession, data_dir: str,
                                 prefix: str = "cw_incremental") -> DataFrame:
    """Rows landed before the split, then the later ones, rebuilding only touched snapshots."""
    apply_runtime_conf(spark)
    return P.incremental_refresh(spark, R.raw_tracks(spark, data_dir), R.raw_charts(spark, data_dir),
                                 prefix, INCREMENTAL_SPLIT, as_of=AS_OF)


# The snapshot whose bronze partition the single-snapshot load replaces.
PARTITION_SNAPSHOT = "2024-06-01"


def ingest_snapshot_partition(spark: SparkSession, data_dir: str, prefix: str = "cw_partition") -> DataFrame:
    """Replace one snapshot's partition of bronze charts; the stored rows of that snapshot.

    An empty bronze table is first filled with every snapshot, so the run
    shows the other partitions staying as they were.
    """
    apply_runtime_conf(spark)
    P.setup_environment(spark, prefix)
    raw = R.raw_charts(spark, data_dir)
    if spark.table(P.charts_table(prefix)).limit(1).count() == 0:
        P.ingest_charts(spark, raw, prefix)
    return P.ingest_snapshot(spark, raw, prefix, PARTITION_SNAPSHOT, at=LOAD_TIME)


def silver_rejected_rows(spark: SparkSession, data_dir: str, prefix: str = "cw_layers") -> DataFrame:
    """Chart rows silver leaves out, written to the quarantine table beside silver."""
    apply_runtime_conf(spark)
    return P.write_silver_rejects(spark, R.raw_charts(spark, data_dir), R.raw_tracks(spark, data_dir), prefix)


def publish_dashboard_views(spark: SparkSession, data_dir: str, prefix: str = "cw_views") -> DataFrame:
    """Refresh silver, publish the six gold-layer views over it, and count each view's rows."""
    build_silver(spark, data_dir, prefix)
    views = V.publish_views(spark, prefix, P.silver_table(prefix))
    return V.view_row_counts(spark, views)


def _write_quarantine(spark: SparkSession, rejected: DataFrame, prefix: str, name: str) -> None:
    """Replace a quarantine table with the rejected lines."""
    T.create_layers(spark, prefix)
    table = T.table_name(prefix, "bronze", name)
    T.create_table(spark, table, CSV_QUARANTINE)
    T.overwrite_table(rejected, table)


def parse_chart_csv_lines(spark: SparkSession, data_dir: str, prefix: str = "cw_csv") -> DataFrame:
    """Typed rows of the landed chart CSV files; malformed lines go to a quarantine table."""
    apply_runtime_conf(spark)
    rows, rejected = CL.parse_chart_lines(R.csv_lines(spark, data_dir))
    _write_quarantine(spark, rejected, prefix, "charts_csv_quarantine")
    return rows


def parse_alltime_csv_lines(spark: SparkSession, data_dir: str, prefix: str = "cw_csv") -> DataFrame:
    """Typed rows of the landed all-time CSV files; malformed lines go to a quarantine table."""
    apply_runtime_conf(spark)
    rows, rejected = CL.parse_alltime_lines(R.csv_lines(spark, data_dir))
    _write_quarantine(spark, rejected, prefix, "alltime_csv_quarantine")
    return rows


def refresh_from_csv_files(spark: SparkSession, data_dir: str, prefix: str = "cw_csv_refresh") -> DataFrame:
    """The whole refresh from the landed CSV files of both kinds to the stored gold summary."""
    tracks = parse_alltime_csv_lines(spark, data_dir, prefix)
    charts = parse_chart_csv_lines(spark, data_dir, prefix)
    return P.refresh_all_layers(spark, tracks, charts, prefix, at=LOAD_TIME, as_of=AS_OF, replace_columns=True)


def refresh_from_stored_csv(spark: SparkSession, data_dir: str, prefix: str = "cw_csv_files") -> DataFrame:
    """Both raw tables put into storage as header CSV files, then every layer refreshed from these files; the stored silver."""
    apply_runtime_conf(spark)
    tracks, charts = R.raw_tracks(spark, data_dir), R.raw_charts(spark, data_dir)
    files = P.land_csv_files(spark, tracks, charts, prefix)
    return P.refresh_from_files(spark, *files, prefix, tracks.select(*TRACK_DATA_COLUMNS).schema, charts.select(*CHART_DATA_COLUMNS).schema,
                                at=LOAD_TIME, as_of=AS_OF)


def load_single_chart_file(spark: SparkSession, data_dir: str, file_name: str | None = None,
                           snapshot_date: str = "2025-12-31", prefix: str = "cw_single_file") -> DataFrame:
    """One landed chart file, by default the newest, as the whole of bronze charts under a constant snapshot date."""
    apply_runtime_conf(spark)
    lines = CL.chart_lines(R.csv_lines(spark, data_dir))
    chosen = file_name or lines.agg(F.max("file_name")).first()[0]
    rows, rejected = CL.parse_chart_lines(lines.where(F.col("file_name") == F.lit(chosen)))
    P.setup_environment(spark, prefix)
    _write_quarantine(spark, rejected, prefix, "charts_csv_quarantine")
    return P.ingest_charts(spark, rows, prefix, snapshot_date)


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed CSV file, its lines counted by outcome."""
    apply_runtime_conf(spark)
    return CL.file_report(R.csv_lines(spark, data_dir))


# Streaming jobs. Each binds its tables and progress to the source it reads,
# runs until everything landed so far is processed, and returns the table it
# maintains. Run again, it picks up only what landed since.

def stream_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows appended to bronze charts as they land, exactly once across restarts."""
    apply_runtime_conf(spark)
    source = R.table_path(data_dir, R.RAW_CHARTS_TABLE)
    prefix = ST.source_prefix("cw_stream", source)
    ST.run(ST.start_chart_ingest(spark, source, prefix))
    return T.read_table(spark, P.charts_table(prefix), column_names(BRONZE_CHARTS))


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built continuously from arriving chart rows and the stored track table."""
    apply_runtime_conf(spark)
    source = R.table_path(data_dir, R.RAW_CHARTS_TABLE)
    prefix = ST.source_prefix("cw_stream_silver", source)
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, data_dir), prefix)
    ST.run(ST.start_silver(spark, source, prefix, AS_OF))
    return T.read_table(spark, P.silver_table(prefix), column_names(SILVER))


def stream_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold summary kept current while chart rows arrive, late rows included."""
    apply_runtime_conf(spark)
    source = R.table_path(data_dir, R.RAW_CHARTS_TABLE)
    prefix = ST.source_prefix("cw_stream_gold", source)
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, data_dir), prefix)
    ST.run(ST.start_gold(spark, source, prefix, AS_OF))
    return L.gold_sorted(T.read_table(spark, P.gold_table(prefix)))


def stream_song_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song announced once, with its first landed chart row, while chart rows arrive."""
    apply_runtime_conf(spark)
    source = R.table_path(data_dir, R.RAW_CHARTS_TABLE)
    prefix = ST.source_prefix("cw_stream_debuts", source)
    ST.run(ST.start_song_debuts(spark, source, prefix))
    return T.read_table(spark, ST.debuts_table(prefix), column_names(SONG_DEBUTS))


def stream_csv_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed chart CSV lines parsed as a stream into typed rows, with a quarantine."""
    apply_runtime_conf(spark)
    source = R.table_path(data_dir, R.CSV_LINES_TABLE)
    prefix = ST.source_prefix("cw_stream_csv", source)
    ST.run(*ST.start_csv_lines(spark, source, prefix))
    table = ST.parsed_rows_table(prefix)
    columns = [*RAW_CHARTS.fieldNames(), "snapshot_date", "file_name", "line_no"]
    return T.read_table(spark, table, columns)
