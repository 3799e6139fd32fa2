"""Chart history over the raw chart rows: runs, artist histories, movement, entries, landing.

These reports read ``chart_positions`` as landed, repeats and resends
included. Songs are (title, artist) pairs compared exactly. Distinct counts
are computed in two grouping steps - first per (key, snapshot), then per
key - so both steps aggregate partially before their shuffle and a hot
artist or song sends one row per task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.functions import exact as X
from chartwright.operators.joins import join_small_side

SONG = ["song_title", "artist"]
# A track runs long above this many seconds (ten minutes).
LONG_TRACK_SECONDS = 600


def _stream_parts() -> list:
    """Partial stream sums for the first grouping step: exact decimal part and special part."""
    return [X.finite_part("streams_2025_billions").alias("_finite"),
            X.special_part("streams_2025_billions").alias("_special")]


def _streams_total():
    """The exact stream total from partial sums of the first step."""
    return X.combine(F.sum("_finite"), F.sum("_special"))


def gold_versions(silver: DataFrame) -> DataFrame:
    """Per snapshot and UTC day on which rows of it landed: its gold figures over all rows landed so far.

    ``silver`` carries the landing time as ``landed_at``. Rows are summed up per
    day first, so the running figures read one row per snapshot and day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    days = silver.groupBy("snapshot_date", day.alias("landed_on")).agg(
        F.count("track_id").alias("n"), F.max("streams").alias("most"), F.min("streams").alias("least"), F.max("country").alias("country"),
        F.max("market_type").alias("market"), F.max("popularity_category").alias("band"))
    so_far = Window.partitionBy("snapshot_date").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "snapshot_date", "landed_on", F.sum("n").over(so_far).alias("total_tracks_on_chart"),
        F.max("most").over(so_far).alias("max_daily_streams"), F.min("least").over(so_far).alias("min_daily_streams"),
        F.max("country").over(so_far).alias("primary_country"), F.max("market").over(so_far).alias("market_segment"),
        F.max("band").over(so_far).alias("top_popularity_level"))


def ranked_rows(charts: DataFrame) -> DataFrame:
    return charts.where(F.col("wrapped_2025_rank").isNotNull())


def track_chart_runs(charts: DataFrame) -> DataFrame:
    """Per song: snapshots on chart, best position, first and last snapshot, total streams."""
    per_snapshot = ranked_rows(charts).groupBy(*SONG, "snapshot_date").agg(
        F.min("wrapped_2025_rank").alias("best"), *_stream_parts())
    return per_snapshot.groupBy(*SONG).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("best").alias("best_rank"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        _streams_total().alias("total_streams"))


def artist_chart_history(charts: DataFrame) -> DataFrame:
    """Per artist credit: chart rows, snapshots present, best position, total streams."""
    per_snapshot = ranked_rows(charts).groupBy("artist", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("wrapped_2025_rank").alias("best"),
        *_stream_parts())
    return per_snapshot.groupBy("artist").agg(
        F.sum("rows").alias("chart_rows"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("best").alias("best_rank"),
        _streams_total().alias("total_streams"))


def snapshot_sequence(charts: DataFrame) -> DataFrame:
    """Each snapshot date with the one before it.

    The window runs over distinct dates only, which the calendar bounds (one
    per day at most), so its single partition stays small at any data size.
    """
    dates = charts.select("snapshot_date").distinct()
    return dates.withColumn("prev_snapshot", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))


def rank_movement(charts: DataFrame) -> DataFrame:
    """Best position of every song in every snapshot, against the snapshot before."""
    songs = ranked_rows(charts).where(F.col("song_title").isNotNull() & F.col("artist").isNotNull())
    best = songs.groupBy("snapshot_date", *SONG).agg(F.min("wrapped_2025_rank").alias("best_rank"))
    best = join_small_side(best, snapshot_sequence(charts), "snapshot_date")
    w = Window.partitionBy(*SONG).orderBy("snapshot_date")
    prev = (best.withColumn("_prev_date", F.lag("snapshot_date").over(w))
                .withColumn("_prev_rank", F.lag("best_rank").over(w)))
    prev_rank = F.when(F.col("_prev_date") == F.col("prev_snapshot"), F.col("_prev_rank"))
    return prev.select(
        "snapshot_date", *SONG, "best_rank",
        prev_rank.cast("int").alias("prev_best_rank"),
        (prev_rank - F.col("best_rank")).cast("int").alias("movement"))


def new_entries_per_snapshot(charts: DataFrame) -> DataFrame:
    """Songs charting for the first time in each snapshot; 0 where none did."""
    songs = ranked_rows(charts).where(F.col("song_title").isNotNull() & F.col("artist").isNotNull())
    firsts = (songs.groupBy(*SONG).agg(F.min("snapshot_date").alias("snapshot_date"))
              .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_entries")))
    dates = charts.select("snapshot_date").distinct()
    return (dates.join(firsts, "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("new_entries", F.lit(0)).cast("long").alias("new_entries")))


def landing_report_per_snapshot(charts: DataFrame) -> DataFrame:
    """Per snapshot: files, rows, first and last landing, and the largest delay in days.

    The delay counts whole days from the snapshot to the UTC date of the
    last landing, whatever the session time zone is.
    """
    per_file = charts.groupBy("snapshot_date", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    per_snapshot = per_file.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("chart_rows"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"))
    return per_snapshot.withColumn(
        "max_delay_days", F.datediff(C.utc_date("last_landed"), F.col("snapshot_date")).cast("int"))


def duration_classes(charts: DataFrame, threshold_seconds: float = LONG_TRACK_SECONDS) -> DataFrame:
    """Every chart row labelled long or standard by its duration in seconds."""
    return charts.select(
        "snapshot_date", "wrapped_2025_rank", *SONG, "duration_seconds",
        C.duration_class("duration_seconds", threshold_seconds).alias("duration_class"))


_RANKED = "SELECT * FROM chart_positions WHERE wrapped_2025_rank IS NOT NULL"

TRACK_CHART_RUNS_SQL = f"""
SELECT song_title, artist, COUNT(DISTINCT snapshot_date) AS snapshots, MIN(wrapped_2025_rank) AS best_rank,
       MIN(snapshot_date) AS first_snapshot, MAX(snapshot_date) AS last_snapshot,
       {X.sum_sql("streams_2025_billions")} AS total_streams
FROM ({_RANKED}) GROUP BY song_title, artist
"""

ARTIST_CHART_HISTORY_SQL = f"""
SELECT artist, COUNT(*) AS chart_rows, COUNT(DISTINCT snapshot_date) AS snapshots,
       MIN(wrapped_2025_rank) AS best_rank, {X.sum_sql("streams_2025_billions")} AS total_streams
FROM ({_RANKED}) GROUP BY artist
"""

RANK_MOVEMENT_SQL = f"""
WITH snaps AS (
    SELECT snapshot_date, LAG(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_snapshot
    FROM (SELECT DISTINCT snapshot_date FROM chart_positions)
), best AS (
    SELECT snapshot_date, song_title, artist, MIN(wrapped_2025_rank) AS best_rank
    FROM ({_RANKED}) WHERE song_title IS NOT NULL AND artist IS NOT NULL
    GROUP BY snapshot_date, song_title, artist
)
SELECT b.snapshot_date, b.song_title, b.artist, b.best_rank, p.best_rank AS prev_best_rank,
       CAST(p.best_rank - b.best_rank AS INTEGER) AS movement
FROM best b JOIN snaps s ON b.snapshot_date = s.snapshot_date
LEFT JOIN best p ON p.song_title = b.song_title AND p.artist = b.artist AND p.snapshot_date = s.prev_snapshot
"""

NEW_ENTRIES_SQL = f"""
WITH firsts AS (
    SELECT MIN(snapshot_date) AS snapshot_date FROM ({_RANKED})
    WHERE song_title IS NOT NULL AND artist IS NOT NULL GROUP BY song_title, artist
)
SELECT d.snapshot_date, CAST(COUNT(f.snapshot_date) AS BIGINT) AS new_entries
FROM (SELECT DISTINCT snapshot_date FROM chart_positions) d
LEFT JOIN firsts f ON f.snapshot_date = d.snapshot_date
GROUP BY d.snapshot_date
"""

LANDING_REPORT_SQL = """
SELECT snapshot_date, COUNT(DISTINCT file_name) AS files, COUNT(*) AS chart_rows,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed,
       CAST(date_diff('day', snapshot_date, CAST(timezone('UTC', MAX(landed_at)) AS DATE)) AS INTEGER)
           AS max_delay_days
FROM chart_positions GROUP BY snapshot_date
"""

DURATION_CLASSES_SQL = f"""
SELECT snapshot_date, wrapped_2025_rank, song_title, artist, duration_seconds,
       CASE WHEN duration_seconds IS NULL THEN NULL
            WHEN duration_seconds > {LONG_TRACK_SECONDS} THEN 'Long Track' ELSE 'Standard Track' END AS duration_class
FROM chart_positions
"""
