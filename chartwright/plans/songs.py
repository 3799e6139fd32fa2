"""Songs over time: unbroken chart runs, yearly rankings, songs charting at once and first appearances.

A song is a title and an artist, compared without white space at either end and
without regard to case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions import exact as X
from chartwright.operators.joins import join_small_side
from chartwright.plans.catalog import SONG_KEY, named_songs
from chartwright.plans.history import ranked_rows
from chartwright.plans.quality import dedup_chart_rows
from chartwright.schemas import SONG_DEBUTS, column_names

YEARLY_PLACES = 50
_ANY_VALUE = ("primary_genre", "bpm", "duration_seconds", "release_year", "artist_country", "explicit",
              "danceability", "energy", "valence", "acousticness")


def chart_streaks(charts: DataFrame) -> DataFrame:
    """Every unbroken run of a song over the snapshots, with the snapshots missed before it.

    A song has at most one row per snapshot when the windows see it, so a song
    that holds a large share of all chart rows is no larger than any other.
    """
    present = named_songs(ranked_rows(charts)).groupBy(*SONG_KEY, "snapshot_date").agg(
        F.max("song_title").alias("song_title"), F.max("artist").alias("artist"), F.min("wrapped_2025_rank").alias("best_rank"))
    calendar = charts.select("snapshot_date").distinct().withColumn("place", F.row_number().over(Window.orderBy("snapshot_date")))   # one row per date
    song = Window.partitionBy(*SONG_KEY)
    # Within a run, a snapshot's place and the song's own count of snapshots grow in step.
    runs = join_small_side(present, calendar, "snapshot_date").withColumn("run", F.col("place") - F.row_number().over(song.orderBy("place")))
    streaks = runs.groupBy(*SONG_KEY, "run").agg(
        F.max("song_title").alias("song_title"), F.max("artist").alias("artist"), F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"), F.count(F.lit(1)).cast("int").alias("snapshots"), F.min("best_rank").cast("int").alias("best_rank"),
        F.min("place").alias("start"), F.max("place").alias("end"))
    in_order = song.orderBy("start")
    return streaks.select(
        F.max("song_title").over(song).alias("song_title"), F.max("artist").over(song).alias("artist"), F.row_number().over(in_order).alias("streak_no"),
        "first_snapshot", "last_snapshot", "snapshots", "best_rank", (F.col("start") - F.lag("end").over(in_order) - 1).cast("int").alias("missed_before"))


def concurrent_songs(charts: DataFrame) -> DataFrame:
    """Per artist as credited: the most different songs on the charts at once, and the first snapshot with that many.

    Rows are reduced to songs per snapshot, then to counts per snapshot, so an
    artist with a large share of all rows sends few of them on.
    """
    artist = SONG_KEY[1]
    songs = named_songs(ranked_rows(charts)).groupBy(*SONG_KEY, "snapshot_date").agg(F.max("artist").alias("artist"))
    held = songs.groupBy(artist, "snapshot_date").agg(F.max("artist").alias("artist"), F.count(F.lit(1)).alias("songs"))
    peak = F.max(F.struct("songs", (-F.unix_date("snapshot_date")).alias("day")))
    return (held.groupBy(artist).agg(F.max("artist").alias("artist"), F.count(F.lit(1)).alias("snapshots"), peak.alias("peak"))
            .select("artist", "snapshots", F.col("peak.songs").alias("most_songs"), F.date_from_unix_date(-F.col("peak.day")).alias("first_reached")))


def yearly_ranking(charts: DataFrame, places: int = YEARLY_PLACES) -> DataFrame:
    """The songs with the most streams in each calendar year, in the columns of a yearly chart file.

    A chart row that was repeated or sent again counts once.
    """
    rows = named_songs(dedup_chart_rows(charts).where(F.col("streams_2025_billions").isNotNull()))
    totals = rows.groupBy(F.year("snapshot_date").alias("chart_year"), *SONG_KEY).agg(
        F.max("song_title").alias("song_title"), F.max("artist").alias("artist"), X.exact_sum("streams_2025_billions", 2).alias("streams_billions"),
        *[F.max(c).alias(c) for c in _ANY_VALUE], F.min("peak_global_chart_position").alias("peak_global_chart_position"), F.max("dataset_part").alias("dataset_part"))
    best_first = Window.partitionBy("chart_year").orderBy(F.col("streams_billions").desc(), "song_title", "artist")
    return (totals.withColumn("yearly_rank", F.row_number().over(best_first)).where(F.col("yearly_rank") <= places)
            .select("chart_year", "yearly_rank", "song_title", "artist", "streams_billions", *_ANY_VALUE, "peak_global_chart_position", "dataset_part"))


def song_keys(rows: DataFrame) -> DataFrame:
    """The rows with a song's comparison keys beside its text as written."""
    keys = named_songs(rows.withColumns({"_as_title": F.col("song_title"), "_as_artist": F.col("artist")}))
    return keys.withColumns({"song_title": F.col("_as_title"), "artist": F.col("_as_artist")}).drop("_as_title", "_as_artist")


def song_debuts(charts: DataFrame) -> DataFrame:
    """For each song its chart row that landed first, with the song's comparison keys.

    Spark finds the least row by sorting. Dealing the rows out by song and file first keeps
    each sort small, also that of a song with very many rows.
    """
    order = ["landed_at", "file_name", "snapshot_date", "wrapped_2025_rank", "song_title", "artist"]
    rows = song_keys(ranked_rows(charts)).select(*SONG_KEY, *order).repartition(*SONG_KEY, "file_name")
    first = rows.groupBy(*SONG_KEY).agg(F.min(F.struct(*order)).alias("first"))
    return first.select(*SONG_KEY, *[f"first.{c}" for c in column_names(SONG_DEBUTS)])
