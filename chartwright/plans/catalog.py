"""A catalog of songs over the all-time ranking and the charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.functions import exact as X
from chartwright.plans.credits import stripped
from chartwright.plans.quality import dedup_chart_rows

# The columns that hold a song's comparison form.
SONG_KEY = ("_title", "_artist")


def folded(text: Column) -> Column:
    """Text for comparison without regard to case, so that 'ß', 'ẞ' and 'SS' agree.

    The dotless i is a letter of its own, although its capital is that of i. Its
    replacement stands between the two steps, as Spark would shorten upper(lower(x)).
    """
    return F.upper(F.replace(F.lower(text), F.lit("ı"), F.lit("\uE000")))


def named_songs(rows: DataFrame) -> DataFrame:
    """Rows with a title and an artist, outer blanks removed, and the keys that spelling variants share."""
    named = rows.where(F.col("song_title").isNotNull() & F.col("artist").isNotNull())
    return (named.withColumns({"song_title": stripped(F.col("song_title")), "artist": stripped(F.col("artist"))})
            .withColumns({"_title": folded(F.col("song_title")), "_artist": folded(F.col("artist"))}))


def song_catalog(tracks: DataFrame, charts: DataFrame) -> DataFrame:
    """One row per song found in either table, with its lifetime and chart figures.

    Both tables go through one grouping instead of a join: first per song and
    snapshot, then per song, so a song with very many rows sends few of them on.
    """
    ranked = named_songs(tracks).select(
        *SONG_KEY, "song_title", "artist", F.col("alltime_rank").cast("long").alias("alltime_rank"),
        F.col("total_streams_billions").alias("lifetime"))
    charted = named_songs(dedup_chart_rows(charts)).select(
        *SONG_KEY, "song_title", "artist", "snapshot_date", F.col("wrapped_2025_rank").alias("rank"),
        F.col("streams_2025_billions").alias("streams"))
    cells = (ranked.unionByName(charted, allowMissingColumns=True).groupBy(*SONG_KEY, "snapshot_date").agg(
        F.max("song_title").alias("song_title"), F.max("artist").alias("artist"),
        F.min("alltime_rank").alias("alltime_rank"), F.max("lifetime").alias("lifetime"), F.min("rank").alias("rank"),
        X.finite_part("streams").alias("finite"), X.special_part("streams").alias("special")))
    return cells.groupBy(*SONG_KEY).agg(
        F.max("song_title").alias("song_title"), F.max("artist").alias("artist"),
        F.min("alltime_rank").alias("alltime_rank"), F.max("lifetime").alias("lifetime_streams"),
        F.count("snapshot_date").alias("snapshots"), F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"), F.min("rank").alias("best_rank"),
        X.combine(F.sum("finite"), F.sum("special")).alias("chart_streams")).drop(*SONG_KEY)
