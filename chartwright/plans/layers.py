"""The layer transforms: raw rows to bronze, bronze to silver, silver to gold.

Each transform is a pure function of DataFrames; reading and writing tables
lives in :mod:`chartwright.sources.tables` and the jobs in
:mod:`chartwright.plans.pipeline`.

Join key. Chart rows meet track rows on ``track_id``, which both sides take
from their *rank* column cast to text. So chart position n is paired with
all-time position n, whatever the songs are. That is the job's defined
behaviour; :func:`silver` takes other key pairs, e.g. title and artist.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.operators.clean import after, conform, require_keys, typed_null
from chartwright.operators.joins import equi_condition, join_small_side
from chartwright.schemas import BRONZE_CHARTS, BRONZE_TRACKS, GOLD, SILVER, column_names

RANK_KEY = (("track_id", "track_id"),)
SONG_KEY = (("song_title", "track_name"), ("artist", "artist_name"))


def bronze_tracks(raw: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Conform raw all-time rows to the 12 bronze track columns; no row is dropped.

    The rank becomes the text key ``track_id``; the album is unknown and the
    duration is not in the file, so they are a typed NULL and 0.
    """
    return conform(raw, {
        "track_id": ("alltime_rank", "string"),
        "track_name": "song_title",
        "artist_name": "artist",
        "album_name": typed_null("string"),
        "popularity": ("total_streams_billions", "double"),
        "duration_ms": F.lit(0).cast("long"),
        "explicit": ("explicit", "boolean"),
        "release_date": ("release_year", "string"),
        "danceability": ("danceability", "double"),
        "energy": ("energy", "double"),
        "bpm": ("bpm", "int"),
        "ingestion_date": C.stamp(at),
    })


def bronze_charts(raw: DataFrame, snapshot: Column | str | None = None,
                  at: dt.datetime | str | None = None,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Conform raw chart rows to the 6 bronze chart columns; no row is dropped.

    ``snapshot`` is the row's own ``snapshot_date`` column by default; a
    string pins a constant date for a single-file load. ``extra`` carries
    further raw columns through, for joins on other keys.
    """
    if snapshot is None:
        snap = F.col("snapshot_date").cast("date")
    elif isinstance(snapshot, str):
        snap = C.snapshot_literal(snapshot)
    else:
        snap = snapshot
    spec: dict = {
        "track_id": ("wrapped_2025_rank", "string"),
        "rank": ("wrapped_2025_rank", "int"),
        "country": "artist_country",
        "streams": ("streams_2025_billions", "double"),
        "snapshot_date": snap,
        "ingestion_date": C.stamp(at),
    }
    for name in extra:
        spec[name] = name
    return conform(raw, spec)


def silver(charts: DataFrame, tracks: DataFrame, on: Sequence[tuple[str, str]] = RANK_KEY,
           cutoff: str = C.CUTOFF_DATE, as_of: str | dt.date | None = None,
           max_broadcast_bytes: int | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Clean both bronze sides, band streams, join, cut off and classify.

    Rows with a NULL ``track_id`` drop on either side (a non-NULL key also
    rules out an all-NULL row, so no separate empty-row pass is needed).
    ``on`` lists (chart column, track column) pairs. Unmatched rows drop and
    repeated keys multiply, as in any inner join. Only snapshots strictly
    after ``cutoff`` stay; the filter is applied to the chart side before
    the join, where it reaches the scan or prunes partitions. ``extra`` carries
    further chart columns through.
    """
    charts = after(require_keys(charts, ["track_id"]), "snapshot_date", cutoff)
    tracks = require_keys(tracks, ["track_id"])

    chart_keys = [f"_ck{i}" for i in range(len(on))]
    c = charts.select(
        "rank", "country", "streams", "snapshot_date", *extra,
        C.popularity_category("streams").alias("popularity_category"),
        *[F.col(src).alias(dst) for (src, _), dst in zip(on, chart_keys)],
    )
    track_cols = [n for n in column_names(BRONZE_TRACKS) if n != "ingestion_date"]
    track_keys = [dst for _, dst in on]
    t = tracks.select(*dict.fromkeys(track_cols + track_keys))
    cond = equi_condition("c", "t", list(zip(chart_keys, track_keys)))
    joined = join_small_side(c.alias("c"), t.alias("t"), cond, "inner", max_broadcast_bytes)
    return joined.select(
        F.col("c.rank").alias("rank"),
        F.col("c.country").alias("country"),
        F.col("c.streams").alias("streams"),
        F.col("c.snapshot_date").alias("snapshot_date"),
        F.col("c.popularity_category").alias("popularity_category"),
        *[F.col(f"t.{n}").alias(n) for n in track_cols],
        C.days_since(F.col("c.snapshot_date"), as_of).alias("days_since_chart"),
        C.market_type(F.col("c.country")).alias("market_type"),
        C.danceability_class(F.col("t.danceability")).alias("track_duration_type"),
        *[F.col(f"c.{n}").alias(n) for n in extra],
    )


def gold(silver_rows: DataFrame, presummarize: bool = True) -> DataFrame:
    """One row per snapshot: track count, stream extremes and label maxima.

    The three labels are the greatest values in code-point order, not the
    most frequent ones, so 'Media' outranks 'Alta'. The result is not sorted;
    :func:`gold_sorted` orders it newest snapshot first for presentation.

    A maximum over text has no fixed-width buffer, so Spark computes it with
    a sort-based aggregate. With ``presummarize`` the rows are first reduced
    by a hash aggregate to one row per (snapshot, country, market, band),
    and only those few rows are sorted. Streaming callers pass ``False``, as
    a stream allows one aggregation step.
    """
    if presummarize:
        cells = silver_rows.groupBy("snapshot_date", "country", "market_type", "popularity_category").agg(
            F.count("track_id").alias("_n"), F.max("streams").alias("_max"), F.min("streams").alias("_min"))
        return cells.groupBy("snapshot_date").agg(
            F.sum("_n").cast("long").alias("total_tracks_on_chart"),
            F.max("_max").alias("max_daily_streams"),
            F.min("_min").alias("min_daily_streams"),
            F.max("country").alias("primary_country"),
            F.max("market_type").alias("market_segment"),
            F.max("popularity_category").alias("top_popularity_level"),
        ).select(*column_names(GOLD))
    return silver_rows.groupBy("snapshot_date").agg(
        F.count("track_id").alias("total_tracks_on_chart"),
        F.max("streams").alias("max_daily_streams"),
        F.min("streams").alias("min_daily_streams"),
        F.max("country").alias("primary_country"),
        F.max("market_type").alias("market_segment"),
        F.max("popularity_category").alias("top_popularity_level"),
    ).select(*column_names(GOLD))


def gold_sorted(gold_rows: DataFrame) -> DataFrame:
    return gold_rows.select(*column_names(GOLD)).orderBy(F.col("snapshot_date").desc())


def chart_appearances(silver_rows: DataFrame) -> DataFrame:
    """Silver rows per (country, artist), counting the non-NULL join key."""
    return silver_rows.groupBy("country", "artist_name").agg(
        F.count("track_id").alias("appearances_on_charts"))


def silver_columns() -> list[str]:
    return column_names(SILVER)


def bronze_chart_columns() -> list[str]:
    return column_names(BRONZE_CHARTS)


# DuckDB SQL over the raw tables that states what silver holds (as_of 2026-01-10).
# Query modules append their own SELECT to this common table expression.
SILVER_CTE_SQL = """
WITH tracks AS (
    SELECT CAST(alltime_rank AS VARCHAR) AS track_id, song_title AS track_name, artist AS artist_name,
           CAST(NULL AS VARCHAR) AS album_name, total_streams_billions AS popularity,
           CAST(0 AS BIGINT) AS duration_ms, explicit, CAST(release_year AS VARCHAR) AS release_date,
           danceability, energy, bpm
    FROM alltime_tracks WHERE alltime_rank IS NOT NULL
), charts AS (
    SELECT CAST(wrapped_2025_rank AS VARCHAR) AS track_id, wrapped_2025_rank AS rank,
           artist_country AS country, streams_2025_billions AS streams, snapshot_date
    FROM chart_positions WHERE wrapped_2025_rank IS NOT NULL
), silver AS (
    SELECT c.rank, c.country, c.streams, c.snapshot_date,
           CASE WHEN c.streams IS NULL THEN 'Desconocida' WHEN c.streams < 0.8 THEN 'Baja'
                WHEN c.streams < 1.2 THEN 'Media' ELSE 'Alta' END AS popularity_category,
           t.track_id, t.track_name, t.artist_name, t.album_name, t.popularity, t.duration_ms,
           t.explicit, t.release_date, t.danceability, t.energy, t.bpm,
           CAST(date_diff('day', c.snapshot_date, DATE '2026-01-10') AS INTEGER) AS days_since_chart,
           CASE WHEN c.country IN ('USA', 'UK', 'Canada') THEN 'Major Market' ELSE 'Global Market' END
               AS market_type,
           CASE WHEN t.danceability > 0.7 THEN 'High Danceability' ELSE 'Low Danceability' END
               AS track_duration_type
    FROM charts c JOIN tracks t ON c.track_id = t.track_id
    WHERE c.snapshot_date > DATE '2023-01-01'
)
"""


def over_silver_sql(select: str) -> str:
    """A statement that runs ``select`` against the silver common table expression."""
    return SILVER_CTE_SQL + select


SILVER_ROWS_SQL = over_silver_sql("SELECT * FROM silver")

GOLD_SUMMARY_SQL = over_silver_sql("""
SELECT snapshot_date, COUNT(track_id) AS total_tracks_on_chart, MAX(streams) AS max_daily_streams,
       MIN(streams) AS min_daily_streams, MAX(country) AS primary_country,
       MAX(market_type) AS market_segment, MAX(popularity_category) AS top_popularity_level
FROM silver GROUP BY snapshot_date ORDER BY snapshot_date DESC
""")

CHART_APPEARANCES_SQL = over_silver_sql("""
SELECT country, artist_name, COUNT(track_id) AS appearances_on_charts
FROM silver GROUP BY country, artist_name
""")

SILVER_BY_SONG_SQL = SILVER_CTE_SQL.replace(
    "SELECT CAST(wrapped_2025_rank AS VARCHAR) AS track_id, wrapped_2025_rank AS rank,",
    "SELECT CAST(wrapped_2025_rank AS VARCHAR) AS track_id, wrapped_2025_rank AS rank, song_title, artist,",
).replace(
    "FROM charts c JOIN tracks t ON c.track_id = t.track_id",
    "FROM charts c JOIN tracks t ON c.song_title = t.track_name AND c.artist = t.artist_name",
) + "SELECT * FROM silver"
