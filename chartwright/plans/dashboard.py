"""Dashboard datasets and widget queries over silver.

Each function takes the silver rows and returns a small result. Top-k
queries break ties on the remaining output columns so their output is
deterministic; Spark plans ``orderBy().limit()`` as a single
``TakeOrderedAndProject`` that keeps only k rows per task before the merge.
Every grouped measure is a built-in aggregate with a partial (map-side)
phase, so a hot artist or country costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.functions import exact as X
from chartwright.operators.topk import top_k
from chartwright.plans.layers import over_silver_sql

TOP_TRACKS = 20
TOP_ARTISTS = 10


def ds_all_rows(silver: DataFrame) -> DataFrame:
    """Every silver row, all 19 columns; the base of most widgets."""
    return silver.select("*")


def ds_top_tracks(silver: DataFrame, k: int = TOP_TRACKS) -> DataFrame:
    """The k rows with the most streams (unrounded sort), streams shown rounded."""
    order = [F.col("streams").desc_nulls_last(), F.col("track_name").asc_nulls_first(),
             F.col("artist_name").asc_nulls_first()]
    return (top_k(silver, order, k)
            .select("track_name", "artist_name", C.round_measure("streams").alias("streams_billions")))


def artist_totals(silver: DataFrame) -> DataFrame:
    """Rows and rounded total streams per artist credit, written exactly."""
    return silver.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("apariciones"),
        X.exact_sum("streams", 2).alias("total_streams"))


def ds_top_artists(silver: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """The k artists with the greatest rounded total streams; a joint credit is its own artist."""
    return top_k(artist_totals(silver),
                 [F.col("total_streams").desc_nulls_last(), F.col("artist_name").asc_nulls_first()], k)


def ds_explicit_split(silver: DataFrame) -> DataFrame:
    """Rows per raw explicit value, labelled after grouping, so NULL and false stay apart."""
    return (silver.groupBy("explicit").agg(F.count(F.lit(1)).alias("total_canciones"))
            .select(C.explicit_label("explicit").alias("tipo"), "total_canciones"))


def ds_popularity_split(silver: DataFrame) -> DataFrame:
    return silver.groupBy("popularity_category").agg(F.count(F.lit(1)).alias("total_canciones"))


def ds_market_comparison(silver: DataFrame) -> DataFrame:
    return silver.groupBy("market_type").agg(
        C.round_measure(F.avg("streams")).alias("avg_streams"),
        F.count(F.lit(1)).alias("total_tracks"))


def ds_energy_danceability(silver: DataFrame, k: int = TOP_TRACKS) -> DataFrame:
    """Audio features of the top k rows, sorted by the *rounded* streams."""
    rounded = silver.select(
        "track_name", "artist_name",
        C.round_measure("danceability").alias("danceability"),
        C.round_measure("energy").alias("energy"),
        C.round_measure("streams").alias("streams"))
    order = [F.col("streams").desc_nulls_last(), F.col("track_name").asc_nulls_first(),
             F.col("artist_name").asc_nulls_first(), F.col("danceability").asc_nulls_first(),
             F.col("energy").asc_nulls_first()]
    return top_k(rounded, order, k)


def summary_measures() -> list:
    return [
        F.count(F.lit(1)).alias("total_canciones"),
        F.max("streams").alias("max_streams"),
        C.round_measure(F.avg("streams")).alias("promedio_streams"),
        F.count_distinct("country").alias("total_paises"),
    ]


def ds_summary_stats(silver: DataFrame) -> DataFrame:
    """One headline row; on empty silver it is (0, NULL, NULL, 0)."""
    return silver.agg(*summary_measures())


def ds_market_countries(silver: DataFrame) -> DataFrame:
    """Distinct (market, country) pairs sorted by market, then country."""
    return (silver.select("market_type", "country").distinct()
            .orderBy(F.col("market_type").asc_nulls_first(), F.col("country").asc_nulls_first()))


# Widget queries: what each chart or counter of the dashboard shows.

def kpi_total_tracks(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("total_tracks"))


def kpi_top_track(silver: DataFrame) -> DataFrame:
    """Title of a row with the greatest streams; no row when no streams are known."""
    order = [F.col("streams").desc(), F.col("track_name").asc_nulls_first()]
    return top_k(silver.where(F.col("streams").isNotNull()), order, 1).select("track_name")


def kpi_top_artist(silver: DataFrame) -> DataFrame:
    return ds_top_artists(silver, 1).select("artist_name")


def kpi_avg_streams(silver: DataFrame) -> DataFrame:
    return silver.agg(X.exact_mean("streams").alias("avg_streams"))


def summarize(df: DataFrame, dims: list[str], measures: list, filters: list | None = None,
              disaggregated: bool = False) -> DataFrame:
    """Re-aggregate a dataset as a chart does: plain fields are keys, the rest measures.

    With ``disaggregated`` set the chart plots rows as they are, so this only
    filters and projects.
    """
    for cond in filters or []:
        df = df.where(cond)
    if disaggregated:
        return df.select(*dims, *measures)
    return df.groupBy(*dims).agg(*measures)


def chart_top_tracks(silver: DataFrame) -> DataFrame:
    """The top-20 rows summed by title; equal titles merge after the cut."""
    return summarize(ds_top_tracks(silver), ["track_name"],
                     [X.exact_sum("streams_billions").alias("streams_billions")])


def chart_top_artists(silver: DataFrame) -> DataFrame:
    return summarize(ds_top_artists(silver), ["artist_name"],
                     [X.exact_sum("total_streams").alias("total_streams")])


def chart_explicit_share(silver: DataFrame) -> DataFrame:
    """Explicit rows against all others, NULL and false merged."""
    return summarize(silver.select(C.explicit_label("explicit").alias("tipo")), ["tipo"],
                     [F.count(F.lit(1)).alias("total_canciones")])


def chart_energy_danceability(silver: DataFrame) -> DataFrame:
    return summarize(ds_energy_danceability(silver), ["danceability", "energy"], [],
                     disaggregated=True)


def chart_popularity_share(silver: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Titled rows per band under an open, inclusive range filter on ``duration_ms``."""
    return summarize(silver, ["popularity_category"],
                     [F.count("track_name").alias("total_tracks")],
                     filters=[C.in_range("duration_ms", lo, hi)])


def chart_market_counts(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["market_type"], [F.count("streams").alias("total_tracks")])


def chart_tracks_by_year(silver: DataFrame) -> DataFrame:
    return summarize(silver, ["release_date"], [F.count_distinct("track_name").alias("total_tracks")])


# Further breakdowns of silver.

def country_stream_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("tracks"),
        X.exact_sum("streams").alias("total_streams"),
        F.count_distinct("artist_name").alias("artists"))


def release_year_streams(silver: DataFrame) -> DataFrame:
    return silver.groupBy("release_date").agg(
        F.count(F.lit(1)).alias("tracks"), X.exact_sum("streams").alias("total_streams"))


# The silver columns whose values the dashboard splits rows by.
SPLITS = ("explicit", "popularity_category", "market_type", "track_duration_type", "country")


def category_splits(silver: DataFrame, columns: Sequence[str] = SPLITS) -> DataFrame:
    """Rows, mean and greatest streams per value of each category column, all from one pass over silver.

    Each row counts once in every split. Partial aggregation leaves one row per
    task and value, so the copies that grouping sets make never reach the shuffle.
    """
    rows = silver.select(*[F.col(c).cast("string").alias(c) for c in columns], "streams")
    splits = rows.groupingSets([[c] for c in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("split"), F.count(F.lit(1)).alias("tracks"),
        X.exact_mean("streams").alias("avg_streams"), F.max("streams").alias("max_streams"))
    return splits.select("split", F.coalesce(*columns).alias("category"), "tracks", "avg_streams", "max_streams")


def danceability_split(silver: DataFrame) -> DataFrame:
    return silver.groupBy("track_duration_type").agg(F.count(F.lit(1)).alias("tracks"))


def tenth_bin(value: str) -> F.Column:
    """Largest multiple of 0.1 not above the value taken at two decimals; 1.0 falls in 0.9."""
    cents = F.round(F.col(value) * 100)
    return (F.least(F.floor(cents / 10), F.lit(9)) / 10.0).cast("double")


def energy_danceability_grid(silver: DataFrame) -> DataFrame:
    """Counts and mean streams per cell of tenths of danceability and energy."""
    return (silver.where(F.col("danceability").isNotNull() & F.col("energy").isNotNull())
            .groupBy(tenth_bin("danceability").alias("dance_bin"), tenth_bin("energy").alias("energy_bin"))
            .agg(F.count(F.lit(1)).alias("tracks"), X.exact_mean("streams").alias("avg_streams")))


# DuckDB statements that state what each query returns, used as tests of it.

ALL_ROWS_SQL = over_silver_sql("SELECT * FROM silver")

TOP_TRACKS_SQL = over_silver_sql("""
SELECT track_name, artist_name, ROUND(streams, 2) AS streams_billions FROM silver
ORDER BY streams DESC NULLS LAST, track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST LIMIT 20
""")

_ARTIST_TOTALS = f"""
SELECT artist_name, COUNT(*) AS apariciones, {X.sum_sql("streams", 2)} AS total_streams
FROM silver GROUP BY artist_name
ORDER BY total_streams DESC NULLS LAST, artist_name ASC NULLS FIRST
"""

TOP_ARTISTS_SQL = over_silver_sql(_ARTIST_TOTALS + " LIMIT 10")

EXPLICIT_SPLIT_SQL = over_silver_sql("""
SELECT CASE WHEN explicit THEN 'Explicita' ELSE 'No Explicita' END AS tipo, COUNT(*) AS total_canciones
FROM silver GROUP BY explicit
""")

POPULARITY_SPLIT_SQL = over_silver_sql("""
SELECT popularity_category, COUNT(*) AS total_canciones FROM silver GROUP BY popularity_category
""")

MARKET_COMPARISON_SQL = over_silver_sql("""
SELECT market_type, ROUND(AVG(streams), 2) AS avg_streams, COUNT(*) AS total_tracks
FROM silver GROUP BY market_type
""")

_ENERGY_DANCEABILITY = """
SELECT * FROM (
    SELECT track_name, artist_name, ROUND(danceability, 2) AS danceability, ROUND(energy, 2) AS energy,
           ROUND(streams, 2) AS streams
    FROM silver)
ORDER BY streams DESC NULLS LAST, track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST,
         danceability ASC NULLS FIRST, energy ASC NULLS FIRST
LIMIT 20
"""

ENERGY_DANCEABILITY_SQL = over_silver_sql(_ENERGY_DANCEABILITY)

SUMMARY_STATS_SQL = over_silver_sql("""
SELECT COUNT(*) AS total_canciones, MAX(streams) AS max_streams, ROUND(AVG(streams), 2) AS promedio_streams,
       COUNT(DISTINCT country) AS total_paises
FROM silver
""")

MARKET_COUNTRIES_SQL = over_silver_sql("""
SELECT DISTINCT market_type, country FROM silver ORDER BY market_type ASC NULLS FIRST, country ASC NULLS FIRST
""")

TOTAL_TRACKS_SQL = over_silver_sql("SELECT COUNT(*) AS total_tracks FROM silver")

TOP_TRACK_SQL = over_silver_sql("""
SELECT track_name FROM silver WHERE streams IS NOT NULL
ORDER BY streams DESC, track_name ASC NULLS FIRST LIMIT 1
""")

TOP_ARTIST_SQL = over_silver_sql(f"SELECT artist_name FROM ({_ARTIST_TOTALS} LIMIT 1)")

AVG_STREAMS_SQL = over_silver_sql(f"SELECT {X.mean_sql('streams')} AS avg_streams FROM silver")

CHART_TOP_TRACKS_SQL = over_silver_sql(f"""
SELECT track_name, {X.sum_sql("streams_billions")} AS streams_billions FROM (
    SELECT track_name, artist_name, ROUND(streams, 2) AS streams_billions FROM silver
    ORDER BY streams DESC NULLS LAST, track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST LIMIT 20)
GROUP BY track_name
""")

CHART_TOP_ARTISTS_SQL = over_silver_sql(f"""
SELECT artist_name, {X.sum_sql("total_streams")} AS total_streams FROM ({_ARTIST_TOTALS} LIMIT 10)
GROUP BY artist_name
""")

CHART_EXPLICIT_SHARE_SQL = over_silver_sql("""
SELECT CASE WHEN explicit THEN 'Explicita' ELSE 'No Explicita' END AS tipo, COUNT(*) AS total_canciones
FROM silver GROUP BY 1
""")

CHART_ENERGY_DANCEABILITY_SQL = over_silver_sql(
    f"SELECT danceability, energy FROM ({_ENERGY_DANCEABILITY})")

CHART_POPULARITY_SHARE_SQL = over_silver_sql("""
SELECT popularity_category, COUNT(track_name) AS total_tracks FROM silver GROUP BY popularity_category
""")

CHART_MARKET_COUNTS_SQL = over_silver_sql("""
SELECT market_type, COUNT(streams) AS total_tracks FROM silver GROUP BY market_type
""")

CHART_TRACKS_BY_YEAR_SQL = over_silver_sql("""
SELECT release_date, COUNT(DISTINCT track_name) AS total_tracks FROM silver GROUP BY release_date
""")

COUNTRY_STREAM_TOTALS_SQL = over_silver_sql(f"""
SELECT country, COUNT(*) AS tracks, {X.sum_sql("streams")} AS total_streams, COUNT(DISTINCT artist_name) AS artists
FROM silver GROUP BY country
""")

RELEASE_YEAR_STREAMS_SQL = over_silver_sql(f"""
SELECT release_date, COUNT(*) AS tracks, {X.sum_sql("streams")} AS total_streams FROM silver GROUP BY release_date
""")

CATEGORY_SPLITS_SQL = over_silver_sql(" UNION ALL ".join(f"""
SELECT '{c}' AS split, CAST({c} AS VARCHAR) AS category, COUNT(*) AS tracks, {X.mean_sql("streams")} AS avg_streams, MAX(streams) AS max_streams
FROM silver GROUP BY {c}""" for c in SPLITS))

DANCEABILITY_SPLIT_SQL = over_silver_sql("""
SELECT track_duration_type, COUNT(*) AS tracks FROM silver GROUP BY track_duration_type
""")

ENERGY_DANCEABILITY_GRID_SQL = over_silver_sql(f"""
SELECT CAST(LEAST(FLOOR(ROUND(danceability * 100) / 10), 9) / 10.0 AS DOUBLE) AS dance_bin,
       CAST(LEAST(FLOOR(ROUND(energy * 100) / 10), 9) / 10.0 AS DOUBLE) AS energy_bin,
       COUNT(*) AS tracks, {X.mean_sql("streams")} AS avg_streams
FROM silver WHERE danceability IS NOT NULL AND energy IS NOT NULL
GROUP BY 1, 2
""")
