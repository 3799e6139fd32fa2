"""Dashboard figures broken down per snapshot.

Per-snapshot top-k uses a ranking window filtered to the first k rows.
Spark turns that filter into a partial ``WindowGroupLimit`` before the
shuffle, so each task forwards at most k rows per snapshot and a snapshot
holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.functions import exact as X
from chartwright.operators.topk import top_k_per_group
from chartwright.plans import dashboard as D
from chartwright.plans.layers import over_silver_sql


def top_tracks_per_snapshot(silver: DataFrame, k: int = D.TOP_TRACKS) -> DataFrame:
    ranked = top_k_per_group(
        silver.select("snapshot_date", "track_name", "artist_name", "streams"),
        ["snapshot_date"],
        [F.col("streams").desc_nulls_last(), F.col("track_name").asc_nulls_first(),
         F.col("artist_name").asc_nulls_first()],
        k)
    return ranked.select("snapshot_date", F.col("position").cast("int").alias("position"),
                         "track_name", "artist_name",
                         C.round_measure("streams").alias("streams_billions"))


def top_artists_per_snapshot(silver: DataFrame, k: int = D.TOP_ARTISTS) -> DataFrame:
    totals = silver.groupBy("snapshot_date", "artist_name").agg(
        F.count(F.lit(1)).alias("apariciones"),
        X.exact_sum("streams", 2).alias("total_streams"))
    ranked = top_k_per_group(
        totals, ["snapshot_date"],
        [F.col("total_streams").desc_nulls_last(), F.col("artist_name").asc_nulls_first()], k, "_pos")
    return ranked.select("snapshot_date", "artist_name", "apariciones", "total_streams")


def market_comparison_per_snapshot(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date", "market_type").agg(
        C.round_measure(F.avg("streams")).alias("avg_streams"),
        F.count(F.lit(1)).alias("total_tracks"))


def popularity_split_per_snapshot(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date", "popularity_category").agg(
        F.count(F.lit(1)).alias("total_canciones"))


def explicit_split_per_snapshot(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date", C.explicit_label("explicit").alias("tipo")).agg(
        F.count(F.lit(1)).alias("total_canciones"))


def summary_stats_per_snapshot(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date").agg(*D.summary_measures())


TOP_TRACKS_PER_SNAPSHOT_SQL = over_silver_sql("""
SELECT snapshot_date, CAST(position AS INTEGER) AS position, track_name, artist_name, streams_billions FROM (
    SELECT snapshot_date, track_name, artist_name, ROUND(streams, 2) AS streams_billions,
           ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY streams DESC NULLS LAST,
                              track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST) AS position
    FROM silver)
WHERE position <= 20
""")

TOP_ARTISTS_PER_SNAPSHOT_SQL = over_silver_sql(f"""
SELECT snapshot_date, artist_name, apariciones, total_streams FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY total_streams DESC NULLS LAST,
                                 artist_name ASC NULLS FIRST) AS pos
    FROM (SELECT snapshot_date, artist_name, COUNT(*) AS apariciones, {X.sum_sql("streams", 2)} AS total_streams
          FROM silver GROUP BY snapshot_date, artist_name))
WHERE pos <= 10
""")

MARKET_COMPARISON_PER_SNAPSHOT_SQL = over_silver_sql("""
SELECT snapshot_date, market_type, ROUND(AVG(streams), 2) AS avg_streams, COUNT(*) AS total_tracks
FROM silver GROUP BY snapshot_date, market_type
""")

POPULARITY_SPLIT_PER_SNAPSHOT_SQL = over_silver_sql("""
SELECT snapshot_date, popularity_category, COUNT(*) AS total_canciones
FROM silver GROUP BY snapshot_date, popularity_category
""")

EXPLICIT_SPLIT_PER_SNAPSHOT_SQL = over_silver_sql("""
SELECT snapshot_date, CASE WHEN explicit THEN 'Explicita' ELSE 'No Explicita' END AS tipo,
       COUNT(*) AS total_canciones
FROM silver GROUP BY 1, 2
""")

SUMMARY_STATS_PER_SNAPSHOT_SQL = over_silver_sql("""
SELECT snapshot_date, COUNT(*) AS total_canciones, MAX(streams) AS max_streams,
       ROUND(AVG(streams), 2) AS promedio_streams, COUNT(DISTINCT country) AS total_paises
FROM silver GROUP BY snapshot_date
""")
