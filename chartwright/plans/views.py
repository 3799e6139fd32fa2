"""Named dashboard views in the gold layer.

The views are stored SQL over the silver table, so any SQL client of the
catalog reads the same figures as the DataFrame queries in
:mod:`chartwright.plans.dashboard`, evaluated fresh at every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.sources import tables as T

# View name -> SELECT over the silver table, written {silver}.
DASHBOARD_VIEWS = {
    "top_tracks": """
        SELECT track_name, artist_name, ROUND(streams, 2) AS streams_billions FROM {silver}
        ORDER BY streams DESC NULLS LAST, track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST LIMIT 20""",
    "top_artists": """
        SELECT artist_name, COUNT(*) AS apariciones, ROUND(SUM(streams), 2) AS total_streams FROM {silver}
        GROUP BY artist_name ORDER BY total_streams DESC NULLS LAST, artist_name ASC NULLS FIRST LIMIT 10""",
    "explicit_split": """
        SELECT CASE WHEN explicit THEN 'Explicita' ELSE 'No Explicita' END AS tipo, COUNT(*) AS total_canciones
        FROM {silver} GROUP BY explicit""",
    "popularity_split": """
        SELECT popularity_category, COUNT(*) AS total_canciones FROM {silver} GROUP BY popularity_category""",
    "market_comparison": """
        SELECT market_type, ROUND(AVG(streams), 2) AS avg_streams, COUNT(*) AS total_tracks FROM {silver}
        GROUP BY market_type""",
    "energy_danceability": """
        SELECT track_name, artist_name, ROUND(danceability, 2) AS danceability, ROUND(energy, 2) AS energy,
               ROUND(streams, 2) AS streams FROM {silver}
        ORDER BY ROUND(streams, 2) DESC NULLS LAST, track_name ASC NULLS FIRST, artist_name ASC NULLS FIRST,
                 ROUND(danceability, 2) ASC NULLS FIRST, ROUND(energy, 2) ASC NULLS FIRST LIMIT 20""",
}


def view_name(prefix: str, name: str) -> str:
    return T.table_name(prefix, "golden", f"v_{name}")


def publish_views(spark: SparkSession, prefix: str, silver_table: str) -> list[str]:
    """Create or replace the six dashboard views; returns their qualified names."""
    T.create_layers(spark, prefix)
    made = []
    for name, select in DASHBOARD_VIEWS.items():
        full = view_name(prefix, name)
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS {select.format(silver=silver_table)}")
        made.append(full)
    return made


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per view with the number of rows it returns now."""
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows")
              for v in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
