"""Approximate summaries of silver, for figures that tolerate a stated error.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles the Greenwald-Khanna sketch behind ``percentile_approx``. Both are
fixed-size, mergeable partial aggregates: each task ships one small sketch
per group, however many rows or distinct values the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.functions import exact as X
from chartwright.operators.topk import top_groups
from chartwright.plans import dashboard as D
from chartwright.plans.layers import over_silver_sql
from chartwright.sources.scratch import stored

# Relative standard deviation of the distinct-count sketch; 5% error is five of these.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: positions are off by at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Log2 of the registers in a stored sketch: 0.8% standard error, so 5% is six of these.
REACH_REGISTERS = 14
REACH = ("titles", "artists", "countries")


def approx_summary_stats(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return silver.agg(
        F.count(F.lit(1)).alias("total_canciones"),
        F.max("streams").alias("max_streams"),
        C.round_measure(F.avg("streams")).alias("promedio_streams"),
        F.approx_count_distinct("country", rsd).alias("total_paises"))


def approx_titles_by_year(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return silver.groupBy("release_date").agg(
        F.approx_count_distinct("track_name", rsd).alias("total_tracks"))


def streams_quantiles_by_market(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of streams per market, with the exact count of values."""
    q = F.percentile_approx("streams", [0.5, 0.9], accuracy)
    return (silver.groupBy("market_type")
            .agg(F.count("streams").alias("n_streams"), q.alias("_q"))
            .select("market_type", "n_streams",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_artists(silver: DataFrame, k: int = D.TOP_ARTISTS) -> DataFrame:
    """The k artists with the greatest total streams, unrounded.

    Per-artist sums are cheap to compute exactly: the partial aggregate
    sends one running sum per artist per task, so the exact totals already
    meet any stated error bound and no heavy-hitter sketch is needed.
    """
    return top_groups(silver, ["artist_name"], [X.exact_sum("streams").alias("total_streams")],
                      [F.col("total_streams").desc_nulls_last(), F.col("artist_name").asc_nulls_first()], k)


def snapshot_reach(silver: DataFrame) -> DataFrame:
    """Per snapshot: its number of rows and mergeable sketches of its titles, artists and countries."""
    sketches = zip(("track_name", "artist_name", "country"), REACH)
    return silver.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("total_tracks"),
                                               *[F.hll_sketch_agg(c, REACH_REGISTERS).alias(name) for c, name in sketches])


def reach_of_ranges(summaries: DataFrame) -> DataFrame:
    """Rows and distinct values of every range of snapshots, from the summaries of :func:`snapshot_reach` alone.

    Sketches are first merged over stretches of 1, 2, 4, ... snapshots. Any range is
    then covered by two of these, which may overlap, since a value counts once.
    The windows run over one row per snapshot, which the calendar bounds.
    """
    by_date = Window.orderBy("snapshot_date")
    count = summaries.count()
    rows = summaries.select("snapshot_date", "total_tracks", F.row_number().over(by_date).alias("place"),
                            F.sum("total_tracks").over(by_date).alias("so_far"), F.struct(*REACH).alias("stretch_0"))
    steps = max(count, 1).bit_length() - 1
    for step in range(steps):
        merged = [F.hll_union(F.col(f"stretch_{step}.{c}"), F.lead(f"stretch_{step}.{c}", 2**step).over(by_date)).alias(c) for c in REACH]
        rows = rows.withColumn(f"stretch_{step + 1}", F.struct(*merged))
    rows = stored(rows, "reach")
    stretches = rows.select("place", F.posexplode(F.array(*[f"stretch_{i}" for i in range(steps + 1)])).alias("step", "reach"))
    ends = rows.select(F.col("place").alias("last"), F.col("snapshot_date").alias("to_snapshot"), "so_far")
    ranges = (rows.select("place", F.col("snapshot_date").alias("from_snapshot"), (F.col("so_far") - F.col("total_tracks")).alias("before"),
                          F.explode(F.sequence("place", F.lit(count))).alias("last"))
              .join(ends, "last").withColumn("step", F.length(F.bin(F.col("last") - F.col("place") + 1)) - 1)
              .withColumn("other", F.expr("last - shiftleft(1, step) + 1")))
    first = stretches.select("place", "step", F.col("reach").alias("head"))
    second = stretches.select(F.col("place").alias("other"), "step", F.col("reach").alias("tail"))
    both = ranges.join(first, ["place", "step"]).join(second, ["other", "step"])
    return both.select("from_snapshot", "to_snapshot", (F.col("so_far") - F.col("before")).alias("total_tracks"),
                       *[F.hll_sketch_estimate(F.hll_union(f"head.{c}", f"tail.{c}")).alias(c) for c in REACH])


# DuckDB statement for the exact top artists, which the approximate query also returns.
APPROX_TOP_ARTISTS_SQL = over_silver_sql(f"""
SELECT artist_name, {X.sum_sql("streams")} AS total_streams FROM silver GROUP BY artist_name
ORDER BY total_streams DESC NULLS LAST, artist_name ASC NULLS FIRST LIMIT 10
""")
