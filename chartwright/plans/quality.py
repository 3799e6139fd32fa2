"""Data-quality reports and quarantines for the raw inputs.

Repeated rows are found by grouping on every data column, which Spark does
with a partial aggregation before the shuffle, except where whole rows are
kept (:func:`dedup_chart_rows`). Rank lookups against the track table use a
distinct list of track ranks, broadcast only when measured to fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions import classify as C
from chartwright.operators.clean import all_null
from chartwright.operators.joins import join_small_side, measure
from chartwright.schemas import CHART_DATA_COLUMNS, TRACK_DATA_COLUMNS

CHART_ROW_IDENTITY = [*CHART_DATA_COLUMNS, "snapshot_date"]
# Whole chart rows that one task compares, so that its memory does not grow with the table.
ROWS_PER_TASK = 500_000
REJECT_REASONS = ("null_key", "no_track", "cutoff")


def _count_if(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0))), F.lit(0)).cast("long")


def track_ranks(tracks: DataFrame) -> DataFrame:
    """Distinct non-NULL all-time ranks: the keys a chart row can match."""
    return (tracks.where(F.col("alltime_rank").isNotNull())
            .select(F.col("alltime_rank").cast("long").alias("_track_rank")).distinct())


def with_track_match(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Chart rows with ``_has_track``: whether some track row holds their rank."""
    ranks = track_ranks(tracks).withColumn("_has_track", F.lit(True))
    joined = join_small_side(charts, ranks,
                             F.col("wrapped_2025_rank").cast("long") == F.col("_track_rank"), "left")
    return joined.drop("_track_rank").withColumn("_has_track", F.coalesce("_has_track", F.lit(False)))


def _deal_out(charts: DataFrame, rows_per_task: int) -> DataFrame:
    """Chart rows with all copies of a row in one partition: the session's number of partitions, or more for a large table."""
    keys = ["snapshot_date", "wrapped_2025_rank", "song_title", "artist"]
    n_rows, _ = measure(charts.select("snapshot_date"))
    n = -(-n_rows // rows_per_task)
    if n > int(charts.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return charts.repartition(n, *keys)
    return charts.repartition(*keys)


def dedup_chart_rows(charts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per set of copies (equal data columns and snapshot), earliest landed copy kept.

    The earliest copy is the least (landed_at, file_name) pair; ``copies``
    counts the rows in the set, so the copies add up to the input rows. A
    minimum over a pair holding text has no fixed-width buffer, so Spark
    aggregates by sorting. Few rows have copies, so the rows are dealt out
    first and sorted once, in partitions of about ``rows_per_task`` rows at
    most, instead of before and after the shuffle.
    """
    charts = _deal_out(charts, rows_per_task)
    first = F.min(F.struct("landed_at", "file_name"))
    return (charts.groupBy(*CHART_ROW_IDENTITY)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(*CHART_ROW_IDENTITY, "_first.file_name", "_first.landed_at", "copies"))


def chart_quality_report(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per snapshot: rows, missing ranks and streams, repeats, shared ranks, ranks without a track.

    Three grouping steps, each smaller than the last: distinct data rows
    with their copy counts, then (snapshot, rank) cells, then snapshots. The
    track lookup runs on the (snapshot, rank) cells, not on every row.
    """
    rank = F.col("wrapped_2025_rank")
    distinct_rows = charts.groupBy(*CHART_ROW_IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    cells = distinct_rows.groupBy("snapshot_date", "wrapped_2025_rank").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("holders"),
        _count_if(F.col("streams_2025_billions").isNull()).alias("null_streams"))
    cells = with_track_match(cells, tracks)
    return cells.groupBy("snapshot_date").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum(F.when(rank.isNull(), F.col("rows")).otherwise(0)).cast("long").alias("null_rank_rows"),
        F.sum("null_streams").cast("long").alias("null_stream_rows"),
        (F.sum("rows") - F.sum("holders")).cast("long").alias("repeated_rows"),
        F.count(F.when(rank.isNotNull() & (F.col("holders") >= 2), F.lit(1))).alias("shared_ranks"),
        F.sum(F.when(rank.isNotNull() & ~F.col("_has_track"), F.col("rows")).otherwise(0))
        .cast("long").alias("unmatched_rows"))


def track_quality_report(tracks: DataFrame) -> DataFrame:
    """One row of fault counts over the all-time rows; all zero on empty input."""
    cols = list(TRACK_DATA_COLUMNS)
    rank = F.col("alltime_rank")
    distinct_rows = tracks.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_rank = distinct_rows.groupBy("alltime_rank").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("holders"),
        _count_if(all_null(cols)).alias("empty"))
    zero = F.lit(0).cast("long")
    return per_rank.agg(
        F.coalesce(F.sum("rows"), zero).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(rank.isNull(), F.col("rows")).otherwise(0)), zero).cast("long")
        .alias("null_rank_rows"),
        F.coalesce(F.sum("empty"), zero).cast("long").alias("empty_rows"),
        F.coalesce(F.sum("rows") - F.sum("holders"), zero).cast("long").alias("repeated_rows"),
        F.count(F.when(rank.isNotNull() & (F.col("holders") >= 2), F.lit(1))).alias("shared_ranks"))


def duplicate_track_ranks(tracks: DataFrame) -> DataFrame:
    """All-time ranks claimed by more than one row; each multiplies the silver rows it joins."""
    return (tracks.where(F.col("alltime_rank").isNotNull())
            .groupBy("alltime_rank").agg(F.count(F.lit(1)).alias("track_rows"),
                                          F.count_distinct("song_title").alias("distinct_titles"))
            .where(F.col("track_rows") >= 2)
            .select(F.col("alltime_rank").cast("string").alias("track_id"), "track_rows", "distinct_titles"))


def silver_rejects(charts: DataFrame, tracks: DataFrame, cutoff: str = C.CUTOFF_DATE) -> DataFrame:
    """Every chart row that yields no silver row, with the first reason that applies."""
    matched = with_track_match(
        charts.select("wrapped_2025_rank", "snapshot_date", "file_name", "landed_at"), tracks)
    reason = (F.when(F.col("wrapped_2025_rank").isNull(), F.lit(REJECT_REASONS[0]))
              .when(~F.col("_has_track"), F.lit(REJECT_REASONS[1]))
              .when(~(F.col("snapshot_date") > F.to_date(F.lit(cutoff))) | F.col("snapshot_date").isNull(),
                    F.lit(REJECT_REASONS[2])))
    return (matched.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("wrapped_2025_rank", "snapshot_date", "file_name", "landed_at", "reason"))


_IDENTITY = ", ".join(CHART_ROW_IDENTITY)

DEDUP_CHART_ROWS_SQL = f"""
SELECT {_IDENTITY}, arg_min(file_name, (landed_at, file_name)) AS file_name,
       MIN(landed_at) AS landed_at, COUNT(*) AS copies
FROM chart_positions GROUP BY ALL
"""

CHART_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {_IDENTITY}, COUNT(*) AS copies FROM chart_positions GROUP BY ALL),
ranks AS (SELECT DISTINCT alltime_rank FROM alltime_tracks WHERE alltime_rank IS NOT NULL),
per AS (
    SELECT snapshot_date, SUM(copies) AS total_rows,
           SUM(CASE WHEN wrapped_2025_rank IS NULL THEN copies ELSE 0 END) AS null_rank_rows,
           SUM(CASE WHEN streams_2025_billions IS NULL THEN copies ELSE 0 END) AS null_stream_rows,
           SUM(copies) - COUNT(*) AS repeated_rows,
           SUM(CASE WHEN wrapped_2025_rank IS NOT NULL AND wrapped_2025_rank NOT IN (SELECT alltime_rank FROM ranks)
                    THEN copies ELSE 0 END) AS unmatched_rows
    FROM d GROUP BY snapshot_date
), shared AS (
    SELECT snapshot_date, COUNT(*) AS shared_ranks FROM (
        SELECT snapshot_date, wrapped_2025_rank FROM d WHERE wrapped_2025_rank IS NOT NULL
        GROUP BY ALL HAVING COUNT(*) >= 2)
    GROUP BY snapshot_date
)
SELECT per.snapshot_date, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_rank_rows AS BIGINT) AS null_rank_rows,
       CAST(null_stream_rows AS BIGINT) AS null_stream_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(COALESCE(shared_ranks, 0) AS BIGINT) AS shared_ranks, CAST(unmatched_rows AS BIGINT) AS unmatched_rows
FROM per LEFT JOIN shared ON per.snapshot_date = shared.snapshot_date
"""

_TRACK_COLUMNS = ", ".join(TRACK_DATA_COLUMNS)

TRACK_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {_TRACK_COLUMNS}, COUNT(*) AS copies FROM alltime_tracks GROUP BY ALL)
SELECT CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS total_rows,
       CAST(COALESCE(SUM(CASE WHEN alltime_rank IS NULL THEN copies ELSE 0 END), 0) AS BIGINT) AS null_rank_rows,
       CAST(COALESCE(SUM(CASE WHEN {" AND ".join(f"{c} IS NULL" for c in TRACK_DATA_COLUMNS)}
                              THEN copies ELSE 0 END), 0) AS BIGINT) AS empty_rows,
       CAST(COALESCE(SUM(copies), 0) - COUNT(*) AS BIGINT) AS repeated_rows,
       (SELECT COUNT(*) FROM (SELECT alltime_rank FROM d WHERE alltime_rank IS NOT NULL
                              GROUP BY alltime_rank HAVING COUNT(*) >= 2)) AS shared_ranks
FROM d
"""

DUPLICATE_TRACK_RANKS_SQL = """
SELECT CAST(alltime_rank AS VARCHAR) AS track_id, COUNT(*) AS track_rows, COUNT(DISTINCT song_title) AS distinct_titles
FROM alltime_tracks WHERE alltime_rank IS NOT NULL GROUP BY alltime_rank HAVING COUNT(*) >= 2
"""

SILVER_REJECTS_SQL = """
WITH ranks AS (SELECT DISTINCT alltime_rank FROM alltime_tracks WHERE alltime_rank IS NOT NULL),
r AS (
    SELECT wrapped_2025_rank, snapshot_date, file_name, landed_at,
           CASE WHEN wrapped_2025_rank IS NULL THEN 'null_key'
                WHEN wrapped_2025_rank NOT IN (SELECT alltime_rank FROM ranks) THEN 'no_track'
                WHEN NOT (snapshot_date > DATE '2023-01-01') THEN 'cutoff' END AS reason
    FROM chart_positions)
SELECT * FROM r WHERE reason IS NOT NULL
"""
