"""Per-snapshot figures, chart history and quality reports against DuckDB statements."""

from __future__ import annotations

import pytest

from chartwright import jobs
from chartwright.plans import history as H
from chartwright.plans import layers as L
from chartwright.plans import quality as Q
from chartwright.plans import snapshots as S
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (jobs.silver_by_song_key, L.SILVER_BY_SONG_SQL),
    (jobs.top_tracks_per_snapshot, S.TOP_TRACKS_PER_SNAPSHOT_SQL),
    (jobs.top_artists_per_snapshot, S.TOP_ARTISTS_PER_SNAPSHOT_SQL),
    (jobs.market_comparison_per_snapshot, S.MARKET_COMPARISON_PER_SNAPSHOT_SQL),
    (jobs.popularity_split_per_snapshot, S.POPULARITY_SPLIT_PER_SNAPSHOT_SQL),
    (jobs.explicit_split_per_snapshot, S.EXPLICIT_SPLIT_PER_SNAPSHOT_SQL),
    (jobs.summary_stats_per_snapshot, S.SUMMARY_STATS_PER_SNAPSHOT_SQL),
    (jobs.track_chart_runs, H.TRACK_CHART_RUNS_SQL),
    (jobs.artist_chart_history, H.ARTIST_CHART_HISTORY_SQL),
    (jobs.rank_movement, H.RANK_MOVEMENT_SQL),
    (jobs.new_entries_per_snapshot, H.NEW_ENTRIES_SQL),
    (jobs.landing_report_per_snapshot, H.LANDING_REPORT_SQL),
    (jobs.dedup_chart_rows, Q.DEDUP_CHART_ROWS_SQL),
    (jobs.chart_quality_report, Q.CHART_QUALITY_REPORT_SQL),
    (jobs.track_quality_report, Q.TRACK_QUALITY_REPORT_SQL),
    (jobs.duplicate_track_ranks, Q.DUPLICATE_TRACK_RANKS_SQL),
    (jobs.silver_rejects, Q.SILVER_REJECTS_SQL),
    (jobs.duration_class, H.DURATION_CLASSES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql)
