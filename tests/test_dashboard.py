"""Dashboard datasets, widget queries and silver breakdowns against DuckDB statements."""

from __future__ import annotations

import pytest

from chartwright import jobs
from chartwright.plans import dashboard as D
from chartwright.plans import layers as L
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (jobs.all_rows, D.ALL_ROWS_SQL, False),
    (jobs.top_tracks, D.TOP_TRACKS_SQL, True),
    (jobs.top_artists, D.TOP_ARTISTS_SQL, True),
    (jobs.explicit_split, D.EXPLICIT_SPLIT_SQL, False),
    (jobs.popularity_split, D.POPULARITY_SPLIT_SQL, False),
    (jobs.market_comparison, D.MARKET_COMPARISON_SQL, False),
    (jobs.energy_danceability, D.ENERGY_DANCEABILITY_SQL, True),
    (jobs.summary_stats, D.SUMMARY_STATS_SQL, False),
    (jobs.market_countries, D.MARKET_COUNTRIES_SQL, True),
    (jobs.chart_appearances, L.CHART_APPEARANCES_SQL, False),
    (jobs.total_tracks, D.TOTAL_TRACKS_SQL, False),
    (jobs.top_track, D.TOP_TRACK_SQL, False),
    (jobs.top_artist, D.TOP_ARTIST_SQL, False),
    (jobs.avg_streams, D.AVG_STREAMS_SQL, False),
    (jobs.top_tracks_chart, D.CHART_TOP_TRACKS_SQL, False),
    (jobs.top_artists_chart, D.CHART_TOP_ARTISTS_SQL, False),
    (jobs.explicit_share_chart, D.CHART_EXPLICIT_SHARE_SQL, False),
    (jobs.energy_danceability_chart, D.CHART_ENERGY_DANCEABILITY_SQL, False),
    (jobs.popularity_share_chart, D.CHART_POPULARITY_SHARE_SQL, False),
    (jobs.market_counts_chart, D.CHART_MARKET_COUNTS_SQL, False),
    (jobs.tracks_by_year_chart, D.CHART_TRACKS_BY_YEAR_SQL, False),
    (jobs.country_stream_totals, D.COUNTRY_STREAM_TOTALS_SQL, False),
    (jobs.release_year_streams, D.RELEASE_YEAR_STREAMS_SQL, False),
    (jobs.danceability_split, D.DANCEABILITY_SPLIT_SQL, False),
    (jobs.category_splits, D.CATEGORY_SPLITS_SQL, False),
    (jobs.energy_danceability_grid, D.ENERGY_DANCEABILITY_GRID_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), duck(small_dir), sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql, ordered)
