"""Layer jobs through stored tables: boundary rows, guards, partition writes, reruns, plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartwright import jobs
from chartwright.plans import dashboard as D
from chartwright.plans import layers as L
from chartwright.plans import pipeline as P
from chartwright.plans import snapshots as S
from chartwright.schemas import BRONZE_TRACKS
from chartwright.sources import raw as R
from chartwright.sources import tables as T
from tests.compare import assert_same_rows, rows_of

D_ = dt.date

# Made-up boundary rows: thresholds, NULLs, an unmatched key and the cutoff day.
TRACKS = [  # alltime_rank, song_title, artist, explicit, release_year, danceability
    (1, "Alpha", "Ann", True, 2020, 0.70),
    (2, "Beta", "Ann", False, 2020, 0.71),
    (3, "Gamma", "Bo", None, 2021, None),
    (4, "Alpha", "Cy", False, 2020, 0.10),
    (None, "Lost", "Di", False, 2022, 0.90),
]
CHARTS = [  # wrapped_2025_rank, artist_country, streams, snapshot_date
    (1, "USA", 1.2, D_(2025, 12, 31)),
    (2, "USA/UK", 0.8, D_(2025, 12, 31)),
    (3, None, None, D_(2025, 12, 31)),
    (4, "Canada", 0.79, D_(2023, 1, 2)),
    (1, "UK", 2.0, D_(2023, 1, 1)),
    (9, "UK", 1.0, D_(2025, 12, 31)),
    (None, "UK", 1.0, D_(2025, 12, 31)),
]


@pytest.fixture(scope="module")
def boundary(spark):
    tracks = spark.createDataFrame(
        [(r, t, a, 1.0, "Pop", 100, y, "X", e, d, 0.5, 0.5, 0.5, "alltime_top") for r, t, a, e, y, d in TRACKS],
        "alltime_rank bigint, song_title string, artist string, total_streams_billions double, "
        "primary_genre string, bpm int, release_year int, artist_country string, explicit boolean, "
        "danceability double, energy double, valence double, acousticness double, dataset_part string")
    charts = spark.createDataFrame(
        [(r, "T", "A", s, "Pop", 100, 200, 2020, c, None, 0.5, 0.5, 0.5, 0.5, 1, "wrapped_top", d,
          f"landing/charts/snapshot={d}/f.parquet", dt.datetime(2026, 1, 1)) for r, c, s, d in CHARTS],
        "wrapped_2025_rank int, song_title string, artist string, streams_2025_billions double, "
        "primary_genre string, bpm int, duration_seconds int, release_year int, artist_country string, "
        "explicit boolean, danceability double, energy double, valence double, acousticness double, "
        "peak_global_chart_position int, dataset_part string, snapshot_date date, file_name string, "
        "landed_at timestamp")
    silver = L.silver(L.bronze_charts(charts), L.bronze_tracks(tracks), as_of="2026-01-10")
    return tracks, charts, silver


def test_boundary_silver_labels(boundary):
    _, _, silver = boundary
    got = rows_of(silver.select("track_id", "popularity_category", "market_type",
                                "track_duration_type", "days_since_chart"))
    assert_same_rows(got, [
        ("1", "Alta", "Major Market", "Low Danceability", 10),
        ("2", "Media", "Global Market", "High Danceability", 10),
        ("3", "Desconocida", "Global Market", "Low Danceability", 10),
        ("4", "Baja", "Major Market", "Low Danceability", 1104),
    ])


def test_boundary_gold_and_dashboard(boundary):
    _, _, silver = boundary
    assert rows_of(L.gold_sorted(L.gold(silver))) == [
        (D_(2025, 12, 31), 3, 1.2, 0.8, "USA/UK", "Major Market", "Media"),
        (D_(2023, 1, 2), 1, 0.79, 0.79, "Canada", "Major Market", "Baja")]
    assert rows_of(D.ds_top_artists(silver)) == [("Ann", 2, 2.0), ("Cy", 1, 0.79), ("Bo", 1, None)]
    assert_same_rows(rows_of(D.ds_explicit_split(silver)),
                     [("Explicita", 1), ("No Explicita", 2), ("No Explicita", 1)])
    assert rows_of(D.ds_summary_stats(silver)) == [(4, 1.2, 0.93, 3)]
    assert rows_of(D.ds_summary_stats(silver.limit(0))) == [(0, None, None, 0)]
    assert_same_rows(rows_of(D.chart_tracks_by_year(silver)), [("2020", 2), ("2021", 1)])


def test_gold_counts_sum_to_silver(spark, small_dir):
    silver = jobs.silver_rows(spark, small_dir)
    total = L.gold(silver).agg(F.sum("total_tracks_on_chart")).first()[0]
    assert total == silver.count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    silver = jobs.silver_rows(spark, small_dir)
    assert_same_rows(rows_of(D.ds_top_artists(silver.repartition(3))), rows_of(D.ds_top_artists(silver)),
                     ordered=True)


def test_guard_rejects_wrong_schema_and_keeps_rows(spark, small_dir):
    prefix = "t_guard"
    P.setup_environment(spark, prefix)
    before = P.ingest_tracks(spark, R.raw_tracks(spark, small_dir), prefix, at="2026-01-10 00:00:00")
    n = before.count()
    bad = L.bronze_tracks(R.raw_tracks(spark, small_dir)).withColumn("bpm", F.col("bpm").cast("string"))
    with pytest.raises(T.SchemaMismatch):
        T.guarded_write(bad, P.tracks_table(prefix), BRONZE_TRACKS)
    with pytest.raises(T.SchemaMismatch):
        T.guarded_write(bad.drop("album_name"), P.tracks_table(prefix), BRONZE_TRACKS)
    assert spark.table(P.tracks_table(prefix)).count() == n


def test_refresh_twice_gives_identical_tables(spark, small_dir):
    prefix = "t_refresh"
    tracks, charts = R.raw_tracks(spark, small_dir), R.raw_charts(spark, small_dir)
    snapshots = []
    for _ in range(2):
        P.refresh_all_layers(spark, tracks, charts, prefix, at="2026-01-10 06:00:00", as_of="2026-01-10")
        snapshots.append({t: sorted(rows_of(spark.table(t)), key=repr) for t in
                          (P.tracks_table(prefix), P.charts_table(prefix), P.silver_table(prefix),
                           P.gold_table(prefix))})
    assert snapshots[0] == snapshots[1]
    assert [c for c in spark.table(P.gold_table(prefix)).columns][-1] == "snapshot_date"


def test_snapshot_partition_replace_is_local_and_idempotent(spark, small_dir):
    prefix = "t_partition"
    P.setup_environment(spark, prefix)
    raw = R.raw_charts(spark, small_dir)
    P.ingest_charts(spark, raw, prefix, at="2026-01-10 00:00:00")
    day = F.to_date(F.lit("2024-06-01"))
    others = sorted(rows_of(spark.table(P.charts_table(prefix)).where(F.col("snapshot_date") != day)), key=repr)
    expected = raw.where(F.col("snapshot_date") == day).count()
    for _ in range(2):
        got = P.ingest_snapshot(spark, raw, prefix, "2024-06-01", at="2026-01-11 00:00:00")
        assert got.count() == expected
        assert got.where(F.col("ingestion_date") != F.lit("2026-01-11 00:00:00").cast("timestamp")).count() == 0
    after = sorted(rows_of(spark.table(P.charts_table(prefix)).where(F.col("snapshot_date") != day)), key=repr)
    assert after == others
    # A snapshot with no rows in the source is emptied, not left stale.
    P.ingest_snapshot(spark, raw.limit(0), prefix, "2024-06-01")
    assert spark.table(P.charts_table(prefix)).where(F.col("snapshot_date") == day).count() == 0


def test_incremental_equals_full_and_rerun_is_noop(spark, small_dir):
    prefix = "t_incremental"
    tracks, charts = R.raw_tracks(spark, small_dir), R.raw_charts(spark, small_dir)
    first = rows_of(P.incremental_refresh(spark, tracks, charts, prefix, "2026-01-01 00:00:00",
                                          as_of="2026-01-10"))
    full = rows_of(L.gold_sorted(L.gold(jobs.silver_rows(spark, small_dir))))
    assert_same_rows(first, full, ordered=True)
    silver_before = sorted(rows_of(spark.table(P.silver_table(prefix))), key=repr)
    bronze = sorted(rows_of(spark.table(P.charts_table(prefix))), key=repr)
    assert len(bronze) == charts.count()
    again = rows_of(P.load_landed_rows(spark, charts, prefix, "2026-01-01 00:00:00", as_of="2026-01-10"))
    assert again == first
    assert sorted(rows_of(spark.table(P.silver_table(prefix))), key=repr) == silver_before
    assert sorted(rows_of(spark.table(P.charts_table(prefix))), key=repr) == bronze


def test_second_load_appends_and_leaves_other_snapshots(spark, small_dir):
    prefix = "t_incremental_files"
    tracks, charts = R.raw_tracks(spark, small_dir), R.raw_charts(spark, small_dir)
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, tracks, prefix)
    P.load_landed_rows(spark, charts, prefix, None, "2026-01-01 00:00:00", as_of="2026-01-10")

    def files(table):
        return set(spark.table(table).inputFiles())

    before = {t: files(t) for t in (P.charts_table(prefix), P.silver_table(prefix))}
    late = {str(r[0]) for r in charts.where("landed_at >= timestamp'2026-01-01 00:00:00'").select("snapshot_date").distinct().collect()}
    P.load_landed_rows(spark, charts, prefix, "2025-12-01 00:00:00", as_of="2026-01-10")     # the overlap is loaded once
    assert before[P.charts_table(prefix)] < files(P.charts_table(prefix))
    untouched = {f for f in before[P.silver_table(prefix)] if not any(f"snapshot_date={d}" in f for d in late)}
    assert untouched and untouched <= files(P.silver_table(prefix))
    assert spark.table(P.charts_table(prefix)).count() == charts.count()


def test_load_that_stopped_halfway_is_taken_back(spark, small_dir, monkeypatch):
    prefix = "t_incremental_stop"
    charts = R.raw_charts(spark, small_dir)
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, small_dir), prefix)
    P.load_landed_rows(spark, charts, prefix, None, "2024-01-01 00:00:00", as_of="2026-01-10")
    with monkeypatch.context() as m:
        m.setattr(P.L, "silver", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            P.load_landed_rows(spark, charts, prefix, "2024-01-01 00:00:00", as_of="2026-01-10")
    assert spark.table(P.charts_table(prefix)).count() == charts.count()      # appended, but not through
    got = rows_of(P.load_landed_rows(spark, charts, prefix, as_of="2026-01-10"))
    assert spark.table(P.charts_table(prefix)).count() == charts.count()
    assert_same_rows(got, rows_of(L.gold_sorted(L.gold(jobs.silver_rows(spark, small_dir)))), ordered=True)


@pytest.mark.parametrize("ranges, want", [
    ([], [(2, 9)]), ([(0, 10)], []), ([(4, 5)], [(2, 4), (5, 9)]), ([(0, 3), (8, 20)], [(3, 8)]), ([(3, 6), (4, 5)], [(2, 3), (6, 9)]), ([(9, 12)], [(2, 9)]),
])
def test_uncovered_ranges(ranges, want):
    assert P.uncovered(ranges, 2, 9) == want


def test_layers_create_and_drop(spark):
    prefix = "t_layers"
    P.setup_environment(spark, prefix)
    names = {d.name for d in spark.catalog.listDatabases()}
    assert {f"{prefix}_{layer}" for layer in T.LAYERS} <= names
    T.drop_tables(spark, prefix)
    assert not spark.catalog.tableExists(P.silver_table(prefix))
    T.drop_layers(spark, prefix)
    assert not ({f"{prefix}_{layer}" for layer in T.LAYERS} & {d.name for d in spark.catalog.listDatabases()})
    with pytest.raises(ValueError):
        T.table_name("bad name;", "bronze", "x")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_are_native_pruned_and_bounded(spark, small_dir):
    silver = jobs.silver_rows(spark, small_dir)
    plan = _plan(silver)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThan(snapshot_date,2023-01-01)" in plan
    top = _plan(D.ds_top_artists(silver))
    assert "TakeOrderedAndProject" in top
    per = S.top_tracks_per_snapshot(silver)
    per.collect()
    assert "WindowGroupLimit" in _plan(per)
    summary = D.ds_summary_stats(silver)
    assert "streams_2025_billions" in _plan(summary) and "song_title" not in _plan(summary)


def test_views_read_like_the_dataframe_queries(spark, small_dir):
    from chartwright.plans import views as V
    prefix = "t_views"
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, small_dir), prefix)
    P.ingest_charts(spark, R.raw_charts(spark, small_dir), prefix)
    silver = P.build_silver(spark, prefix, "2026-01-10")
    names = V.publish_views(spark, prefix, P.silver_table(prefix))
    assert len(names) == 6
    pairs = {"top_tracks": D.ds_top_tracks, "top_artists": D.ds_top_artists,
             "explicit_split": D.ds_explicit_split, "popularity_split": D.ds_popularity_split,
             "market_comparison": D.ds_market_comparison, "energy_danceability": D.ds_energy_danceability}
    for name, fn in pairs.items():
        assert_same_rows(rows_of(spark.table(V.view_name(prefix, name))), rows_of(fn(silver)))
    counts = {r.view_name: r.rows for r in V.view_row_counts(spark, names).collect()}
    assert counts[V.view_name(prefix, "top_tracks")] == 20


def test_overwrite_with_new_schema_replaces_layout(spark, small_dir):
    prefix = "t_schema"
    P.setup_environment(spark, prefix)
    table = P.tracks_table(prefix)
    wider = L.bronze_tracks(R.raw_tracks(spark, small_dir)).withColumn("valence", F.lit(0.5))
    T.overwrite_table(wider, table, partition_by=("release_date",), replace_schema=True)
    assert "valence" in spark.table(table).columns
    assert T.partition_columns(spark, table) == ["release_date"]


def test_shuffle_join_path_matches_broadcast_path_with_a_hot_key(spark, small_dir):
    tracks = L.bronze_tracks(R.raw_tracks(spark, small_dir))
    charts = L.bronze_charts(R.raw_charts(spark, small_dir))
    # Made-up skew: a third as many extra chart rows again, all on one rank.
    hot = charts.where(F.col("track_id") == "1")
    for _ in range(6):
        hot = hot.unionByName(hot)
    skewed = charts.unionByName(hot)
    broadcast = L.silver(skewed, tracks, as_of="2026-01-10")
    shuffled = L.silver(skewed, tracks, as_of="2026-01-10", max_broadcast_bytes=0)
    assert "SortMergeJoin" in _plan(shuffled) and "BroadcastHashJoin" not in _plan(shuffled)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert_same_rows(rows_of(shuffled), rows_of(broadcast))
    assert rows_of(L.gold_sorted(L.gold(shuffled))) == rows_of(L.gold_sorted(L.gold(broadcast, presummarize=False)))
