"""Quality reports and deduplication on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from chartwright import jobs
from chartwright.operators import joins
from chartwright.plans import layers as L
from chartwright.plans import quality as Q
from chartwright.schemas import RAW_CHARTS, RAW_TRACKS

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
T1, T2, T3 = (dt.datetime(2024, 1, 2, h) for h in (1, 2, 3))

CHART_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_CHARTS.fields) + \
    ", snapshot_date date, file_name string, landed_at timestamp"
TRACK_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRACKS.fields)


def chart(rank, title, streams, snap, file_name, landed):
    return (rank, title, "Ann", streams, "Pop", 100, 200, 2020, "USA", True, 0.5, 0.5, 0.5, 0.5, 1,
            "wrapped_top", snap, file_name, landed)


def track(rank, title):
    return (rank, title, "Ann", 1.0, "Pop", 100, 2020, "USA", True, 0.5, 0.5, 0.5, 0.5, "alltime_top")


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: a repeat within one file, a resend in a later file, two rows
    # sharing a rank, a NULL rank, a NULL stream and a rank with no track.
    charts = spark.createDataFrame([
        chart(1, "A", 1.0, D1, "f1", T1),
        chart(1, "A", 1.0, D1, "f1", T1),
        chart(1, "A", 1.0, D1, "f2", T2),
        chart(2, "B", 0.5, D1, "f1", T1),
        chart(2, "C", 0.7, D1, "f1", T1),
        chart(None, "D", 0.9, D1, "f1", T1),
        chart(9, "E", None, D1, "f1", T1),
        chart(1, "A", 1.0, D2, "f3", T3),
    ], CHART_SCHEMA)
    tracks = spark.createDataFrame([
        track(1, "A"), track(1, "A"), track(1, "a"), track(2, "B"), track(None, "Z"),
        (None,) * len(RAW_TRACKS.fields),
    ], TRACK_SCHEMA)
    return charts, tracks


def test_chart_quality_report(frames):
    charts, tracks = frames
    got = {r.snapshot_date: tuple(r)[1:] for r in Q.chart_quality_report(charts, tracks).collect()}
    # total, null ranks, null streams, repeats, shared ranks, ranks without a track
    assert got[D1] == (7, 1, 1, 2, 1, 1)
    assert got[D2] == (1, 0, 0, 0, 0, 0)


def test_track_quality_report(frames):
    _, tracks = frames
    row = Q.track_quality_report(tracks).first()
    assert tuple(row) == (6, 2, 1, 1, 1)


def test_duplicate_track_ranks(frames):
    _, tracks = frames
    assert sorted(map(tuple, Q.duplicate_track_ranks(tracks).collect())) == [("1", 3, 2)]


def test_dedup_keeps_earliest_copy_and_counts(frames):
    charts, _ = frames
    rows = {(r.wrapped_2025_rank, r.song_title, r.snapshot_date): r for r in Q.dedup_chart_rows(charts).collect()}
    first = rows[(1, "A", D1)]
    assert (first.file_name, first.landed_at, first.copies) == ("f1", T1, 3)
    assert sum(r.copies for r in rows.values()) == charts.count()


def test_rejects_cover_what_silver_leaves_out(frames):
    charts, tracks = frames
    silver = L.silver(L.bronze_charts(charts), L.bronze_tracks(tracks), cutoff="2024-01-15", as_of="2026-01-10")
    rejects = Q.silver_rejects(charts, tracks, cutoff="2024-01-15").collect()
    reasons = sorted(((r.wrapped_2025_rank, r.reason) for r in rejects), key=repr)
    assert reasons == sorted([(1, "cutoff"), (1, "cutoff"), (1, "cutoff"), (2, "cutoff"), (2, "cutoff"),
                              (None, "null_key"), (9, "no_track")], key=repr)
    # The February row meets the three rank-1 track rows; nothing else survives the cutoff.
    assert silver.count() == 3
    assert len(rejects) + 1 == charts.count()


def test_gold_reduces_rows_by_hash_before_text_maxima(spark, small_dir):
    from chartwright import jobs
    plan = L.gold(jobs.silver_rows(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    first_agg = plan.rfind("HashAggregate(keys=[snapshot_date")
    assert first_agg != -1 and "country" in plan[first_agg:first_agg + 200]


def test_rank_movement_new_entries_and_landing(spark):
    from chartwright.plans import history as H
    D3 = dt.date(2024, 3, 1)
    # Made-up chart rows over three snapshots; song B skips February.
    rows = [chart(3, "A", 1.0, D1, "f1", T1), chart(5, "B", 1.0, D1, "f1", T1),
            chart(1, "A", 1.0, D2, "f2", dt.datetime(2024, 2, 2, 23)),
            chart(2, "A", 1.0, D3, "f3", dt.datetime(2024, 4, 10, 1)), chart(4, "B", 1.0, D3, "f3", T1),
            chart(None, "C", 1.0, D3, "f3", T1), chart(7, "N", 1.0, D3, "late", dt.datetime(2024, 5, 1))]
    charts = spark.createDataFrame(rows, CHART_SCHEMA)
    moves = {(r.snapshot_date, r.song_title): (r.best_rank, r.prev_best_rank, r.movement)
             for r in H.rank_movement(charts).collect()}
    assert moves[(D1, "A")] == (3, None, None)
    assert moves[(D2, "A")] == (1, 3, 2)
    assert moves[(D3, "A")] == (2, 1, -1)
    assert moves[(D3, "B")] == (4, None, None)
    assert (D3, "C") not in moves
    entries = {r.snapshot_date: r.new_entries for r in H.new_entries_per_snapshot(charts).collect()}
    assert entries == {D1: 2, D2: 0, D3: 1}
    landing = {r.snapshot_date: (r.files, r.chart_rows, r.max_delay_days)
               for r in H.landing_report_per_snapshot(charts).collect()}
    assert landing[D2] == (1, 1, 1)
    assert landing[D3] == (2, 4, 61)


def test_song_key_join_matches_exactly(spark):
    # Made-up rows: same title and artist, a case variant, a NULL title.
    charts = spark.createDataFrame([chart(1, "A", 1.0, D2, "f", T1), chart(2, "a", 1.0, D2, "f", T1),
                                    chart(3, None, 1.0, D2, "f", T1)], CHART_SCHEMA)
    tracks = spark.createDataFrame([track(10, "A"), track(11, "A"), track(12, None)], TRACK_SCHEMA)
    silver = L.silver(L.bronze_charts(charts, extra=("song_title", "artist")), L.bronze_tracks(tracks),
                      on=L.SONG_KEY, as_of="2026-01-10")
    got = sorted((r.rank, r.track_id, r.track_name) for r in silver.collect())
    assert got == [(1, "10", "A"), (1, "11", "A")]


def test_whole_chart_rows_are_sorted_after_the_shuffle_only(spark, small_dir):
    plan = jobs.dedup_chart_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_silver_from_unique_rows_deals_rows_out_before_it_compares_them(spark, small_dir):
    plan = jobs.silver_from_unique_chart_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and plan.rindex("Aggregate") < plan.index("REPARTITION_BY_COL")


def test_large_tables_are_compared_in_more_partitions(frames):
    charts, _ = frames
    charts = charts.unionByName(charts)
    few, many = Q.dedup_chart_rows(charts), Q.dedup_chart_rows(charts, rows_per_task=1)
    assert many.rdd.getNumPartitions() == charts.count() == 16
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_chart_rows_are_not_sorted_to_meet_tracks_too_large_to_broadcast(frames, monkeypatch):
    charts, tracks = L.bronze_charts(frames[0]), L.bronze_tracks(frames[1])
    broadcast, hashed = (L.silver(charts, tracks, as_of="2026-01-10", max_broadcast_bytes=limit) for limit in (None, 1))
    monkeypatch.setattr(joins, "TASK_SHARE_BYTES", 0)
    merged = L.silver(charts, tracks, as_of="2026-01-10", max_broadcast_bytes=1)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (broadcast, hashed, merged)]
    assert [next(j for j in ("BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin") if j in p) for p in plans] == [
        "BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin"]
    assert "Sort " not in plans[1]
    rows = [sorted(map(str, df.collect())) for df in (broadcast, hashed, merged)]
    assert rows[0] == rows[1] == rows[2] and len(rows[0]) == 14
