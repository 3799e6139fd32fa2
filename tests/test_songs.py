"""Song history, matching and artist groups against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from chartwright import jobs
from chartwright.plans import approx as A
from chartwright.plans import matching as M
from chartwright.plans import songs as SO
from chartwright.schemas import RAW_CHARTS, SNAPSHOT_REACH
from chartwright.sources import raw as R
from chartwright.streaming import ingest as ST


def _key(row):
    return row.song_title.strip().casefold(), row.artist.strip().casefold()


def _named(charts):
    return [r for r in charts if r.song_title is not None and r.artist is not None]


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def charts(spark, folder):
    return R.raw_charts(spark, folder).collect()


def test_streaks(spark, folder, charts):
    calendar = {d: i for i, d in enumerate(sorted({r.snapshot_date for r in charts}))}
    held, names = defaultdict(dict), defaultdict(lambda: ("", ""))
    for r in _named(charts):
        if r.wrapped_2025_rank is not None:
            at = calendar[r.snapshot_date]
            held[_key(r)][at] = min(r.wrapped_2025_rank, held[_key(r)].get(at, 10**9))
            names[_key(r)] = tuple(map(max, names[_key(r)], (r.song_title.strip(), r.artist.strip())))
    want, dates = [], list(sorted(calendar))
    for key, ranks in held.items():
        number, last = 0, None
        for at in sorted(ranks):
            if last is not None and at == last + 1:
                run = want[-1]
                want[-1] = (*run[:4], dates[at], run[5] + 1, min(run[6], ranks[at]), run[7])
            else:
                number += 1
                want.append((*names[key], number, dates[at], dates[at], 1, ranks[at], None if last is None else at - last - 1))
            last = at
    got = [tuple(r) for r in jobs.chart_streaks(spark, folder).collect()]
    assert len(want) > 50 and sorted(map(repr, got)) == sorted(map(repr, want))


def test_songs_charting_at_once(spark, folder, charts):
    held, names = defaultdict(lambda: defaultdict(set)), defaultdict(str)
    for r in _named(charts):
        if r.wrapped_2025_rank is not None:
            title, artist = _key(r)
            held[artist][r.snapshot_date].add(title)
            names[artist] = max(names[artist], r.artist.strip())
    want = set()
    for artist, by_date in held.items():
        most = max(map(len, by_date.values()))
        want.add((names[artist], len(by_date), most, min(d for d, x in by_date.items() if len(x) == most)))
    assert {tuple(r) for r in jobs.artist_concurrent_songs(spark, folder).collect()} == want
    assert len(want) > 10 and max(x[2] for x in want) > 1


def test_yearly_ranking(spark, folder, charts):
    data = RAW_CHARTS.fieldNames()
    unique = {repr([r[c] for c in data] + [r.snapshot_date]): r for r in charts}
    songs = defaultdict(list)
    for r in _named(unique.values()):
        if r.streams_2025_billions is not None:
            songs[r.snapshot_date.year, *_key(r)].append(r)
    years = defaultdict(list)
    for (year, *_), rows in songs.items():
        total = sum(Decimal(repr(r.streams_2025_billions)) for r in rows if not math.isnan(r.streams_2025_billions))
        total = math.nan if any(math.isnan(r.streams_2025_billions) for r in rows) else float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))
        years[year].append((-math.inf if math.isnan(total) else -total, max(r.song_title.strip() for r in rows), max(r.artist.strip() for r in rows), total, rows))
    got = defaultdict(dict)
    for r in jobs.build_yearly_ranking(spark, folder).collect():
        got[r.chart_year][r.yearly_rank] = r
    assert set(got) == set(years)
    for year, found in years.items():
        best = sorted(found, key=lambda x: x[:3])[:50]
        assert sorted(got[year]) == list(range(1, len(best) + 1))
        for place, (_, title, artist, total, rows) in enumerate(best, 1):
            r = got[year][place]
            assert (r.song_title, r.artist) == (title, artist) and (r.streams_billions == total or math.isnan(total))
            assert r.peak_global_chart_position == min((x.peak_global_chart_position for x in rows if x.peak_global_chart_position is not None), default=None)
            for c in ("primary_genre", "bpm", "explicit", "artist_country"):
                assert r[c] in {x[c] for x in rows if x[c] is not None} or all(x[c] is None for x in rows)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _bare(title):
    cut = re.sub(r"(?s)(?:[(\[]| - ).*", "", title)
    return (cut if cut.strip() else title).strip().casefold()


def best_tracks(songs, tracks):
    """The best track of every song, by comparing each song with each track."""
    found = {}
    for title, artist in songs:
        a, b = _bare(title), artist.strip().casefold()
        most = min(2, (len(a) + len(b)) // 10)
        near = []
        for t, by, rank in tracks:
            x, y = _bare(t), by.strip().casefold()
            if abs(len(a) - len(x)) + abs(len(b) - len(y)) <= most and (n := _edits(a, x) + _edits(b, y)) <= most:
                near.append((n, title.strip().casefold() != t.strip().casefold(), rank is None, rank or 0, t, by))
        n, _, unranked, rank, t, by = min(near, default=(None,) * 6)
        found[title, artist] = (t, by, None if unranked else rank, n)
    return found


def test_song_matching_on_edited_names(spark):
    made = random.Random(3)

    def edited(text, times):
        for _ in range(times):
            i = made.randrange(len(text) + 1)
            text = text[:i] + made.choice(["", "x", "é"]) + text[i + made.choice([0, 1]):]
        return text

    words = ["love", "night", "you", "a", "dance", "Straße", "fire - live", "(intro)", "heart"]
    tracks = [(" ".join(made.choices(words, k=made.randint(1, 4))), made.choice(["Ann", "The Band", "Bo & Cy", "D"]), made.choice([None, 1, 2, 3])) for _ in range(150)]
    songs = {(edited(t, made.randint(0, 2)) + made.choice(["", " (Remix)", " - Live", "  "]), edited(by, made.randint(0, 1))) for t, by, _ in tracks for _ in range(3)}
    songs |= {("", ""), ("(x)", "A"), ("LOVE NIGHT", "THE BAND"), ("x" * 3000, "Ann")}
    charts = spark.createDataFrame([*songs, *songs, (None, "Ann"), ("love", None)], "song_title string, artist string")
    known = spark.createDataFrame([*tracks, (None, "Ann", 1)], "song_title string, artist string, alltime_rank int")
    got = {(r.song_title, r.artist): tuple(r)[2:] for r in M.match_songs(charts, known).collect()}
    want = best_tracks(songs, tracks)
    assert got == want and {0, 1, 2, None} == {x[3] for x in want.values()}


def test_song_matching_broadcasts_no_side_that_grows(spark, small_dir):
    plan = jobs.match_chart_songs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_song_matching_on_the_tables(spark, folder, charts):
    tracks = {(r.song_title, r.artist, r.alltime_rank) for r in _named(R.raw_tracks(spark, folder).collect())}
    got = {(r.song_title, r.artist): tuple(r)[2:] for r in jobs.match_chart_songs(spark, folder).collect()}
    songs = sorted({(r.song_title, r.artist) for r in _named(charts)})
    assert set(got) == set(songs)
    some = songs[::7] if len(songs) > 500 else songs           # comparing all of them in Python takes minutes
    assert {s: got[s] for s in some} == best_tracks(some, tracks)


def test_reach_of_ranges(spark, folder):
    silver = jobs.silver_rows(spark, folder).select("snapshot_date", "track_name", "artist_name", "country").collect()
    days = sorted({r.snapshot_date for r in silver})
    got = {(r.from_snapshot, r.to_snapshot): r for r in jobs.reach_by_snapshot_range(spark, folder).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for (start, end), r in got.items():
        rows = [x for x in silver if start <= x.snapshot_date <= end]
        assert r.total_tracks == len(rows)
        for count, column in ((r.titles, 1), (r.artists, 2), (r.countries, 3)):
            true = len({x[column] for x in rows} - {None})
            assert abs(count - true) <= 0.05 * true


def test_reach_without_values_or_rows(spark):
    silver = spark.createDataFrame([(dt.date(2024, 1, 1), None, None, None), (dt.date(2024, 2, 1), "a", None, "x")],
                                   "snapshot_date date, track_name string, artist_name string, country string")
    got = [tuple(r)[2:] for r in A.reach_of_ranges(A.snapshot_reach(silver)).orderBy("from_snapshot", "to_snapshot").collect()]
    assert got == [(1, 0, 0, 0), (2, 1, 0, 1), (1, 1, 0, 1)]
    assert A.reach_of_ranges(spark.createDataFrame([], SNAPSHOT_REACH)).count() == 0


def test_debuts_come_once_and_stay(spark, folder, charts, tmp_path):
    order = ("landed_at", "file_name", "snapshot_date", "wrapped_2025_rank", "song_title", "artist")
    first = {}
    for r in _named(charts):
        if r.wrapped_2025_rank is not None:
            row = tuple(r[c] for c in order)
            first[_key(r)] = min(row, first.get(_key(r), row))
    got = [tuple(r[c] for c in order) for r in jobs.stream_song_debuts(spark, folder).collect()]
    assert sorted(got) == sorted(first.values())

    source, prefix = str(tmp_path / "landing"), f"t_debuts_{len(charts)}"
    rows = R.raw_charts(spark, folder)
    for part in (F.col("landed_at") >= "2023-01-01", F.col("landed_at") < "2023-01-01"):       # the older rows land later
        rows.where(part).coalesce(1).write.mode("append").parquet(source)
        before = set(map(tuple, spark.table(ST.debuts_table(prefix)).collect())) if spark.catalog.tableExists(ST.debuts_table(prefix)) else set()
        ST.run(ST.start_song_debuts(spark, source, prefix))
        after = list(map(tuple, spark.table(ST.debuts_table(prefix)).collect()))
        assert before <= set(after)
    keys = SO.song_keys(spark.table(ST.debuts_table(prefix))).select("_title", "_artist")
    assert keys.distinct().count() == len(after) == len(first)


def test_debuts_are_sought_in_dealt_out_rows(spark, small_dir):
    plan = SO.song_debuts(R.raw_charts(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and plan.rindex("Aggregate") < plan.rindex("Exchange")
