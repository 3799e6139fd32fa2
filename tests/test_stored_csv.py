"""Refreshing the layers from stored CSV files: nothing changes on the way through the files."""

from __future__ import annotations

import datetime as dt
import math

from chartwright import jobs
from chartwright.operators.clean import drop_empty_rows
from chartwright.plans import layers as L
from chartwright.plans import pipeline as P
from chartwright.schemas import RAW_CHARTS, RAW_TRACKS
from chartwright.sources import csv_lines as CL
from chartwright.sources import raw as R
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.conftest import duck

TEXTS = ["plain", "comma, inside", 'a "quoted" word', '"', '""', "back\\slash\\", "\\n", " outer blanks ", "\ttab", "two\nlines", "carriage\rreturn", "both\r\n",
         "Beyoncé – 日本 🎈", "\u2028", "#1", "NULL", "null", "'", ";", "NaN", "0", None]


def _tracks(spark):
    rows = [(i, text, text, value, "pop", i, 2000, text, i % 3 == 0, value, 0.1, 0.2, 0.3, "all") for i, text in enumerate(TEXTS)
            for value in (0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308, math.nan, math.inf, -math.inf, None)]
    return spark.createDataFrame([*rows, (None,) * 14, (None,) * 3 + (math.nan,) + (None,) * 10], RAW_TRACKS)


def test_values_survive_the_files(spark, tmp_path):
    tracks = _tracks(spark)
    R.write_csv(tracks, str(tmp_path / "tracks"))
    back = R.read_csv(spark, str(tmp_path / "tracks"), RAW_TRACKS, line_breaks=True)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, tracks.collect()))
    assert drop_empty_rows(back).count() == tracks.count() - 1     # NaN is a value
    assert drop_empty_rows(back, ["song_title", "total_streams_billions"]).count() == tracks.where("song_title IS NOT NULL OR total_streams_billions IS NOT NULL").count()


def test_chart_files_hold_one_snapshot_each(spark):
    row = (1, "t", "a", 0.5, "pop", 1, 2, 2000, "USA", True, 0.1, 0.2, 0.3, 0.4, 1, "top")
    empty = (None,) * 16
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    charts = spark.createDataFrame([(*row, days[0]), (*row, days[1]), (*row, days[1]), (*empty, days[1])],
                                   RAW_CHARTS.simpleString()[7:-1].replace(":", " ") + ", snapshot_date date")
    tracks, files = P.land_csv_files(spark, _tracks(spark), charts, "t_csv_land")
    read = spark.read.text(files, wholetext=True).selectExpr("value", "cast(snapshot_date AS string) AS day").collect()
    assert {r.day for r in read} == {"2024-01-01", "2024-02-01"}
    assert all(r.value.startswith('wrapped_2025_rank,') or r.value.startswith('"wrapped_2025_rank"') for r in read)
    silver = P.refresh_from_files(spark, tracks, files, "t_csv_land", as_of="2026-01-10")
    assert silver.count() == 3 * 8                                   # eight track rows hold rank 1
    assert spark.table(P.charts_table("t_csv_land")).count() == 3    # the empty row is gone


def test_stored_csv_gives_the_silver_of_the_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        for _ in range(2):
            got = jobs.refresh_from_stored_csv(spark, folder)
            assert_matches_sql(got, duck(folder), L.SILVER_ROWS_SQL)


def test_file_reader_and_line_parser_agree(spark, tmp_path):
    """The same text gives the same rows as files and as landed lines."""
    rows = _tracks(spark).where("(song_title IS NULL OR NOT rlike(song_title, '[\\r\\n]')) AND coalesce(abs(danceability) < double('inf') OR isnan(danceability), true)")
    R.write_csv(rows.coalesce(1), str(tmp_path / "tracks"))
    path = next((tmp_path / "tracks").glob("*.csv"))
    lines = path.read_text(encoding="utf-8").split("\n")[:-1]
    landed = spark.createDataFrame([(i, "landing/csv/alltime/a.csv", i, line) for i, line in enumerate(lines, 1)], "line_id long, file_name string, line_no int, line string")
    parsed, rejected = CL.parse_alltime_lines(landed)
    read = R.read_csv(spark, str(path), RAW_TRACKS)
    assert rejected.count() == 0
    assert_same_rows(rows_of(drop_empty_rows(parsed.select(*read.columns))), rows_of(drop_empty_rows(read)))


def test_landed_files_are_compressed(spark, small_dir):
    tracks, charts = R.raw_tracks(spark, small_dir).limit(5), R.raw_charts(spark, small_dir).limit(5)
    for folder in P.land_csv_files(spark, tracks, charts, "t_compressed"):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path").collect()
        assert files and all(f.path.endswith(".csv.gz") for f in files)
