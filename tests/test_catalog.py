"""Song catalog, gold versions and loads from CSV text, on rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartwright import jobs
from chartwright.plans import catalog, history, pipeline
from chartwright.schemas import RAW_CHARTS, RAW_TRACKS
from chartwright.sources import raw, tables

DAY = dt.date(2025, 1, 1)


def chart(rank, title, artist, streams, snapshot=DAY, country="USA"):
    row = {"wrapped_2025_rank": rank, "song_title": title, "artist": artist, "streams_2025_billions": streams, "artist_country": country}
    return (*[row.get(x) for x in RAW_CHARTS.names], snapshot, "f", dt.datetime(2025, 1, 2))


def track(rank, title, artist, streams):
    row = {"alltime_rank": rank, "song_title": title, "artist": artist, "total_streams_billions": streams}
    return tuple(row.get(x) for x in RAW_TRACKS.names)


def test_song_catalog_merges_spellings(spark):
    charts = spark.createDataFrame([
        chart(3, "Stra\u00dfe", "Ana", 0.1), chart(3, "Stra\u00dfe", "Ana", 0.1), chart(2, " STRASSE", "ana ", 0.2, dt.date(2025, 2, 1)),
        chart(1, "\u0131", "Bo", 1.0), chart(1, None, "Bo", 1.0)],
        StructType(RAW_CHARTS.fields[:]).add("snapshot_date", "date").add("file_name", "string").add("landed_at", "timestamp"))
    tracks = spark.createDataFrame([track(7, "STRA\u1e9eE", "Ana", 2.0), track(None, "I", "Bo", None)], RAW_TRACKS)
    got = {x[0]: tuple(x)[1:] for x in catalog.song_catalog(tracks, charts).collect()}
    assert got == {"Stra\u00dfe": ("ana", 7, 2.0, 2, DAY, dt.date(2025, 2, 1), 2, 0.3),
                   "\u0131": ("Bo", None, None, 1, DAY, DAY, 1, 1.0), "I": ("Bo", None, None, 0, None, None, None, None)}


def test_gold_versions_end_with_the_gold_figures(spark, small_dir):
    versions = jobs.gold_summary_versions(spark, small_dir)
    last = versions.groupBy("snapshot_date").agg(F.max_by(F.struct(*versions.columns[2:]), "landed_on").alias("x")).select("snapshot_date", "x.*")
    gold = jobs.L.gold(jobs.silver_rows(spark, small_dir))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, gold.collect()))
    assert versions.count() > last.count()


def test_gold_versions_count_what_landed_so_far(spark):
    rows = [(DAY, "1", 0.5, "UK", "Major Market", "Baja", "2025-01-02 23:59:59Z"), (DAY, "2", 2.0, "Chad", "Global Market", "Alta", "2025-01-03 00:00:00Z")]
    silver = spark.createDataFrame(rows, "snapshot_date date, track_id string, streams double, country string, market_type string, "
                                   "popularity_category string, landed string").withColumn("landed_at", F.col("landed").cast("timestamp"))
    got = [tuple(x)[1:] for x in history.gold_versions(silver).orderBy("landed_on").collect()]
    assert got == [(dt.date(2025, 1, 2), 1, 0.5, 0.5, "UK", "Major Market", "Baja"), (dt.date(2025, 1, 3), 2, 2.0, 0.5, "UK", "Major Market", "Baja")]


@pytest.fixture
def csv_dir(spark, tmp_path):
    """Landed CSV files made up for these tests."""
    heads = ",".join(RAW_TRACKS.names), ",".join(RAW_CHARTS.names)
    old, new = "landing/csv/charts/snapshot=2024-05-01/a.csv", "landing/csv/charts/snapshot=2024-06-01/a.csv"
    lines = [("landing/csv/alltime/ranking.csv", 1, heads[0]), ("landing/csv/alltime/ranking.csv", 2, '1,"One, two",Ana,3.5,pop,100,2020,USA,true,0.8,0.5,0.5,0.5,a'),
             (old, 1, heads[1]), (old, 2, "1,One,Ana,0.9,pop,100,200,2020,UK,true,0.8,0.5,0.5,0.5,1,c"), (old, 3, "," * 30),
             (new, 1, heads[1]), (new, 2, "1,One,Ana,1.5,pop,100,200,2020,USA,true,0.8,0.5,0.5,0.5,1,c"), (new, 3, "2,No track,Bo,1.5,pop,100,200,2020,USA,true,0.8,0.5,0.5,0.5,1,c")]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(str(tmp_path / "landed_csv_lines.parquet"))
    return str(tmp_path)


def test_csv_files_reach_gold(spark, csv_dir):
    for _ in range(2):
        got = [tuple(x)[1:] for x in jobs.refresh_from_csv_files(spark, csv_dir).collect()]
        assert got == [(1, 1.5, 1.5, "USA", "Major Market", "Alta"), (1, 0.9, 0.9, "UK", "Major Market", "Media")]
    assert spark.table(tables.table_name("cw_csv_refresh", "bronze", "charts_csv_quarantine")).count() == 1


def test_single_file_replaces_all_snapshots(spark, csv_dir):
    got = jobs.load_single_chart_file(spark, csv_dir).collect()
    assert {(x.track_id, str(x.snapshot_date)) for x in got} == {("1", "2025-12-31"), ("2", "2025-12-31")}
    jobs.load_single_chart_file(spark, csv_dir, "landing/csv/charts/snapshot=2024-05-01/a.csv", "2024-05-01")
    assert [str(x.snapshot_date) for x in spark.table(pipeline.charts_table("cw_single_file")).collect()] == ["2024-05-01"]


def test_raw_tables_need_their_declared_columns(spark):
    right = spark.createDataFrame([], RAW_TRACKS)
    wide = right.withColumn("alltime_rank", F.col("alltime_rank").cast("long"))
    assert raw.require_columns(wide, RAW_TRACKS) is wide
    for wrong in (right.drop("bpm"), right.withColumn("energy", F.lit("0.5"))):
        with pytest.raises(tables.SchemaMismatch):
            raw.require_columns(wrong, RAW_TRACKS)
