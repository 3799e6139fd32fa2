"""Fixed-schema CSV reading and the table sinks' round trips."""

from __future__ import annotations

import os

from pyspark.sql.types import StructType

from chartwright.schemas import RAW_TRACKS
from chartwright.sources import raw as R
from chartwright.sources import tables as T

# Made-up all-time rows: a quoted comma, a doubled quote, a non-numeric rank,
# a short row, an all-empty row and a boolean written 'yes'.
CSV_TEXT = "\n".join([
    "alltime_rank,song_title,artist,total_streams_billions,primary_genre,bpm,release_year,artist_country,"
    "explicit,danceability,energy,valence,acousticness,dataset_part",
    '1,"Hello, World",Ann,1.5,Pop,100,2020,USA,True,0.7,0.5,0.4,0.3,alltime_top',
    '2,"Say ""Hi""",Bo,2.5,Pop,90,2019,UK,False,0.8,0.6,0.5,0.2,alltime_top',
    "x3,Bad Rank,Cy,1.0,Pop,80,2018,Canada,yes,0.1,0.2,0.3,0.4,alltime_top",
    "4,Short,Di",
    ",,,,,,,,,,,,,",
]) + "\n"


def test_read_csv_binds_by_position_and_nulls_bad_cells(spark, tmp_path):
    path = os.path.join(tmp_path, "tracks.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    rows = R.read_csv(spark, path, RAW_TRACKS).collect()
    assert len(rows) == 5
    by_title = {r.song_title: r for r in rows}
    assert by_title["Hello, World"].alltime_rank == 1 and by_title["Hello, World"].explicit is True
    assert by_title['Say "Hi"'].total_streams_billions == 2.5
    bad = by_title["Bad Rank"]
    assert bad.alltime_rank is None and bad.explicit is None and bad.artist == "Cy"
    short = by_title["Short"]
    assert short.alltime_rank == 4 and short.artist == "Di" and short.total_streams_billions is None
    empty = [r for r in rows if r.song_title is None]
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_overwrite_round_trip_keeps_layout(spark):
    prefix = "t_sink"
    T.create_layers(spark, prefix)
    table = T.table_name(prefix, "bronze", "numbers")
    schema = StructType([RAW_TRACKS["alltime_rank"], RAW_TRACKS["release_year"]])
    T.create_table(spark, table, schema, ("release_year",))
    df = spark.createDataFrame([(1, 2000), (2, 2001), (3, 2001)], "alltime_rank int, release_year int")
    for _ in range(2):
        T.overwrite_table(df.select("release_year", "alltime_rank"), table)
        assert sorted(tuple(r) for r in spark.table(table).select("alltime_rank", "release_year").collect()) == \
            [(1, 2000), (2, 2001), (3, 2001)]
    assert T.partition_columns(spark, table) == ["release_year"]
    T.append(df.where("alltime_rank = 1"), table)
    assert spark.table(table).count() == 4
    T.replace_partitions(spark.createDataFrame([(9, 2001)], "alltime_rank int, release_year int"), table)
    assert sorted(tuple(r) for r in spark.table(table).select("alltime_rank", "release_year").collect()) == \
        [(1, 2000), (1, 2000), (9, 2001)]


def test_table_folder_left_by_an_earlier_session_is_registered(spark, tmp_path):
    prefix = "t_orphan"
    T.create_layers(spark, prefix)
    table = T.table_name(prefix, "bronze", "numbers")
    location = f"{spark.catalog.getDatabase(f'{prefix}_bronze').locationUri.rstrip('/')}/numbers"
    # Files as a finished session would leave them: a partitioned folder no catalog knows.
    df = spark.createDataFrame([(1, 2000), (2, 2001)], "alltime_rank int, release_year int")
    df.write.partitionBy("release_year").parquet(location)
    schema = StructType([RAW_TRACKS["alltime_rank"], RAW_TRACKS["release_year"]])
    T.create_table(spark, table, schema, ("release_year",))
    assert sorted(tuple(r) for r in spark.table(table).select("alltime_rank", "release_year").collect()) == \
        [(1, 2000), (2, 2001)]
    T.overwrite_table(spark.createDataFrame([(3, 2002)], "alltime_rank int, release_year int"), table)
    assert [tuple(r) for r in spark.table(table).select("alltime_rank", "release_year").collect()] == [(3, 2002)]
