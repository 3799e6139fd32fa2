"""The landed-line CSV parser against a plain Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from chartwright.schemas import RAW_CHARTS, RAW_TRACKS
from chartwright.sources import csv_lines as CL
from tests.compare import assert_same_rows, rows_of

LINES_SCHEMA = StructType([StructField("line_id", LongType()), StructField("file_name", StringType()),
                           StructField("line_no", IntegerType()), StructField("line", StringType())])

INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")


def _cell(value, dtype):
    name = dtype.typeName()
    if value is None:
        return None
    if name == "integer":
        return int(value) if INT.fullmatch(value) and -2**31 <= int(value) < 2**31 else None
    if name == "double":
        v = value.strip(" \t")
        return float(v) if DOUBLE.fullmatch(v) else None
    if name == "boolean":
        return {"true": True, "false": False}.get(value.lower())
    return value if value != "" else None


def plain_python_parse(lines, schema):
    """Parse (file_name, line_no, line) triples the slow, obvious way."""
    rows, rejected = [], []
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        cells = next(csv.reader([text], strict=False)) if text else [""]
        if len(cells) > len(schema.fields):
            rejected.append((file_name, line_no, line, len(cells), CL.QUARANTINE_REASON))
            continue
        cells = cells + [None] * (len(schema.fields) - len(cells))
        rows.append(tuple(_cell(c, f.dataType) for c, f in zip(cells, schema.fields)) + (file_name, line_no))
    return rows, rejected


def _snapshot(file_name):
    m = re.search(CL.SNAPSHOT_IN_PATH, file_name)
    return dt.date.fromisoformat(m.group(1)) if m else None


# Made-up lines exercising every rule; none of this is real chart data.
HAND_LINES = [
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 1, "﻿wrapped_2025_rank,song_title,artist"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 2,
     '7,"Hello, ""World""", Ann,1.2e0,Pop,+90,200,2020,USA ,TRUE,0.70,.5,1.,NaN,3,wrapped_top'),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 3, "x7,Short Row,Bo, 0.8 \r"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 4, ",,,,,,,,,,,,,,,"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 5, ""),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 6, "\r"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 7, " 8,T,A,1,2,3,4,5,6,yes,1,Y,N,-0.5,9,p"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 8, "9,T,A,1,23,p,3,4,5,false,1,2,3,4,5,6,7"),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 9, '10,"open quote, runs on'),
    ("landing/csv/charts/snapshot=2024-01-01/a.csv", 10, '11,"ab"cd,Z,"1,23",,,,,,False'),
    ("landing/csv/alltime/b.csv", 1, "alltime_rank,song_title"),
    ("landing/csv/alltime/b.csv", 2, "99999999999,Big,Cy,2.5,Pop,100,1999,UK,False,0.1,0.2,0.3,0.4,alltime_top"),
    ("landing/csv/alltime/b.csv", 3, "5,Five,Di,3,Pop,100,1999,UK,true,0.1,0.2,0.3,0.4,alltime_top,extra"),
    ("landing/other/c.txt", 1, "not a chart file"),
    ("landing/other/c.txt", 2, ""),
]


@pytest.fixture(scope="module")
def hand_lines(spark):
    rows = [(i, f, n, line) for i, (f, n, line) in enumerate(HAND_LINES)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _check(lines_df, triples):
    chart_rows, chart_q = CL.parse_chart_lines(lines_df)
    charts = [t for t in triples if t[0].startswith(CL.CHART_FILES)]
    exp_rows, exp_q = plain_python_parse(charts, RAW_CHARTS)
    exp_rows = [r[:16] + (_snapshot(r[16]),) + r[16:] for r in exp_rows]
    assert_same_rows(rows_of(chart_rows), exp_rows)
    assert_same_rows(rows_of(chart_q), exp_q)

    track_rows, track_q = CL.parse_alltime_lines(lines_df)
    tracks = [t for t in triples if t[0].startswith(CL.ALLTIME_FILES)]
    exp_rows, exp_q = plain_python_parse(tracks, RAW_TRACKS)
    assert_same_rows(rows_of(track_rows), exp_rows)
    assert_same_rows(rows_of(track_q), exp_q)


def test_hand_made_lines(hand_lines):
    _check(hand_lines, HAND_LINES)
    rows = {r.line_no: r for r in CL.parse_chart_lines(hand_lines)[0].collect()}
    assert rows[2].song_title == 'Hello, "World"' and rows[2].artist == " Ann"
    assert rows[2].bpm == 90 and rows[2].explicit is True and rows[2].artist_country == "USA "
    assert rows[3].wrapped_2025_rank is None and rows[3].streams_2025_billions == 0.8
    assert all(v is None for v in list(rows[4])[:16])
    assert rows[7].wrapped_2025_rank is None and rows[7].explicit is None
    assert rows[9].song_title == "open quote, runs on"
    assert rows[10].song_title == "abcd" and rows[10].streams_2025_billions is None
    assert sorted(rows) == [2, 3, 4, 7, 9, 10]


def test_file_report_balances(hand_lines):
    report = {r.file_name: r for r in CL.file_report(hand_lines).collect()}
    a = report["landing/csv/charts/snapshot=2024-01-01/a.csv"]
    assert (a.kind, a.lines, a.data_rows, a.quarantined, a.empty_lines, a.null_key_rows) == \
        ("charts", 10, 6, 1, 2, 3)
    b = report["landing/csv/alltime/b.csv"]
    assert (b.kind, b.lines, b.data_rows, b.quarantined, b.empty_lines, b.null_key_rows) == \
        ("alltime", 3, 1, 1, 0, 1)
    c = report["landing/other/c.txt"]
    assert (c.kind, c.lines, c.data_rows, c.quarantined, c.empty_lines, c.null_key_rows) == \
        (None, 2, 0, 0, 1, 0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_landed_tables(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    path = os.path.join(folder, "landed_csv_lines.parquet")
    table = pq.read_table(path).to_pylist()
    triples = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    _check(spark.read.parquet(path), triples)


text_cells = st.text(alphabet=st.sampled_from(list('ab ,"xyzÉñ學\'')), max_size=12)
int_cells = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
float_cells = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32))
chart_rows = st.tuples(int_cells, text_cells, text_cells, float_cells, text_cells, int_cells, int_cells,
                       int_cells, text_cells, st.one_of(st.none(), st.booleans()), float_cells, float_cells,
                       float_cells, float_cells, int_cells, text_cells)


def _written(row):
    """One CSV line as a standard writer produces it (made-up values)."""
    out = io.StringIO()
    cells = ["" if v is None else ("True" if v is True else "False" if v is False else repr(v) if
                                   isinstance(v, float) else str(v)) for v in row]
    csv.writer(out, lineterminator="").writerow(cells)
    return out.getvalue()


@settings(max_examples=5, deadline=None)
@given(st.lists(chart_rows, min_size=1, max_size=30))
def test_round_trip_through_a_csv_writer(spark, rows):
    lines = [(i, "landing/csv/charts/snapshot=2024-01-01/h.csv", i + 2, _written(r)) for i, r in enumerate(rows)]
    parsed, rejected = CL.parse_chart_lines(spark.createDataFrame(lines, LINES_SCHEMA))
    assert rejected.count() == 0
    got = {r.line_no: r for r in parsed.collect()}
    for i, row in enumerate(rows):
        back = got[i + 2]
        for value, field in zip(row, RAW_CHARTS.fields):
            want = None if value == "" else value
            have = back[field.name]
            if isinstance(want, float):
                assert have == pytest.approx(want, rel=1e-6, abs=1e-30)
            else:
                assert have == want, (field.name, value, have, lines[i][3])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parser_matches_its_sql(spark, small_dir, odd_dir, which):
    from tests.compare import assert_matches_sql
    from tests.conftest import duck
    folder = small_dir if which == "small" else odd_dir
    lines = spark.read.parquet(os.path.join(folder, "landed_csv_lines.parquet"))
    con = duck(folder)
    assert_matches_sql(CL.parse_chart_lines(lines)[0], con, CL.PARSED_CHART_LINES_SQL)
    assert_matches_sql(CL.parse_alltime_lines(lines)[0], con, CL.PARSED_ALLTIME_LINES_SQL)
    assert_matches_sql(CL.file_report(lines), con, CL.CSV_FILE_REPORT_SQL)
