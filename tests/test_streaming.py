"""Streaming jobs: resume after a stop without loss or repeats, late rows update gold."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from chartwright import jobs
from chartwright.plans import layers as L
from chartwright.plans import pipeline as P
from chartwright.sources import csv_lines as CL
from chartwright.sources import raw as R
from chartwright.streaming import ingest as ST
from tests.compare import assert_same_rows, rows_of


def _land(df, folder, name):
    """Write one landed file, with a later modification time than those before it."""
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    return path


@pytest.fixture()
def landing(tmp_path_factory):
    return str(tmp_path_factory.mktemp("landing"))


def _slices(charts):
    """The chart rows split into three landings by landing time, late ones last."""
    ts = F.col("landed_at")
    return [charts.where(ts < F.lit("2023-01-01").cast("timestamp")),
            charts.where((ts >= F.lit("2023-01-01").cast("timestamp")) & (ts < F.lit("2026-01-01").cast("timestamp"))),
            charts.where(ts >= F.lit("2026-01-01").cast("timestamp"))]


def test_chart_ingest_resumes_without_loss_or_repeats(spark, small_dir, landing):
    charts = R.raw_charts(spark, small_dir)
    parts = _slices(charts)
    prefix = "t_stream_ingest"
    _land(parts[0], landing, "a")
    ST.run(ST.start_chart_ingest(spark, landing + "/*", prefix, max_files_per_trigger=1))
    first = spark.table(P.charts_table(prefix)).count()
    assert first == parts[0].count()
    time.sleep(1)
    _land(parts[1], landing, "b")
    _land(parts[2], landing, "c")
    ST.run(ST.start_chart_ingest(spark, landing + "/*", prefix, max_files_per_trigger=1))
    ST.run(ST.start_chart_ingest(spark, landing + "/*", prefix, max_files_per_trigger=1))
    cols = ["track_id", "rank", "country", "streams", "snapshot_date"]
    got = rows_of(spark.table(P.charts_table(prefix)).select(*cols))
    assert_same_rows(got, rows_of(L.bronze_charts(charts).select(*cols)))


def test_gold_stream_takes_late_rows(spark, small_dir, landing):
    charts = R.raw_charts(spark, small_dir)
    prefix = "t_stream_gold"
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, small_dir), prefix)
    parts = _slices(charts)
    _land(parts[0].union(parts[1]), landing, "a")
    ST.run(ST.start_gold(spark, landing + "/*", prefix, as_of="2026-01-10"))
    time.sleep(1)
    _land(parts[2], landing, "b")
    ST.run(ST.start_gold(spark, landing + "/*", prefix, as_of="2026-01-10", max_files_per_trigger=1))
    got = rows_of(L.gold_sorted(spark.table(P.gold_table(prefix))))
    want = rows_of(L.gold_sorted(L.gold(jobs.silver_rows(spark, small_dir))))
    assert_same_rows(got, want, ordered=True)


def test_silver_stream_matches_batch(spark, small_dir, landing):
    charts = R.raw_charts(spark, small_dir)
    prefix = "t_stream_silver"
    P.setup_environment(spark, prefix)
    P.ingest_tracks(spark, R.raw_tracks(spark, small_dir), prefix)
    for i, part in enumerate(_slices(charts)):
        _land(part, landing, f"p{i}")
        ST.run(ST.start_silver(spark, landing + "/*", prefix, as_of="2026-01-10"))
        time.sleep(1)
    got = rows_of(spark.table(P.silver_table(prefix)).select(*L.silver_columns()))
    assert_same_rows(got, rows_of(jobs.silver_rows(spark, small_dir)))


def test_csv_line_stream_matches_batch(spark, small_dir, landing):
    lines = R.csv_lines(spark, small_dir)
    prefix = "t_stream_csv"
    half = lines.where(F.col("line_id") % 2 == 0)
    rest = lines.where(F.col("line_id") % 2 == 1)
    _land(half, landing, "a")
    ST.run(*ST.start_csv_lines(spark, landing + "/*", prefix))
    time.sleep(1)
    _land(rest, landing, "b")
    ST.run(*ST.start_csv_lines(spark, landing + "/*", prefix))
    rows, rejected = CL.parse_chart_lines(lines)
    got = spark.table(ST.parsed_rows_table(prefix)).select(*rows.columns)
    assert_same_rows(rows_of(got), rows_of(rows))
    q = spark.table(f"{prefix}_bronze.charts_csv_quarantine").select(*rejected.columns)
    assert_same_rows(rows_of(q), rows_of(rejected))


def test_recreated_table_is_filled_again(spark, small_dir, landing):
    charts = R.raw_charts(spark, small_dir)
    prefix = "t_stream_recreate"
    _land(charts, landing, "a")
    ST.run(ST.start_chart_ingest(spark, landing + "/*", prefix))
    n = spark.table(P.charts_table(prefix)).count()
    spark.sql(f"DROP TABLE {P.charts_table(prefix)}")
    time.sleep(1)
    ST.run(ST.start_chart_ingest(spark, landing + "/*", prefix))
    assert spark.table(P.charts_table(prefix)).count() == n == charts.count()


def test_batches_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ST, "MAX_BYTES_PER_TRIGGER", 1)
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "landed"))
    sizes = []
    rows = ST.read_landed(spark, str(tmp_path / "landed"))
    query = rows.writeStream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
    ST.run(query.foreachBatch(lambda batch, _: sizes.append(batch.count())).start())
    assert len(sizes) == 3 and sum(sizes) == 30
