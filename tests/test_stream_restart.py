"""Streams that go on in a new process, which knows no tables, read every landed row once."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from chartwright.plans import layers as L
from chartwright.plans import pipeline as P
from chartwright.sources import csv_lines as CL
from chartwright.sources import raw as R

# One process: start all streams over what has landed, and report the rows of each table.
PROCESS = """
import json, sys
from chartwright import jobs
from chartwright.session import local_session
base = sys.argv[1]
spark = local_session(cores=4, extra={"spark.sql.warehouse.dir": base + "/warehouse", "spark.checkpoint.dir": base + "/checkpoints"})
names = ["stream_chart_ingest", "stream_silver", "stream_gold_summary", "stream_csv_lines_ingest", "stream_song_debuts"]
found = {name: getattr(jobs, name)(spark, base + "/data") for name in names}
counts = {name: df.count() for name, df in found.items()}
counts["gold_rows"] = found["stream_gold_summary"].groupBy().sum("total_tracks_on_chart").first()[0]
counts["distinct_songs"] = found["stream_song_debuts"].selectExpr("upper(trim(song_title))", "upper(trim(artist))").distinct().count()
print(json.dumps(counts))
"""


def _run(base) -> dict:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", PROCESS, str(base)], env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, cwd=base, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.strip().splitlines()[-1])


def test_all_streams_resume_in_a_new_process(spark, small_dir, tmp_path):
    tracks, charts, lines = R.raw_tracks(spark, small_dir), R.raw_charts(spark, small_dir), R.csv_lines(spark, small_dir)
    data = tmp_path / "data"
    tracks.write.parquet(str(data / "alltime_tracks.parquet"))
    for early in (True, False):
        landed = F.col("landed_at") < F.lit("2024-01-01").cast("timestamp")
        charts.where(landed if early else ~landed).coalesce(1).write.mode("append").parquet(str(data / "chart_positions.parquet"))
        lines.where(F.col("line_id") % 2 == int(early)).coalesce(1).write.mode("append").parquet(str(data / "landed_csv_lines.parquet"))
        counts = _run(tmp_path)
        so_far = R.raw_charts(spark, str(data))
        silver = L.silver(L.bronze_charts(so_far), L.bronze_tracks(tracks), as_of="2026-01-10").count()
        assert counts["stream_chart_ingest"] == so_far.count()
        assert counts["stream_silver"] == counts["gold_rows"] == silver
        assert counts["stream_csv_lines_ingest"] == CL.parse_chart_lines(R.csv_lines(spark, str(data)))[0].count()
        assert counts["stream_song_debuts"] == counts["distinct_songs"] > 0
    assert _run(tmp_path) == counts
    assert (tmp_path / "warehouse").is_dir() and P.charts_table("x")
