"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from chartwright import jobs
from tests.conftest import duck
from chartwright.plans.layers import over_silver_sql


def _exact(con, select):
    return con.sql(over_silver_sql(select)).fetchall()


def test_approx_summary_stats(spark, small_dir):
    got = jobs.approx_summary_stats(spark, small_dir).collect()
    assert len(got) == 1
    n, mx, avg, countries = _exact(duck(small_dir), """
        SELECT COUNT(*), MAX(streams), ROUND(AVG(streams), 2), COUNT(DISTINCT country) FROM silver""")[0]
    row = got[0]
    assert row.total_canciones == n and math.isclose(row.max_streams, mx)
    assert math.isclose(row.promedio_streams, avg, abs_tol=0.011)
    assert abs(row.total_paises - countries) <= 0.05 * countries


def test_approx_titles_by_year(spark, odd_dir):
    got = {r.release_date: r.total_tracks for r in jobs.approx_titles_by_year(spark, odd_dir).collect()}
    exact = dict(_exact(duck(odd_dir), "SELECT release_date, COUNT(DISTINCT track_name) FROM silver GROUP BY 1"))
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_streams_quantiles_by_market(spark, small_dir):
    con = duck(small_dir)
    values = {}
    for market, streams in _exact(con, "SELECT market_type, streams FROM silver WHERE streams IS NOT NULL"):
        values.setdefault(market, []).append(streams)
    got = jobs.streams_quantiles_by_market(spark, small_dir).collect()
    markets = {m for (m,) in _exact(con, "SELECT DISTINCT market_type FROM silver")}
    assert {r.market_type for r in got} == markets
    for r in got:
        xs = sorted(values.get(r.market_type, []))
        assert r.n_streams == len(xs)
        if not xs:
            assert r.p50 is None and r.p90 is None
            continue
        slack = max(1, 0.01 * len(xs))
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == q]
            assert positions and min(abs(pos - target) for pos in positions) <= slack


def test_approx_top_artists(spark, odd_dir):
    got = jobs.approx_top_artists(spark, odd_dir).collect()
    exact = _exact(duck(odd_dir), """
        SELECT artist_name, SUM(streams) AS t FROM silver GROUP BY 1 ORDER BY t DESC NULLS LAST""")
    truth = {a: t for a, t in exact}
    assert len(got) == min(10, len(exact))
    for r in got:
        assert r.artist_name in truth
        true_total = truth[r.artist_name]
        assert (r.total_streams is None and true_total is None) or \
            abs(r.total_streams - true_total) <= 0.01 * abs(true_total)
    tenth = [t for _, t in exact if t is not None][min(9, len(exact) - 1)]
    names = {r.artist_name for r in got}
    for a, t in exact:
        if t is not None and t >= 1.02 * tenth:
            assert a in names
