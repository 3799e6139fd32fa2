"""Column labels and measures against plain Python models of the same rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartwright.functions import classify as C


def popularity_model(streams):
    if streams is None:
        return "Desconocida"
    if streams < 0.8:
        return "Baja"
    if streams < 1.2:
        return "Media"
    return "Alta"


def danceability_model(value):
    if value is None:
        return "Low Danceability"
    if math.isnan(value):
        return "High Danceability"  # NaN sorts above every number in Spark
    return "High Danceability" if value > 0.7 else "Low Danceability"


def market_model(country):
    return "Major Market" if country in ("USA", "UK", "Canada") else "Global Market"


EDGES = [None, float("nan"), 0.0, 0.7, 0.79, 0.8, 0.7000001, 1.19, 1.2, 2.0, -1.0, float("inf")]
values = st.one_of(st.sampled_from(EDGES), st.floats(min_value=-5, max_value=5, allow_nan=False))
countries = st.one_of(st.none(), st.sampled_from(["USA", "UK", "Canada", "usa", "USA ", " UK", "USA/UK", "Chile"]),
                      st.text(max_size=6))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(values, countries), min_size=1, max_size=40))
def test_labels_match_python_models(spark, rows):
    df = spark.createDataFrame(rows, "v double, country string")
    got = df.select(
        "v", "country",
        C.popularity_category("v").alias("band"),
        C.danceability_class("v").alias("dance"),
        C.market_type("country").alias("market"),
    ).collect()
    for r in got:
        assert r.band == popularity_model(r.v)
        assert r.dance == danceability_model(r.v)
        assert r.market == market_model(r.country)


def test_explicit_duration_and_range(spark):
    df = spark.createDataFrame([(True, 700), (False, 600), (None, None)], "e boolean, d int")
    rows = df.select(C.explicit_label("e").alias("label"), C.duration_class("d", 600).alias("cls"),
                     C.in_range("d").alias("open"), C.in_range("d", 600, 650).alias("closed")).collect()
    assert [r.label for r in rows] == ["Explicita", "No Explicita", "No Explicita"]
    assert [r.cls for r in rows] == ["Long Track", "Standard Track", None]
    assert [r.open for r in rows] == [True, True, True]
    assert [r.closed for r in rows] == [False, True, None]


def test_clock_helpers(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 31),), (dt.date(2026, 1, 20),)], "d date")
    got = df.select(C.days_since("d", "2026-01-10").alias("days"),
                    C.snapshot_literal().alias("snap"),
                    C.round_measure(F.lit(1.005)).alias("r")).collect()
    assert [r.days for r in got] == [10, -10]
    assert got[0].snap == dt.date(2025, 12, 31)
    assert got[0].r in (1.0, 1.01)
    ts = spark.createDataFrame([("2026-01-01 23:30:00",)], "t string").select(
        C.utc_date(F.lit("2026-01-01T23:30:00+00:00").cast("timestamp")).alias("day")).first().day
    assert ts == dt.date(2026, 1, 1)


def test_exact_sums_do_not_depend_on_partitioning(spark):
    from decimal import Decimal

    from chartwright.functions import exact as X
    values = [0.1, 0.2, 0.3, 1.17, 2.05, 0.01] * 50 + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = float(sum(Decimal(repr(v)) for v in values if v is not None))
    for parts in (1, 3, 7):
        row = df.repartition(parts).agg(X.exact_sum("v").alias("s"), X.exact_mean("v").alias("m"),
                                        X.exact_sum("v", 1).alias("r")).first()
        assert row.s == want
        assert row.m == want / 300
        assert row.r == round(want, 1)


def test_exact_sums_keep_ieee_specials(spark):
    from chartwright.functions import exact as X
    rows = [("nan", 1.0), ("nan", float("nan")), ("inf", 2.0), ("inf", float("inf")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.s, r.m) for r in df.groupBy("g").agg(X.exact_sum("v").alias("s"),
                                                         X.exact_mean("v").alias("m")).collect()}
    assert math.isnan(got["nan"][0]) and math.isnan(got["nan"][1])
    assert got["inf"] == (float("inf"), float("inf"))
    assert got["none"] == (None, None)
