"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], \
        f"columns {df.columns} vs {rel.columns}"
    assert_same_rows(rows_of(df), rel.fetchall(), ordered=ordered)
