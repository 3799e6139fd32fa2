"""Column-level labels, stamps and measures.

Every function here returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none of them starts a Python worker. Thresholds,
labels and clocks are arguments whose defaults are the job's constants.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Stream bands, in billions: below the first bound is low, below the second medium.
POPULARITY_BOUNDS = (0.8, 1.2)
# Band labels: unknown (no streams), low, medium, high.
POPULARITY_LABELS = ("Desconocida", "Baja", "Media", "Alta")

# Countries whose artists count as a major market, compared exactly.
MAJOR_MARKETS = ("USA", "UK", "Canada")
MARKET_LABELS = ("Major Market", "Global Market")

DANCEABILITY_THRESHOLD = 0.7
DANCEABILITY_LABELS = ("High Danceability", "Low Danceability")

# Explicit-lyrics labels: explicit, and everything else (false or unknown).
EXPLICIT_LABELS = ("Explicita", "No Explicita")

DURATION_LABELS = ("Long Track", "Standard Track")

SNAPSHOT_DATE = "2025-12-31"
CUTOFF_DATE = "2023-01-01"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def popularity_category(streams: ColumnOrName, bounds: tuple[float, float] = POPULARITY_BOUNDS,
                        labels: tuple[str, str, str, str] = POPULARITY_LABELS) -> Column:
    """Band a streams value: NULL is unknown, then low, medium and high.

    The NULL test comes first; NaN compares above every number in Spark, so
    it falls into the high band like any value past the upper bound.
    """
    s = _col(streams)
    low, high = bounds
    unknown, baja, media, alta = labels
    return (F.when(s.isNull(), F.lit(unknown))
            .when(s < F.lit(low), F.lit(baja))
            .when(s < F.lit(high), F.lit(media))
            .otherwise(F.lit(alta)))


def market_type(country: ColumnOrName, major: Iterable[str] = MAJOR_MARKETS,
                labels: tuple[str, str] = MARKET_LABELS) -> Column:
    """Major market for an exact, case-sensitive match; anything else, NULL included, is global."""
    return (F.when(_col(country).isin(*list(major)), F.lit(labels[0]))
            .otherwise(F.lit(labels[1])))


def danceability_class(danceability: ColumnOrName, threshold: float = DANCEABILITY_THRESHOLD,
                       labels: tuple[str, str] = DANCEABILITY_LABELS) -> Column:
    """High when strictly above the threshold; anything else, NULL included, is low."""
    return (F.when(_col(danceability) > F.lit(threshold), F.lit(labels[0]))
            .otherwise(F.lit(labels[1])))


def explicit_label(explicit: ColumnOrName, labels: tuple[str, str] = EXPLICIT_LABELS) -> Column:
    """Explicit for true; false and NULL share the other label."""
    return F.when(_col(explicit), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def duration_class(duration: ColumnOrName, threshold: float,
                   labels: tuple[str, str] = DURATION_LABELS) -> Column:
    """Long when strictly above ``threshold`` (same unit as ``duration``), else standard.

    No default threshold exists, so the caller states one. A NULL duration
    is labelled NULL rather than guessed.
    """
    d = _col(duration)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d > F.lit(threshold), F.lit(labels[0]))
            .otherwise(F.lit(labels[1])))


def stamp(at: dt.datetime | str | None = None) -> Column:
    """The load time: the query's clock, or a pinned instant for reproducible runs."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def snapshot_literal(on: str | dt.date = SNAPSHOT_DATE) -> Column:
    """A constant snapshot date for single-file loads."""
    return F.to_date(F.lit(str(on)))


def days_since(date: ColumnOrName, as_of: str | dt.date | None = None) -> Column:
    """Whole days from ``date`` to ``as_of`` (today by default); negative when it lies ahead."""
    ref = F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)))
    return F.datediff(ref, _col(date)).cast("int")


def round_measure(value: ColumnOrName, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(value), places)


def in_range(value: ColumnOrName, lo: object | None = None, hi: object | None = None) -> Column:
    """Inclusive range test; a missing bound means no limit on that side.

    With both bounds missing the predicate is a literal true, so NULL values
    are kept and Catalyst removes the filter entirely.
    """
    v = _col(value)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
