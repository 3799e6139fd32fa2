"""Exact sums and means of double columns.

Floating-point addition is not associative, so a plain ``sum`` over doubles
depends on how rows fall into tasks: the same data gives results that
differ in the last bits from run to run and from engine to engine. These
measures add finite values as decimals instead (exact, in any order) and
convert to a double once, so the result is the correctly rounded total.
Values that the decimal cannot hold without loss, or that would leave no room to
add up, are added as doubles beside the decimal part; NaN and infinities are
among them, which keeps IEEE semantics (any NaN gives NaN).

Every measure also has the two partial parts, so a sum can be computed in
several grouping steps and combined at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used for accumulation: ten places, 28 integer digits.
EXACT_DECIMAL = "decimal(38,10)"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Larger values go to the double part, which leaves room for 1e13 others.
LARGEST_EXACT = 1e15


def _special(c: Column) -> Column:
    value = c.cast("double")
    return (F.when(F.isnan(value) | (F.abs(value) >= LARGEST_EXACT), True)
            .otherwise(value.cast(EXACT_DECIMAL).cast("double") != value))


def finite_part(c: ColumnOrName) -> Column:
    """Decimal sum of the values that it holds exactly (an aggregate; NULL when there are none)."""
    col = _col(c)
    return F.sum(F.when(~_special(col), col.cast(EXACT_DECIMAL)))


def special_part(c: ColumnOrName) -> Column:
    """Double sum of the values that no decimal can hold (an aggregate; NULL when there are none)."""
    col = _col(c)
    return F.sum(F.when(_special(col), col))


def combine(finite: Column, special: Column, places: int | None = None) -> Column:
    """The double total of a decimal part and a special part, optionally rounded first."""
    both = special + F.coalesce(finite.cast("double"), F.lit(0.0))
    if places is not None:
        finite, both = F.round(finite, places), F.round(both, places)
    return F.when(special.isNull(), finite.cast("double")).otherwise(both)


def exact_sum(c: ColumnOrName, places: int | None = None) -> Column:
    """Sum of non-NULL values, NULL when there are none; rounded half up to ``places`` if given."""
    return combine(finite_part(c), special_part(c), places)


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of non-NULL values, NULL when there are none: the exact sum over the count."""
    n = F.count(_col(c))
    return F.when(n > 0, exact_sum(c) / n)


def sum_sql(x: str, places: int | None = None) -> str:
    """The same sum as a DuckDB expression over column ``x``."""
    odd = (f"(CASE WHEN isnan({x}) OR abs({x}) >= {LARGEST_EXACT:.0f} THEN TRUE "
           f"ELSE CAST(TRY_CAST({x} AS DECIMAL(38,10)) AS DOUBLE) <> {x} END)")
    special = f"SUM(CASE WHEN {odd} THEN {x} END)"
    finite = f"SUM(CASE WHEN NOT {odd} THEN TRY_CAST({x} AS DECIMAL(38,10)) END)"
    both = f"({special} + COALESCE(CAST({finite} AS DOUBLE), 0))"
    if places is not None:
        finite, both = f"ROUND({finite}, {places})", f"ROUND({both}, {places})"
    return f"(CASE WHEN {special} IS NULL THEN CAST({finite} AS DOUBLE) ELSE {both} END)"


def mean_sql(x: str) -> str:
    """The same mean as a DuckDB expression over column ``x``."""
    return f"(CASE WHEN COUNT({x}) > 0 THEN {sum_sql(x)} / COUNT({x}) END)"
