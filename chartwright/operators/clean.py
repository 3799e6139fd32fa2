"""Row cleaning and projection operators.

These are thin, composable steps over DataFrames. Each keeps the plan
declarative so that Catalyst can push filters into the scan and prune the
columns nobody reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A conform spec maps each output column to a source column name, a
# (source, type) pair, or a ready Column expression.
ConformSpec = Mapping[str, str | tuple[str, str] | Column]


def conform(df: DataFrame, spec: ConformSpec) -> DataFrame:
    """Select, rename and cast in one projection, in the order of ``spec``.

    One source column may feed several outputs. Casts use ``try_cast`` so a
    value that cannot be represented becomes NULL instead of failing the job.
    """
    exprs = []
    for out, src in spec.items():
        if isinstance(src, Column):
            exprs.append(src.alias(out))
        elif isinstance(src, tuple):
            name, dtype = src
            exprs.append(F.col(name).try_cast(dtype).alias(out))
        else:
            exprs.append(F.col(src).alias(out))
    return df.select(*exprs)


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def drop_empty_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove rows in which every column, or every one of ``columns``, is NULL. NaN is a value."""
    return df.where(~all_null(df.columns if columns is None else columns))


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Remove rows with a NULL in any key column.

    A non-NULL key already implies the row is not empty, so this also does
    the work of :func:`drop_empty_rows` without touching other columns.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def after(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Keep rows whose date is strictly after ``cutoff``; NULL dates drop.

    The column is compared bare, so on a table laid out by that column the
    predicate becomes a partition filter.
    """
    return df.where(F.col(column) > F.to_date(F.lit(cutoff)))


def all_null(columns: Iterable[str]) -> Column:
    """True when every listed column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond
