"""Removal of boilerplate lines: lines that many sites share.

Per line, HyperLogLog sketches of the sites that hold it are merged by
aggregation. Lines far above or below the threshold are settled by the
estimate; those near it get an exact count of distinct sites. The first
document that holds a boilerplate line keeps it (the smallest key, and in it
the first place), so no text leaves the corpus altogether.

Lines are compared without the blanks around them, by 96 bits of hashes. Every
line that holds a word counts, however short; blank lines stay. A null site
counts as no site and a null text stays null. Rows that share a key and a text are
edited alike.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartwright.llm.key_lists import with_details
from chartwright.sources.scratch import stored

MIN_SITES = 10
LOG_REGISTERS = 12    # HyperLogLog registers, as a power of two
_LINE = ("_h1", "_h2")


def _lines(docs: DataFrame, key: str, text: str, site: str, origins: DataFrame | None) -> DataFrame:
    """One row per line that can be boilerplate: two hashes, site, place, and the key and text that it belongs to."""
    lines = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_text"), F.col(site).cast("string").alias("_site"),
                        F.posexplode(F.split(text, "\n")).alias("_place", "_line"))
    clean = F.trim(F.col("_line"))
    lines = lines.filter(F.col("_line").rlike(r"\S")).select(
        F.xxhash64(clean).alias("_h1"), F.hash(clean).alias("_h2"), "_site", "_id", "_text", "_place")
    if origins is not None:
        lines = with_details(lines, origins.select(F.col(key).alias("_id"), F.struct(F.col(site).cast("string").alias("site")).alias("_origin")), "_id")
        lines = lines.withColumn("_site", F.when(F.col("_origin").isNull(), F.col("_site")).otherwise(F.col("_origin.site")))
    return stored(lines.select(*_LINE, "_site", F.struct("_id", "_text").alias("_key"), "_place"), "lines")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` distinct sites, with their first occurrence."""
    error = 1.04 / math.sqrt(1 << LOG_REGISTERS)
    margin = max(1.0, 4 * error * min_sites)
    spread = stored(lines.groupBy(*_LINE)
                    .agg(F.hll_sketch_agg("_site", F.lit(LOG_REGISTERS)).alias("sketch"), F.count(F.lit(1)).alias("n"),
                         F.min(F.struct("_key", "_place")).alias("_first"))
                    .filter(F.col("n") >= min_sites)
                    .select(*_LINE, "_first", F.hll_sketch_estimate("sketch").alias("sites")), "line-spread")
    sure = spread.filter(F.col("sites") > min_sites + margin).select(*_LINE, "_first")
    near = spread.filter(F.abs(F.col("sites") - min_sites) <= margin).select(*_LINE, "_first")
    exact = (lines.join(near, list(_LINE)).groupBy(*_LINE, "_first", "_site").agg(F.lit(1).alias("one"))
             .groupBy(*_LINE, "_first").agg(F.count("_site").alias("sites"))
             .filter(F.col("sites") >= min_sites).select(*_LINE, "_first"))
    return sure.unionByName(exact)


def _without(text: pd.Series, places: pd.Series) -> pd.Series:
    def cut(value: str | None, gone: list[int] | None) -> str | None:
        if value is None or gone is None:
            return value
        dropped = set(gone)
        return "\n".join(x for i, x in enumerate(value.split("\n")) if i not in dropped)

    return pd.Series([cut(*x) for x in zip(text, places)], dtype=object)


def drop_widespread_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                          min_sites: int = MIN_SITES, origins: DataFrame | None = None) -> DataFrame:
    """All rows and columns, boilerplate lines cut from the text, plus ``n_removed_lines``.

    ``origins`` may name another site for some keys, in columns named like those of ``docs``, such as the
    site that a copy was taken from.
    """
    lines = _lines(docs, key, text, site, origins)
    gone = (lines.join(widespread_lines(lines, min_sites), list(_LINE))
            .filter((F.col("_key") != F.col("_first._key")) | (F.col("_place") != F.col("_first._place")))
            .groupBy("_key").agg(F.collect_set("_place").alias("_gone")))
    whole = docs.select(F.struct("*").alias("_row"), F.struct(F.col(key).alias("_id"), F.xxhash64(text).alias("_text")).alias("_key"))
    cut = F.pandas_udf(_without, StringType())
    found, old = F.col("_gone").isNotNull(), F.col("_row")[text]
    edited: Column = F.when(found, cut(F.when(found, old), F.col("_gone"))).otherwise(old)
    kept = [edited.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"]
    return with_details(whole, gone, "_key").select(*kept, F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed_lines"))
