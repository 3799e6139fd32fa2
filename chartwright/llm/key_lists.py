"""Keep, drop or complete the rows whose key stands in a list, without shuffling the other rows.

A list of keys may be too long to broadcast, while a join by shuffle would move the
whole text of every row. So a bitmap of the keys' hashes, of bounded size, goes to all
tasks first. Rows that it rules out are settled where they are; only the others, the
listed rows and a few that share a hash, meet the list itself. The longer the list,
the more rows share a hash: the bitmap then saves less, but the result stays exact.

The list is met by inner and outer joins. Spark would move a semi or anti join to
before the bitmap, and so shuffle every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.joins import join_large_sides
from chartwright.sources.scratch import stored

MOST_BITS = 2**23      # 1 MB, sent as at most 131,072 rows of 64 bits
BITS_PER_KEY = 16

_WORD, _BITS, _MARK = "_bitmap_word", "_bitmap_bits", "_bitmap_mark"


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows with ``_MARK`` set to 1 where the bitmap holds their key's hash, else 0 or null."""
    bits = 64
    wanted = min(MOST_BITS, BITS_PER_KEY * keys.count())
    while bits < wanted:
        bits *= 2

    def place(df: DataFrame) -> F.Column:
        return F.pmod(F.xxhash64(df[key]), F.lit(bits))

    words = (keys.select(place(keys).alias("place")).groupBy(F.expr("place div 64").alias(_WORD))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias(_BITS)))
    marked = rows.withColumn("_bitmap_place", place(rows)).withColumn(_WORD, F.expr("_bitmap_place div 64")).join(F.broadcast(words), _WORD, "left")
    return marked.withColumn(_MARK, F.expr(f"shiftright({_BITS}, cast(_bitmap_place % 64 as int)) & 1")).select(*[rows[c] for c in rows.columns], _MARK)


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in ``keys``, a frame with this one column; null stands in no list."""
    keys = stored(keys.distinct(), "keys")
    return join_large_sides(_marked(rows, keys, key).filter(F.col(_MARK) == 1), keys, key).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` does not stand in ``keys``, a frame with this one column; rows without a key stay."""
    keys = stored(keys.distinct(), "keys")
    marked = _marked(rows, keys, key)
    listed = F.coalesce(F.col(_MARK), F.lit(0)) == 1
    met = join_large_sides(marked.filter(listed).drop(_MARK), keys.withColumn(_MARK, F.lit(1)), key, "left")
    return marked.filter(~listed).drop(_MARK).unionByName(met.filter(F.col(_MARK).isNull()).drop(_MARK))


def with_details(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """All rows with the other columns of ``details``, which has one row per key; null where the key has none.

    Neither frame may hold columns named like those of the other, but for the key.
    """
    details = stored(details, "details")
    marked = _marked(rows, details.select(key), key)
    listed = F.coalesce(F.col(_MARK), F.lit(0)) == 1
    none = [F.lit(None).cast(kind).alias(name) for name, kind in details.dtypes if name != key]
    return (marked.filter(~listed).select(*rows.columns, *none)
            .unionByName(join_large_sides(marked.filter(listed).drop(_MARK), details, key, "left")))
