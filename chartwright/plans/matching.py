"""Finds the all-time track of a charted song despite typos and title suffixes.

Two songs are compared by the edits that turn one title and artist into the other.
Comparing every song with every track would grow with the square of the data, so
songs and tracks meet only under keys that a pair within the limit must share. With
two edits in all, one of three things holds:

* the titles are equal;
* the artists are equal, and of the track's title, cut in three pieces, one piece
  stands in the song's title, moved by two places at most;
* title and artist have one edit each, and of each, cut in two, one piece is intact.

Each of these keys names most of the song, so a very common title word or an artist
with very many songs alone brings nobody together.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.operators.joins import join_large_sides
from chartwright.plans.catalog import folded
from chartwright.plans.credits import stripped
from chartwright.sources.scratch import stored

MOST_EDITS = 2
CHARACTERS_PER_EDIT = 10
_SUFFIX = r"(?s)(?:[(\[]| - ).*"      # remarks such as '(Remix)', '[Live]' or ' - Remastered'


def bare_title(title: Column) -> Column:
    """A title for comparison, without what follows the first bracket or spaced dash unless nothing else is left."""
    bare = F.regexp_replace(title, _SUFFIX, "")
    return folded(stripped(F.when(stripped(bare) == "", title).otherwise(bare)))


def _start(length: Column, piece: int, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _pieces(text: Column, edits: int) -> Iterator[list[Column]]:
    """The text in ``edits + 1`` pieces, of which that many edits leave one intact."""
    length = F.char_length(text)
    for i in range(edits + 1):
        start = _start(length, i, edits + 1)
        yield [length, F.lit(i), text.substr(start + 1, _start(length, i + 1, edits + 1) - start)]


def _windows(text: Column, edits: int) -> Iterator[list[Column]]:
    """Where an intact piece of another text can stand in this one.

    Edits before and after the piece both count, which bounds how far it can have moved.
    """
    own = F.char_length(text)
    for shorter in range(-edits, edits + 1):      # by how much the other text is shorter
        length = own - shorter
        for i in range(edits + 1):
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                start, end = _start(length, i, edits + 1) + moved, _start(length, i + 1, edits + 1) + moved
                yield [F.when((length >= 0) & (start >= 0) & (end <= own), length), F.lit(i), text.substr(start + 1, end - start)]


def _keys(title: Column, artist: Column, parts) -> Column:
    """All keys of a song (``parts`` is :func:`_windows`) or a track (:func:`_pieces`); NULL where a window does not exist."""
    found = [F.xxhash64(F.lit("title"), title)]
    found += [F.when(n.isNotNull(), F.xxhash64(F.lit("artist"), artist, n, i, piece)) for n, i, piece in parts(title, 2)]
    found += [F.when(n.isNotNull() & m.isNotNull(), F.xxhash64(F.lit("both"), n, i, piece, m, j, other))
              for n, i, piece in parts(title, 1) for m, j, other in parts(artist, 1)]
    return F.array_distinct(F.array(*found))


def similar_songs(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rows (title, artist, track_title, track_artist, edits): the pairs of different songs within the limit.

    Both frames hold distinct comparison forms as ``title`` and ``artist``.
    """
    # A plain explode() adds a filter on the keys' array, which Spark would compute once more per song.
    limit = F.least(F.lit(MOST_EDITS), F.floor((F.char_length("title") + F.char_length("artist")) / CHARACTERS_PER_EDIT))
    left = songs.withColumn("most", limit).where("most > 0").withColumn("key", F.explode_outer(_keys(F.col("title"), F.col("artist"), _windows))).where("key IS NOT NULL")
    right = tracks.select(F.col("title").alias("track_title"), F.col("artist").alias("track_artist"),
                          F.explode_outer(_keys(F.col("title"), F.col("artist"), _pieces)).alias("key"))
    edits = [F.levenshtein("title", "track_title", MOST_EDITS), F.levenshtein("artist", "track_artist", MOST_EDITS)]   # -1 beyond the limit
    pairs = join_large_sides(left, right, "key").select("title", "artist", "track_title", "track_artist", "most", edits[0].alias("in_title"), edits[1].alias("in_artist"))
    close = pairs.where("in_title >= 0 AND in_artist >= 0 AND in_title + in_artist BETWEEN 1 AND most")
    return close.select("title", "artist", "track_title", "track_artist", (F.col("in_title") + F.col("in_artist")).alias("edits")).distinct()


def match_songs(charts: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per charted song as written, with its best track, the track's rank and the edits between them.

    The fewest edits win, then titles that agree with their suffixes, then the
    smallest rank. A song without a track within the limit has NULLs.
    """
    def forms(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"title": bare_title(F.col("song_title")), "by": folded(stripped(F.col("artist"))), "whole": folded(stripped(F.col("song_title")))})

    named = F.col("song_title").isNotNull() & F.col("artist").isNotNull()
    # Stored, as Spark would otherwise work out the forms of every chart row in each of the joins below.
    songs = stored(forms(charts.where(named).select("song_title", "artist").distinct()), "charted-songs")
    known = forms(tracks.where(named).select("song_title", "artist", F.col("alltime_rank").cast("long").alias("alltime_rank")).distinct())
    known = known.select(F.col("title").alias("track_title"), F.col("by").alias("track_artist"), F.col("whole").alias("track_whole"),
                         F.struct(F.col("alltime_rank").isNull().alias("unranked"), "alltime_rank", F.col("song_title").alias("title"), "artist").alias("track"))
    known = stored(known, "known-songs")
    asked, offered = songs.select("title", F.col("by").alias("artist")).distinct(), known.select(F.col("track_title").alias("title"), F.col("track_artist").alias("artist")).distinct()
    equal = join_large_sides(asked, offered, ["title", "artist"], "left_semi")
    same = equal.select("title", "artist", F.col("title").alias("track_title"), F.col("artist").alias("track_artist"), F.lit(0).alias("edits"))
    pairs = same.unionByName(similar_songs(join_large_sides(asked, equal, ["title", "artist"], "left_anti"), offered)).withColumnRenamed("artist", "by")
    candidates = join_large_sides(pairs, known, ["track_title", "track_artist"])
    best = join_large_sides(songs, candidates, ["title", "by"], "left").groupBy("song_title", "artist").agg(
        F.min(F.when(F.col("track").isNotNull(), F.struct("edits", (F.col("whole") != F.col("track_whole")).alias("cut"), "track"))).alias("best"))
    return best.select("song_title", "artist", F.col("best.track.title").alias("track_title"), F.col("best.track.artist").alias("track_artist"),
                       F.col("best.track.alltime_rank").alias("alltime_rank"), F.col("best.edits").cast("int").alias("edits"))
