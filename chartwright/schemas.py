"""Fixed schemas of the raw inputs and of the four layer tables.

Schemas are declared, never inferred: raw files bind their cells to these
columns by position, and the layer tables are created with exactly these
columns before anything is written to them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw all-time ranking file: 14 columns in file order.
RAW_TRACKS = _struct(
    ("alltime_rank", IntegerType()),
    ("song_title", StringType()),
    ("artist", StringType()),
    ("total_streams_billions", DoubleType()),
    ("primary_genre", StringType()),
    ("bpm", IntegerType()),
    ("release_year", IntegerType()),
    ("artist_country", StringType()),
    ("explicit", BooleanType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("valence", DoubleType()),
    ("acousticness", DoubleType()),
    ("dataset_part", StringType()),
)

# Raw periodic chart file: 16 columns in file order.
RAW_CHARTS = _struct(
    ("wrapped_2025_rank", IntegerType()),
    ("song_title", StringType()),
    ("artist", StringType()),
    ("streams_2025_billions", DoubleType()),
    ("primary_genre", StringType()),
    ("bpm", IntegerType()),
    ("duration_seconds", IntegerType()),
    ("release_year", IntegerType()),
    ("artist_country", StringType()),
    ("explicit", BooleanType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("valence", DoubleType()),
    ("acousticness", DoubleType()),
    ("peak_global_chart_position", IntegerType()),
    ("dataset_part", StringType()),
)

# The 16 data columns of a chart row; file metadata is not part of a row's identity.
CHART_DATA_COLUMNS = tuple(RAW_CHARTS.fieldNames())
TRACK_DATA_COLUMNS = tuple(RAW_TRACKS.fieldNames())

BRONZE_TRACKS = _struct(
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("artist_name", StringType()),
    ("album_name", StringType()),
    ("popularity", DoubleType()),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
    ("release_date", StringType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("bpm", IntegerType()),
    ("ingestion_date", TimestampType()),
)

BRONZE_CHARTS = _struct(
    ("track_id", StringType()),
    ("rank", IntegerType()),
    ("country", StringType()),
    ("streams", DoubleType()),
    ("snapshot_date", DateType()),
    ("ingestion_date", TimestampType()),
)

SILVER = _struct(
    ("rank", IntegerType()),
    ("country", StringType()),
    ("streams", DoubleType()),
    ("snapshot_date", DateType()),
    ("popularity_category", StringType()),
    ("track_id", StringType()),
    ("track_name", StringType()),
    ("artist_name", StringType()),
    ("album_name", StringType()),
    ("popularity", DoubleType()),
    ("duration_ms", LongType()),
    ("explicit", BooleanType()),
    ("release_date", StringType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("bpm", IntegerType()),
    ("days_since_chart", IntegerType()),
    ("market_type", StringType()),
    ("track_duration_type", StringType()),
)

GOLD = _struct(
    ("snapshot_date", DateType()),
    ("total_tracks_on_chart", LongType()),
    ("max_daily_streams", DoubleType()),
    ("min_daily_streams", DoubleType()),
    ("primary_country", StringType()),
    ("market_segment", StringType()),
    ("top_popularity_level", StringType()),
)

# Chart rows that silver leaves out, with the reason.
SILVER_REJECTS = _struct(
    ("wrapped_2025_rank", IntegerType()),
    ("snapshot_date", DateType()),
    ("file_name", StringType()),
    ("landed_at", TimestampType()),
    ("reason", StringType()),
)

# The first landed chart row of each song.
SONG_DEBUTS = _struct(
    ("song_title", StringType()),
    ("artist", StringType()),
    ("snapshot_date", DateType()),
    ("wrapped_2025_rank", IntegerType()),
    ("file_name", StringType()),
    ("landed_at", TimestampType()),
)

# What each snapshot holds, in a form that can be merged over any range of snapshots.
SNAPSHOT_REACH = _struct(
    ("snapshot_date", DateType()),
    ("total_tracks", LongType()),
    ("titles", BinaryType()),
    ("artists", BinaryType()),
    ("countries", BinaryType()),
)

# Lines of landed CSV files that could not be bound to the fixed schema.
CSV_QUARANTINE = _struct(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("cells", IntegerType()),
    ("reason", StringType()),
)


def column_names(schema: StructType) -> list[str]:
    return list(schema.fieldNames())
