"""Typed rows from the raw text lines of landed CSV files.

A line is split into cells with one regular expression and each cell is
converted by a strict rule, all with Spark's built-in string functions: the
parse is a map-only, code-generated pass over the lines with no Python
worker and no shuffle, so it scales with the number of lines alone.

Rules, per line (after dropping one trailing carriage return):

* line 1 of a file is its header and empty lines give no row;
* cells are separated by commas outside double quotes; a quoted cell loses
  its quotes and reads a doubled quote as one, and a quote left open runs to
  the end of the line;
* cells bind to columns by position; missing trailing cells are NULL and a
  line with more cells than columns goes to quarantine instead of output;
* empty or invalid cells are NULL. Integers are optionally signed digits
  with no blanks; doubles are decimals with an optional exponent, or NaN,
  blanks around them ignored; booleans are true or false in any case; text
  is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructType

from chartwright.schemas import RAW_CHARTS, RAW_TRACKS

CHART_FILES = "landing/csv/charts/"
ALLTIME_FILES = "landing/csv/alltime/"
QUARANTINE_REASON = "too_many_cells"

# One cell, led by its separator (the line is read with a comma in front).
# Possessive loops keep long quoted titles from deep regex backtracking.
CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,]*+|[^,]*+)'
# A quoted cell: its content up to the closing quote, and any text after it.
QUOTED_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
SNAPSHOT_IN_PATH = r"snapshot=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_cells(text: Column) -> Column:
    """Array of raw cells; an empty line gives one empty cell."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    quoted = cell.startswith('"')
    body = F.regexp_replace(F.regexp_extract(cell, QUOTED_PATTERN, 1), '""', '"')
    tail = F.regexp_extract(cell, QUOTED_PATTERN, 2)
    return F.when(quoted, F.concat(body, tail)).otherwise(cell)


def typed_cell(cell: Column, dtype) -> Column:
    """Convert one unquoted cell by its column's rule; anything else is NULL."""
    if isinstance(dtype, IntegerType):
        return F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast("int"))
    if isinstance(dtype, DoubleType):
        trimmed = F.regexp_replace(cell, r"^[ \t]+|[ \t]+$", "")
        return F.when(trimmed.rlike(DOUBLE_PATTERN), trimmed.try_cast("double"))
    if isinstance(dtype, BooleanType):
        low = F.lower(cell)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, StringType):
        return F.when(cell != "", cell)
    raise TypeError(f"no cell rule for {dtype}")


def classify_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Lines with their cells and outcome: header, empty, quarantined or data.

    The split runs inside a one-row generator: Catalyst pushes filters
    through projections by inlining them, which would split every line a
    second time for the outcome filter, but it does not push them below a
    generator.
    """
    text = clean_line(F.col("line"))
    parsed = F.struct(text.alias("_text"), split_cells(text).alias("_cells"))
    staged = lines.select("file_name", "line_no", "line", F.inline(F.array(parsed)))
    # Unquote every cell once, in its own projection, so the typed columns
    # below read plain values instead of each repeating the unquoting.
    staged = staged.withColumn("_values", F.transform("_cells", unquote))
    outcome = (F.when(F.col("line_no") == 1, F.lit("header"))
               .when(F.col("_text") == "", F.lit("empty"))
               .when(F.size("_cells") > len(schema.fields), F.lit("quarantined"))
               .otherwise(F.lit("data")))
    return staged.withColumn("_outcome", outcome)


def typed_rows(classified: DataFrame, schema: StructType) -> DataFrame:
    """The data lines bound to ``schema`` by position, with file name and line number."""
    cells = [F.try_element_at("_values", F.lit(i + 1)) for i in range(len(schema.fields))]
    return (classified.where(F.col("_outcome") == "data")
            .select(*[typed_cell(c, f.dataType).alias(f.name) for c, f in zip(cells, schema.fields)],
                    "file_name", "line_no"))


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines with more cells than the schema has columns, kept whole with their position."""
    return (classified.where(F.col("_outcome") == "quarantined")
            .select("file_name", "line_no", "line", F.size("_cells").cast("int").alias("cells"),
                    F.lit(QUARANTINE_REASON).alias("reason")))


def snapshot_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, SNAPSHOT_IN_PATH, 1).try_cast("date")


def chart_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(CHART_FILES))


def alltime_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(ALLTIME_FILES))


def parse_chart_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chart-file lines to (typed chart rows with snapshot date, quarantined lines)."""
    classified = classify_lines(chart_lines(lines), RAW_CHARTS)
    rows = typed_rows(classified, RAW_CHARTS)
    rows = rows.select(*RAW_CHARTS.fieldNames(), snapshot_of(F.col("file_name")).alias("snapshot_date"),
                       "file_name", "line_no")
    return rows, quarantine(classified)


def parse_alltime_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All-time-file lines to (typed track rows, quarantined lines)."""
    classified = classify_lines(alltime_lines(lines), RAW_TRACKS)
    return typed_rows(classified, RAW_TRACKS), quarantine(classified)


def file_kind(file_name: Column) -> Column:
    return (F.when(file_name.startswith(CHART_FILES), F.lit("charts"))
            .when(file_name.startswith(ALLTIME_FILES), F.lit("alltime")))


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: lines by outcome, and typed rows whose rank cell is unreadable.

    Files of neither kind are listed too, with their lines and empty lines;
    no schema applies to them, so they produce no rows.
    """
    charts = classify_lines(chart_lines(lines), RAW_CHARTS)
    alltime = classify_lines(alltime_lines(lines), RAW_TRACKS)
    rank = F.try_element_at("_values", F.lit(1))
    null_key = (F.col("_outcome") == "data") & typed_cell(rank, IntegerType()).isNull()
    known = charts.unionByName(alltime).select(
        "file_name", "_outcome", null_key.alias("_null_key"), (F.col("_text") == "").alias("_empty"))
    kind = file_kind(F.col("file_name"))
    other = lines.where(kind.isNull()).select(
        "file_name", F.lit("unparsed").alias("_outcome"), F.lit(False).alias("_null_key"),
        (clean_line(F.col("line")) == "").alias("_empty"))
    tagged = known.unionByName(other)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("_outcome") == "data").alias("data_rows"),
        n(F.col("_outcome") == "quarantined").alias("quarantined"),
        n(F.col("_empty")).alias("empty_lines"),
        n(F.col("_null_key")).alias("null_key_rows"),
    ).select("file_name", file_kind(F.col("file_name")).alias("kind"), "lines", "data_rows",
             "quarantined", "empty_lines", "null_key_rows")


# DuckDB statements stating what the parser returns, over the landed_csv_lines table.

def _duck_cell(index: int, dtype) -> str:
    raw = f"cells[{index}]"
    value = (f"CASE WHEN starts_with({raw}, '\"') THEN "
             f"replace(regexp_extract({raw}, '^\"([^\"]*(?:\"\"[^\"]*)*)\"?(.*)$', 1), '\"\"', '\"') || "
             f"regexp_extract({raw}, '^\"([^\"]*(?:\"\"[^\"]*)*)\"?(.*)$', 2) ELSE {raw} END")
    if isinstance(dtype, IntegerType):
        return f"CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS INTEGER) END"
    if isinstance(dtype, DoubleType):
        trimmed = f"regexp_replace({value}, '^[ \\t]+|[ \\t]+$', '', 'g')"
        return (f"CASE WHEN regexp_full_match({trimmed}, "
                f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') "
                f"THEN TRY_CAST({trimmed} AS DOUBLE) END")
    if isinstance(dtype, BooleanType):
        return f"CASE lower({value}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
    return f"NULLIF({value}, '')"


def _duck_classified(prefix: str, width: int) -> str:
    return f"""
    SELECT file_name, line_no, line, text,
           regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*(?:"|$)[^,]*|[^,]*)', 1) AS cells,
           CASE WHEN line_no = 1 THEN 'header' WHEN text = '' THEN 'empty'
                WHEN len(regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*(?:"|$)[^,]*|[^,]*)', 1)) > {width}
                THEN 'quarantined' ELSE 'data' END AS outcome
    FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM landed_csv_lines
          WHERE starts_with(file_name, '{prefix}'))"""


def _duck_rows(prefix: str, schema: StructType, extra: str = "") -> str:
    cols = ", ".join(f"{_duck_cell(i + 1, f.dataType)} AS {f.name}" for i, f in enumerate(schema.fields))
    return (f"SELECT {cols}{extra}, file_name, line_no FROM ({_duck_classified(prefix, len(schema.fields))}) "
            f"WHERE outcome = 'data'")


PARSED_CHART_LINES_SQL = _duck_rows(
    CHART_FILES, RAW_CHARTS,
    ", TRY_CAST(regexp_extract(file_name, 'snapshot=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS snapshot_date")
PARSED_ALLTIME_LINES_SQL = _duck_rows(ALLTIME_FILES, RAW_TRACKS)

CSV_FILE_REPORT_SQL = f"""
WITH c AS ({_duck_classified(CHART_FILES, len(RAW_CHARTS.fields))}),
a AS ({_duck_classified(ALLTIME_FILES, len(RAW_TRACKS.fields))}),
k AS (SELECT file_name, outcome, text, {_duck_cell(1, IntegerType())} AS rank FROM c
      UNION ALL SELECT file_name, outcome, text, {_duck_cell(1, IntegerType())} AS rank FROM a),
o AS (SELECT file_name, 'unparsed' AS outcome, regexp_replace(line, '\\r$', '') AS text, NULL AS rank
      FROM landed_csv_lines
      WHERE NOT starts_with(file_name, '{CHART_FILES}') AND NOT starts_with(file_name, '{ALLTIME_FILES}'))
SELECT file_name,
       CASE WHEN starts_with(file_name, '{CHART_FILES}') THEN 'charts'
            WHEN starts_with(file_name, '{ALLTIME_FILES}') THEN 'alltime' END AS kind,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE outcome = 'data') AS data_rows,
       COUNT(*) FILTER (WHERE outcome = 'quarantined') AS quarantined,
       COUNT(*) FILTER (WHERE text = '') AS empty_lines,
       COUNT(*) FILTER (WHERE outcome = 'data' AND rank IS NULL) AS null_key_rows
FROM (SELECT * FROM k UNION ALL SELECT * FROM o) GROUP BY file_name
"""
