"""Parsing of legacy CSV activity exports, line by line, with quarantine.

An export file holds a header line ``user_id,date,action`` (sometimes behind a
byte-order mark) and then one action per line. The lines arrive as a table of
``(file_name, line_no, line)``. A good data line has exactly three fields,
split on commas except inside double quotes:

* ``user_id``: all digits after trimming white space;
* ``date``: trimmed, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or
  ``yyyy-MM-dd`` (midnight), and a real calendar date and time;
* ``action``: non-empty after trimming; returned trimmed and lower case.

Every other data line, empty ones included, is quarantined with its file,
line number, raw text and the first failed rule as ``reason``. Parsing is per
line with built-in expressions, so the result does not depend on file order
or on how files are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_category, strip_white_space

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)

# Parsed lines as stored; declared, so that a load without any line can be read too.
PARSED_SCHEMA = (
    "file_name string, line_no bigint, line string, user_id bigint, acted_at timestamp_ntz, action string, "
    "reason string, outcome string"
)

# A comma that is outside double quotes: an even number of quotes follows it.
FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# Accepted date shapes: date and time with a space or a T, or a date alone.
_DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?$"


def _unquote(field: Column) -> Column:
    """Trim a field and remove enclosing double quotes (doubled quotes unescape)."""
    f = strip_white_space(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, strip_white_space(inner)).otherwise(f)


def parsed_time(text: Column) -> Column:
    """Timestamp of an accepted date text, null if malformed or not a real date."""
    parts = F.split(text, "[-T: ]")

    def part(i: int, default: int | None = None) -> Column:
        value = F.try_element_at(parts, F.lit(i)).cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4, 0), part(5, 0), part(6, 0).cast("decimal(8,6)"))
    return F.when(text.rlike(_DATE_SHAPE), made)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line; columns of the good rows plus ``reason`` (null if good).

    The parse runs as successive projections, so each field is split,
    unquoted and checked once.
    """
    data = lines.where(F.col("line_no") > 1)
    text = F.coalesce(F.col("line"), F.lit(""))
    # Only lines holding a quote need the quote-aware split.
    fields = F.when(text.contains('"'), F.split(text, FIELD_SPLIT, -1)).otherwise(F.split(text, ",", -1))
    split = data.select("file_name", "line_no", "line", fields.alias("_f"))
    texts = split.select(
        "file_name",
        "line_no",
        "line",
        F.size("_f").alias("_n"),
        *[_unquote(F.try_element_at(F.col("_f"), F.lit(i + 1))).alias(name) for i, name in enumerate(("_user", "_date", "_action"))],
    )
    typed = texts.select(
        "file_name",
        "line_no",
        "line",
        "_n",
        F.when(F.col("_user").rlike(r"^[0-9]+$"), F.col("_user").try_cast("bigint")).alias("user_id"),
        parsed_time(F.col("_date")).alias("acted_at"),
        clean_category(F.col("_action")).alias("action"),
    )
    n = F.col("_n")
    reason = (
        F.when(F.coalesce(F.col("line"), F.lit("")) == "", F.lit("empty line"))
        .when(n < 3, F.lit("missing field"))
        .when(n > 3, F.lit("extra field"))
        .when(F.col("user_id").isNull(), F.lit("bad user_id"))
        .when(F.col("acted_at").isNull(), F.lit("bad date"))
        .when(F.coalesce(F.col("action"), F.lit("")) == "", F.lit("empty action"))
    )
    return typed.select("file_name", "line_no", "line", "user_id", "acted_at", "action", reason.alias("reason"))


GOOD_COLUMNS = ("file_name", "line_no", "user_id", "acted_at", "action")
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def load_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined lines with a reason)."""
    parsed = parse_export_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def write_parsed_lines(lines: DataFrame, path: str) -> None:
    """Parse once and write good and quarantined lines in one pass, partitioned by ``outcome``."""
    outcome = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    parse_export_lines(lines).withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_parsed_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined lines) written under ``path``; each reads its own partition only."""
    written = spark.read.schema(PARSED_SCHEMA).parquet(path)
    good = written.where(F.col("outcome") == "good").select(*GOOD_COLUMNS)
    bad = written.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return good, bad


def write_export_load(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Load export lines into the table at ``path``: (typed good rows, quarantined lines with a reason)."""
    write_parsed_lines(lines, path)
    return read_parsed_lines(lines.sparkSession, path)
