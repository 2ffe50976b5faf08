"""Event logs kept as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_white_space
from .export_lines import FIELD_SPLIT, parsed_time

#: Read and write options that keep each line of a CSV file as one value, unchanged.
WHOLE_LINES = {
    "header": True, "sep": "\x01", "quote": "\0", "escape": "\0", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def load_events_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    time_format: str = "yyyy-MM-dd[ HH:mm:ss]",
) -> DataFrame:
    """Read CSV files with a header and a declared schema.

    Declare the time column as ``timestamp_ntz`` (or ``date``): the reader
    parses it without applying any time zone. Values that do not parse become
    null, and such rows drop out of the analyses like any row without a time.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", time_format)
        .schema(schema)
        .csv(path)
    )


def _field(fields: Column, i: int) -> Column:
    """A field without its quotes and the white space outside them; null if empty."""
    raw = F.try_element_at(fields, F.lit(i))
    inner = F.regexp_replace(F.regexp_extract(raw, r'^\s*"(.*)"\s*$', 1), '""', '"')
    return F.nullif(F.when(raw.rlike(r'^\s*".*"\s*$'), inner).otherwise(raw), F.lit(""))


def scan_action_csv(spark: SparkSession, path: str) -> DataFrame:
    """Actions from CSV files with the header ``user_id,date,action``, bad lines kept.

    One row per data line: ``user_id``, ``date``, ``action`` and ``bad_line``. A
    line is bad if a quote stays open, it has not exactly three fields, or its
    user id or date is neither empty nor valid; ``bad_line`` then holds it
    whole and the other columns are null. Lines of white space are skipped.
    """
    lines = spark.read.options(**WHOLE_LINES).schema("line string").csv(path).where(strip_white_space(F.col("line")) != "")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    split = lines.select("line", (quotes % 2 == 1).alias("open"), F.split("line", FIELD_SPLIT, -1).alias("fields"))
    texts = split.select(
        "line",
        (F.col("open") | (F.size("fields") != 3)).alias("misshapen"),
        F.nullif(strip_white_space(_field(F.col("fields"), 1)), F.lit("")).alias("user"),
        F.nullif(strip_white_space(_field(F.col("fields"), 2)), F.lit("")).alias("time"),
        _field(F.col("fields"), 3).alias("action"),
    )
    typed = texts.withColumns({
        "user_id": F.when(F.col("user").rlike("^[0-9]+$"), F.col("user").try_cast("bigint")),
        "date": parsed_time(F.col("time")),
    })
    bad = F.expr("misshapen OR (user IS NOT NULL AND user_id IS NULL) OR (time IS NOT NULL AND date IS NULL)")
    return typed.select(
        *(F.when(~bad, F.col(c)).alias(c) for c in ("user_id", "date", "action")), F.when(bad, F.col("line")).alias("bad_line")
    )
