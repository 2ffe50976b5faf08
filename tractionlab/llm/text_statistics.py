"""Counts and shares that describe a text's form, as Spark column expressions.

Words are runs of characters other than ASCII white space. A null or empty
text has counts of zero and shares of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.llm.frames import unused_names, without

#: ASCII white space, as characters and as a pattern.
SPACES, SPACE_RUN = " \t\n\x0b\x0c\r", r"[\x20\x09-\x0D]+"

#: Counts by output name.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Shares by output name, each from 0 upwards, that quality rules can use.
SHARES = (
    "mean_word_chars",
    "symbol_share",
    "dup_line_share",
    "repeat_share",
    "upper_share",
)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def characters(text: Column, kept: str) -> Column:
    """How many characters of a text are in the character class ``kept``."""
    return F.regexp_count(text, F.lit(f"[{kept}]"))


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in windows of ``window`` words that occur more than once in the text."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window))))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def places(found: Column) -> Column:
        order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        same = lambda s, x, k: F.coalesce(F.get(s, k)["hash"] == x["hash"], F.lit(False))
        repeated = bound(order, lambda s: F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)))
        return F.sort_array(F.transform(repeated, lambda x: x["place"]))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(bound(places(found), covered))

    return F.when(F.size(words) < window, 0).otherwise(bound(words, lambda w: bound(hashes(w), count)))


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns of ``COUNTS`` (bigint) and ``SHARES`` (double).

    Input columns with those names are replaced, except the text itself.
    """
    clean, split = unused_names(df, "clean", "words")
    df = df.withColumn(clean, F.coalesce(text, F.lit("")))
    df = without(df, *(c for c in (*COUNTS, *SHARES) if c.lower() != text.lower()))
    df = df.withColumn(split, words(F.col(clean)))
    w = F.col(split)
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": characters(F.col(clean), "#*$%&|<>"),
        "n_dup_lines": duplicate_lines(F.col(clean)),
        "n_repeat_words": repeated_words(w),
    }
    df = df.withColumns({name: value.cast("bigint") for name, value in counts.items()})
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    shares = (
        share(F.col("word_chars"), F.col("n_words")),
        share(F.col("n_symbols"), F.col("word_chars")),
        share(F.col("n_dup_lines"), F.size(F.split(clean, "\n"))),
        share(F.col("n_repeat_words"), F.col("n_words")),
        share(characters(F.col(clean), "A-Z"), F.col("word_chars")),
    )
    return df.withColumns(dict(zip(SHARES, shares, strict=True))).drop(clean, split)
