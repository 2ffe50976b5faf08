"""Order-independent fingerprints of documents that can be updated in place.

Every paragraph is hashed into a wide vector of 8-bit values. A document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo 2**30, after
the number of paragraphs. Equal paragraphs in any order give equal fingerprints;
adding or removing a paragraph adds or subtracts its vector; and the cosine of
two centred fingerprints estimates how many paragraphs they share.

Two lanes travel in one bigint, so a fingerprint is an array<bigint>.

Defined results: null and empty texts have no paragraphs and fingerprint zero,
which is like itself only. Texts count whole, and repeated paragraphs count as
often as they occur. Rows with equal keys are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.llm.frames import unused_names

#: Where a paragraph ends: after a line break or the end of a sentence.
PARAGRAPH_END = r"(?<=\n)|(?<=[.!?] )"

#: Hash words per paragraph; each gives eight lanes.
WORDS = 16

#: One in both lanes of a bigint, what is kept of one lane, and of both.
ONES, LANE, LANES = 0x0000000100000001, 0x3FFFFFFF, 0x3FFFFFFF3FFFFFFF


def paragraphs(text: Column, end: str = PARAGRAPH_END) -> Column:
    """The paragraphs of a text, which together are the whole text."""
    return F.array_remove(F.split(text, end), "")


def fingerprints(df: DataFrame, keys: list[str], text: str = "text", output: str = "fingerprint") -> DataFrame:
    """One row for each value of ``keys``, with the fingerprint of all its texts together.

    Paragraphs are summed where they are read, so a shuffle moves one vector for
    each document and task, and none if ``df`` is already partitioned by a key.
    """
    paragraph = unused_names(df, "paragraph")[0]
    words = [F.xxhash64(F.lit(i), paragraph) for i in range(WORDS)]
    # Lanes are summed apart, so none can run into its neighbour, and paired afterwards.
    total = lambda w, k: F.sum(F.shiftrightunsigned(w, 8 * k).bitwiseAND(0xFF)).bitwiseAND(LANE)
    lanes = [F.shiftleft(total(w, k + 4), 32).bitwiseOR(total(w, k)) for w in words for k in range(4)]
    count = F.count(paragraph)
    zero = F.array_repeat(F.lit(0).cast("bigint"), 1 + len(lanes))
    return (
        df.select(*keys, F.explode_outer(paragraphs(F.col(text))).alias(paragraph))
        .groupBy(*keys)
        .agg(F.when(count > 0, F.array(count, *lanes)).otherwise(zero).alias(output))
    )


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(LANES))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y + ONES * 2**30).bitwiseAND(LANES))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hex digits for each bigint."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two documents have in common, estimated from 0 to 1."""

    def lanes(f: Column) -> Column:
        mean = F.element_at(f, 1) * 127.5
        low = F.transform(f, lambda x: x.bitwiseAND(2**30 - 1) - mean)
        return F.concat(F.slice(low, 2, 4 * WORDS), F.slice(F.transform(f, lambda x: F.shiftright(x, 32) - mean), 2, 4 * WORDS))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0), lambda total, v: total + v)

    x, y = lanes(a), lanes(b)
    cosine = F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))
