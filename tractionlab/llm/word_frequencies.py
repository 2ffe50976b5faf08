"""Word frequencies of a corpus, and texts scored by them.

A text's tokens are its words with A-Z in lower case and one end, which is the
empty word. Texts are split in Python workers, many words at a time; only
distinct words with their counts, and the rarer words of each text, are shuffled.

Defined results: null texts count as empty and have their end only. Rows are
scored one by one, so repeated rows and ids change nothing. An input column that
has an output's name is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractionlab.llm.frames import unused_names, without
from tractionlab.sources.tables import materialized

#: Texts that are split together.
SPLIT_TEXTS = 2000


def tokens(texts: pa.Array) -> Iterator[pa.ListArray]:
    """The words of each text, split at ASCII white space, with A-Z in lower case, and its end; some texts at a time."""
    for start in range(0, len(texts), SPLIT_TEXTS):
        some = pc.fill_null(texts.slice(start, SPLIT_TEXTS).cast(pa.string()), "")
        some = pc.ascii_trim_whitespace(pc.ascii_lower(some))
        # White space at the end leaves an empty word after it; an empty text is one already.
        some = pc.if_else(pc.equal(some, ""), "", pc.binary_join_element_wise(some, "\n", ""))
        yield pc.ascii_split_whitespace(some).cast(pa.list_(pa.binary()))


def count_tokens(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``): how often each token occurs in column ``text``, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lists in tokens(batch[0]):
                yield pa.RecordBatch.from_arrays(pc.value_counts(lists.flatten()).flatten(), ["word", "n"])

    found = texts.select("text").mapInArrow(count, "word binary, n bigint")
    return materialized(found.groupBy("word").agg(F.sum("n").alias("n")), "token-counts")


def frequent_gains(text: Column, counts: DataFrame, frequent: int = 200_000) -> Column:
    """What workers know of a text's tokens, as struct (``tokens``, ``known``, ``gain``, ``rare``).

    Workers hold the ``frequent`` most frequent tokens, most of any text: ``known``
    counts those, ``gain`` sums their log10(c + 0.5), and ``rare`` are the others.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    shared = SparkSession.active().sparkContext.broadcast((top["word"].combine_chunks(), np.log10(top["n"].to_numpy() + 0.5)))

    def score(texts: pa.Array) -> pa.Array:
        frequent_words, logs = shared.value
        parts = [pa.array([], pa.struct(dict(tokens=pa.int64(), known=pa.int64(), gain=pa.float64(), rare=pa.list_(pa.binary()))))]
        for lists in tokens(texts):
            words, sizes = lists.flatten(), lists.value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = pc.fill_null(pc.index_in(words, value_set=frequent_words), len(logs)).to_numpy()
            others = at == len(logs)
            n_rare = np.bincount(owner[others], minlength=len(sizes))
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), words.filter(pa.array(others)))
            gain = np.bincount(owner, np.append(logs, 0)[at], len(sizes))
            parts.append(pa.StructArray.from_arrays([pa.array(sizes), pa.array(sizes - n_rare), pa.array(gain), rare], ["tokens", "known", "gain", "rare"]))
        return pa.concat_arrays(parts)

    return F.arrow_udf(score, "tokens bigint, known bigint, gain double, rare array<binary>")(text)


def frequency_scores(held: DataFrame, counts: DataFrame, row: str, found: str) -> DataFrame:
    """``held`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` in place of column ``found``.

    ``held`` is a stored table with the ``frequent_gains`` in ``found``, and column ``row`` that no two rows share.
    """
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size, known, gain, seen, added = unused_names(held, "size", "known", "gain", "seen", "added")
    rest = held.select(row, F.explode(F.col(found)["rare"]).alias("word")).join(counts, "word", "left")
    rest = rest.groupBy(row).agg(F.count("n").alias(seen), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias(added))
    # The rare words stay behind, so the join moves numbers only.
    held = held.withColumns({size: F.col(found)["tokens"], known: F.col(found)["known"], gain: F.col(found)["gain"]}).drop(found)
    outputs = {
        "n_tokens": F.col(size),
        "n_known": F.col(known) + F.coalesce(seen, F.lit(0)),
        "train_tokens": F.lit(total).cast("bigint"),
        "base_score": F.col(gain) + F.coalesce(added, F.lit(0.0)) - F.col(size) * F.log10(F.lit(total + 0.5 * (kinds + 1))),
    }
    return held.join(rest, row, "left").withColumns(outputs).drop(size, known, gain, seen, added)


def score_by_frequency(df: DataFrame, counts: DataFrame, text: str = "text", frequent: int = 200_000) -> DataFrame:
    """``df`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's tokens.
    Tokens that workers don't hold are joined to all counts.
    """
    row, found = unused_names(df, "row", "found")
    held = df.select(*without(df, text).columns, frequent_gains(df[text], counts, frequent).alias(found))
    held = materialized(held.withColumn(row, F.monotonically_increasing_id()), "word-scores")
    return frequency_scores(held, counts, row, found).drop(row)
