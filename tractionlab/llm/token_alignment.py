"""Alignment of two tokenizers' tokens over the same text, and how often tokens end together.

A text is tokenized by byte-level BPE and by SentencePiece. Where a token of each
ends at the same byte, the text is cut; the tokens between two cuts form a group
that covers the same bytes in both. The cuts are found by divide and conquer: from
the middle of an interval, bisection leaps to the nearest place where both end,
and both halves are searched in turn. An interval without such a place is a group.

The last tokens of a group end together, which links them. How often each pair of
ids is linked in a corpus says which tokens of the two vocabularies correspond.

Defined results: a null or empty text has no groups, nor has one that a tokenizer
does not keep byte for byte (U+2581 becomes a space in SentencePiece). Rows are
handled one by one, so repeated rows and ties change nothing; an input column that
has an output's name is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tractionlab.llm.byte_bpe import SPLIT_PATTERN, encoding, parts
from tractionlab.llm.frames import blocks
from tractionlab.llm.piece_bpe import MARK, encode_block, processor, read_model

#: A group: the ids of both tokenizers' tokens over the same bytes.
GROUP = pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))])


def end_after(a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
    """For each place in ``a``, the nearest one from there on whose end ``b`` has too."""
    i, open_ = i.copy(), np.arange(len(i))
    while len(open_):
        ends = b[np.searchsorted(b, a[i[open_]])]
        i[open_] = np.searchsorted(a, ends)
        open_ = open_[a[i[open_]] != ends]
    return i


def end_before(a: np.ndarray, b: np.ndarray, i: np.ndarray) -> np.ndarray:
    """For each place in ``a``, the nearest one up to there whose end ``b`` has too."""
    i, open_ = i.copy(), np.arange(len(i))
    while len(open_):
        ends = b[np.searchsorted(b, a[i[open_]], "right") - 1]
        i[open_] = np.searchsorted(a, ends, "right") - 1
        open_ = open_[a[i[open_]] != ends]
    return i


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of all ends that ``b`` has too, in order.

    Both are ascending, with the first and the last value in common. Intervals
    between known common ends are halved at the common end nearest to their
    middle, all of them at once, until none has a common end inside.
    """
    low, high = np.array([0]), np.array([len(a) - 1])
    found = [low, high[high > 0]]
    while len(low):
        middle = (low + high) // 2
        cut = end_after(a, b, middle)
        last = cut >= high
        cut[last] = end_before(a, b, middle[last])
        inside = cut > low
        low, high, cut = low[inside], high[inside], cut[inside]
        found.append(cut)
        low, high = np.column_stack([low, cut]).ravel(), np.column_stack([cut, high]).ravel()
    return np.sort(np.concatenate(found))


def piece_bytes(own: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a SentencePiece model stands for."""
    pieces = ((i, own.id_to_piece(i)) for i in range(own.get_piece_size()))
    return [bytes([int(p[1:-1], 16)]) if own.is_byte(i) else p.replace(MARK, " ").encode() for i, p in pieces]


def grouped(texts: list[tuple[list[int], list[int]]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> pa.Array:
    """The groups of each text of a block, from its ids in both tokenizers and the bytes of each id."""
    a_ids, b_ids = (np.array(list(chain.from_iterable(t[side] for t in texts)), "i4") for side in (0, 1))
    a_ends, b_ends = np.append(0, np.cumsum(a_sizes[a_ids])), np.append(0, np.cumsum(b_sizes[b_ids]))
    cuts = common_ends(a_ends, b_ends)
    text_ends = np.cumsum([0, *(len(a) for a, _ in texts)])
    groups = [
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
        for ends, ids in ((cuts, a_ids), (np.searchsorted(b_ends, a_ends[cuts]), b_ids))
    ]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, text_ends), pa.int32()), pa.StructArray.from_arrays(groups, fields=list(GROUP)))


def align_tokens(df: DataFrame, rank_file: str, model_file: str, text: str = "text", output: str = "groups") -> DataFrame:
    """``df`` with each text's groups: arrays ``a`` of byte-level BPE ids and ``b`` of SentencePiece ids.

    SentencePiece puts a space before a text, so the other tokenizer gets one too.
    """
    with open(rank_file, "rb") as file:
        files = df.sparkSession.sparkContext.broadcast((file.read(), read_model(model_file)))

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, model = files.value
        first, second, table = encoding(ranks, SPLIT_PATTERN), processor(model), {}
        b_bytes = piece_bytes(second)
        a_sizes = np.array([len(first.decode_single_token_bytes(i)) for i in range(first.n_vocab)])
        b_sizes = np.array([len(token) for token in b_bytes])

        def tokens(text: str, packed: bytes) -> tuple[list[int], list[int]]:
            whole = f" {text}"
            a = [i for part in parts(whole) for i in first.encode_ordinary(part)]
            b = np.frombuffer(packed, "i4").tolist()
            kept = text and first.decode_bytes(a) == b"".join([b_bytes[i] for i in b]) == whole.encode()
            return (a, b) if kept else ([], [])

        for texts in batches:
            for block in blocks(texts):  # Groups take far more memory than texts, so they leave block by block.
                yield grouped(list(map(tokens, block, encode_block(block, second, table))), a_sizes, b_sizes)

    return df.withColumn(output, F.arrow_udf(align, "array<struct<a: array<int>, b: array<int>>>")(df[text]))


def links(groups: Column) -> Column:
    """The linked pairs of ids (``a``, ``b``) of a text's groups, in order."""
    return F.transform(groups, lambda g: F.struct(F.get(g["a"], F.size(g["a"]) - 1).alias("a"), F.get(g["b"], F.size(g["b"]) - 1).alias("b")))


def count_links(df: DataFrame, links: str = "links") -> DataFrame:
    """How often each pair of ids is linked: ``a``, ``b``, ``count`` and ``best``, the most of any pair with that ``b``.

    One token of a linked pair ends with the other, so there are at most as many
    pairs as both vocabularies have bytes, however large the corpus is.
    """
    counts = df.select(F.inline(links)).groupBy("a", "b").agg(F.count("*").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    return counts.join(best, "b")
