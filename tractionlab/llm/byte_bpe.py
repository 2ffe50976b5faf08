"""Byte-level BPE encoding and decoding with the tiktoken library.

Ids travel as one binary value per text: little-endian unsigned 32-bit
integers, four bytes a token. That keeps a text's ids compact in shuffles and
files, and ``octet_length(ids) / 4`` is the token count.

Defined results: a null text has null ids and decodes to null; an empty text
has empty ids. Texts of any length are encoded whole. Rows are handled one by
one, so repeated rows, ties and extra columns change nothing, and an input
column that has an output's name is replaced.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractionlab.llm.frames import each

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of more characters are encoded in parts of about this many.
PART_CHARS = 100_000

#: Where every match of the split pattern ends: before white space that follows
#: other text, and between letters and digits.
SAFE_BOUNDARY = regex.compile(r"(?<=[^\p{White_Space}])(?=\p{White_Space})|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters that encode as the whole does."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The tiktoken encoding of a rank file's content, made once per Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def encode_texts(
    df: DataFrame, rank_file: str, text: str = "text", output: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``df`` with the packed token ids of each whole text."""
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(ranks.value, pattern)
        for texts in batches:
            ids = [b"".join(np.array(encoder.encode_ordinary(p), "<u4").tobytes() for p in parts(t)) for t in each(texts)]
            yield pa.array(ids, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return df.withColumn(output, F.arrow_udf(encode, "binary")(df[text]))


def decode_ids(df: DataFrame, rank_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``df`` with the raw bytes that each value of packed ids stands for.

    Bytes, not text: a cut sequence of ids may end inside a character.
    """
    with open(rank_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(ranks.value, SPLIT_PATTERN)
        for packed in batches:
            values = (p.as_py() for p in packed)
            yield pa.array([None if p is None else encoder.decode_bytes(np.frombuffer(p, "<u4").tolist()) for p in values], pa.binary())

    return df.withColumn(output, F.arrow_udf(decode, "binary")(df[ids]))
