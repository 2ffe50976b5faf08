"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes a marker (U+2581) for each space, and one before the text.
Where no piece of a model has a marker after another character, no piece reaches
from one word into the next. A text is then cut before each run of markers, each
distinct word is segmented once by a task, and the ids are joined back by the
words' positions. The result equals the library's for the whole text.

Defined results: a null text has null ids and decodes to null; an empty text has
no ids. Texts of any length are encoded whole. Rows are handled one by one, so
repeated rows, ties and extra columns change nothing, and an input column that
has an output's name is replaced.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tractionlab.llm.frames import blocks

#: Stands for a space in pieces.
MARK = "▁"

#: A word with the markers before it.
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")

#: Distinct words whose ids a Python worker keeps from one block of texts to the next.
TABLE_WORDS = 300_000

#: Longer words are not kept, so the table stays small.
LONG_WORD = 100


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    """The processor of a model file's content, made once per Python worker."""
    return SentencePieceProcessor(model_proto=model)


def read_model(model_file: str) -> bytes:
    """The content of a model file, if texts can be cut at markers for that model."""
    with open(model_file, "rb") as file:
        model = file.read()
    own = processor(model)
    pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    if own.normalize(" Ａ  b ") != f"{MARK}{MARK}Ａ{MARK}{MARK}b{MARK}" or any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        raise ValueError(f"{model_file} changes characters or has pieces that reach over a space")
    return model


def encode_block(texts: list[str], own: SentencePieceProcessor, table: dict[str, bytes]) -> list[bytes]:
    """Each text's ids as native 32-bit integers; ``table`` keeps those of words seen before."""
    if len(table) > TABLE_WORDS:
        table.clear()
    split = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
    # The library puts the first marker before each word itself, but has no ids for an empty word.
    table[MARK] = array("i", [own.piece_to_id(MARK)]).tobytes()
    new = list(set(chain.from_iterable(split)).difference(table))
    found = own.encode([word[1:] for word in new], num_threads=1)
    table.update(zip(new, (array("i", ids).tobytes() for ids in found), strict=True))
    packed = [b"".join([table[word] for word in words]) for words in split]
    for word in new:
        if len(word) > LONG_WORD:
            del table[word]
    return packed


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", output: str = "ids") -> DataFrame:
    """``df`` with the token ids of each whole text, as an array."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, table = processor(model.value), {}
        for texts in batches:
            packed = [ids for block in blocks(texts) for ids in encode_block(block, own, table)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype="i4")
            values = pa.array(np.frombuffer(b"".join(packed), "i4"), pa.int32())
            yield pa.ListArray.from_arrays(pa.array(ends), values, mask=texts.is_null())

    return df.withColumn(output, F.arrow_udf(encode, "array<int>")(df[text]))


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """``df`` with the text that the library decodes each array of ids to."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = processor(model.value)
        for arrays in batches:
            values = (a.values.to_numpy(zero_copy_only=False).tolist() if a.is_valid else None for a in arrays)
            yield pa.array([None if v is None else own.decode(v) for v in values], pa.string())

    return df.withColumn(output, F.arrow_udf(decode, "string")(df[ids]))
