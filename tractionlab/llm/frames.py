"""Column names, token files and blocks of texts, shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


#: Characters that are worked on together.
BLOCK_CHARS = 1_000_000


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with leading underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, whatever their case, so outputs can take them."""
    return df.drop(*names)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def each(texts: pa.Array) -> Iterator[str]:
    """The texts of an Arrow array, a few at a time as Python strings; nulls as empty ones."""
    for start in range(0, len(texts), 64):
        for text in texts.slice(start, 64).to_pylist():
            yield text or ""


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow array in order, in lists of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in each(texts):
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block
