"""Token sequences of fixed capacity: tokenizing, cutting and best-fit packing.

``tokenize`` gives each text its packed ids, ``cut_pieces`` cuts texts that
are longer than a sequence, and ``pack_best_fit`` places the pieces into as
few sequences as it can. Only the pieces' lengths and keys travel to the
packing step, never the ids.

Defined results: a null text counts as empty and still has its end id. A piece
with a null length, or one that no empty sequence could hold, gets a null
sequence and offset. Ties and repeated rows are packed one by one. An empty
table gives an empty table, and input columns that have an output's name are
replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractionlab.llm.byte_bpe import encode_texts
from tractionlab.llm.frames import unused_names, without
from tractionlab.sources.tables import materialized


def tokenize(df: DataFrame, rank_file: str, text: str = "text", output: str = "ids", end_id: int = 0) -> DataFrame:
    """``df`` with each text's ids, ``end_id`` last, as little-endian unsigned 32-bit integers."""
    end = F.lit(end_id.to_bytes(4, "little"))
    return encode_texts(df, rank_file, text, output).withColumn(output, F.concat(F.coalesce(output, F.lit(b"")), end))


def cut_pieces(df: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``piece``, ``start``, ``length``, ``piece_ids``.

    All pieces of a text but the first are full, so the first takes what is left over.
    """
    df = without(df, "piece", "start", "length", "piece_ids")
    (total,) = unused_names(df, "total")
    count = F.ceil(F.col(total) / capacity).cast("int")
    end = F.col(total) - (count - 1 - F.col("piece")) * capacity
    return (
        df.withColumn(total, F.octet_length(ids) / 4)
        .select("*", F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)).alias("piece"))
        .withColumn("start", F.greatest(end - capacity, F.lit(0)).cast("long"))
        .withColumn("length", (end - F.col("start")).cast("long"))
        .withColumn("piece_ids", F.substring(ids, F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4))
        .drop(total)
    )


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; ``lengths`` fall from first to last.

    A piece needs (tokens, documents, attention cost) = (length, 1, length
    squared). It goes to the open sequence that can hold it under every
    capacity and whose residual vector has the least weighted norm afterwards;
    if there is none it opens a sequence.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1) / capacities
    left = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = np.zeros(len(lengths), np.int64)
    least = needs[-1] if len(needs) else None
    opened = count = 0
    room = 1e-9  # the needs are fractions of the capacities
    for i, need in enumerate(needs):
        rest = left[:, :count] - need[:, None]
        cost = weights @ (rest * rest)
        cost[(rest < -room).any(axis=0)] = np.inf
        at = int(cost.argmin()) if count else 0
        if not count or cost[at] == np.inf:
            at, count = count, count + 1
            left[:, at], names[at], opened = 1.0, opened, opened + 1
        name = bins[i] = names[at]
        offsets[i] = used[name]
        used[name] += lengths[i]
        left[:, at] -= need
        if (left[:, at] < least - room).any():  # not even the shortest piece fits any more
            count -= 1
            left[:, at], names[at] = left[:, count], names[count]
    return bins, offsets


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    max_documents: int,
    max_attention: int,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    length: str = "length",
    group_pieces: int = 20_000,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed under three capacities.

    ``capacity`` limits a sequence's tokens, ``max_documents`` its pieces and
    ``max_attention`` the sum of their squared lengths. ``weights`` say how
    much each residual counts in the choice of a sequence. Pieces are dealt at
    random into groups of about ``group_pieces``, each packed in one task on its
    own, so a task's work is the same at any size and every group has short and
    long pieces; at most the last few sequences of a group stay part-filled.
    """
    pieces = without(pieces, "sequence_id", "offset")
    row, group = unused_names(pieces, "row", "group")
    pieces = materialized(pieces.withColumn(row, F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-pieces.count() // group_pieces))
    capacities, shares = np.array([capacity, max_documents, max_attention], float), np.array(weights)
    longest = min(capacity, int(max_attention**0.5)) if max_documents > 0 else -1
    schema = T.StructType(
        pieces.drop(row).schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([(length, "descending"), (row, "ascending")])
        lengths = table[length].to_numpy().astype(float)
        fits = np.flatnonzero(lengths <= longest)
        bins, offsets = best_fit(lengths[fits].astype(np.int64), capacities, shares)
        ids, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        ids[fits], places[fits] = key[0].as_py() * 2**32 + bins, offsets
        outside = ~(lengths <= longest)
        table = table.drop_columns([row, group])
        return table.append_column("sequence_id", pa.array(ids, mask=outside)).append_column(
            "offset", pa.array(places, mask=outside)
        )

    return (
        pieces.withColumn(group, F.pmod(F.xxhash64(row), F.lit(groups)))
        .groupBy(group)
        .applyInArrow(pack, schema)
    )
