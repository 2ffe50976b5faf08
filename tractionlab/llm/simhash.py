"""Near-copies of texts by SimHash, compared tile by tile.

A text's fingerprint takes each bit by majority over the hashes of its word
shingles. Distinct fingerprints are gathered into tiles whose members agree in
the population counts of their four 16-bit quarters. Two fingerprints within
``radius`` bits cannot differ by more than ``radius`` in those counts
together, so only tile pairs within it are compared, each exactly, with
exclusive-or and bit counts.

Defined results: a null text counts as empty; texts without words share
fingerprint zero, which is linked like any other. Copies share a fingerprint
and are compared once, however many there are. Null ids never name a
component: one whose ids are all null has a null id. An empty table gives an
empty table; extra columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tractionlab.llm.components import connected_components
from tractionlab.llm.frames import each
from tractionlab.operators.keys import lookup_join
from tractionlab.sources.tables import materialized

#: Shingles of a text that are hashed at a time.
BLOCK = 100_000

#: Tiles with the same population counts that a task compares with others at a time.
TILES_TOGETHER = 16


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """The SimHash of UTF-8 ``text``, as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    than ``shingle`` words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : start + BLOCK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int, seed: int = 42) -> Column:
    """The fingerprints of a text column, as bigint."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.encode(), shingle, seed) for t in each(texts)], pa.int64())

    return F.arrow_udf(of, "bigint")(text)


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles that connect all that lie within ``radius`` bits.

    Where more pairs are near than there are members, each connected set is
    returned as links to one of its members instead.
    """
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    if np.count_nonzero(near) <= len(a) + len(b):
        i, j = np.nonzero(near)
        return a[i], b[j]
    left, right, open_rows = [], [], near.any(axis=1)
    while open_rows.any():
        rows = np.zeros(len(a), bool)
        rows[root := int(open_rows.argmax())] = True
        size = 0
        while size != (size := int(np.count_nonzero(rows))):
            columns = near[rows].any(axis=0)
            rows = near[:, columns].any(axis=1)
        members = np.concatenate([a[rows], b[columns]])
        left.append(np.full(len(members), a[root]))
        right.append(members)
        open_rows &= ~rows
    return np.concatenate(left), np.concatenate(right)


def link_fingerprints(fingerprints: DataFrame, radius: int, tile: int = 512) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits.

    ``fingerprints`` has one bigint column without repeats. Tiles have about
    ``tile`` members. Fingerprints nearer than the radius are always connected
    by the links, though not each pair by a link of its own. Common population
    counts have many tiles, which are dealt out in parts of ``TILES_TOGETHER``.
    """
    (name,) = fingerprints.columns
    base = 17 + 2 * radius  # a count of 0 to 16, moved by up to the radius either way
    counts = [F.bit_count(F.shiftrightunsigned(name, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    signature = sum((c + radius) * base**i for i, c in enumerate(counts))
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    moves = F.array(*(F.lit(sum(x * base**i for i, x in enumerate(s))) for s in steps))

    marked = fingerprints.select(F.col(name).alias("member"), signature.cast("int").alias("signature"))
    # There are at most 17**4 signatures, so what is known of each can be broadcast.
    sizes = F.broadcast(marked.groupBy("signature").agg(F.ceil(F.count("*") / tile).alias("tiles")))
    tiles = materialized(
        marked.join(sizes, "signature")
        .groupBy("signature", F.pmod(F.xxhash64("member"), "tiles").alias("tile"))
        .agg(F.collect_list("member").alias("members")),
        "tiles",
    ).withColumn("part", F.floor(F.col("tile") / TILES_TOGETHER))
    parts = F.broadcast(tiles.groupBy("signature").agg(F.max("part").alias("last_part")))
    first = tiles.select(
        F.col("members").alias("a"), F.col("tile").alias("first_tile"), F.col("signature").alias("own"), F.explode(moves).alias("move")
    ).withColumn("signature", F.col("own") + F.col("move"))
    first = first.join(parts, "signature").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_part")))
    pairs = first.join(tiles, ["signature", "part"]).where("move != 0 OR first_tile <= tile").select("a", F.col("members").alias("b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, i), (b, j) = ((c.values.to_numpy().view("<u8"), c.offsets.to_numpy()) for c in batch.columns)
            found = [near_pairs(a[i[k] : i[k + 1]], b[j[k] : j[k + 1]], radius) for k in range(len(batch))]
            ends = [np.concatenate([f[side] for f in found]).view("<i8") for side in (0, 1)] if found else [[], []]
            links = pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])
            yield links.filter(pc.not_equal(links["a"], links["b"]))

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_copy_groups(
    docs: DataFrame, radius: int, shingle: int, doc_id: str = "doc_id", text: str = "text", seed: int = 42
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that links of ``radius`` bits or fewer reach.
    """
    marked = docs.select(F.col(doc_id).alias("id"), simhash(F.col(text), shingle, seed).alias("fingerprint"))
    marked = materialized(marked, "fingerprints")
    found = lookup_join(marked, fingerprint_groups(marked, radius).drop("root"), ["fingerprint"], count_column="copies")
    return found.select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def fingerprint_groups(marked: DataFrame, radius: int) -> DataFrame:
    """(``fingerprint``, ``copies``, ``root``, ``component_id``) of each distinct fingerprint in a stored table.

    ``marked`` has an ``id`` and a ``fingerprint``. ``copies`` are its rows with
    that fingerprint, ``root`` is the group's smallest fingerprint and
    ``component_id`` its smallest id.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    found = lookup_join(rooted, components, ["root"], count_column="members")
    return found.select("fingerprint", "copies", "root", "component_id")
