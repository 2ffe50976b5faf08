"""Uniform shuffles of a table into shards of exact size.

Each source block of rows learns how many of its rows go to each shard from a
communication matrix, drawn so that every assignment of rows to shards is
equally likely. Blocks permute their rows, send each shard its share, and
every shard permutes what it received.

Defined results: shard sizes differ by at most one row. Rows are told apart by
their place in the table, so nulls, ties and repeated rows are dealt like any
others. An empty table gives an empty table; input columns named ``shard`` or
``slot`` are replaced.
"""

from __future__ import annotations

import json
from math import exp, lgamma
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractionlab.llm.frames import unused_names, without
from tractionlab.sources.tables import materialized


def hypergeometric(rng: Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, drawn without replacement, are good.

    Probabilities are added up outwards from the likeliest count, so the time
    follows the spread of the counts and not their size.
    """
    least, most = max(0, draws - bad), min(good, draws)
    high = low = min(most, max(least, (draws + 1) * (good + 1) // (good + bad + 2)))
    parts = ((good, low), (bad, draws - low))
    p = exp(sum(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for n, k in parts) + lgamma(draws + 1) + lgamma(good + bad - draws + 1) - lgamma(good + bad + 1))
    up = down = p
    left = rng.random() - p
    while left > 0 and (high < most or low > least):
        if high < most:
            up *= (good - high) * (draws - high) / ((high + 1) * (bad - draws + high + 1))
            high, left = high + 1, left - up
            if left <= 0:
                return high
        if low > least:
            down *= low * (bad - draws + low) / ((good - low + 1) * (draws - low + 1))
            low, left = low - 1, left - down
            if left <= 0:
                return low
    return min(most, max(least, (draws + 1) * (good + 1) // (good + bad + 2)))


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows each block sends to each shard; both totals are met exactly."""
    rng, open_places, matrix = Random(seed), list(shards), []
    for count in rows:
        line, others = [], sum(open_places)
        for k, places in enumerate(open_places):
            others -= places
            line.append(hypergeometric(rng, places, others, count - sum(line)))
            open_places[k] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, blocks: int = 1024, chunk_rows: int = 20_000
) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    The rows are stored once under the shared folder, which fixes each row's
    place however often a task is repeated. ``blocks`` bounds the matrix and
    what is broadcast: source partitions beyond it share a block. A shard is
    permuted in chunks of about ``chunk_rows`` rows, so no task holds a shard.
    """
    df = without(df, "shard", "slot")
    row, block, local, fresh, chunk, cuts, first = unused_names(df, "row", "block", "local", "fresh", "chunk", "cuts", "first")
    stored = materialized(df.withColumn(row, F.monotonically_increasing_id()), "shards")
    keyed = stored.withColumns(
        {
            block: F.pmod(F.shiftright(row, 33), F.lit(blocks)),
            local: F.xxhash64(F.lit(2 * seed), row),  # one-to-one, so a row has a key of its own
            fresh: F.xxhash64(F.lit(2 * seed + 1), row),
        }
    )

    counts = {r[0]: r[1] for r in keyed.groupBy(block).count().orderBy(block).collect()}
    total = sum(counts.values())
    sizes = [(total + k) // shards for k in range(shards)]
    matrix = communication_matrix(list(counts.values()), sizes, seed)
    starts = [{"b": b, "r": 1 + sum(line[: k + 1])} for b, line in zip(counts, matrix, strict=True) for k in range(shards - 1)]

    # Each block in the order of its permutation: the row that begins each shard's share.
    ranks = keyed.select(block, local, F.row_number().over(Window.partitionBy(block).orderBy(local)).alias("r"))
    wanted = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(starts)), "array<struct<b:bigint,r:int>>")))
    begins = (
        ranks.join(F.broadcast(wanted), (ranks[block] == wanted.b) & (ranks.r == wanted.r))
        .groupBy("b")
        .agg(F.collect_list(local).alias(cuts))
    )
    sent = (
        keyed.join(F.broadcast(begins), keyed[block] == begins.b, "left")
        .withColumn("shard", F.coalesce(F.size(F.filter(cuts, lambda c: c <= F.col(local))), F.lit(0)))
        .drop(cuts, "b")
    )

    chunks = max(1, -(-total // (shards * chunk_rows)))
    sent = sent.withColumn(chunk, F.shiftright(F.shiftrightunsigned(fresh, 33) * chunks, 31).cast("int"))
    before = Window.partitionBy("shard").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sent.groupBy("shard", chunk)
        .count()
        .select("shard", chunk, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    )
    place = F.row_number().over(Window.partitionBy("shard", chunk).orderBy(fresh))
    return (
        sent.withColumn("slot", place - 1)
        .join(offsets, ["shard", chunk])
        .select(*(sent[c] for c in df.columns), "shard", (F.col("slot") + F.col(first)).alias("slot"))
    )
