"""How filters of a corpus interact: what each removes in every order, and what it alone removes.

Rows are sorted by part and number, and each batch of them is a range of row
numbers. In it, every part and filter has a sorted posting list: the numbers of
the rows that fail. Lists are merged for each set of filters by galloping, which
copies a whole run at a time from the list that is behind. A range is bounded
however large its part is, and ranges don't overlap, so the sizes of their unions
add up. What a filter removes after others is the union with it less the one
without it.

Defined results: a null part counts as an empty string, a null check as passed and
a null mark as not set. Repeated rows count as often as they occur. A part whose
rows all pass has zeros, and an empty table has no parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractionlab.sources.tables import materialized


#: What a batch of rows adds to its parts.
SIZES = pa.schema([("part", pa.string()), ("rows", pa.int64()), ("sizes", pa.list_(pa.list_(pa.int64())))])


def gallop(ids: list[int], start: int, limit: int) -> int:
    """The first place from ``start`` on whose id is ``limit`` or more, found in doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        step *= 2
    return bisect_left(ids, limit, start + step // 2, min(start + step, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """The distinct ids of several posting lists, in order."""
    heads = [(ids[0], which, 0) for which, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        head, which, start = heappop(heads)
        ids, limit = lists[which], heads[0][0]
        end = gallop(ids, start, limit) if head < limit else start
        merged += ids[start:end]
        if end < len(ids) and ids[end] == limit:  # The other list has this id too.
            end += 1
        if end < len(ids):
            heappush(heads, (ids[end], which, end))
    for _, which, start in heads:
        merged += lists[which][start:]
    return merged


def union_sizes(lists: Sequence[list[int]]) -> list[int]:
    """The size of the union of every set of lists; bit i of a place in the result stands for list i."""
    return [len(union([ids for i, ids in enumerate(lists) if chosen >> i & 1])) for chosen in range(1 << len(lists))]


def failing_sizes(rows: DataFrame, part: str, filters: list[str], marks: list[str]) -> DataFrame:
    """Per ``part``: ``rows``, and for each set of ``filters`` how many rows fail any of them.

    ``sizes`` holds one array for all rows, then one for those with each mark.
    """
    number = F.monotonically_increasing_id().alias("number")
    flags = [F.coalesce(c, F.lit(False)).alias(f"flag{i}") for i, c in enumerate([*filters, *marks])]
    rows = materialized(rows.select(F.coalesce(part, F.lit("")).alias("part"), number, *flags), "failing-rows")
    rows = rows.repartitionByRange("part", "number").sortWithinPartitions("part", "number")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["number"].to_numpy()
            flags = [batch[f"flag{i}"].to_numpy(zero_copy_only=False) for i in range(len(filters) + len(marks))]
            fails, marked = flags[: len(filters)], [np.ones(len(numbers), bool), *flags[len(filters) :]]
            found, start = [], 0
            for name, same in groupby(batch["part"].to_pylist()):
                end = start + sum(1 for _ in same)
                own = slice(start, end)
                sizes = [union_sizes([numbers[own][f[own] & m[own]].tolist() for f in fails]) for m in marked]
                found.append({"part": name, "rows": end - start, "sizes": sizes})
                start = end
            yield pa.RecordBatch.from_pylist(found, SIZES)

    measured = rows.mapInArrow(measure, "part string, rows bigint, sizes array<array<bigint>>")
    cells = measured.select("part", "rows", F.posexplode("sizes").alias("mark", "sizes"))
    cells = cells.select("part", "mark", F.when(F.col("mark") == 0, F.col("rows")).alias("rows"), F.posexplode("sizes").alias("chosen", "size"))
    cells = cells.groupBy("part", "mark", "chosen").agg(F.sum("rows").alias("rows"), F.sum("size").alias("size"))
    ordered = lambda place, value: F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda x: x[value])
    cells = cells.groupBy("part", "mark").agg(F.max("rows").alias("rows"), ordered("chosen", "size").alias("sizes"))
    return cells.groupBy("part").agg(F.max("rows").alias("rows"), ordered("mark", "sizes").alias("sizes"))


def audit_filters(rows: DataFrame, part: str, filters: list[str], marks: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters (``filter_order``) and ``step`` from 1 on.

    ``filters`` and ``marks`` are boolean columns of ``rows``: true where a row
    fails a filter, and where a mark is set. Per row, all within the part:

    * ``filter``: the one applied at this step; ``kept``: rows left after it;
    * ``removed``: rows that it removes here, and ``<mark>_lost``: those with a mark;
    * ``redundant``: rows that fail it but were removed before;
    * ``unique_fails``: rows that fail it and no other;
    * ``shapley``: what it removes, summed over all orders.

    The result has n * n! rows a part for n filters, so a handful is the most.
    """
    names = F.lit(list(filters))
    bits = lambda order: F.aggregate(order, F.lit(0), lambda total, f: total + F.call_function("shiftleft", F.lit(1), F.array_position(names, f).cast("int") - 1))
    orders = F.array(*(F.lit(list(order)) for order in permutations(filters)))
    steps = failing_sizes(rows, part, list(filters), list(marks)).withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumns({
        "filter": F.get("filter_order", F.col("step") - 1),
        "before": bits(F.slice("filter_order", F.lit(1), F.col("step") - 1)),
        "after": bits(F.slice("filter_order", F.lit(1), F.col("step"))),
    })
    own, every = F.col("after") - F.col("before"), F.lit((1 << len(filters)) - 1)

    def size(chosen: Column, mark: int = 0) -> Column:
        return F.get(F.get("sizes", F.lit(mark)), chosen)

    removed = size(F.col("after")) - size(F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("rows") - size(F.col("after"))).alias("kept"),
        removed.alias("removed"),
        (size(own) - removed).alias("redundant"),
        (size(every) - size(every - own)).alias("unique_fails"),
        *((size(F.col("after"), i) - size(F.col("before"), i)).alias(f"{mark}_lost") for i, mark in enumerate(marks, 1)),
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
