"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractionlab.operators.keys import lookup_join
from tractionlab.sources.tables import materialized

#: Nodes with the most links, whose links are spread over all tasks.
HOT_NODES = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for every node that is not the smallest of its component.

    ``links`` has two columns of one type; null ends and loops are left out.
    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it knows, until each component is a star around its
    smallest node. A round is a few joins and aggregates of the links and is
    written to the shared folder, so lineage stays short and a lost executor
    costs one round at most. The links of a node with very many are spread over
    the tasks of a join.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where((a != b))
    pairs, before = materialized(pairs.distinct(), "components"), None
    while (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"), F.count("*").alias("links"))
        large = hung(both, least, "root > node")
        least = large.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("links"))
        small = hung(large, least, "root > least")
        pairs = materialized(small.union(least.select("node", "least")).distinct(), "components")
    return pairs


def hung(links: DataFrame, least: DataFrame, which: str) -> DataFrame:
    """The links for which ``which`` holds, with their ``root`` hung on the ``least`` of their node."""
    found = lookup_join(links, least, ["node"], count_column="links", hot_keys=HOT_NODES)
    return found.where(which).select(F.col("root").alias("node"), F.col("least").alias("root"))
