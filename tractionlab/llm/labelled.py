"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.sources.tables import materialized


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """(``text``, ``label``) of documents that have a label, for ``rows`` labels at most, stored.

    Labels are chosen by the hash of their doc_id, so the choice is random but
    repeatable. ``usable`` says which labels may be taken. The chosen ids are few
    enough to broadcast, so the documents are only scanned. As the sample is
    stored, what is computed from its texts is not computed for all documents.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known if usable is None else known.where(usable)
    chosen = known.select("doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return materialized(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled-texts")
