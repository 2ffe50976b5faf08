"""A training corpus from raw documents: known languages, good quality, no near-copies, packed.

Each stage takes (spark, docs, folder of tables) and works on all documents that
the stage before kept. All stages but the last return the columns of the
documents; the last returns the pieces of the packed training sequences.

Defined results: null and empty texts have no language and go in the first stage. Of
equal texts one stays, the one with the smallest id, or the first read where ids repeat.
Without documents every stage returns no rows. Columns keep their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractionlab.llm import language, simhash
from tractionlab.llm.corpus_reports import documents_with_quality, packed_pieces
from tractionlab.llm.frames import unused_names
from tractionlab.sources.tables import materialized, read_table

#: Texts less like their nearest language than this are in none. Texts of a language
#: are at about 1, and those of a language left out of training mostly below 0.4.
LEAST_LIKENESS = 0.45


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a text in one of the languages that the corpus is labelled with."""
    known = language.learn_languages(docs.select("text", "lang", F.col("doc_id").alias("key")))
    (found,) = unused_names(docs, "found")
    marked = docs.withColumn(found, language.language(F.col("text"), known))
    return marked.where((F.col(found)["lang"] != language.UNKNOWN) & (F.col(found)["likeness"] >= LEAST_LIKENESS)).drop(found)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    # All columns travel as one, so none meets a statistic of the same name.
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return documents_with_quality(packed, read_table(spark, sf_dir, "labels")).where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id."""
    row, print_ = unused_names(docs, "row", "fingerprint")
    marked = docs.withColumns({row: F.monotonically_increasing_id(), print_: simhash.simhash(F.col("text"), 3)})
    marked = materialized(marked, "near-copies")
    prints = marked.select(F.col("doc_id").alias("id"), F.col(print_).alias("fingerprint"), F.col(row).alias("row"))
    groups = simhash.fingerprint_groups(prints, radius=2)
    # The first row of each fingerprint, then of each group: copies are reduced before they meet.
    firsts = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    kept = firsts.join(groups, "fingerprint").groupBy("root").agg(F.min("first")["row"].alias(row))
    return marked.join(kept.select(row), row, "left_semi").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, each with its training sequence and its place there."""
    return packed_pieces(docs)


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("near-copy removal", without_near_copies),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
