"""Corpus operators applied to the tables ``documents`` and ``labels`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractionlab.llm import byte_bpe, decision_list, filter_audit, language, language_model, packing, piece_bpe, rule_ensemble
from tractionlab.llm import sharding, simhash, token_alignment, word_frequencies
from tractionlab.llm.frames import tokenizer_file
from tractionlab.llm.labelled import labelled_sample
from tractionlab.llm.text_statistics import COUNTS, SHARES, characters, with_statistics, words
from tractionlab.sources.tables import materialized, read_table

#: Labels that a quality classifier is fitted on, at most.
LABELLED_ROWS = 5000

#: What quality classifiers look at.
STATISTICS = ["n_words", *SHARES]

#: Tokens of a training sequence.
SEQUENCE_TOKENS = 2048


def fold(parts: int) -> Column:
    """The part from 0 that a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def documents_with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and ``kept``.

    Texts of under 10 words, or with over a fifth of their words in repeated
    passages, fail outright. A decision list learned from ``labels`` judges the rest.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = with_statistics(labelled_sample(docs, labels, "quality", LABELLED_ROWS)).where(~failed)
    rules = decision_list.learn_decision_list(known.withColumn("rejected", F.col("label") == 0), STATISTICS)
    docs = with_statistics(docs).withColumn("base_failed", failed)
    return docs.withColumn("kept", ~F.col("base_failed") & decision_list.keeps(rules))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    docs = documents_with_quality(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return docs.select("doc_id", *COUNTS, "base_failed", "kept")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of good quality, fitted on three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    known = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality", LABELLED_ROWS, fold(4) != 2)
    model = rule_ensemble.fit_rule_ensemble(with_statistics(known), STATISTICS)
    scored = with_statistics(docs).select("doc_id", (fold(4) == 2).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_pieces(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """All documents as pieces in as few training sequences as possible.

    Only tokens limit a sequence here: its documents and attention cost may be
    as high as 2048 tokens can make them.
    """
    ids = packing.tokenize(docs.select("doc_id", "text"), rank_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.cut_pieces(ids, SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("piece_ids").alias("ids_crc32"))
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS, SEQUENCE_TOKENS, SEQUENCE_TOKENS**2)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``packed_pieces`` of the table ``documents``."""
    return packed_pieces(read_table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where a uniform shuffle puts each document among 16 shards of equally many rows."""
    docs = sharding.shuffle_into_shards(read_table(spark, sf_dir, "documents").select("doc_id", "text"), 16)
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    known = language.learn_languages(docs.where(fold(4) != 2).select("text", "lang", F.col("doc_id").alias("key")))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language.language(F.col("text"), known).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-copies that it belongs to."""
    found = simhash.near_copy_groups(read_table(spark, sf_dir, "documents"), radius=2, shingle=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under an n-gram model and under word frequencies of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", (fold(5) == 1).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = word_frequencies.count_tokens(training)
    model, ngrams = language_model.learn_ngrams(training)
    # One pass scores by both, so texts need neither be stored nor joined.
    by_words, by_ngrams = word_frequencies.frequent_gains(F.col("text"), counts), language_model.held_scores(F.col("text"), model)
    row = F.monotonically_increasing_id().alias("row")
    held = materialized(docs.select("doc_id", "held_out", row, by_words.alias("words"), by_ngrams.alias("score")), "text-scores")
    found = word_frequencies.frequency_scores(held.drop("score"), counts, "row", "words")
    found = found.join(language_model.whole_scores(held.select("row", "score"), model, ngrams, "row", "score"), "row")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids, and of what they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def later_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copied``: whether a smaller doc_id has the same ``digest``.

    Only the first document of each digest is looked up, by digest and id, so a
    text with very many copies does not gather in one task.
    """
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return docs.join(firsts, ["digest", "doc_id"], "left").withColumn("copied", F.col("first").isNull() & F.col("doc_id").isNotNull())


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and the good and toxic documents lost.

    A: under 200 words. B: under half of the words distinct. C: over 2% capital
    letters. D: a markup character. E: a copy of an earlier document.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", words(F.col("text")))
    docs = docs.select(
        "doc_id",
        "source",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * characters(F.col("text"), "A-Z") > 2 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    docs = later_copies(materialized(docs, "filter-checks")).withColumnRenamed("copied", "E")
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    steps = filter_audit.audit_filters(docs.join(labels, "doc_id", "left"), "source", list("ABCDE"), ["good", "toxic"])
    return steps.withColumn("filter_order", F.array_join("filter_order", "")).drop("filter")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how common its linked pairs of ids are."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    docs = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    tokens = lambda side: F.size(F.flatten(f"groups.{side}")).cast("bigint")
    # As text, groups read "[{[1, 2], [3]}, {[4], [5]}]"; the digest is of "1,2|3;4|5".
    groups = F.col("groups").cast("string")
    for written, short in (("]}, {[", ";"), ("], [", "|"), (", ", ",")):
        groups = F.replace(groups, F.lit(written), F.lit(short))
    docs = docs.select(
        "row",
        "doc_id",
        tokens("a").alias("n_a"),
        tokens("b").alias("n_b"),
        F.size("groups").cast("bigint").alias("n_groups"),
        F.when(F.size("groups") == 0, "").otherwise(F.sha2(F.btrim(groups, F.lit("[{}]")), 256)).alias("groups_sha256"),
        token_alignment.links(F.col("groups")).alias("links"),
    )
    docs = materialized(docs, "aligned-documents")
    counts = F.broadcast(materialized(token_alignment.count_links(docs), "link-counts"))
    found = docs.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row")
    found = found.agg(F.count("*").alias("n_links"), F.count_if(F.col("count") == F.col("best")).alias("n_best"), F.sum("count").alias("count_sum"))
    docs = docs.drop("links").join(found, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
    return docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's SentencePiece ids, and of what they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, model), model)
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
