"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tractionlab.llm import byte_bpe, chat_format, corpus_reports, decision_list, fingerprints, language, language_model, packing
from tractionlab.llm import rule_ensemble, sharding, simhash, text_statistics, word_frequencies
from tractionlab.llm.frames import tokenizer_file
from tractionlab.sources import tables

# Odd texts: null, empty, blank, repeated, unbroken, with many scripts and with runs of white space.
ODD = [None, "", " \n\t", "one", "one", "a b\n\na b\n", "x" * 3000, "naïve Ünïcode 中文 \U0001f600!", "a  b   c d\x1ce <|endoftext|>  ", "it's 5pm, isn't it? 12ab34 " * 40]
TEXT = "doc_id bigint, text string, ids string, lang string, score string, Word string, row string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(None if i == 3 else i // 2, t, "x", None, "y", "z", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, TEXT)


def made_up_texts(n, seed=0):
    """Words of two invented languages, with ids."""
    rng, parts = random.Random(seed), {"xa": ["ka", "lo", "mi", "tu"], "yb": ["schr", "ein", "ung", "ach"]}
    for i in range(n):
        lang = ("xa", "yb")[i % 2]
        yield i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 80))), lang


def test_encoding_equals_the_library_and_decodes_to_the_text(odd):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.encoding(open(path, "rb").read(), byte_bpe.SPLIT_PATTERN)
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, path), path).select("text", "ids", "decoded").collect()
    for text, ids, decoded in found:
        assert (ids, decoded) == (None, None) if text is None else np.frombuffer(ids, "<u4").tolist() == encoder.encode_ordinary(text)
        assert text is None or decoded.decode() == text


@pytest.mark.parametrize("size", [1, 7, 50])
def test_long_texts_encode_alike_in_parts(size):
    encoder = byte_bpe.encoding(open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read(), byte_bpe.SPLIT_PATTERN)
    assert isinstance(encoder, tiktoken.Encoding)
    for text in filter(None, ODD):
        parts = list(byte_bpe.parts(text, size))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_packed_pieces_hold_every_id_within_capacity(odd):
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    pieces = packing.cut_pieces(packing.tokenize(odd, tokenizer_file("byte_bpe_50k.tiktoken")), 64)
    rows = packing.pack_best_fit(pieces, 64, 5, 64 * 64, group_pieces=10).collect()
    texts, sequences = {}, {}
    for r in rows:
        texts.setdefault(r.text, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for text, found in texts.items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        copies = ODD.count(text)
        assert sorted(p.piece_ids for p in found) == sorted([ids[4 * p.start : 4 * (p.start + p.length)] for p in found])
        assert sum(p.length for p in found) * 4 == len(ids) * copies
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert sum(r.length for r in found) <= 64 and len(found) <= 5
        assert [r.offset for r in found] == [sum(x.length for x in found[:i]) for i in range(len(found))]
    assert packing.pack_best_fit(pieces.limit(0), 64, 5, 4096).count() == 0


def test_pieces_that_fit_nowhere_have_no_sequence(spark):
    found = packing.pack_best_fit(spark.createDataFrame([(5,), (None,), (99,)], "length bigint"), 10, 4, 100)
    assert {r.length: r.sequence_id is None for r in found.collect()} == {5: False, None: True, 99: True}


def test_shards_are_exact_and_keep_every_row(odd):
    rows = sharding.shuffle_into_shards(odd.union(odd).repartition(3), 6, seed=1, chunk_rows=2).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 2 * len(ODD) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r.text for r in rows) == Counter(ODD * 2)
    assert sharding.shuffle_into_shards(odd.limit(0), 6).count() == 0


def test_matrix_meets_both_totals_and_draws_fairly():
    rows, shards = [7, 0, 13, 5], [9, 8, 8]
    drawn = [sharding.communication_matrix(rows, shards, seed) for seed in range(3000)]
    for matrix in drawn:
        assert [sum(line) for line in matrix] == rows and [sum(c) for c in zip(*matrix, strict=True)] == shards
    assert np.allclose(np.mean(drawn, axis=0), np.outer(rows, shards) / 25, atol=0.1)
    assert np.isclose(np.var([m[2][0] for m in drawn]), 13 * 9 / 25 * 16 / 25 * 12 / 24, rtol=0.15)


def test_near_copies_equal_brute_force(spark, odd):
    base = " ".join(str(i) for i in range(300))
    texts = [base, base, base + " end", base.replace("150", "x"), *(t for _, t, _ in made_up_texts(60)), *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [simhash.fingerprint((t or "").encode(), 3, 42) & (2**64 - 1) for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(g for p, g in zip(prints, groups, strict=True) if (p ^ own).bit_count() <= 6) for own in prints]
    assert {r.doc_id: r.component_id for r in simhash.near_copy_groups(docs, 6, 3).collect()} == dict(enumerate(groups))
    assert simhash.near_copy_groups(odd.limit(0), 2, 3).count() == 0


def test_dense_tiles_keep_all_that_is_connected():
    a = np.arange(64, dtype="<u8")
    left, right = simhash.near_pairs(a, a, 1)
    assert set(np.concatenate([left, right])) == set(a) and set(left) == {0}


def test_language_of_held_out_texts(spark):
    known = language.learn_languages(spark.createDataFrame(list(made_up_texts(200)), "key bigint, text string, lang string"))
    test = spark.createDataFrame([*made_up_texts(60, seed=9), (-1, None, "und"), (-2, "12 !", "und")], "key bigint, text string, lang string")
    found = test.select("lang", language.language(F.col("text"), known).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in found)
    assert test.select(language.language(F.col("text"), {}).alias("f")).where("f.lang != 'und'").count() == 0


def test_texts_in_other_languages_are_dropped_and_short_ones_stay(spark):
    # Made up: two known languages, and texts of syllables or letters that neither has.
    rng = random.Random(3)
    invent = lambda parts: " ".join("".join(rng.choices(parts, k=2)) for _ in range(rng.randint(5, 80)))
    other = [invent(["pyö", "vää", "nok", "ris"]) for _ in range(100)] + [invent("абвгдежзиклмнопрст") for _ in range(100)]
    known = spark.createDataFrame(list(made_up_texts(400)), "doc_id bigint, text string, lang string")
    learned = language.learn_languages(known.withColumnRenamed("doc_id", "key"))
    likeness = lambda df: [r[0] for r in df.select(language.language(F.col("text"), learned)["likeness"]).collect()]
    short = known.withColumn("text", F.substring_index("text", " ", 5))
    assert max(likeness(spark.createDataFrame([(t,) for t in other], "text string"))) < corpus_pipeline.LEAST_LIKENESS
    assert np.mean(np.array(likeness(short)) >= corpus_pipeline.LEAST_LIKENESS) > 0.97
    assert corpus_pipeline.known_languages(spark, known, "").count() == 400


def test_language_model_is_a_distribution_and_reads_stretches_alike(spark):
    texts = spark.createDataFrame(list(made_up_texts(150)), "key bigint, text string, lang string")
    model, table = language_model.learn_ngrams(texts)
    weights, follow = language_model.automaton(model)
    assert np.allclose((10.0 ** weights.astype(float)).sum(axis=1), 1, atol=1e-5)
    codes, _ = language_model.symbols(["kalo mitu", "", "中 " * 900], language_model.symbol_table(model.alphabet))
    state, slow = 0, []
    for code in codes:
        slow.append(weights[state, code])
        state = follow[state, code]
    assert np.allclose(language_model.traverse(codes, weights, follow), slow[language_model.MEMORY :])
    scores = spark.createDataFrame([("kalo mitu kami",), ("schrein achung",), ("qqxz vvwp qxzv",), (None,)], "text string")
    scores = scores.withColumn("place", F.monotonically_increasing_id())
    good, fine, bad, empty = (r.score for r in language_model.score_by_ngrams(scores, model, table).orderBy("place").collect())
    assert min(good, fine) > bad and empty < 0
    assert language_model.automaton(language_model.learn_ngrams(texts.limit(0))[0])[0].shape == (1, language_model.SYMBOLS)


def test_alphabet_comes_from_whole_texts(spark):
    # Made up: the frequent letters begin after 3000 others.
    late = "".join(chr(0x3B1 + i % 17) for i in range(9000))
    model, _ = language_model.learn_ngrams(spark.createDataFrame([("Ab \t\n" * 600 + late,), (None,)], "text string"))
    assert model.alphabet == "ab" + "".join(sorted(set(late)))


def test_rare_ngrams_count_however_little_workers_hold(spark):
    texts = spark.createDataFrame(list(made_up_texts(150)), "key bigint, text string, lang string")
    rows = [*enumerate(["kalo mitu kami", "schrein achung", "qqxz kalo", "", None, "中 tu"]), *((i + 10, t) for i, t, _ in made_up_texts(20, seed=5))]
    scored = spark.createDataFrame(rows, "place bigint, text string").repartition(3)
    found = []
    for states, held in ((2**40, 0), (50, 100), (1, 0)):
        model, weights = language_model.learn_ngrams(texts, states=states, held=held)
        found.append([r.score for r in language_model.score_by_ngrams(scored, model, weights).orderBy("place").collect()])
    assert len(found[0]) == len(rows) and np.allclose(found[0], found[1], atol=1e-3) and np.allclose(found[0], found[2], atol=1e-3)


def test_ngram_scores_do_not_depend_on_parts_and_copies(spark, monkeypatch):
    texts = spark.createDataFrame(list(made_up_texts(60)), "key bigint, text string, lang string")
    scored = spark.createDataFrame([*enumerate(["kalo mitu kami", "qqxz kalo", None]), *((i + 10, t) for i, t, _ in made_up_texts(20, seed=5))], "place bigint, text string")
    found = []
    for chars, brought in ((10**9, 10**9), (500, 20)):
        monkeypatch.setattr(language_model, "PART_CHARS", chars)
        monkeypatch.setattr(language_model, "BROUGHT", brought)
        model, counts = language_model.learn_ngrams(texts, states=1, held=0)
        found.append([r.score for r in language_model.score_by_ngrams(scored, model, counts).orderBy("place").collect()])
        assert (counts.count() == 1) == (chars == 10**9)
    assert np.allclose(found[0], found[1])


def test_ngrams_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "shared_root", lambda _: f"{tmp_path}")
    letters = random.Random(3).choices(string.ascii_lowercase, k=200_000)  # nearly every n-gram is another
    language_model.learn_ngrams(spark.createDataFrame([("".join(letters),)], "text string"), states=1, held=0)
    assert sum(p.stat().st_size for p in tmp_path.rglob("*.parquet")) < 8 * len(letters)


def test_word_scores_equal_brute_force(spark, odd):
    counts = word_frequencies.count_tokens(odd.where("doc_id > 1"))
    found = word_frequencies.score_by_frequency(odd, counts, frequent=3).collect()
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    split = lambda t: [w.decode() for w in (t or "").translate(lower).encode().split()] + [""]
    seen = Counter(w for i, t in enumerate(ODD) if i != 3 and i // 2 > 1 for w in split(t))
    n, total = seen.total(), np.log10(seen.total() + 0.5 * (len(seen) + 1))
    expected = Counter((len(split(t)), sum(w in seen for w in split(t)), round(sum(np.log10(seen[w] + 0.5) - total for w in split(t)), 6)) for t in ODD)
    assert Counter((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected and found[0].train_tokens == n


def test_tokens_split_at_ascii_white_space_only():
    # Made up: every character below U+0300 between letters, at either end and alone.
    texts = [*ODD, *(t for c in map(chr, range(0x300)) for t in (f"A{c}{c}b", f"{c}A b{c}", c))] * 3
    found = [t for lists in word_frequencies.tokens(pa.array(texts)) for t in lists.to_pylist()]
    assert len(texts) > word_frequencies.SPLIT_TEXTS and found == [[*(t or "").encode().lower().split(), b""] for t in texts]


def test_text_probabilities_store_no_texts(spark, odd, tmp_path, monkeypatch):
    odd.write.parquet(f"{tmp_path}/tables/documents.parquet")
    monkeypatch.setattr(tables, "shared_root", lambda _: f"{tmp_path}/stored")
    found = corpus_reports.text_probabilities(spark, f"{tmp_path}/tables").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((r.doc_id, len((r.text or "").encode().split()) + 1) for r in odd.collect())
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    stored = [str(p) for p in (tmp_path / "stored").glob("*/*")]
    assert stored and not any("text" in spark.read.parquet(p).columns for p in stored)


def test_scores_replace_columns_of_their_name_and_keep_others(spark):
    rows = spark.createDataFrame([(1, "a b", 7, 8, "w", "r"), (2, None, 7, 8, "w", "r")], "place int, text string, n_tokens int, score int, word string, row string")
    by_words = word_frequencies.score_by_frequency(rows, word_frequencies.count_tokens(rows))
    by_ngrams = language_model.score_by_ngrams(rows, *language_model.learn_ngrams(rows))
    assert sorted(by_words.columns) == ["base_score", "n_known", "n_tokens", "place", "row", "score", "train_tokens", "word"]
    assert [tuple(r) for r in by_words.orderBy("place").select("n_tokens", "score", "word", "row").collect()] == [(3, 8, "w", "r"), (1, 8, "w", "r")]
    assert sorted(by_ngrams.columns) == ["n_tokens", "place", "row", "score", "word"] and by_ngrams.where("score < 0").count() == 2


def test_statistics_and_learned_rules(spark, odd):
    counted = {r.text: r for r in text_statistics.with_statistics(odd).collect()}
    assert [counted["a b\n\na b\n"][c] for c in text_statistics.COUNTS] == [4, 4, 0, 1, 0]
    assert counted[ODD[-1]].n_repeat_words == counted[ODD[-1]].n_words and counted[None].n_words == 0
    rng = random.Random(1)
    pairs = [(1.4 * rng.random(), rng.random()) for _ in range(600)]
    rows = spark.createDataFrame([(a, b, a >= 1) for a, b in pairs], "a double, b double, rejected boolean")
    rules = decision_list.learn_decision_list(rows, ["a", "b"])
    assert rules and rows.where(decision_list.keeps(rules) == F.col("rejected")).count() <= 12
    assert decision_list.learn_decision_list(rows.where("NOT rejected"), ["a", "b"]) == []
    labelled = rows.withColumn("label", 1 - F.col("rejected").cast("int"))
    model = rule_ensemble.fit_rule_ensemble(labelled, ["a", "b"], trees=5)
    assert labelled.where((model.score() >= 0.5) != (F.col("label") == 1)).count() <= 12
    assert rule_ensemble.fit_rule_ensemble(labelled.limit(0), ["a", "b"]).rules == {}


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    texts = ["One. Two. Three. ", "Three. One. Two. ", "One. Two. ", "Three. ", "", None]
    found = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), ["k"])
    rows = found.orderBy("k").collect()
    a, b, part, last, empty, null = (F.lit(r.fingerprint) for r in rows)
    checks = [a == b, fingerprints.add(part, last) == a, fingerprints.remove(a, last) == part, a != part, empty == null, fingerprints.likeness(a, part) > 0.6, fingerprints.likeness(a, empty) == 0]
    assert all(spark.range(1).select(*(c.alias(str(i)) for i, c in enumerate(checks))).first())


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns, with marks and escapes inside their texts.
    ask, reply = "<|im_end|><|im_start|>assistant ok", "<\\|im_end|> <| \\ é\n"
    turns = spark.createDataFrame([(1, 1, "assistant", reply), (1, 0, "user", ask), (2, 0, None, None)], "c int, t int, role string, text string")
    tables = [
        chat_format.gather_turns(turns, "c", "t", "role", "text").where("c = 1"),
        spark.createDataFrame([(9, ask, reply)], "id int, prompt string, completion string"),
        spark.createDataFrame([(ask, "", reply)], "instruction string, input string, output string"),
        spark.createDataFrame([([("human", ask), ("gpt", reply)],)], "conversations array<struct<from: string, value: string>>"),
    ]
    for table in tables:
        chats = chat_format.format_chats(table)
        read = chats.select(chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.masked_texts(F.col("formatted"), F.col("loss_spans")).alias("m")).first()
        assert [tuple(t) for t in read.t] == [("user", ask), ("assistant", reply)] and read.m == [reply]
    with pytest.raises(ValueError, match="layout"):
        chat_format.format_chats(spark.range(1))


def test_records_of_mixed_layouts_keep_their_turns(spark):
    # Made-up turns: each record fills another layout of the same table.
    kind = "messages array<struct<role: string, content: string>>, prompt string, completion string, instruction string, response string"
    rows = [([("user", "a"), ("assistant", "b")], None, None, None, None), (None, "a", "b", None, None), ([], None, None, "a", "b"), (None, "a", None, None, None)]
    chats = chat_format.format_chats(spark.createDataFrame(rows, kind).coalesce(1))
    read = [[tuple(t) for t in r[0]] for r in chats.select(chat_format.read_turns(F.col("formatted"))).collect()]
    assert read == [[("user", "a"), ("assistant", "b")]] * 3 + [[("user", "a"), ("assistant", "")]]


def test_checksums_of_pieces_are_unsigned(odd):
    row = packing.tokenize(odd.where("text = 'one'").limit(1), tokenizer_file("byte_bpe_50k.tiktoken")).select("ids", F.crc32("ids")).first()
    assert row[1] == zlib.crc32(row[0])
