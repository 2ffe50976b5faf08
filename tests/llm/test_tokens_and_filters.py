"""SentencePiece encoding, token alignment and the filter audit against brute force, on small made-up rows."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tractionlab.llm import byte_bpe, corpus_reports, filter_audit, piece_bpe, token_alignment
from tractionlab.llm.frames import tokenizer_file

# Odd texts: null, empty, blank, with the marker itself, repeated, unbroken, and with bytes that have no piece.
ODD = [None, "", " ", "  \n\t ", "▁", "a▁ b", "one two", "one two", "x" * 5000, "é中 \U0001f600 Ａ\x00b  c ", "<0x41> </s> <unk>", "it's 5pm  " * 60]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i // 2, t, "x", None, "y") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, groups string, ids string, a string")


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize("held", [0, 300_000])
def test_pieces_equal_the_library(pieces, monkeypatch, held):
    monkeypatch.setattr(piece_bpe, "TABLE_WORDS", held)
    table = {}
    for _ in range(2):
        found = [np.frombuffer(ids, "i4").tolist() for ids in piece_bpe.encode_block([t or "" for t in ODD], pieces, table)]
        assert found == [pieces.encode(t or "") for t in ODD]
    assert max(map(len, table)) <= piece_bpe.LONG_WORD


def test_encoded_pieces_decode_as_the_library_does(odd, pieces):
    model = tokenizer_file("piece_bpe_32k.model")
    rows = piece_bpe.decode_pieces(piece_bpe.encode_pieces(odd, model), model).select("text", "ids", "decoded", "a").collect()
    assert Counter(r.text for r in rows) == Counter(ODD)
    for text, ids, decoded, _ in rows:
        assert (ids, decoded) == ((None, None) if text is None else (pieces.encode(text), pieces.decode(pieces.encode(text))))
    assert piece_bpe.encode_pieces(odd.limit(0), model).count() == 0


def test_common_ends_equal_a_plain_intersection():
    rng = random.Random(2)
    for _ in range(3000):
        end, share = rng.randint(0, 60), rng.choice([0.1, 0.4, 0.9])
        a, b = (np.array(sorted({0, end, *(i for i in range(end) if rng.random() < s)})) for s in (share, 0.5))
        assert token_alignment.common_ends(a, b).tolist() == [i for i, x in enumerate(a) if x in set(b)]


def plain_groups(text, first, pieces):
    """Groups found by walking both tokens' ends from the start."""
    whole = f" {text}".encode()
    a, b = first.encode_ordinary(whole.decode()), pieces.encode(text or "")
    b_bytes = token_alignment.piece_bytes(pieces)
    if not text or b"".join(b_bytes[i] for i in b) != whole:
        return []
    ends = [list(np.cumsum([len(t) for t in tokens])) for tokens in (first.decode_tokens_bytes(a), [b_bytes[i] for i in b])]
    cuts = [(ends[0].index(e) + 1, ends[1].index(e) + 1) for e in ends[0] if e in set(ends[1])]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip([(0, 0), *cuts], cuts, strict=False)]


def test_aligned_groups_and_their_links_equal_brute_force(odd, pieces):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    first = byte_bpe.encoding(open(ranks, "rb").read(), byte_bpe.SPLIT_PATTERN)
    found = token_alignment.align_tokens(odd.repartition(3), ranks, tokenizer_file("piece_bpe_32k.model"))
    rows = found.select("text", "groups", token_alignment.links(F.col("groups")).alias("links"))
    linked = Counter()
    for text, groups, links in rows.collect():
        expected = plain_groups(text, first, pieces)
        assert [tuple(g) for g in groups] == expected and (groups or text in (None, "", "▁", "a▁ b"))
        assert [tuple(pair) for pair in links] == [(a[-1], b[-1]) for a, b in expected]
        linked.update(map(tuple, links))
    counts = {(r.a, r.b): (r["count"], r.best) for r in token_alignment.count_links(rows).collect()}
    assert counts == {(a, b): (n, max(m for (_, other), m in linked.items() if other == b)) for (a, b), n in linked.items()}
    assert token_alignment.count_links(rows.limit(0)).count() == 0


def test_unions_of_posting_lists_equal_sets():
    rng = random.Random(4)
    for _ in range(500):
        lists = [sorted(rng.sample(range(200), rng.choice([0, 1, 5, 150]))) for _ in range(rng.randint(0, 4))]
        assert filter_audit.union(lists) == sorted({i for ids in lists for i in ids})


def test_filters_in_every_order_equal_brute_force(spark):
    rng = random.Random(5)
    flag = lambda share: rng.choices([True, False, None], [share, 1 - share, 0.1])[0]
    rows = [(rng.choice(["hot"] * 5 + ["b", "", None]), flag(0.6), flag(0.2), flag(0.05), flag(0.3)) for _ in range(700)] + [("clean", False, None, False, True)] * 3
    table = spark.createDataFrame(rows, "part string, rows boolean, number boolean, z boolean, good boolean").repartition(5)
    filters = ["rows", "number", "z"]
    audit = filter_audit.audit_filters(table, "part", filters, ["good"]).collect()
    found = {(r.part, *r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley) for r in audit}
    expected, credit = {}, Counter()
    for part in {r[0] or "" for r in rows}:
        own = [r for r in rows if (r[0] or "") == part]
        for order in permutations(filters):
            left = own
            for step, name in enumerate(order, 1):
                at = filters.index(name) + 1
                gone, left = [r for r in left if r[at]], [r for r in left if not r[at]]
                credit[part, name] += len(gone)
                alone = sum(bool(r[at]) and not any(r[i] for i in (1, 2, 3) if i != at) for r in own)
                expected[part, *order, step] = (len(left), len(gone), sum(bool(r[at]) for r in own) - len(gone), alone, sum(bool(r[4]) for r in gone))
    assert found == {key: (*value, credit[key[0], key[key[-1]]]) for key, value in expected.items()} and len(audit) == len(found)
    assert filter_audit.audit_filters(table.limit(0), "part", filters).count() == 0


def test_only_later_copies_are_marked(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "b"), (9, "b"), (None, "c")]
    found = corpus_reports.later_copies(spark.createDataFrame(rows, "doc_id bigint, digest string"))
    assert Counter((r.doc_id, r.digest) for r in found.where("copied").collect()) == Counter([(3, "a"), (9, "b")])
