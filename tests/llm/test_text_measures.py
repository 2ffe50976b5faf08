"""Counts, fingerprints and chat layouts against plain Python versions, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tractionlab.llm import chat_format, fingerprints, simhash, text_statistics
from tractionlab.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts of few distinct words and lines, so that windows and lines repeat and overlap, and odd ones."""
    rng = random.Random(4)
    for n in (0, 1, 4, 5, 6, 9, *range(10, 60)):
        yield "".join(rng.choice(["a", "B", "é$", "中|"]) + rng.choice([" ", " ", "\n", "\t", "\x1c", " \n\n"]) for _ in range(n))
    yield from ["x " * 500, "a b c d e a b c d e", "\n\n \n", "same line\nsame line\n same line", "\x85   #"]


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_version(spark):
    df = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    found = {r.text: tuple(r[c] for c in text_statistics.COUNTS) for r in text_statistics.with_statistics(df).collect()}
    assert found == {t: plain_counts(t) for t in made_up_texts()}


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_a_plain_version(spark):
    df = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    found = {r.text: r.f & (2**64 - 1) for r in df.select("text", simhash.simhash(F.col("text"), 3).alias("f")).collect()}
    assert found == {t: plain_simhash(t) for t in made_up_texts()}


def test_common_population_counts_are_compared_in_parts(spark):
    # One bit of each quarter set: all share their population counts and fill many tiles.
    rng = random.Random(6)
    prints = sorted({sum(1 << 16 * q + rng.randrange(16) for q in range(4)) for _ in range(400)})
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "f bigint"), 2, tile=4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    group = {p: p for p in signed}
    for _ in signed:
        joined = {a: min(group[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2) for a in signed}
        if joined == group:
            break
        group = joined
    assert {p: roots.get(p, p) for p in signed} == group


def test_components_with_a_hub_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(0, i) for i in range(1, 300)] + [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)] + [(i, i + 1) for i in range(700, 740)]
    links += [(None, 5), (800, 800), (0, 1)]
    root = {n: n for pair in links for n in pair if n is not None}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a is not None and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int").repartition(5)).collect()}
    assert found == {n: r for n, r in root.items() if n != r}


def test_fingerprints_of_very_many_paragraphs(spark):
    one = fingerprints.fingerprints(spark.createDataFrame([(0, "again")], "k int, text string"), ["k"]).first().fingerprint
    many = 9_000_000
    rows = spark.range(many).select(F.lit(0).alias("k"), F.lit("again").alias("text"))
    found = fingerprints.fingerprints(rows, ["k"]).first().fingerprint
    lanes = lambda x: (x >> 32, x & (2**32 - 1))
    assert found[0] == many
    assert [lanes(x) for x in found[1:]] == [tuple(many * v % 2**30 for v in lanes(x)) for x in one[1:]]


def test_a_known_fingerprint_selects_its_mapping_alone(spark, monkeypatch):
    # Made-up turns; every other mapping would fail if it were tried.
    table = spark.createDataFrame([(7, "a", "b", "c")], "id int, Instruction string, output string, input string")
    own = chat_format.fingerprint({"instruction", "input", "output"})
    broken = {mark: (paths, turns if mark == own else "no_such_column") for mark, (paths, turns) in chat_format.MAPPINGS.items()}
    monkeypatch.setattr(chat_format, "MAPPINGS", broken)
    assert [tuple(t) for t in table.select(chat_format.canonical_turns(table)).first()[0]] == [("user", "a\n\nc"), ("assistant", "b")]


def test_an_unknown_fingerprint_takes_the_first_layout_it_fills(spark):
    # Made-up turns: all three fields together are no known layout, pairs of them are.
    rows = [("a", "b", "c"), ("a", None, "c"), ("a", "b", None), (None, None, "c")]
    table = spark.createDataFrame(rows, "prompt string, completion string, response string").coalesce(1)
    assert chat_format.fingerprint(chat_format.field_paths(table.schema)) not in chat_format.MAPPINGS
    found = [[t.text for t in r[0]] for r in table.select(chat_format.canonical_turns(table)).collect()]
    assert found == [["a", "b"], ["a", "c"], ["a", "b"], [None, "c"]]


@pytest.mark.parametrize("text", [None, ""])
def test_texts_without_words_count_nothing(spark, text):
    row = text_statistics.with_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert all(row[c] == 0 for c in (*text_statistics.COUNTS, *text_statistics.SHARES))
