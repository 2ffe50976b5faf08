"""Character n-gram language model, run as a weighted backoff automaton.

The model reads a text as its words with A-Z in lower case, each followed by a
gap, and one more gap as the end. Every context seen often enough is a state; a
state without an arc for the next symbol fails over to its shorter context.
Failure arcs are followed while the automaton is built, so scoring reads a text
once from left to right, one table look-up a symbol.

Counts cover every training text and are gathered by Spark, and every n-gram
seen counts in the model. Only the most frequent contexts are states of the
automaton that each worker holds. N-grams in other contexts are looked up among
the most frequent of those, and the rest are brought to the stored counts, which
grow with the corpus. Where a probability is found never changes it.

Counts are dealt into parts by the three symbols before an n-gram's last. So a
part has all n-grams that share a context of three symbols or more, and only the
few probabilities after two symbols come from elsewhere. N-grams are moved once to
be counted; all that is derived from their counts is worked out part by part.

Defined results: a null text counts as empty and is scored for its end alone.
Texts are read whole. Characters outside the alphabet are spelled out in hex
digits, so every text has a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractionlab.llm.frames import blocks, unused_names
from tractionlab.llm.text_statistics import SPACES
from tractionlab.sources.tables import materialized

#: Symbols: the gap, 16 hex digits and the alphabet. Symbols a state remembers.
SYMBOLS, MEMORY = 64, 6

#: A state's context makes up at least one part in so many of all symbols.
STATES = 2**19

#: N-grams in other contexts that workers hold, at most.
HELD = 2**21

#: Symbols before an n-gram's last that decide its part, and characters of training text for each part.
SHARED, PART_CHARS = 3, 2_000_000

#: N-grams of texts that are brought to a part at once, about.
BROUGHT = 4_000_000

#: Symbols that one row of the traversal reads.
STRETCH = 512


def normal(text: str) -> str:
    """The words of a text, A-Z in lower case, with single gaps."""
    return b" ".join(text.encode("utf-8", "replace").lower().split()).decode()


def symbol_table(alphabet: str) -> np.ndarray:
    """The symbol of every code point: 0 for the gap, 255 for those to be spelled out."""
    table = np.full(0x110000, 255, np.uint8)
    table[[ord(c) for c in alphabet]] = np.arange(17, 17 + len(alphabet))
    table[ord(" ")] = 0
    return table


def symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols, each after ``MEMORY`` gaps, and where each begins."""
    words = [normal(t) for t in texts]
    points = [np.frombuffer(f"{' ' * MEMORY}{w}{'  ' if w else ' '}".encode("utf-32-le"), "<u4") for w in words]
    found, lengths = [table[p] for p in points], []
    for i, codes in enumerate(found):
        if (odd := codes == 255).any():
            spelled = np.repeat(codes, np.where(odd, 6, 1))
            digits = points[i][odd][:, None] >> np.arange(20, -1, -4) & 15
            spelled[spelled == 255] = digits.ravel() + 1
            found[i] = spelled
        lengths.append(len(found[i]))
    return np.concatenate(found), np.cumsum([0, *lengths])[:-1]


def count_characters(texts: DataFrame) -> DataFrame:
    """(``point``, ``n``): how often each code point occurs in whole texts, A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0x110000, np.int64)
        for batch in batches:
            for block in blocks(batch[0]):
                found = np.bincount(np.frombuffer("".join(block).encode("utf-32-le", "replace"), "<u4"))
                total[: len(found)] += found
        total[97:123] += total[65:91]
        total[65:91] = 0
        points = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(total[points])], ["point", "n"])

    return texts.mapInArrow(count, "point bigint, n bigint").groupBy("point").agg(F.sum("n").alias("n"))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several lists of n-grams and counts as one, in order."""
    grams = np.concatenate([g for g, _ in parts])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(np.concatenate([n for _, n in parts])[order], first)


def gathered(lists: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Any number of lists ``merged``, each time that they have doubled."""
    found, size = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for part in lists:
        found.append(part)
        if sum(len(g) for g, _ in found) > 2 * size + 2_000_000:
            found = [merged(found)]
            size = len(found[0][0])
    return merged(found)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed, with the lowest bytes of all first, as most of the others are zero."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    """The ``size`` numbers that ``packed`` was given."""
    found = np.frombuffer(pa.decompress(data.as_buffer(), 8 * size, "zstd"), np.uint8)
    return found.reshape(8, -1).T.copy().view("<i8").ravel()


def in_parts(grams: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """N-grams in order and their counts as one row for each part."""
    part = (grams >> 6 & 64**SHARED - 1) % parts
    order = np.argsort(part, kind="stable")
    names, first = np.unique(part[order], return_index=True)
    groups = np.split(order, first[1:]) if len(names) else []
    columns = {
        "part": pa.array(names, pa.int64()),
        "size": pa.array([len(g) for g in groups], pa.int64()),
        "grams": pa.array([packed(np.diff(grams[g], prepend=0)) for g in groups], pa.binary()),
        "n": pa.array([packed(n[g]) for g in groups], pa.binary()),
        "places": pa.array([n[g].sum() for g in groups], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def from_parts(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams, in order, and counts of each row that ``in_parts`` made."""
    for size, grams, n in zip(rows["size"].to_pylist(), rows["grams"], rows["n"], strict=True):
        yield unpacked(grams, size).cumsum(), unpacked(n, size)


def ngrams(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``MEMORY`` + 1 symbols in texts, six bits a symbol, in order, with their counts."""
    codes, starts = symbols(texts, table)
    grams = np.zeros(len(codes) - MEMORY, np.int64)
    for k in range(MEMORY + 1):
        grams = grams << 6 | codes[k : k + len(grams)]
    inside = np.ones(len(grams), bool)  # not those that end in the gaps before a text
    inside[(starts[1:, None] - MEMORY + np.arange(MEMORY)).ravel()] = False
    return np.unique(grams[inside], return_counts=True)


def count_ngrams(texts: DataFrame, alphabet: str, parts: int) -> DataFrame:
    """The ``ngrams`` of all texts and their counts: a row for each part, with its ``places`` in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = symbol_table(alphabet)
        for batch in batches:
            yield in_parts(*gathered(ngrams(block, table) for block in blocks(batch[0])), parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield in_parts(*gathered(row for batch in batches for row in from_parts(batch)), parts)

    schema = "part bigint, size bigint, grams binary, n binary, places bigint"
    return texts.mapInArrow(count, schema).groupBy("part").applyInArrow(merge, schema)


def by_length(grams: np.ndarray, counts: np.ndarray, longest: int, shortest: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """N-grams after ``longest`` to ``shortest`` symbols, each in order, with two counts.

    The first counts an n-gram's places, the second how many symbols were seen before
    it, which says more of how well it fits a new context. The longest have places only.
    """
    found = {longest: (grams, counts)}
    for length in range(longest - 1, shortest - 1, -1):
        counts = np.column_stack([counts[:, 0], np.ones(len(grams), np.int64)])
        grams, counts = found[length] = merged([(grams & 64 ** (length + 1) - 1, counts)])
    return found


def in_state(grams: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """Whether the context of each n-gram was seen ``least`` times."""
    _, context = np.unique(grams >> 6, return_inverse=True)
    return np.bincount(context, counts[:, 0])[context] >= least


def shares(grams: np.ndarray, seen: dict[int, tuple[np.ndarray, np.ndarray]], lowered: list[np.ndarray], short: np.ndarray) -> np.ndarray:
    """The probability of the last symbol of each n-gram after the others.

    ``seen`` has the counts by length, and ``short`` the probabilities after fewer symbols
    than those. Each context's counts are lowered in favour of the shorter one. Like the
    automaton's, probabilities are of single precision.
    """
    share = short[grams & len(short) - 1]
    for length in sorted(seen):
        known, counts = seen[length]
        kinds = counts[:, 1]
        less = lowered[length][np.minimum(kinds, 3)]
        contexts, which = np.unique(known >> 6, return_inverse=True)
        total = np.bincount(which, kinds)
        rest = np.append(np.bincount(which, less) / total, 1).astype(np.float32)
        own = np.append((kinds - less) / total[which], 0).astype(np.float32)
        ends = grams & 64 ** (length + 1) - 1
        at, place = np.searchsorted(contexts, ends >> 6), np.searchsorted(known, ends)
        share = share * np.where(np.append(contexts, -1)[at] == ends >> 6, rest[at], rest[-1])
        share = (share + np.where(np.append(known, -1)[place] == ends, own[place], own[-1])).astype(np.float32)
    return share


@dataclass(frozen=True)
class NgramModel:
    """The part of a model that workers hold.

    ``contexts`` are the frequent ones by length, with the symbols that followed
    them and how often; ``lowered`` are the discounts by length. ``grams`` are
    frequent n-grams in other contexts, in order, with their ``scores``. ``short``
    has the probability of each symbol after each two. Counts are in ``parts`` parts.
    """

    alphabet: str
    contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    lowered: list[np.ndarray]
    grams: np.ndarray
    scores: np.ndarray
    short: np.ndarray
    parts: int

    @cached_property
    def states(self) -> tuple[np.ndarray, np.ndarray]:
        """The ``automaton``, without weights where the whole context is no state. A worker builds it once and drops it with the model."""
        weights, follow = automaton(self)
        weights[: len(weights) - len(self.contexts[MEMORY][0])] = np.nan
        return weights, follow


def learn_ngrams(texts: DataFrame, states: int = STATES, held: int = HELD) -> tuple[NgramModel, DataFrame]:
    """Learn from column ``text``: what workers hold, and the stored counts of all n-grams.

    ``states`` and ``held`` bound what workers hold, and change no score.

    The alphabet is the most frequent characters of all texts; it only decides
    which characters take one symbol.
    """
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    characters = count_characters(texts).toArrow().sort_by([("n", "descending"), ("point", "ascending")])
    points = [p for p in characters["point"].to_pylist() if chr(p) not in SPACES]
    alphabet = "".join(sorted(map(chr, points[: SYMBOLS - 17])))
    parts = 1 + sum(characters["n"].to_pylist()) // PART_CHARS
    counts = materialized(count_ngrams(texts, alphabet, parts), "ngram-counts")
    least = (counts.agg(F.sum("places")).first()[0] or 0) / states

    def lengths(batch: pa.RecordBatch) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
        for grams, n in from_parts(batch):
            yield by_length(grams, np.column_stack([n, n]), MEMORY, SHARED - 1)

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen in lengths(batch):
                for length in range(SHARED, MEMORY + 1):
                    grams, counts = seen[length]
                    inside = in_state(grams, counts, least)
                    for state in (False, True):
                        kinds, n = np.unique(counts[inside == state, 1], return_counts=True)
                        yield pa.RecordBatch.from_pydict({"length": np.full(len(n), length), "in_state": np.full(len(n), state), "kinds": kinds, "n": n})

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen in lengths(batch):
                for length, (grams, counts) in seen.items():
                    kept = in_state(grams, counts, least) | (length < SHARED)
                    yield pa.RecordBatch.from_pydict({"length": np.full(kept.sum(), length, np.int8), "gram": grams[kept], "n": counts[kept, 0], "kinds": counts[kept, 1]})

    # How many n-grams have each count; of the short ones, few as they are, all are fetched.
    times = counts.mapInArrow(count_kinds, "length bigint, in_state boolean, kinds bigint, n bigint").where("kinds <= 4 OR NOT in_state")
    times = times.groupBy("length", "in_state", "kinds").agg(F.sum("n").alias("n")).collect()
    frequent = materialized(counts.mapInArrow(followed, "length tinyint, gram bigint, n bigint, kinds bigint"), "frequent-ngrams")

    def fetched(length: int) -> tuple[np.ndarray, np.ndarray]:
        found = frequent.where(F.col("length") == length).select("gram", "n", "kinds").toArrow()
        return merged([(found["gram"].to_numpy(), np.column_stack([found["n"], found["kinds"]]))])

    few, lowered, contexts = by_length(*fetched(SHARED - 1), SHARED - 1, 0), [], []
    for length in range(MEMORY + 1):
        if length < SHARED:
            grams, counted = few[length]
            lowered.append(discounts(dict(enumerate(np.bincount(np.minimum(counted[:, 1], 5), minlength=5)))))
            kept = in_state(grams, counted, least)
            grams, counted = grams[kept], counted[kept]
        else:
            grams, counted = fetched(length)
            lowered.append(discounts({k: sum(r.n for r in times if (r.length, r.kinds) == (length, k)) for k in range(1, 5)}))
        names, rows = np.unique(grams >> 6, return_inverse=True)
        contexts.append((names, rows.astype(np.int32), (grams & 63).astype(np.uint8), counted[:, 1].copy()))
    model = NgramModel(alphabet, contexts, lowered, np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0), parts)
    short = shares(np.arange(64**SHARED), {k: few[k] for k in range(1, SHARED)}, lowered, symbol_shares(model))

    room, fewest = held, None
    for r in sorted((r for r in times if r.length == MEMORY and not r.in_state), key=lambda r: -r.kinds):
        room -= r.n
        if room < 0:
            break
        fewest = r.kinds
    if fewest is None:
        return replace(model, short=short), counts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seen in lengths(batch):
                grams, counts = seen[MEMORY]
                grams = grams[(counts[:, 0] >= fewest) & ~in_state(grams, counts, least)]
                found = shares(grams, {k: seen[k] for k in range(SHARED, MEMORY + 1)}, lowered, short)
                yield pa.RecordBatch.from_pydict({"gram": grams, "score": np.log10(found, dtype=float).astype(np.float32)})

    table = counts.mapInArrow(score, "gram bigint, score float").toArrow().sort_by("gram")
    return replace(model, grams=table["gram"].to_numpy(), scores=table["score"].to_numpy(), short=short), counts


def discounts(times: dict[int, int]) -> np.ndarray:
    """What counts of 0, 1, 2 and more are lowered by in favour of the shorter context.

    Estimated from how many n-grams occur once, twice, three and four times.
    """
    once, twice, thrice, four = (max(1, times.get(k, 0)) for k in (1, 2, 3, 4))
    y = once / (once + 2 * twice)
    found = [0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice]
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def symbol_shares(model: NgramModel) -> np.ndarray:
    """The probability of each symbol in no context."""
    _, _, symbol, n = model.contexts[0]
    count = np.bincount(symbol, n, SYMBOLS)
    return (count + 0.5) / (count.sum() + 0.5 * SYMBOLS)


def automaton(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each symbol in each state, and the state that follows.

    Both lie side by side in memory, as they are read together.
    """
    sizes = [1, *(len(names) for names, *_ in model.contexts[1:])]
    ends = np.cumsum(sizes)
    arcs = np.zeros((ends[-1], SYMBOLS), [("weight", np.float32), ("follow", np.int32)])
    weights, follow = arcs["weight"], arcs["follow"]
    weights[0] = symbol_shares(model)
    shorter, start = np.zeros(1, np.int64), 0
    for k, (names, rows, symbol, n) in enumerate(model.contexts[1:]):
        end = ends[k]
        follow[start + np.searchsorted(shorter, names >> 6), names & 63] = end + np.arange(len(names))
        fail = start + np.searchsorted(shorter, names & (64**k - 1))
        less, sums = model.lowered[k + 1][np.minimum(n, 3)], np.bincount(rows, n, len(names))
        rest = np.bincount(rows, less, len(names)) / sums
        weights[end : ends[k + 1]] = weights[fail]
        weights[end : ends[k + 1]] *= rest[:, None].astype(np.float32)
        weights[end + rows, symbol] += (n - less) / sums[rows]
        follow[end : ends[k + 1]] = follow[fail]
        shorter, start = names, end
    return np.log10(weights, out=weights), follow


def traverse(codes: np.ndarray, weights: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """The log10 probability of every symbol but the first ``MEMORY``, read from left to right.

    Long runs are read in many stretches side by side. A state depends on the
    last ``MEMORY`` symbols only, so each stretch reads those first.
    """
    count = len(codes) - MEMORY
    rows = -(-count // STRETCH)
    codes = np.append(codes, np.zeros(rows * STRETCH - count, np.uint8))
    stretches = np.lib.stride_tricks.sliding_window_view(codes, STRETCH + MEMORY)[::STRETCH].T
    state, scores = np.zeros(rows, np.int64), np.empty((STRETCH, rows), np.float32)
    weights, follow = weights.reshape(-1), follow.reshape(-1)
    for k, column in enumerate(stretches):
        arc = state * SYMBOLS + column
        if k >= MEMORY:
            scores[k - MEMORY] = weights[arc]
        state = follow[arc].astype(np.int64)
    return scores.T.ravel()[:count]


def held_scores(text: Column, model: NgramModel) -> Column:
    """The log10 probability of a text's n-grams that workers hold, and its other n-grams, as struct (``score``, ``open``)."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        table = symbol_table(model.alphabet)
        scores, rest, sizes = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for block in blocks(texts):
            codes, starts = symbols(block, table)
            found = np.append(np.zeros(MEMORY), traverse(codes, *model.states))
            found[(starts[:, None] + np.arange(MEMORY)).ravel()] = 0  # the gaps before each text
            places = np.flatnonzero(np.isnan(found))
            grams = np.zeros(len(places), np.int64)
            for k in range(MEMORY, -1, -1):
                grams = grams << 6 | codes[places - k]
            distinct, which = np.unique(grams, return_inverse=True)  # in order, which makes the search much faster
            at = np.searchsorted(model.grams, distinct)
            held = np.append(model.grams, -1)[at] == distinct
            found[places] = np.where(held, np.append(model.scores, 0)[at], 0)[which]
            others = ~held[which]
            scores.append(np.add.reduceat(found, starts))
            rest.append(grams[others])
            sizes.append(np.diff(np.searchsorted(places[others], np.append(starts, len(codes)))))
        ends = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rest)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], ["score", "open"])

    return F.arrow_udf(score, "score double, open array<bigint>")(text)


def whole_scores(held: DataFrame, model: NgramModel, counts: DataFrame, row: str, found: str) -> DataFrame:
    """``held`` with the log10 probability of each whole text in place of column ``found``.

    ``held`` is a stored table with the ``held_scores`` in ``found``, and column ``row`` that no two rows share.
    """
    (added,) = unused_names(held, "added")
    lowered, short = model.lowered, model.short

    def score(texts: pa.Table, part: pa.Table) -> pa.Table:
        grams, which = np.unique(texts["gram"].to_numpy(), return_inverse=True)
        known, n = next(from_parts(part), (np.zeros(0, np.int64),) * 2)  # a part may be new
        scores = np.log10(shares(grams, by_length(known, np.column_stack([n, n]), MEMORY, SHARED), lowered, short), dtype=float)
        rows, owner = np.unique(texts["row"].to_numpy(), return_inverse=True)
        return pa.table({"row": rows, "score": np.bincount(owner, scores[which], len(rows)).astype(float)})

    part = F.shiftright("gram", 6).bitwiseAND(64**SHARED - 1) % model.parts
    rest = held.select(F.col(row).alias("row"), F.explode(F.col(found)["open"]).alias("gram")).withColumn("part", part)
    # Parts that many n-grams are brought to are copied, each copy for some of the texts.
    copies = np.ones(model.parts, np.int64)
    for r in rest.groupBy("part").agg(F.count("*").alias("n")).collect():
        copies[r.part] += r.n // BROUGHT
    of_part = F.get(F.lit(copies), F.col("part").cast("int"))
    rest = rest.withColumn("copy", F.col("row") % of_part)
    counts = counts.select("part", F.explode(F.sequence(F.lit(0).cast("bigint"), of_part - 1)).alias("copy"), "size", "grams", "n")
    rest = rest.groupBy("part", "copy").cogroup(counts.groupBy("part", "copy")).applyInArrow(score, "row bigint, score double")
    rest = rest.groupBy(F.col("row").alias(row)).agg(F.sum("score").alias(added))
    known = held.withColumn(found, F.col(found)["score"])
    return known.join(rest, row, "left").withColumn(found, F.col(found) + F.coalesce(added, F.lit(0.0))).drop(added)


def score_by_ngrams(df: DataFrame, model: NgramModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with ``score``, the log10 probability of each whole text, in place of any column of that name."""
    row, found = unused_names(df, "row", "found")
    keys = [c for c in df.columns if c.lower() not in (text.lower(), "score")]
    held = materialized(df.select(*keys, F.monotonically_increasing_id().alias(row), held_scores(F.col(text), model).alias(found)), "held-scores")
    return whole_scores(held, model, counts, row, found).select(*keys, F.col(found).alias("score"))
