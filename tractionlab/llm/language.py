"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. The vector of three letters
in a row is the product of theirs, each permuted by its distance from the end,
and a text's vector is the sum over all its triples. Languages are the summed
unit vectors of training texts; a text has the language of the largest cosine.

A cosine is small for any short text, so it cannot tell whether a text is in the
language at all. Likeness can: it compares how often a text's triples agree with
the language's to how often they do in the language's own training texts. It is
about 1 for texts in the language, short or long, and far lower for all others.

Defined results: null texts and texts without letters are ``und`` with score
zero. Texts count whole. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractionlab.llm.frames import each

#: Lanes of a vector, and letters told apart; letters further apart in Unicode may share a vector.
LANES, LETTERS = 2048, 4096

#: Distinct triples that are turned into vectors at a time, few enough for a processor's cache.
BLOCK = 256

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """The code of every code point: 0 for all but letters."""
    codes = np.arange(0x110000) % (LETTERS - 1) + 1
    return np.where([chr(c).isalpha() for c in range(0x110000)], codes, 0).astype(np.int64)


@lru_cache(maxsize=1)
def letter_vectors() -> list[np.ndarray]:
    """The vectors of all codes, permuted by 2, 1 and 0 places."""
    vectors = np.random.default_rng(0).choice(np.array([-1, 1], np.int8), (LETTERS, LANES))
    return [np.ascontiguousarray(np.roll(vectors, places, axis=1)) for places in (2, 1, 0)]


def text_vector(text: str) -> tuple[np.ndarray, float] | None:
    """The unit vector of a text, and its vector's length for each triple; none if it has no letters."""
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]  # one gap between words
    if len(codes) < 3:
        return None
    triples, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    total = np.zeros(LANES, np.float32)
    for start in range(0, len(triples), BLOCK):
        part = triples[start : start + BLOCK]
        first, second, third = letter_vectors()
        bound = first[part // LETTERS**2]
        bound *= second[part // LETTERS % LETTERS]
        bound *= third[part % LETTERS]
        total += counts[start : start + BLOCK].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return (total / length, float(length) / (len(codes) - 2)) if length else None


def learn_languages(texts: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """The vector of each language in ``texts`` (``text``, ``lang``, ``key``).

    Its length is such that a triple of the language's training texts has a
    product of 1 with it on average.

    About ``per_language`` texts of each language are used, chosen by the hash
    of ``key``. Rows without a text or language are left out.
    """
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    share = {r[0]: per_language / r[1] for r in texts.groupBy("lang").count().collect()}
    if not share:
        return {}
    chance = F.create_map(*(F.lit(x) for pair in sorted(share.items()) for x in pair))[F.col("lang")]
    sample = texts.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < chance * 1_000_000).select("text", "lang")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(each(batch["text"]), batch["lang"].to_pylist(), strict=True):
                if (found := text_vector(text)) is not None:  # whole numbers add up alike in any order
                    vector, length = found
                    both = np.concatenate([vector, vector * length, [1]])
                    sums[lang] = sums.get(lang, 0) + np.rint(both * 2**20).astype(np.int64)
        lanes = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), lanes], ["lang", "lanes"])

    lanes = sample.mapInArrow(bundle, "lang string, lanes array<bigint>").select("lang", F.posexplode("lanes").alias("lane", "value"))
    found: dict[str, np.ndarray] = {}
    for lang, lane, value in lanes.groupBy("lang", "lane").agg(F.sum("value")).collect():
        found.setdefault(lang, np.zeros(2 * LANES + 1))[lane] = value
    return {lang: v[:LANES] * v[-1] / (v[:LANES] @ v[LANES:-1]) for lang, v in sorted(found.items())}


def language(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """The language of each text, the cosine with it and the likeness to it, as struct (``lang``, ``score``, ``likeness``)."""
    names = [*languages]
    lengths = [float(np.linalg.norm(v)) for v in languages.values()]
    profiles = np.array([v / n for v, n in zip(languages.values(), lengths, strict=True)]).reshape(len(names), LANES)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, scores, likeness = [], [], []
            for text in each(texts):
                lang, score, like = UNKNOWN, 0.0, 0.0
                if names and (measured := text_vector(text)) is not None:
                    vector, length = measured
                    near = profiles @ vector
                    best = int(near.argmax())
                    lang, score = names[best], min(1.0, max(0.0, float(near[best])))
                    like = score * length * lengths[best]
                found.append(lang)
                scores.append(score)
                likeness.append(like)
            columns = [pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(likeness, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang", "score", "likeness"])

    return F.arrow_udf(predict, "lang string, score double, likeness double")(text)
