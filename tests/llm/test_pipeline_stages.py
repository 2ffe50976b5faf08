"""Pipeline stages keep the columns of their documents, whatever those are called."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

KIND = "doc_id bigint, text string, lang string, label string, kept int, n_words string, n_tokens int, score string, found int, document string, row int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in two invented languages: good texts, shouting junk, a near-copy, an exact copy and a null text."""
    rng, folder, rows, labels = random.Random(8), tempfile.mkdtemp(prefix="corpus-"), [], []
    syllables = {"xa": ["ka", "lo", "mi", "tu", "pe", "no"], "yb": ["schr", "ein", "ung", "ach", "olt", "erm"]}
    for i in range(240):
        lang = ("xa", "yb")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(60)]
        junk = i % 6 == 0
        rows.append((i, " ".join(w.upper() + "$%" if junk else w for w in words), lang))
        labels.append((i, int(not junk), 0))
    rows += [(900, rows[1][1], "xa"), (901, rows[3][1] + " ka", "yb"), (902, None, "xa")]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    own = lambda i: (f"l{i}", i, f"w{i}", i + 1, f"s{i}", i + 2, f"d{i}", i + 3)
    return folder, spark.createDataFrame([(*r, *own(r[0])) for r in rows], KIND)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_kept_documents_are_unchanged(spark, corpus, stage):
    folder, docs = corpus
    given = {r.doc_id: tuple(r) for r in docs.collect()}
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert found and all(tuple(r) == given[r.doc_id] for r in found) and len({r.doc_id for r in found}) == len(found)
    ids = {r.doc_id for r in found}
    if stage is corpus_pipeline.good_quality:
        assert len(ids & set(range(0, 240, 6))) <= 2 and len(ids & (set(range(240)) - set(range(0, 240, 6)))) >= 190
    elif stage is corpus_pipeline.without_near_copies:
        assert 900 not in ids and {1, 902} <= ids
    else:
        assert 902 not in ids and set(range(1, 240, 6)) <= ids
    assert os.path.exists(folder) and stage(spark, docs.limit(0), folder).count() == 0
