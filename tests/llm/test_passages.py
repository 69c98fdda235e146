import random

import pytest
from brute import corpus, removed_by_passages, words

from tilecast.llm.passages import remove_repeated_passages


@pytest.mark.parametrize(("seed", "n"), [(1, 8), (2, 50), (3, 3)])
def test_matches_brute_force(spark, seed, n):
    docs = corpus(random.Random(seed))
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, place string, owner int")
    got = sorted(tuple(r) for r in remove_repeated_passages(frame, n).collect())
    want = []
    for (doc_id, text), gone in zip(docs, removed_by_passages(docs, n)):
        kept = [w for w, g in zip(words(text), gone) if not g]
        want.append((doc_id, len(gone), sum(gone), " ".join(kept)))
    assert got == sorted(want)
    assert any(r[2] for r in got)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_id_counts_as_last(spark):
    text = " ".join(f"w{k}" for k in range(60))
    frame = spark.createDataFrame([(None, text), (5, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(frame).collect()} == {None: 60, 5: 0}
