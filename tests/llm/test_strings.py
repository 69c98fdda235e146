import random

import numpy as np
import pytest
from brute import corpus, removed_by_strings

from tilecast.llm import strings
from tilecast.llm.suffixes import equal_suffixes


@pytest.mark.parametrize(("alphabet", "length"), [(1, 40), (2, 32), (2, 100), (30, 57)])
def test_equal_suffixes(alphabet, length):
    rng = np.random.default_rng(alphabet * length)
    data = rng.integers(0, alphabet, 3000).astype(np.uint8)
    data[1500:2200] = data[100:800]
    starts = rng.permutation(len(data) - length)[:1500]
    found = equal_suffixes(data, starts, length)
    texts = [data[s : s + length].tobytes() for s in starts]
    assert len(set(zip(found.tolist(), texts))) == len(set(texts)) == len(set(found.tolist()))


@pytest.mark.parametrize(("seed", "length", "bucket"), [(1, 100, 4096), (2, 40, 4096), (3, 100, 2)])
def test_matches_brute_force(spark, monkeypatch, seed, length, bucket):
    monkeypatch.setattr(strings, "BUCKET", bucket)
    docs = corpus(random.Random(seed))
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, anchor string, owner int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in strings.remove_repeated_strings(frame, length).collect())
    want = []
    for (doc_id, text), gone in zip(docs, removed_by_strings(docs, length)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((doc_id, len(gone), sum(gone), spans, bytes(b for b, g in zip((text or "").encode(), gone) if not g)))
    assert got == sorted(want)
    assert any(r[2] for r in got)


def test_empty_table(spark):
    assert strings.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_keep_their_columns(spark):
    docs = corpus(random.Random(6))
    frame = spark.createDataFrame([(k, i, t, None, 7) for k, (i, t) in enumerate(docs)], "copy int, doc_id long, text string, row string, n_chars int")
    kept = strings.without_repeated_strings(frame)
    assert kept.schema == frame.schema
    flags = removed_by_strings(docs, 100)
    want = [bytes(b for b, g in zip((t or "").encode(), gone) if not g).decode(errors="ignore") for (_, t), gone in zip(docs, flags)]
    got = sorted(tuple(r) for r in kept.collect())
    assert got == [(k, i, w, None, len(w)) for k, ((i, _), w) in enumerate(zip(docs, want))]
