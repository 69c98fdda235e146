import random

import numpy as np
from brute import corpus, words

from tilecast.llm.repetition import keep_unrepetitive, repetition_report, suffix_array


def plain(text):
    """The measures of one text, word by word."""
    text = text or ""
    w = words(text)
    n = len(w)
    longest = [0] * n
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and w[i + k] == w[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    windows, repeats = set(), set()
    for i, k in enumerate(longest):
        windows |= set(range(i, i + 8)) if k >= 8 else set()
        repeats |= set(range(i, i + k)) if k >= 5 else set()
    lines = [x for x in text.split("\n") if words(x)]
    most = max([k for k in longest if k >= 5], default=0)
    failed = n < 20 or 100 * len(windows) > 30 * n
    return (
        n, sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(windows),
        len(repeats), most, failed, not failed and len(repeats) <= 0.35 * n and most <= 0.25 * n,
    )


def test_suffix_array():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 3, k).tolist() for k in (0, 1, 40, 7, 0, 90)] + [[1] * 50]
    ends = np.append(0, np.cumsum([len(t) for t in texts]))
    order, common = suffix_array(np.array(sum(texts, []), np.uint64), ends)
    where = [(k, [*texts[k][i:], 9]) for k in range(len(texts)) for i in range(len(texts[k]))]
    assert [where[i] for i in order] == sorted(where)
    for a, b, shared in zip(order[1:], order, common[1:]):
        (k, x), (m, y) = where[a], where[b]
        same = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q))
        assert shared == (same if k == m else 0)


def test_matches_plain_measures(spark):
    docs = corpus(random.Random(5))
    clean = " ".join(f"word{k}" for k in range(80))
    # made-up texts for single rules
    docs += [(200, clean), (201, "# a|b\nx y\n\n x y\nx y\n"), (202, "ab c " * 30), (203, clean + " " + " ".join(clean.split()[:18]))]
    frame = spark.createDataFrame([(t, i, 0) for i, t in docs], "text string, doc_id long, kept int")
    got = sorted(tuple(r) for r in repetition_report(frame).collect())
    assert got == sorted((i, *plain(t)) for i, t in docs)
    kept = keep_unrepetitive(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in got if r[-1])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repetition_report(empty).count() == keep_unrepetitive(empty).count() == 0
