import math
import random
import re
from collections import Counter

import pytest

from tilecast.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain(docs, items, k):
    docs = [(i, t) for i, text in docs if i is not None and (t := terms(text))]
    n, total = len(docs), sum(t.total() for _, t in docs)
    having = Counter(w for _, t in docs for w in t)
    out = []
    for item_id, text in set(items):
        scores = []
        for i, t in docs:
            m = 10 + 90 * t.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 8 * m)) for w in terms(text) if w in t)
            if score > 0:
                scores.append((-score, i))
        out += [(item_id, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [False, True])
def test_matches_plain_version(spark, monkeypatch, small):
    """Made-up texts with ties, copies, odd characters, nulls, and items that share an id."""
    if small:  # several passes and tiles
        for name, value in {"PASS_BYTES": 900, "ITEMS": 3, "TERMS": 5, "DOCUMENTS": 7}.items():
            monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(13)
    vocabulary = [f"w{k}" for k in range(120)] + ["É", "日本", "STRASSE", "straße", "x-1", "7", "a\x00b"]

    def text(n):
        return rng.choice([" ", ", ", "_"]).join(rng.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=n))

    docs = [(k, text(rng.choice([0, 1, 5, 40, 300]))) for k in range(300)]
    docs += [(1000 + k, docs[k % 4 + 1][1]) for k in range(60)]
    docs += [docs[9], (None, "w1 w2"), (2000, None), (2001, ""), (2002, "- _"), (2003, "w3 " * 50000)]
    items = [(k, text(rng.randint(1, 40))) for k in range(20)]
    items += [items[0], (3, "w5 w6"), (None, "w7"), (30, None), (31, ""), (32, "unseen"), (33, " ".join(vocabulary))]
    found = lexical_search.best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(none, some).count() == 0
    assert lexical_search.best_documents(some.toDF("doc_id", "text"), some.limit(0)).count() == 0
