import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tilecast.llm import perfect_hash, source_audit
from tilecast.llm.perfect_hash import PerfectHash

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, fewest, top):
    """docs: (text, lang, source). Every share written out."""
    docs = [tuple(x or "" for x in d) for d in docs]
    in_docs = defaultdict(Counter)
    uses = defaultdict(Counter)
    for text, lang, source in docs:
        in_docs[lang].update(set(terms(text)))
        uses[lang, source].update(terms(text))
    out = []
    for lang in {d[1] for d in docs}:
        kept = [t for t, n in in_docs[lang].items() if n >= fewest]
        sources = sorted({d[2] for d in docs if d[1] == lang}, key=str.encode)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((uses[lang, s] for s in sources), Counter()))
        own = {s: shares(uses[lang, s]) for s in sources}
        for s in sources:
            pair = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            term = [(usual[t] - own[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture
def docs():
    """Made-up texts with odd characters, a very long term, nulls and repeated rows."""
    rng = random.Random(3)
    vocabulary = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)] + ["É", "日本", "STRASSE", "straße", "x1y", "ü" * 900, "a\x00b"]
    rows = []
    for _ in range(400):
        text = rng.choice([" ", ", ", "_"]).join(rng.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "de", "", None]), rng.choice(["a", "b", "c", "É", "", None])))
    return [*rows, *rows[:20], (None, "en", "no words"), ("", "xx", "a"), ("!", "xx", "b"), ("one", None, None)]


@pytest.mark.parametrize("small", [False, True])
def test_matches_plain_version(spark, docs, monkeypatch, small):
    if small:  # several shards, passes, flushes and tables
        for name, value in {"SHARD_TERMS": 40, "PASS_BYTES": 6000, "COUNTER_BYTES": 900, "TABLE_CELLS": 50}.items():
            monkeypatch.setattr(source_audit, name, value)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, rank int")
    found = source_audit.source_divergence(frame, fewest=12, top=9)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, 12, 9)


def test_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash(monkeypatch, n):
    keys = pa.array([f"k{k}" * (1 + k % 40) for k in range(n)], pa.string())
    for same_codes in (False, True):
        if same_codes:  # as if hashes clashed
            monkeypatch.setattr(perfect_hash, "codes", lambda words: np.array([len(w) for w in words.to_pylist()], np.uint64))
        hashed = PerfectHash(keys)
        assert sorted(hashed.find(keys)) == list(range(n))
        assert (hashed.find(keys)[hashed.order] == np.arange(n)).all()
        assert (hashed.find(pa.array(["other", "k", ""], pa.string())) == -1).all()
