import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tilecast.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_ids_equal_the_tokenizer(vocabulary, tokenizer):
    rng = random.Random(1)
    parts = ["a", "It's", "we'LL", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", ".", "?!", "12", "²", "Ⅷ",
             "é", "日本", "😀", "_", "<|endoftext|>", "x" * 50, "​", "'", "'s", "\x00", "\u1680", "\u2000", "\u200a", "\u2028", "\u202f", "\u205f"]
    encoder = packing.Encoder(open(vocabulary, encoding="utf-8").read())
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        got = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("run", [" ", "\n", "\t ", "x"])
def test_very_long_runs(vocabulary, tokenizer, run):
    """A run of over a million characters without a break has the tokenizer's ids, too."""
    text = f"a b{run * 1_200_000}c d"
    got = np.frombuffer(packing.Encoder(open(vocabulary, encoding="utf-8").read()).encode(text), "<u4")
    assert np.array_equal(got, tokenizer.encode(text, add_special_tokens=False).ids)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(50):
        places = np.append(0, np.cumsum(rng.integers(1, 9, 40)))
        costs = rng.choice([0, 3, 9], len(places))
        best = {0: 0}
        for j in range(1, len(places)):
            best[j] = min(best[i] + 16 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.best_cuts(places, costs, 16)
        edges = [0, *cuts]
        sizes = np.diff(edges)
        assert all(0 < s <= 16 for s in sizes) and places[-1] - edges[-1] <= 16
        spent = sum(16 - s for s in sizes) + sum(costs[np.searchsorted(places, c)] for c in cuts)
        assert spent == min(best[i] for i in best if places[-1] - places[i] <= 16)


@pytest.mark.parametrize("block", [3000, 1 << 19])
def test_round_trip(spark, vocabulary, tokenizer, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK", block)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two.", "three\n", "Four"], k=rng.choice([3, 200, 900]))) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", "z" * 30000, "x y " * 4000])) + [(5, texts[5] + "!"), (None, "a")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(2)
    pieces = packing.pack(frame, open(vocabulary, encoding="utf-8").read()).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, len(ids)))
        documents[p.doc_id, p.doc_tokens].append((p.start, ids))
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        size = sum(n for _, n in parts)
        assert size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.02 * sum(n for parts in sequences.values() for _, n in parts)
    want = {(i, len(ids)): ids for i, t in rows for ids in [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]}
    assert {k: sum((ids for _, ids in sorted(v)), []) for k, v in documents.items()} == want


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, open(vocabulary, encoding="utf-8").read()).count() == 0
