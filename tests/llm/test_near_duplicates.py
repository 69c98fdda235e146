import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from brute import words

from tilecast.llm import near_duplicates as nd
from tilecast.llm.arrays import text_slices


def similarity(a, b):
    def grams(text):
        w = [x.lower() for x in words(text)]
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    x, y = grams(a), grams(b)
    def weight(n):
        return 1 + np.log(n) if n else 0

    shared = sum(min(weight(x[k]), weight(y[k])) for k in x)
    return shared / (sum(map(weight, x.values())) + sum(map(weight, y.values())) - shared)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: groups of edited copies, exact copies, and a sentence that many texts share."""
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(3000)]
    common = rng.choices(vocabulary, k=25)
    found = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(40, 400)) + common
        for _ in range(rng.choice([1, 1, 2, 12])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 60))):
                text[rng.randrange(len(text))] = "edit"
            found.append(" ".join(text))
    found += [found[0], found[0].upper(), "a b", "a b", "b a", "one"]
    rng.shuffle(found)
    return list(enumerate(found))


def test_groups_match_brute_force(spark, docs):
    frame = spark.createDataFrame([*docs, (None, docs[0][1]), (5000, None), (5001, ""), (5002, " ")], "doc_id long, text string")
    found = nd.near_duplicate_groups(frame).collect()
    assert len(found) == len(docs) + 4
    group = {r.doc_id: r.group_id for r in found}
    assert all(group[k] == k for k in (None, 5000, 5001, 5002))
    close = [(i, j, s) for i, a in docs for j, b in docs if i < j and (s := similarity(a, b)) > 0.7]
    assert all(group[i] == group[j] for i, j, s in close if s >= 0.85)
    parent = dict.fromkeys(group)
    parent = {k: k for k in parent}
    for _ in range(10):
        for i, j, s in close:
            if s >= 0.75:
                parent[i] = parent[j] = min(parent[i], parent[j])
    assert all(parent[k] == parent[g] for k, g in group.items())
    sizes = Counter(group.values())
    assert all(r.group_size == sizes[r.group_id] for r in found)
    kept = nd.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(k for k, g in group.items() if k == g and k is not None)


def test_a_large_family_is_one_group(spark):
    """Made-up copies of one text with 1 to 5 edits: many are too far from the smallest ids of all their bands."""
    rng = random.Random(5)
    texts = []
    for k in range(2000):
        text = [f"w{i}" for i in range(304)]
        for at in rng.sample(range(len(text)), rng.randint(1, 5)):
            text[at] = f"edit{k}"
        texts.append(" ".join(text))
    found = nd.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(0, 2000)}


def test_links_at_the_threshold_are_found(spark):
    """Made-up pairs of texts with a similarity from 0.8 to 0.85: a lost one would stay two groups."""
    rng = random.Random(80)
    texts = []
    while len(texts) < 1200:
        one = [f"v{rng.randrange(50000)}" for _ in range(rng.randint(120, 400))]
        other = list(one)
        for at in rng.sample(range(len(one)), max(1, round(len(one) * rng.uniform(0.018, 0.03)))):
            other[at] = "edit"
        if 0.8 <= similarity(" ".join(one), " ".join(other)) < 0.85:
            texts += [" ".join(one), " ".join(other)]
    found = nd.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = {r.doc_id: r.group_id for r in found}
    assert sum(group[k] == group[k + 1] for k in range(0, len(texts), 2)) >= 0.99 * len(texts) / 2
    assert len(set(group.values())) >= len(texts) / 2


def test_samples_estimate_similarity(docs):
    pairs = [(a, b) for _, a in docs[:60] for _, b in docs[:60] if a < b and similarity(a, b) > 0.5]
    assert pairs
    idf = np.ones(1 << nd.LOG2_CELLS)
    errors = []
    for pair in pairs:
        part = next(text_slices(pa.array(pair)))
        (x, y), (u, v) = nd._samples(*nd._weighted(part, idf), 2)
        in_bins = ((u == v) & (u > 0)).sum() / ((u > 0) | (v > 0)).sum()
        errors.append([(x == y).mean() - similarity(*pair), in_bins - similarity(*pair)])
    assert (np.abs(np.mean(errors, axis=0)) < 0.05).all()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty).count() == nd.keep_one_of_each(empty).count() == 0
