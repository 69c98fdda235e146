import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from brute import words
from pyspark.sql import functions as F

from tilecast.llm import mixing


def plain_targets(sizes):
    """Targets by source, as fractions: share out, stop those above their limit, and share out the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, target = Fraction(3, 2) * sum(sizes.values()), {}
    while len(target) < len(names):
        free = sum(weight[s] for s in names if s not in target)
        above = [s for s in names if s not in target and left * weight[s] / free >= 2 * sizes[s]]
        if not above:
            return target | {s: left * weight[s] / free for s in names if s not in target}
        target |= {s: Fraction(2 * sizes[s]) for s in above}
        left = Fraction(3, 2) * sum(sizes.values()) - sum(target.values())
    return target


@pytest.fixture
def docs():
    """Made-up texts: one source has most of them, one a single document, one only empty ones."""
    rng = random.Random(12)
    rows = []
    for k in range(900):
        source = rng.choice(["big"] * 9 + ["a", "É", "z", None, ""])
        rows.append((k, rng.choice([" ", "\n\t"]).join(["w x"] * int(rng.lognormvariate(3, 1.5))), source))
    return [*rows, rows[5], rows[5], (5000, "one document " * 40, "single"), (5001, None, "empty"), (5002, " \n", "empty")]


def test_sources_meet_their_targets(spark, docs):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, size string")
    found = mixing.mix_sources(frame).collect()
    assert sorted((r.doc_id, r.size) for r in found) == sorted((i, len(words(t))) for i, t, _ in docs)
    source = {i: s for i, _, s in docs}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(r.source_size == sizes[source[r.doc_id]] for r in found)
    for name, want in plain_targets(sizes).items():
        assert target[name] == pytest.approx(float(want), rel=1e-12)
        assert abs(taken[name] - want) <= 1, name
    cut = [r for r in found if r.size and r.taken % r.size]
    assert len(cut) <= len(sizes)  # at most one document of a source
    again = mixing.mix_sources(frame.repartition(5, F.rand(1))).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_rates_solve_the_dual(spark):
    """All of a source's documents share one multiplier, and their words add up to the target."""
    rng = random.Random(1)
    classes = [(k, size, rng.randint(1, 50)) for k in (1, 2, 3) for size in sorted(rng.sample(range(1, 20000), 60))]
    totals = {k: sum(s * n for j, s, n in classes if j == k) for k in (1, 2, 3)}
    targets = [(k, totals[k], sum(n for j, _, n in classes if j == k), totals[k] * part) for k, part in ((1, 0.01), (2, 1.9), (3, 2.0))]
    rates = mixing.balanced_rates(
        spark.createDataFrame(classes, "number long, size long, n long"), spark.createDataFrame(targets, "number long, total long, n long, target double")
    ).collect()
    count = {(k, s): n for k, s, n in classes}
    for k, _, _, target in targets:
        size, rate = np.array([(r["size"], r.rate) for r in rates if r.number == k]).T
        assert sum(count[k, int(s)] * s * r for s, r in zip(size, rate)) == pytest.approx(target, rel=1e-6)
        if k < 3:
            odds = np.log(rate / (2 - rate)) / size
            seen = (rate > 1e-12) & (rate < 2 - 1e-9)
            assert odds[seen] == pytest.approx(odds[seen][0], rel=1e-4)


def test_empty_tables(spark):
    for rows in ([], [(1, None, "a"), (2, "", None)]):
        found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert sorted(map(tuple, found)) == [(i, 0, 0, 0.0, 0) for i, _, _ in rows]
