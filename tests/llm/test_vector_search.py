import math
import random

import pytest
from pyspark.sql import functions as F

from tilecast.llm import vector_search


@pytest.mark.parametrize(("scale", "dims", "n"), [(1, 64, 900), (3e5, 20, 60), (1, 3, 4)])
def test_matches_brute_force(spark, monkeypatch, scale, dims, n):
    monkeypatch.setattr(vector_search, "CANDIDATES", 200)
    monkeypatch.setattr(vector_search, "QUERIES", 30)
    rng = random.Random(n)
    rows = [(k, [rng.gauss(0, 1) * scale * (0.9**d) for d in range(dims)]) for k in range(n)]
    rows += [(n + k, list(rows[k % 3][1])) for k in range(12)]  # ties
    odd = [(None, rows[0][1]), (5000, None), (5010, [None] * dims), (5020, [math.nan] * dims), (5030, [math.inf] * dims), rows[1]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, score int")
    got = sorted(tuple(r) for r in vector_search.top_k(frame, F.col("vec_id") % 10 == 0).collect())
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for i in whole:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)[:5]
            want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(scores)]
    assert got == sorted(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(empty, F.col("vec_id") == 0).count() == 0
