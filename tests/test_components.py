import random

from tilecast.operators import graph


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    rounds = []
    write = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: rounds.append(1) or write(df))
    order = random.Random(2).sample(range(1000), 1000)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = {tuple(r) for r in graph.connected_components(links).collect()}
    assert found == {(k, 0) for k in range(1000)}
    assert len(rounds) <= 20


def test_random_groups(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(9, 9)]
    group = {k: k for pair in links if pair[0] != pair[1] for k in pair}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == group
    assert found.count() == len(group)


def test_charts_linked_by_values(spark):
    rows = [(5, "x"), (3, "x"), (3, "y"), (9, "y"), (2, None), (4, None), (7, "z")]
    found = graph.chart_value_components(spark.createDataFrame(rows, "chart_id long, value string"))
    assert {tuple(r) for r in found.collect()} == {(5, 3, 3), (3, 3, 3), (9, 3, 3), (2, 2, 1), (4, 4, 1), (7, 7, 1)}
