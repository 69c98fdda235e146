"""Reports without a declarative definition, against brute-force Python versions or their error bounds."""

import collections
import math
import os
import re
import unicodedata

import pytest

from tilecast.operators import approx, graph, quality
from tilecast.plans.pipeline import ChartPipeline
from tilecast.sources.tables import ChartTables

from chart_tables import make_tables, spec


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return ChartPipeline(ChartTables.load(spark, os.path.join(data_dir, "odd")))


@pytest.fixture(scope="module")
def clean_list(odd):
    return [(r.chart_id, r.id, r.value) for r in odd.clean.select("chart_id", "id", "value").collect()]


def _norm(s):
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def test_value_variants_brute_force(odd, clean_list):
    groups = collections.defaultdict(lambda: collections.Counter())
    for chart, _, value in clean_list:
        if value is not None:
            groups[(chart, _norm(value))][value] += 1
    want = {
        (c, n): (len(vs), tuple(sorted(vs)), sum(vs.values())) for (c, n), vs in groups.items() if len(vs) >= 2
    }
    got = {
        (r.chart_id, r.norm_value): (r.n_variants, tuple(r.variants), r.n_rows)
        for r in quality.value_variants(odd.clean).collect()
    }
    assert got == want
    assert any(" " in k[1] for k in got) or got


def test_value_variants_small_case(spark):
    # Made-up variants: case, outer and doubled spaces, a no-break space, decomposed 'é'.
    values = ["Café", "café ", " CAFÉ", "Café", "café", "a  b", "a b", "solo"]
    t = make_tables(spark, [(1, i + 1, v, None) for i, v in enumerate(values)], [spec(1)])
    got = {r.norm_value: r.n_variants for r in quality.value_variants(ChartPipeline(t).clean).collect()}
    assert got == {"café": 5, "a b": 2}


def _selector_bad(name):
    return name is None or name == "" or re.search(r"^[0-9]|^-[0-9]|[^A-Za-z0-9_\-\u0080-\U0010ffff]", name)


def test_class_collisions_brute_force(odd):
    values = odd.values.select("chart_id", "value", "color", "others_label").collect()
    want = set()
    labels = {}
    for r in values:
        labels[r.chart_id] = r.others_label
        if r.color is None:
            continue
        if r.value is not None and r.value == r.others_label:
            want.add((r.chart_id, r.value, "fallback_clash"))
        if _selector_bad(r.value):
            want.add((r.chart_id, r.value, "bad_selector"))
        if r.value is not None and "#COLOR#" in r.value:
            want.add((r.chart_id, r.value, "color_token"))
    for chart, label in labels.items():
        if _selector_bad(label):
            want.add((chart, label, "bad_selector"))
        if label is not None and "#COLOR#" in label:
            want.add((chart, label, "color_token"))
    got = {(r.chart_id, r.name, r.problem) for r in quality.class_collisions(odd.values, odd.drawn).collect()}
    assert got == want


def test_chart_value_components_union_find(odd, clean_list):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_chart = {}
    for chart, _, value in clean_list:
        find(("c", chart))
        if value is None:
            continue
        if value in first_chart:
            a, b = find(("c", chart)), find(("c", first_chart[value]))
            if a != b:
                parent[a] = b
        else:
            first_chart[value] = chart
    members = collections.defaultdict(list)
    for chart in {c for c, _, _ in clean_list}:
        members[find(("c", chart))].append(chart)
    want = {c: (min(m), len(m)) for m in members.values() for c in m}
    got = {r.chart_id: (r.component_id, r.component_size) for r in graph.chart_value_components(odd.stats).collect()}
    assert got == want


def test_approx_distinct_within_five_percent(odd, clean_list):
    exact = collections.defaultdict(set)
    for chart, _, value in clean_list:
        exact[chart].add(value)
    got = {r.chart_id: r.n_values_est for r in approx.approx_distinct_values(odd.clean).collect()}
    assert set(got) == set(exact)
    for chart, vals in exact.items():
        assert abs(got[chart] - len(vals)) <= 0.05 * len(vals)


def test_approx_top_values_bounds(odd, clean_list):
    phi = 0.01
    counts = collections.defaultdict(collections.Counter)
    for chart, _, value in clean_list:
        counts[chart][value] += 1
    got = {(r.chart_id, r.value): r.est_count for r in approx.approx_top_values(odd.clean, phi).collect()}
    for chart, c in counts.items():
        n = sum(c.values())
        for value, k in c.items():
            if k >= phi * n:
                assert (chart, value) in got
                assert abs(got[(chart, value)] - k) <= 0.1 * k
            if k < phi * n / 2:
                assert (chart, value) not in got


def test_chart_size_quantiles_positions(odd, clean_list):
    sizes = sorted(collections.Counter(c for c, _, _ in clean_list).values())
    n = len(sizes)
    got = {r.q: r.n_rows for r in approx.chart_size_quantiles(odd.clean).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        positions = [i + 1 for i, s in enumerate(sizes) if s == got[q]]
        assert any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_sampled_preview_laws(odd, clean_list):
    per_chart = collections.Counter(c for c, _, _ in clean_list)
    clean_keys = {(c, i) for c, i, _ in clean_list}
    a = approx.sampled_preview_rows(odd.clean, 200, seed=3).collect()
    b = approx.sampled_preview_rows(odd.clean, 200, seed=3).collect()
    c = approx.sampled_preview_rows(odd.clean, 200, seed=4).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    got = collections.Counter(r.chart_id for r in a)
    assert got == {chart: min(n, 200) for chart, n in per_chart.items()}
    assert all((r.chart_id, r.id) in clean_keys for r in a)


def test_sampled_preview_is_uniform(spark):
    t = make_tables(spark, [(1, i, "v", None) for i in range(1, 11)], [spec(1)])
    clean = ChartPipeline(t).clean
    hits = collections.Counter()
    seeds = 200
    for seed in range(seeds):
        for r in approx.sampled_preview_rows(clean, 3, seed=seed).collect():
            hits[r.id] += 1
    # each of 10 rows is chosen with probability 3/10: expect 60 of 200, allow wide binomial slack
    assert all(35 <= hits[i] <= 85 for i in range(1, 11))


def test_component_legends_brute_force(odd, clean_list):
    comps = {r.chart_id: r.component_id for r in graph.chart_value_components(odd.stats).collect()}
    counts = collections.defaultdict(collections.Counter)
    charts = collections.defaultdict(set)
    for chart, _, value in clean_list:
        counts[comps[chart]][value] += 1
        charts[(comps[chart], value)].add(chart)
    catalog = odd.catalog.collect()
    palette = sorted(catalog, key=lambda r: (-r.n_colors, r.color_set_id))[0].colors
    want = set()
    for comp, c in counts.items():
        order = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        for rank, (value, n) in enumerate(order, start=1):
            color = palette[rank - 1] if rank <= len(palette) else None
            want.add((comp, value, n, len(charts[(comp, value)]), rank, color))
    got = {tuple(r) for r in graph.component_legends(odd.stats, odd.catalog).collect()}
    assert got == want
