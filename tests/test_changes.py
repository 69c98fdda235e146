"""Withdrawn batches, document patches, zoom levels, shared colors and candidate columns, on small cases."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

from chart_tables import T0, make_tables, spec

from tilecast.operators import rows, zoom
from tilecast.operators.candidates import category_candidates
from tilecast.operators.catalog import clean_catalog
from tilecast.operators.legend import shared_slots
from tilecast.operators.zoom import zoom_tiles
from tilecast.plans import patches
from tilecast.plans.pipeline import ChartPipeline
from tilecast.plans.queries import preview_documents, shared_value_colors

T1, T2, T3 = (T0 + dt.timedelta(days=d) for d in (1, 2, 3))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def save(tables, path):
    for name in ("chart_rows", "chart_specs", "color_sets", "colors"):
        getattr(tables, name).write.mode("overwrite").parquet(f"{path}/{name}.parquet")


LOADS = [
    (1, 1, "a", None, 1, T0), (1, 1, "b", None, 2, T1),  # back to a
    (1, 2, "a", None, 1, T0), (1, 2, "a", "", 2, T1),  # only another batch and time
    (1, 3, "a", None, 2, T1),  # gone
    (1, 4, "a", None, 1, T1), (1, 4, "c", None, 2, T1),  # a conflict that ends
    (1, 5, "a", None, 1, T1), (1, 5, "c", None, 3, T1), (1, 5, "c", None, 2, T1),  # one that stays
    (1, None, "z", None, 2, T1), (2, 1, "only", None, 2, T1), (3, 1, "kept", None, 3, T1), (9, 1, "no options", None, 2, T1),
]
WITHDRAWN = [(1, 1, "changed", "a", None), (1, 3, "removed", None, None), (1, 4, "added", "a", None), (2, 1, "removed", None, None), (9, 1, "removed", None, None)]


def test_patches_lead_from_one_time_to_the_next(spark):
    rows = [(1, k, v, None, 1, T0) for k, v in enumerate("aab", 1)] + [(1, 2, "c", "/x", 2, T2), (1, 9, "a", None, 2, T2)]
    rows += [(2, 1, "x", None, 1, T0), (2, 2, "x", None, 3, T3), (3, 1, "new", None, 2, T2), (4, 1, "p", None, 1, T0), (4, 1, "q", None, 2, T2), (4, 1, "r", None, 2, T2)]
    tables = make_tables(spark, rows, [spec(k) for k in (1, 2, 3, 4)])
    changes = patches.fragment_changes(tables, T1, T2)
    old, new = (ChartPipeline(tables, cutoff=t).fragments() for t in (T1, T2))
    assert rows_of(patches.apply_changes(old, changes)) == rows_of(new)
    found = changes.collect()
    assert {r.chart_id for r in found} == {1, 3, 4}
    assert {r.change for r in found if r.chart_id == 3} == {"added"} and {r.change for r in found if r.chart_id == 4} == {"removed"}
    assert [r.change for r in found if (r.chart_id, r.section, r.seq) == (1, 4, 4)] == ["changed"]
    assert not [r for r in found if (r.chart_id, r.section, r.seq) == (1, 4, 2)]  # the first square is as before


def test_zoom_levels(spark):
    cells = [(1, c, r, 1 + c // 3, f"#{1 + c // 3}", False) for c in range(5) for r in range(2)]  # 3 tiles at once
    cells += [(2, -1, -3, None, "#o", True), (2, -1, -4, 3, "#o", True), (2, 8, 0, 2, "#2", False), (2, 9, 1, 1, "#1", False), (2, 0, 0, 1, "#1", False), (2, 2, 0, 1, "#1", False), (2, 4, 0, 1, "#1", False)]
    found = zoom_tiles(spark.createDataFrame(cells, "chart_id long, grid_col long, grid_row long, slot long, fill string, is_other boolean"))
    tiles = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert {k: v for k, v in tiles.items() if k[0] == 1} == {(1, 1, 0, 0): (4, 1, "#1", 4), (1, 1, 1, 0): (4, 1, "#1", 2), (1, 1, 2, 0): (2, 2, "#2", 2)}
    assert {k: v for k, v in tiles.items() if k[:2] == (2, 1)} == {
        (2, 1, -1, -2): (2, None, "#o", 2), (2, 1, 4, 0): (2, 1, "#1", 1), (2, 1, 0, 0): (1, 1, "#1", 1), (2, 1, 1, 0): (1, 1, "#1", 1), (2, 1, 2, 0): (1, 1, "#1", 1),
    }
    assert {k for k in tiles if k[1] > 1} == {(2, 2, -1, -1), (2, 2, 0, 0), (2, 2, 1, 0), (2, 2, 2, 0)}


def served_one_by_one(members):
    """The slots of values served in turn, each taking the lowest that no value it meets holds."""
    charts, meets = defaultdict(set), defaultdict(set)
    for chart, value in members:
        charts[chart].add(value)
    n = Counter(value for _, value in members)
    for values in charts.values():
        for v in values:
            meets[v] |= values - {v}
    slots = {}
    for v in sorted(n, key=lambda v: (-n[v], v is None, (v or "").encode())):
        slots[v] = next(s for s in range(1, len(n) + 1) if s not in {slots.get(w) for w in meets[v]})
    return {v: (n[v], s) for v, s in slots.items()}


def test_shared_colors(spark, data_dir):
    members = [(1, "a"), (1, "b"), (1, None), (2, "b"), (2, "c"), (3, "c"), (3, "a"), (3, ""), (4, "d"), (5, None), (5, "é"), (6, "z"), (6, "y"), (6, "x")]
    tables = make_tables(spark, [], [])
    catalog = clean_catalog(tables.color_sets, tables.colors)
    found = shared_slots(spark.createDataFrame(members, "chart_id long, value string"), catalog).collect()
    assert {r.value: (r.n_charts, r.slot) for r in found} == served_one_by_one(members)
    assert {r.color for r in found if r.slot == 1} == {"#808080"}
    assert shared_slots(spark.createDataFrame([], "chart_id long, value string"), catalog).count() == 0


def test_shared_colors_of_many_charts(spark, data_dir):
    from tilecast.plans.queries import top_values

    members = [(r.chart_id, r.value) for r in top_values(spark, f"{data_dir}/odd").collect()]
    found = shared_value_colors(spark, f"{data_dir}/odd").collect()
    assert {r.value: (r.n_charts, r.slot) for r in found} == served_one_by_one(members)
    assert len(found) == len({v for _, v in members})


def test_candidate_columns(spark):
    mixed = [(k % 25, float(k % 2) * -0.0 if k < 10 else float("nan"), "" if k % 2 else None) for k in range(30)]
    tables = {"t": spark.createDataFrame(mixed, "a long, `b.c` double, d string"), "none": spark.createDataFrame([], "a long")}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in category_candidates(spark, tables).collect()}
    assert found == {("t", "a"): (30, 0, 25, 24, 0.8), ("t", "b.c"): (30, 0, 2, 30, 1.0), ("t", "d"): (30, 30, 1, 30, 1.0), ("none", "a"): (0, 0, 0, 0, None)}


def steps_before_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("Exchange hashpartitioning")[2]


def test_landed_rows_are_sorted_only_after_their_shuffle(spark):
    landed = make_tables(spark, LOADS, [spec(1)]).chart_rows
    assert "Aggregate" not in steps_before_shuffle(rows.clean_rows(landed))


def test_zoom_levels_are_summed_up_after_their_shuffle(spark):
    counts = spark.createDataFrame([(1, 0, 0, 1, "#fff", 2)], "chart_id long, tile_col long, tile_row long, slot long, fill string, n long")
    assert "Aggregate" not in steps_before_shuffle(zoom._next_counts(counts))


def counted(monkeypatch, name):
    calls, real = [], getattr(rows, name)
    monkeypatch.setattr(rows, name, lambda *a, **b: calls.append(1) or real(*a, **b))
    return calls


def test_previews_clean_the_rows_once(spark, monkeypatch):
    calls = counted(monkeypatch, "clean_rows")
    assert preview_documents(ChartPipeline(make_tables(spark, LOADS, [spec(1)])), 2).count() == 1
    assert len(calls) == 1
