"""Histories, spellings, legends, document parts and order charts, with answers worked out by hand."""

import datetime as dt
import tempfile
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from chart_tables import make_tables

from tilecast.operators import history as history_ops
from tilecast.operators.legend import palette_contrast, stable_slots
from tilecast.operators.rows import clean_rows, rows_as_of
from tilecast.operators.spelling import unify_values
from tilecast.plans.history import update_history_job
from tilecast.plans.order_charts import order_charts

T = [dt.datetime(2026, 3, 1) + dt.timedelta(days=d) for d in range(6)]
LANDED = [
    (1, 1, "a", None, 1, T[0]), (1, 1, "a", "", 2, T[1]), (1, 1, "b", None, 3, T[2]), (1, 1, "a", None, 4, T[4]),  # changes and back
    (1, 2, "x", None, 1, T[0]), (1, 2, "x", None, 2, T[1]), (1, 2, "y", None, 2, T[1]), (1, 2, "p", None, 3, T[2]), (1, 2, "q", None, 3, T[2]),
    (1, 2, "x", None, 4, T[3]),  # two conflicts, then as before
    (1, 3, None, "/u", 1, T[0]), (1, 3, "", "/v", 4, T[3]), (1, None, "z", None, 1, T[0]), (2, 1, "late", None, 5, T[5]),
]
SPANS = [
    (1, 1, "a", None, T[0], T[2]), (1, 1, "b", None, T[2], T[4]), (1, 1, "a", None, T[4], None),
    (1, 2, "x", None, T[0], T[1]), (1, 2, "x", None, T[3], None),
    (1, 3, None, "/u", T[0], T[3]), (1, 3, None, "/v", T[3], None), (2, 1, "late", None, T[5], None),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_in_one_go_and_load_by_load(spark):
    tables = make_tables(spark, LANDED, [])
    found = history_ops.row_history(tables.chart_rows)
    assert rows_of(found) == sorted(SPANS, key=str)
    for t in T:
        want = clean_rows(rows_as_of(tables.chart_rows, t)).select("chart_id", "id", "value", "url")
        assert rows_of(history_ops.rows_at(found, t)) == rows_of(want)
    source, out = (tempfile.mkdtemp(prefix="tilecast-history-") for _ in range(2))
    for k, day in enumerate([*T, None]):  # the last run finds nothing new
        new = [r for r in LANDED if r[5] == day]
        make_tables(spark, new, []).chart_rows.write.mode("append").parquet(f"{source}/chart_rows.parquet")
        found = update_history_job(spark, source, out)
        if k == 2:  # what a stopped run leaves
            Path(out, f"upto={10**17}").mkdir()
    assert rows_of(found) == sorted(SPANS, key=str)


def test_spellings(spark):
    values = ["Open", "open", "open", " OPEN ", "Café", "Café", "a b", "a  b", "a  b", "a  b", None, "alone", ""]
    rows = make_tables(spark, [(1, k, v, None) for k, v in enumerate(values)] + [(2, 1, "Open", None), (2, 2, "OPEN", None)], []).chart_rows
    found = unify_values(clean_rows(rows))
    category = {(r.chart_id, r.id): r.category for r in found.collect()}
    want = ["open"] * 4 + ["Café"] * 2 + ["a  b"] * 4 + [None, "alone", None]
    assert category == {(1, k): v for k, v in enumerate(want)} | {(2, 1): "OPEN", (2, 2): "OPEN"}
    again = unify_values(found.select("chart_id", "id", found["category"].alias("value")))
    assert again.where("NOT (category <=> value)").count() == 0


def test_spellings_match_a_plain_version(spark, data_dir):
    clean = clean_rows(spark.read.parquet(f"{data_dir}/odd/chart_rows.parquet"))
    found = unify_values(clean).collect()
    votes = defaultdict(Counter)

    def form(value):
        return " ".join(unicodedata.normalize("NFC", value).lower().split())

    for r in found:
        if r.value is not None:
            votes[r.chart_id, form(r.value)][r.value] += 1
    for r in found:
        if r.value is not None:
            count = votes[r.chart_id, form(r.value)]
            assert r.category == min(count, key=lambda v: (-count[v], v.encode()))
    assert len(found) == clean.count()


def test_known_values_keep_their_slots(spark):
    slots = "chart_id long, value string, slot long"
    known = spark.createDataFrame([(1, "a", 1), (1, None, 2), (1, "gone", 3), (2, "x", 1)], slots)
    top = spark.createDataFrame([(1, "new", 1), (1, None, 2), (1, "newer", 3), (1, "a", 4), (3, "q", 1), (3, "r", 2)], slots)
    palettes = spark.createDataFrame(
        [(c, k, None if k == 4 else f"#{k}") for c in (1, 2, 3) for k in (1, 2, 3, 4)] + [(9, None, None)], "chart_id long, slot long, color string"
    )
    assert rows_of(stable_slots(known, top, palettes)) == rows_of(spark.createDataFrame([
        (1, "a", 1, "#1", True), (1, None, 2, "#2", True), (1, "new", 3, "#3", False), (1, "newer", 4, None, False),
        (3, "q", 1, "#1", False), (3, "r", 2, "#2", False),
    ], f"{slots}, color string, kept boolean"))


def test_colors_that_look_alike(spark):
    entries = [(1, 1, "#FF0000"), (1, 2, "#fe0000"), (1, 3, "#00ff00"), (1, 4, "red"), (1, None, "#ff0000"), (2, 1, "#000000"), (2, None, "#ffffff"), (3, 5, None), (3, None, "#000000")]
    found = palette_contrast(spark.createDataFrame(entries, "chart_id long, slot long, color string")).collect()
    pairs = {(r.chart_id, r.slot_a, r.slot_b): (r.color_a, r.color_b, r.distance) for r in found}
    assert set(pairs) == {(1, 1, 2), (1, 1, None), (1, 2, None)}
    assert pairs[1, 1, None] == ("#FF0000", "#ff0000", 0.0)
    assert pairs[1, 1, 2][2] == pytest.approx(0.40, abs=0.03)
    black_and_white = palette_contrast(spark.createDataFrame(entries, "chart_id long, slot long, color string"), limit=101).where("chart_id = 2").first()
    assert black_and_white.distance == pytest.approx(100, abs=0.01)


def test_order_charts(spark):
    day = dt.datetime(1995, 1, 1)
    orders = [(k, k % 30, day + dt.timedelta(days=40 - k), "1-URGENT") for k in range(1, 41)] + [(50, 1, None, None), (51, None, day, None), (52, 999, day, None)]
    found = order_charts(
        spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate timestamp, o_orderpriority string"),
        spark.createDataFrame([(k, k) for k in range(30)], "c_custkey long, c_nationkey long"),
        spark.createDataFrame([(k, f"N{k:02}") for k in range(30)], "n_nationkey long, n_name string"),
    )
    got = {r.o_orderkey: tuple(r) for r in found.collect()}
    assert len(got) == len(orders)
    assert got[40] == ("1-URGENT", 1, 40, "N10", 1, "#808080", 2, 24)
    assert got[25] == ("1-URGENT", 16, 25, "N25", 16, "#000060", 24, 24)
    assert got[10] == ("1-URGENT", 31, 10, "N10", 1, "#808080", 46, 24)
    assert got[21] == ("1-URGENT", 20, 21, "N21", None, "#000000", 24, 112)
    assert got[51] == (None, 1, 51, None, 1, "#808080", 2, 24) and got[52][1:5] == (2, 52, None, 1)
    assert got[50] == (None, 3, 50, "N01", 2, "#dedede", 2, 68)
