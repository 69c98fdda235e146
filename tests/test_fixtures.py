"""Small hand-built charts with answers derived by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tilecast.operators import quality
from tilecast.operators.catalog import validate_catalog
from tilecast.operators.specs import spec_problems
from tilecast.plans.pipeline import ChartPipeline
from tilecast.sources.query import SourceQueryError, bind_positional

from chart_tables import RGB, default_catalog, make_tables, spec

F1_VALUES = ["c", "a", "b", "a", "d", "b", "a", "e", "b", "d"]


def f1(spark, mode):
    rows = [(1, i + 1, v, None) for i, v in enumerate(F1_VALUES)]
    rank_mode = "1" if mode == "first" else "2"
    return make_tables(spark, rows, [spec(1, rank_mode=rank_mode, square_size="10", per_col="2")])


@pytest.mark.parametrize(
    "mode,slots",
    [
        ("first", [1, 2, 3, 2, None, 3, 2, None, 3, None]),
        ("frequent", [None, 1, 2, 1, 3, 2, 1, None, 2, 3]),
    ],
)
def test_f1_slots_and_layout(spark, mode, slots):
    p = ChartPipeline(f1(spark, mode))
    got = {r["id"]: r for r in p.cells.collect()}
    assert [got[i]["slot"] for i in range(1, 11)] == slots
    xs = [2, 2, 14, 14, 26, 26, 38, 38, 50, 50]
    ys = [24, 36] * 5
    assert [(got[i]["x"], got[i]["y"]) for i in range(1, 11)] == list(zip(xs, ys))
    canvas = p.drawn.select("width", "height").collect()
    assert [(r.width, r.height) for r in canvas] == [(62, 64)]
    frags = p.fragments().collect()
    assert len(frags) == 24
    assert len(p.style_rules().collect()) == 4
    assert len(p.legend.collect()) == 4
    ticks = [r for r in frags if r.section == 4 and r.seq % 2 == 1]
    assert [t.markup for t in ticks] == ['<text x="50" y="20" fill="#808080">5</text>']


def test_f2_null_category(spark):
    values = [None, "b", "a", "", "a", "b"]
    rows = [(1, i + 1, v, None) for i, v in enumerate(values)]
    for mode, order in [("1", [None, "b", "a"]), ("2", ["a", "b", None])]:
        t = make_tables(spark, rows, [spec(1, rank_mode=mode)])
        p = ChartPipeline(t)
        ranked = sorted(p.values.collect(), key=lambda r: r["rank"])
        assert [r["value"] for r in ranked] == order
        colored = p.colored.collect()
        assert all(not r["is_other"] for r in colored)
        assert len(p.legend.collect()) == 4
        assert all(r.markup is not None for r in p.fragments().collect())


def test_f3_text_order(spark):
    rows = [(1, i + 1, v, None) for i, v in enumerate(["9", "10", "a", "B"])]
    p = ChartPipeline(make_tables(spark, rows, [spec(1, rank_mode="2")]))
    ranked = sorted(p.values.collect(), key=lambda r: r["rank"])
    assert [r["value"] for r in ranked] == ["10", "9", "B", "a"]
    assert [r["value"] for r in ranked if r["is_other"]] == ["a"]


def test_f4_color_lists(spark):
    rows = [(1, 1, "a", None), (2, 1, "a", None), (3, 1, "a", None)]
    specs = [
        spec(1, color_list="#ff0000,,#00ff00,"),
        spec(2, color_list=",,"),
        spec(3, color_list="#ff0000, #00ff00"),
    ]
    t = make_tables(spark, rows, specs)
    p = ChartPipeline(t)
    pal = sorted((r.chart_id, r.slot, r.color) for r in p.palettes.collect())
    assert pal == [(1, 1, "#ff0000"), (1, 2, "#00ff00"), (2, None, None)]
    assert [r.is_other for r in p.colored.where("chart_id = 2").collect()] == [True]
    problems = [(r.chart_id, r.reason) for r in spec_problems(t.chart_specs).collect()]
    assert problems == [(3, "long_color_token")]


def test_f5_empty_and_unknown_set(spark):
    rows = [(1, i + 1, v, None) for i, v in enumerate(F1_VALUES)]
    specs = [spec(1, palette_source="2", set_name="nope"), spec(2, palette_source="2", set_name="nope",
                                                             empty_message="nothing")]
    p = ChartPipeline(make_tables(spark, rows, specs))
    docs = {r.chart_id: r.html for r in p.documents().collect()}
    assert docs == {2: "nothing"}
    assert [(r.chart_id, r.reason) for r in p.left_out().collect()] == [(1, "unknown_set")]


def test_f6_bad_ids(spark):
    t = make_tables(spark, [(1, i, "a", None) for i in [0, 1, 1, 4, None]], [spec(1)])
    r = quality.validate_rows(t.chart_rows).collect()[0]
    assert (r.n_null, r.n_duplicate, r.n_below_one, r.n_missing) == (1, 1, 1, 2)
    p = ChartPipeline(make_tables(spark, [(1, 0, "a", None)], [spec(1)]))
    cell = p.cells.collect()[0]
    assert (cell.x, cell.y) == (-20, 2)


def test_f7_hostile_text(spark):
    # Made-up hostile values and links, to check escaping and link filtering.
    rows = [
        (1, 1, "<b>", "/x?a=1&b=2"),
        (1, 2, "a b", "javascript:void(0)"),
        (1, 3, "Others", None),
        (1, 4, "#COLOR#", ""),
    ]
    p = ChartPipeline(make_tables(spark, rows, [spec(1, color_list=RGB)]))
    cells = {r.id: r.markup for r in p.cell_markup().collect()}
    assert "<title>&lt;b&gt;</title>" in cells[1]
    assert '<a xlink:href="/x?a=1&amp;b=2" target="_blank">' in cells[1]
    assert all("<a " not in cells[i] for i in (2, 3, 4))
    assert ['class="c1_1"' in cells[1], 'class="c2_1"' in cells[2], 'class="c3_1"' in cells[3],
            'class="c0_1"' in cells[4]] == [True] * 4
    raw = {r.id: r.markup for r in p.cell_markup(safe=False).collect()}
    assert "<title><b></title>" in raw[1] and 'class="a b_1"' in raw[2]




def test_f8_bad_catalog(spark):
    sets, colors = default_catalog()
    sets = sets + [(21, "default set", "#000000")]
    colors = colors + [(2, "#111111", 1), (22, "#222222", 99), (23, "red", 1)]
    t = make_tables(spark, [], [spec(1)], sets, colors)
    got = {r.rule: r.violations for r in validate_catalog(t.color_sets, t.colors).collect()}
    assert got == {
        "null_set_id": 0, "duplicate_set_id": 0, "duplicate_set_name": 1, "null_color_id": 0,
        "duplicate_color_id": 1, "orphan_color": 1, "malformed_color": 1, "null_color": 0,
    }


def test_f9_clipping(spark):
    rows = [(1, i + 1, "a", None) for i in range(20)]
    p = ChartPipeline(make_tables(spark, rows, [spec(1, square_size="10", per_col="20")]))
    assert p.drawn.select("height").collect()[0].height == 244
    assert max(r.y for r in p.cells.collect()) + 10 == 262


def test_f10_rejected_calls(spark):
    two = spark.createDataFrame([(1, "a")], "id long, value string")
    with pytest.raises(SourceQueryError):
        bind_positional(two)
    wide = spark.range(1).select(*[F.lit(i).alias(f"c{i}") for i in range(21)])
    with pytest.raises(SourceQueryError):
        bind_positional(wide)
    doubles = spark.createDataFrame([(1.5, "a", None)], "id double, value string, url string")
    with pytest.raises(SourceQueryError):
        bind_positional(doubles)
    t = make_tables(spark, [], [spec(1, per_col="0"), spec(2, square_size="7.0"), spec(3, per_col=" 30")])
    assert sorted((r.chart_id, r.reason) for r in spec_problems(t.chart_specs).collect()) == [
        (1, "bad_per_col"), (2, "bad_size")
    ]


def test_versions_and_quarantine(spark):
    from tilecast.operators.rows import clean_rows, quarantined_rows

    later = T1 = dt.datetime(2026, 4, 1)
    rows = [
        (1, 1, "a", None, 1), (1, 1, "a", None, 1),          # exact repeat
        (1, 2, "a", None, 1), (1, 2, "b", None, 2, later),   # correction in a later batch
        (1, 3, "a", None, 1, T1), (1, 3, "b", None, 1, T1),  # conflict at the latest time
        (1, 4, "x", "", 1, T1), (1, 4, "x", None, 3, T1),    # same version, larger batch wins
        (1, None, "z", None, 1),
    ]
    t = make_tables(spark, rows, [spec(1)])
    got = sorted((r.id, r.value, r.url, r.batch_id) for r in clean_rows(t.chart_rows).collect())
    assert got == [(1, "a", None, 1), (2, "b", None, 2), (4, "x", None, 3)]
    reasons = sorted((r.id or 0, r.reason) for r in quarantined_rows(t.chart_rows).collect())
    assert reasons == [(0, "null_id"), (3, "conflicting_version"), (3, "conflicting_version")]


def test_raw_style_rules(spark):
    # Made-up values that break raw class names: a color token and a space.
    rows = [(7, 1, "a#COLOR#", None), (7, 2, "b c", None), (7, 3, "a#COLOR#", None), (7, 4, "z", None)]
    t = make_tables(spark, rows, [spec(7, color_list="#ff0000,#00ff00", others_label="Rest")])
    p = ChartPipeline(t)
    raw = sorted((r.slot or 0, r.markup) for r in p.style_rules(safe=False).collect())
    assert raw == [
        (0, '<style type="text/css"><![CDATA[ .Rest_7 { fill: #000000; } ]]></style>'),
        (1, '<style type="text/css"><![CDATA[ .a#ff0000_7 { fill: #ff0000; } ]]></style>'),
        (2, '<style type="text/css"><![CDATA[ .b c_7 { fill: #00ff00; } ]]></style>'),
    ]
    safe = sorted((r.slot or 0, r.markup) for r in p.style_rules().collect())
    assert [m for _, m in safe][1] == '<style type="text/css"><![CDATA[ .c1_7 { fill: #ff0000; } ]]></style>'
    legend = sorted((r.slot or 0, r.markup) for r in p.legend_markup(safe=False).collect())
    assert legend[0][1].endswith('vertical-align: middle;">Rest</p></div>')


def test_source_query_binds_by_position(spark):
    t = make_tables(spark, [(1, 1, "a", "", 1), (1, 2, "", "/u", 1)], [spec(1)])
    t.register_views()
    from tilecast.sources.query import scan_query

    got = scan_query(spark, "select cast(id as string) as v, value as v, url as v, 1 as v from chart_rows")
    assert got.columns == ["id", "value", "url"]
    assert sorted(got.collect()) == [(1, "a", None), (2, None, "/u")]
    bad = scan_query(spark, "select 'x1' as id, value, url from chart_rows")
    with pytest.raises(Exception, match="not an integer"):
        bad.collect()


def test_previews(spark):
    from tilecast.plans.queries import preview_documents

    small = [(1, i, v, None) for i, v in enumerate(F1_VALUES, start=1)]
    big = [(2, i, "abcdefgh"[i % 8] if i % 3 else "a", None) for i in range(1, 301)]
    t = make_tables(spark, small + big, [spec(1, square_size="10", per_col="2"), spec(2, rank_mode="2")])
    p = ChartPipeline(t)
    full = {r.chart_id: r.html for r in p.documents().collect()}
    previews = {r.chart_id: r.html for r in preview_documents(p, m=50, seed=1).collect()}
    assert previews[1] == full[1]
    cells = [line for line in previews[2].split("\n") if line.startswith("<g>")]
    assert len(cells) == 50
    header = previews[2].split("\n")[0]
    assert 'width="68"' in header  # ceil(50 / 20) * 22 + 2
    legend_full = [line for line in full[2].split("\n") if "<p style" in line]
    legend_preview = [line for line in previews[2].split("\n") if "<p style" in line]
    assert legend_full == legend_preview


def test_render_source_with_declared_defaults(spark):
    from tilecast.plans.chart import render_source

    src = spark.createDataFrame(
        [(i + 1, v, None, "extra") for i, v in enumerate(F1_VALUES)], "n long, label string, link string, x string"
    )
    doc = render_source(spark, src, color_list=RGB, square_size=10, per_col=2).collect()[0].html
    rules = [line for line in doc.split("\n") if line.startswith("<style")]
    assert len(rules) == 4 and ".c0_1 { fill: #000000; }" in rules[-1]
    assert doc.split("\n")[-2].endswith(">Others</p></div>")
    fallback = render_source(spark, src, color_list=RGB, others_label=None, per_col=None).collect()[0].html
    assert fallback.split("\n")[-2].endswith(">Other values</p></div>")
    assert 'height="464"' in fallback.split("\n")[0]  # (20 + 2) * 20 + 24
    palette = render_source(spark, src, palette_source="2", set_name="default set").collect()[0].html
    assert ".c1_1 { fill: #808080; }" in palette
    empty = render_source(spark, src.where("n < 0"), empty_message="nothing").collect()
    assert [r.html for r in empty] == ["nothing"]
