"""Small chart tables for tests, built from rows and options."""

import datetime as dt

from tilecast.operators.catalog import DEFAULT_COLORS
from tilecast.sources.tables import SCHEMAS, ChartTables

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

RGB = "#ff0000,#00ff00,#0000ff"


def spec(chart_id, **kw):
    row = {
        "chart_id": chart_id, "region_name": f"chart {chart_id}", "palette_source": "1", "color_list": RGB,
        "others_color": "#000000", "set_name": None, "rank_mode": "1", "square_size": None, "per_col": None,
        "others_label": None, "empty_message": None, "updated_at": T0,
    }
    row.update(kw)
    return row


def default_catalog():
    sets = [(1, "default set", "#000000")]
    colors = [(i + 2, c, 1) for i, c in enumerate(DEFAULT_COLORS)]
    return sets, colors


def make_tables(spark, rows, specs, sets=None, colors=None):
    """rows: (chart_id, id, value, url[, batch_id[, loaded_at]]) tuples; specs: dicts from ``spec``."""
    if sets is None:
        sets, colors = default_catalog()
    full_rows = []
    for r in rows:
        chart_id, id_, value, url = r[:4]
        batch_id = r[4] if len(r) > 4 else 1
        loaded_at = r[5] if len(r) > 5 else T0
        full_rows.append((chart_id, id_, value, url, None, None, None, batch_id, loaded_at))
    spec_rows = [tuple(s[f.name] for f in SCHEMAS["chart_specs"].fields) for s in specs]
    return ChartTables(
        spark.createDataFrame(full_rows, SCHEMAS["chart_rows"]),
        spark.createDataFrame(spec_rows, SCHEMAS["chart_specs"]),
        spark.createDataFrame(sets, SCHEMAS["color_sets"]),
        spark.createDataFrame(colors, SCHEMAS["colors"]),
    )
