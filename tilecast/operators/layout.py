"""Grid layout: squares filled column by column, ticks, canvas and legend entries.

With square size s, n squares per column and a row's id:

* grid_col = floor((id - 1) / n), x = grid_col * (s + 2) + 2
* grid_row = (id - 1) - n * trunc((id - 1) / n), y = grid_row * (s + 2) + 24
  (the remainder keeps the sign of id - 1, so ids below 1 land above the grid)
* a tick marks every row whose id is a multiple of 5 * n: text floor(id / n) at (x, 20)
* canvas width = ceil(N / n) * (s + 2) + 2 for N rows, height = (n + 2) * s + 24

The height ignores the 2-pixel gap, so the bottom row is clipped when n > s + 1,
and the width ignores id gaps; both are kept as the drawing convention and
reported by the quality jobs. All arithmetic is integral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_COLOR = "#808080"


def _floor_div(a, b):
    """Integer floor division for positive b: (a - pmod(a, b)) is an exact multiple of b."""
    return F.call_function("div", a - F.pmod(a, b), b).cast("long")


def grid_layout(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """chart_id, id, grid_col, grid_row, x, y for every row of a chart with a spec."""
    joined = rows.select("chart_id", "id").join(specs.select("chart_id", "size", "per_col"), "chart_id")
    return with_cells(joined).select("chart_id", "id", "grid_col", "grid_row", "x", "y")


def with_cells(df: DataFrame) -> DataFrame:
    """Add grid_col, grid_row, x, y from id, size and per_col."""
    a = F.col("id") - 1
    n = F.col("per_col")
    step = F.col("size") + 2
    grid_col = _floor_div(a, n)
    grid_row = (a % n).cast("long")
    return df.withColumns(
        {
            "grid_col": grid_col,
            "grid_row": grid_row,
            "x": grid_col * step + 2,
            "y": grid_row * step + 24,
        }
    )


def is_tick(id_col, per_col):
    return F.pmod(id_col, per_col * 5) == 0


def tick_markup(x, tick):
    return F.concat(
        F.lit('<text x="'), x.cast("string"), F.lit(f'" y="20" fill="{TICK_COLOR}">'),
        tick.cast("string"), F.lit("</text>"),
    )


def axis_ticks(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """chart_id, id, x, y, tick, markup for rows that complete every fifth column."""
    joined = rows.select("chart_id", "id").join(specs.select("chart_id", "size", "per_col"), "chart_id")
    return ticks_of(with_cells(joined))


def tick_number(id_col, per_col):
    """floor(id / per_col), the number printed at a tick."""
    return _floor_div(id_col, per_col)


def ticks_of(cells: DataFrame) -> DataFrame:
    tick = tick_number(F.col("id"), F.col("per_col"))
    return cells.where(is_tick(F.col("id"), F.col("per_col"))).select(
        "chart_id",
        "id",
        "x",
        F.lit(20).cast("long").alias("y"),
        tick.alias("tick"),
        tick_markup(F.col("x"), tick).alias("markup"),
    )


def canvas_size(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """chart_id, n_rows, width, height per chart with rows and a spec."""
    counts = rows.groupBy("chart_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return canvas_of(counts.join(specs.select("chart_id", "size", "per_col"), "chart_id"))


def canvas_of(df: DataFrame) -> DataFrame:
    n = F.col("per_col")
    s = F.col("size")
    cols = _floor_div(F.col("n_rows") + n - 1, n)
    return df.select(
        "chart_id",
        "n_rows",
        (cols * (s + 2) + 2).cast("long").alias("width"),
        ((n + 2) * s + 24).cast("long").alias("height"),
    )


def legend_entries(values: DataFrame, charts: DataFrame) -> DataFrame:
    """Per chart: one entry per colored value (by slot) and one fallback entry, always present.

    ``values`` is the colored value table; ``charts`` holds chart_id, others_label
    and others_color of the charts to draw.
    """
    colored = values.where(F.col("color").isNotNull()).select(
        "chart_id", "slot", F.col("value").alias("label"), "color", F.lit(False).alias("is_other")
    )
    fallback = charts.select(
        "chart_id",
        F.lit(None).cast("long").alias("slot"),
        F.col("others_label").alias("label"),
        F.col("others_color").alias("color"),
        F.lit(True).alias("is_other"),
    )
    return colored.unionByName(fallback)
