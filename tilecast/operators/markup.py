"""Markup: CSS style rules, SVG cells and HTML legend swatches.

``safe=True`` (the default) escapes & < > " ' in every inserted text, links
only http(s) and site-relative urls, and names CSS classes by slot
(``c{slot}_{chart_id}``, ``c0_{chart_id}`` for the fallback) so that no value
can break a selector. ``safe=False`` reproduces the raw form: class names are
the value (or fallback label) plus ``_{chart_id}``, nothing is escaped and any
non-NULL url is linked. NULL always prints as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import COLOR_TOKEN, escape_html, is_linkable, text_or_empty

STYLE_OPEN = '<style type="text/css"><![CDATA[ .'
CHART_OPEN = '<div style="display: inline-block; vertical-align: baseline; width: 100%; overflow-x: auto;">'
LEGEND_OPEN = '<div style="display: inline-block; vertical-align: baseline;">'
SVG_CLOSE = "</svg></div>"
DEFS_CLOSE = "</defs>"
DIV_CLOSE = "</div>"


def _text(c: Column, safe: bool) -> Column:
    return text_or_empty(escape_html(c) if safe else c)


def slot_class(slot: Column, chart_id: Column) -> Column:
    """Safe class name: 'c' + slot + '_' + chart_id, slot 0 for the fallback."""
    return F.concat(F.lit("c"), F.coalesce(slot, F.lit(0)).cast("string"), F.lit("_"), chart_id.cast("string"))


def raw_class(name: Column, chart_id: Column) -> Column:
    return F.concat(text_or_empty(name), F.lit("_"), chart_id.cast("string"))


def style_markup(css_class: Column, color: Column) -> Column:
    return F.concat(
        F.lit(STYLE_OPEN), css_class, F.lit(" { fill: "), color, F.lit("; } ]]></style>")
    )


def style_rules(values: DataFrame, charts: DataFrame, safe: bool = True) -> DataFrame:
    """One rule per used palette slot and one fallback rule per chart: chart_id, slot, markup.

    ``values`` is the colored value table (each colored value has at least one
    row); ``charts`` holds chart_id, others_label, others_color of drawn charts.
    """
    colored = values.where(F.col("color").isNotNull())
    if safe:
        rules = colored.select(
            "chart_id", "slot",
            style_markup(slot_class(F.col("slot"), F.col("chart_id")), _text(F.col("color"), True)).alias("markup"),
        )
        fallback = charts.select(
            "chart_id", F.lit(None).cast("long").alias("slot"),
            style_markup(slot_class(F.lit(None), F.col("chart_id")), _text(F.col("others_color"), True)).alias("markup"),
        )
        return rules.unionByName(fallback)
    color = text_or_empty(F.col("color"))
    rules = colored.select(
        "chart_id", "slot",
        style_markup(
            F.replace(raw_class(F.col("value"), F.col("chart_id")), F.lit(COLOR_TOKEN), color), color
        ).alias("markup"),
    )
    # rules with equal text appear once; keep the lowest slot for ordering
    rules = rules.groupBy("chart_id", "markup").agg(F.min("slot").alias("slot"))
    others = text_or_empty(F.col("others_color"))
    fallback = charts.select(
        "chart_id", F.lit(None).cast("long").alias("slot"),
        style_markup(
            F.replace(raw_class(F.col("others_label"), F.col("chart_id")), F.lit(COLOR_TOKEN), others), others
        ).alias("markup"),
    )
    return rules.select("chart_id", "slot", "markup").unionByName(fallback)


def cell_markup_column(
    chart_id: Column, value: Column, url: Column, x: Column, y: Column, size: Column,
    slot: Column, is_other: Column, label: Column, safe: bool = True,
) -> Column:
    """'<g><title>V</title>[<a ...>]<rect .../>[</a>]</g>' for one row."""
    if safe:
        css = F.when(is_other, slot_class(F.lit(None), chart_id)).otherwise(slot_class(slot, chart_id))
        linked = F.coalesce(is_linkable(url), F.lit(False))
    else:
        css = raw_class(label, chart_id)
        linked = url.isNotNull()
    s = size.cast("string")
    link_open = F.when(
        linked, F.concat(F.lit('<a xlink:href="'), _text(url, safe), F.lit('" target="_blank">'))
    ).otherwise(F.lit(""))
    link_close = F.when(linked, F.lit("</a>")).otherwise(F.lit(""))
    return F.concat(
        F.lit("<g><title>"), _text(value, safe), F.lit("</title>"), link_open,
        F.lit('<rect x="'), x.cast("string"), F.lit('" y="'), y.cast("string"),
        F.lit('" width="'), s, F.lit('" height="'), s, F.lit('" class="'), css,
        F.lit('" style="cursor:pointer;"/>'), link_close, F.lit("</g>"),
    )


def legend_markup_column(size: Column, label: Column, color: Column, safe: bool = True) -> Column:
    s = size.cast("string")
    return F.concat(
        F.lit('<div style="display: inline-block; margin: 5px;"><div style="width: '), s,
        F.lit("px; height: "), s, F.lit("px; background-color: "), _text(color, safe),
        F.lit('; margin: 5px; display: inline-block; vertical-align: middle;"></div>'),
        F.lit('<p style="display: inline-block; margin: 5px; vertical-align: middle;">'),
        _text(label, safe), F.lit("</p></div>"),
    )


def legend_markup(entries: DataFrame, specs: DataFrame, safe: bool = True) -> DataFrame:
    """chart_id, slot, markup for every legend entry."""
    joined = entries.join(specs.select("chart_id", "size"), "chart_id")
    return joined.select(
        "chart_id", "slot",
        legend_markup_column(F.col("size"), F.col("label"), F.col("color"), safe).alias("markup"),
    )


def header_markup(width: Column, height: Column) -> Column:
    return F.concat(
        F.lit(CHART_OPEN + '<svg width="'), width.cast("string"), F.lit('" height="'),
        height.cast("string"), F.lit('"><defs>'),
    )
