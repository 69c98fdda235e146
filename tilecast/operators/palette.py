"""Palettes: numbered color slots and a fallback color per chart.

A chart draws either from its own comma-separated color list or from a
named set of the catalog. Slot i holds the i-th color; values ranked i get
slot i's color, and values ranked beyond the palette fall back to the
"others" color.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import blank_to_null
from tilecast.operators.catalog import clean_catalog, set_name_counts
from tilecast.operators.specs import color_tokens, has_long_token, is_list_source

UNKNOWN_SET = "unknown_set"
AMBIGUOUS_SET = "ambiguous_set"


def palette_from_list(chart_specs: DataFrame) -> DataFrame:
    """Slots of list-source charts: chart_id, slot (1-based token position), color (the token).

    Empty tokens are skipped, repeats kept, nothing trimmed. Charts with a token
    too long for a color have no slots (see ``long_token_charts``).
    """
    listed = chart_specs.where(is_list_source(F.col("palette_source")))
    return listed.where(~has_long_token(F.col("color_list"))).select(
        "chart_id", F.posexplode(color_tokens(F.col("color_list"))).alias("pos", "color")
    ).select("chart_id", (F.col("pos") + 1).cast("long").alias("slot"), "color")


def long_token_charts(chart_specs: DataFrame) -> DataFrame:
    """List-source charts with a color token longer than 7 characters."""
    return chart_specs.where(
        is_list_source(F.col("palette_source")) & has_long_token(F.col("color_list"))
    ).select("chart_id", F.lit("long_color_token").alias("reason"))


def palette_from_tables(chart_specs: DataFrame, color_sets: DataFrame, colors: DataFrame) -> DataFrame:
    """Slots of table-source charts from their named set: chart_id, slot (color_id order), color.

    The name must match exactly one set; NULL colors keep their slot.
    """
    tabled = chart_specs.where(~is_list_source(F.col("palette_source")))
    catalog = clean_catalog(color_sets, colors)
    return tabled.join(
        catalog, tabled["set_name"] == catalog["color_set_name"], "inner"
    ).select(
        "chart_id", F.posexplode("colors").alias("pos", "color")
    ).select("chart_id", (F.col("pos") + 1).cast("long").alias("slot"), "color")


def palette_fallback(chart_specs: DataFrame, color_sets: DataFrame) -> DataFrame:
    """Fallback color per spec, and the lookup problem: unknown_set, ambiguous_set or NULL."""
    names = set_name_counts(color_sets)
    one = color_sets.join(names.where(F.col("n_sets") == 1), "color_set_name", "left_semi").select(
        F.col("color_set_name").alias("_name"), F.col("others_color").alias("_set_others")
    )
    specs = chart_specs.select(
        "chart_id", "palette_source", "set_name", blank_to_null(F.col("others_color")).alias("_own")
    )
    joined = (
        specs.join(names, specs["set_name"] == names["color_set_name"], "left")
        .join(one, specs["set_name"] == F.col("_name"), "left")
    )
    listed = is_list_source(F.col("palette_source"))
    n = F.coalesce(F.col("n_sets"), F.lit(0))
    return joined.select(
        "chart_id",
        F.when(listed, F.col("_own")).when(n == 1, F.col("_set_others")).alias("others_color"),
        F.when(listed, F.lit(None).cast("string"))
        .when(n == 0, F.lit(UNKNOWN_SET))
        .when(n > 1, F.lit(AMBIGUOUS_SET))
        .alias("problem"),
    )


def resolved_palettes(valid: DataFrame, color_sets: DataFrame, colors: DataFrame) -> DataFrame:
    """Palette slots of every valid chart whose palette resolves, with its fallback color.

    Output: chart_id, slot, color, others_color. A chart with a palette but no
    slots keeps one row with slot and color NULL.
    """
    listed = valid.where(F.col("source") == F.lit("list")).select(
        "chart_id",
        F.posexplode_outer(color_tokens(F.col("color_list"))).alias("pos", "color"),
        "others_color",
    )
    catalog = clean_catalog(color_sets, colors)
    tabled_specs = valid.where(F.col("source") == F.lit("table")).select("chart_id", "set_name")
    tabled = tabled_specs.join(
        catalog, tabled_specs["set_name"] == catalog["color_set_name"], "inner"
    ).select(
        "chart_id",
        F.posexplode_outer("colors").alias("pos", "color"),
        catalog["others_color"].alias("others_color"),
    )
    return listed.unionByName(tabled).select(
        "chart_id",
        (F.col("pos") + 1).cast("long").alias("slot"),
        "color",
        "others_color",
    )


def palette_problems(valid: DataFrame, color_sets: DataFrame, charts_with_rows: DataFrame) -> DataFrame:
    """Valid table-source charts with rows whose set cannot be resolved: chart_id, reason."""
    return set_problems(valid.where(F.col("source") == F.lit("table")), color_sets, charts_with_rows)


def set_problems(table_specs: DataFrame, color_sets: DataFrame, charts_with_rows: DataFrame) -> DataFrame:
    """unknown_set / ambiguous_set for table-source charts that have rows."""
    names = set_name_counts(color_sets)
    with_rows = table_specs.select("chart_id", "set_name").join(charts_with_rows, "chart_id", "left_semi")
    joined = with_rows.join(names, with_rows["set_name"] == names["color_set_name"], "left")
    n = F.coalesce(F.col("n_sets"), F.lit(0))
    return joined.where(n != 1).select(
        "chart_id", F.when(n == 0, F.lit(UNKNOWN_SET)).otherwise(F.lit(AMBIGUOUS_SET)).alias("reason")
    )


def palette_sizes(palettes: DataFrame) -> DataFrame:
    """K, the number of slots, and the fallback color per chart with a palette."""
    return palettes.groupBy("chart_id").agg(
        F.count("slot").alias("n_slots"), F.first("others_color").alias("others_color")
    )
