"""The palette catalog: named color sets and their member colors.

The catalog is a small dimension (tens of sets, about a thousand colors),
so its joins are left to Spark's size-checked automatic broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import HEX_COLOR_PATTERN

CATALOG_RULES = [
    "null_set_id",
    "duplicate_set_id",
    "duplicate_set_name",
    "null_color_id",
    "duplicate_color_id",
    "orphan_color",
    "malformed_color",
    "null_color",
]


def set_name_counts(color_sets: DataFrame) -> DataFrame:
    """How many sets carry each exact name."""
    return color_sets.groupBy("color_set_name").agg(F.count(F.lit(1)).alias("n_sets"))


def usable_sets(color_sets: DataFrame) -> DataFrame:
    """Sets whose name no other set shares exactly (case and spaces matter)."""
    unique_names = set_name_counts(color_sets).where(F.col("n_sets") == 1).select("color_set_name")
    return color_sets.join(unique_names, "color_set_name", "left_semi")


def clean_catalog(color_sets: DataFrame, colors: DataFrame) -> DataFrame:
    """One row per usable set: color_set_id, color_set_name, others_color, colors (by color_id), n_colors.

    Exact repeated colors count once; NULL hex values keep their place; nothing is validated.
    """
    members = (
        colors.distinct()
        .where(F.col("color_set_id").isNotNull())
        .groupBy("color_set_id")
        .agg(F.array_sort(F.collect_list(F.struct("color_id", "hex_value"))).alias("_members"))
    )
    sets = usable_sets(color_sets)
    return sets.join(members, "color_set_id", "left").select(
        "color_set_id",
        "color_set_name",
        "others_color",
        F.coalesce(
            F.transform("_members", lambda m: m["hex_value"]), F.array().cast("array<string>")
        ).alias("colors"),
    ).withColumn("n_colors", F.size("colors").cast("long"))


def validate_catalog(color_sets: DataFrame, colors: DataFrame) -> DataFrame:
    """Count violations of the catalog's key, name, foreign-key and color-format rules (one row per rule)."""

    def bad(c: str):
        return F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(HEX_COLOR_PATTERN))

    set_counts = color_sets.agg(
        F.count_if(F.col("color_set_id").isNull()).alias("null_set_id"),
        (F.count("color_set_id") - F.count_distinct("color_set_id")).alias("duplicate_set_id"),
        (F.count("color_set_name") - F.count_distinct("color_set_name")).alias("duplicate_set_name"),
        bad("others_color").alias("malformed_color"),
    )
    color_counts = colors.agg(
        F.count_if(F.col("color_id").isNull()).alias("null_color_id"),
        (F.count("color_id") - F.count_distinct("color_id")).alias("duplicate_color_id"),
        bad("hex_value").alias("malformed_color"),
        F.count_if(F.col("hex_value").isNull()).alias("null_color"),
    )
    orphans = (
        colors.where(F.col("color_set_id").isNotNull())
        .join(color_sets.select("color_set_id"), "color_set_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_color"))
    )

    def stacked(df: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{c}', cast({c} as bigint)" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (rule, violations)")

    counted = stacked(set_counts).unionByName(stacked(color_counts)).unionByName(stacked(orphans))
    return counted.groupBy("rule").agg(F.sum("violations").cast("long").alias("violations"))


# The built-in palette: one set, 'default set', with fallback '#000000' and these
# 19 colors in slot order. Set and color ids come from one sequence: the set is 1,
# the colors 2 to 20.
DEFAULT_SET_NAME = "default set"
DEFAULT_OTHERS_COLOR = "#000000"
DEFAULT_COLORS = [
    "#808080", "#dedede", "#00de00", "#0000de", "#dede00", "#de00de", "#00dede", "#a00000", "#00a000", "#0000a0",
    "#808000", "#800080", "#008080", "#600000", "#006000", "#000060", "#606000", "#600060", "#006060",
]


def default_catalog(spark):
    """(color_sets, colors) DataFrames holding the built-in palette."""
    from tilecast.sources.tables import COLOR_SETS_SCHEMA, COLORS_SCHEMA

    sets = spark.createDataFrame([(1, DEFAULT_SET_NAME, DEFAULT_OTHERS_COLOR)], COLOR_SETS_SCHEMA)
    colors = spark.createDataFrame([(i + 2, c, 1) for i, c in enumerate(DEFAULT_COLORS)], COLORS_SCHEMA)
    return sets, colors
