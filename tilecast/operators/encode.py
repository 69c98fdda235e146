"""Categorical encoding: rank each chart's values and give the top K palette colors.

The ranking works on one row per (chart, value), never on the rows themselves:

1. aggregate the clean rows to ``first_id = min(id)`` and ``n_rows = count(*)``
   per (chart_id, value), combined map-side before the shuffle, so a chart or a
   value holding a large share of all rows costs one partial-aggregate row per task;
2. rank the values within each chart with ``rank_within`` (range-partitioned, so
   a chart with very many values is spread over many tasks);
3. join the ranks to the palette slots, then join that value table back to the rows.

Per chart, NULL is one category and values compare exactly (binary, i.e. by
code point). Mode 'first' orders values by lowest id; mode 'frequent' by row
count descending, then value ascending with NULL last. Ids are unique per chart
in the clean rows, so neither order has ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.ranking import rank_within
from tilecast.operators.palette import palette_sizes

FIRST = "first"
FREQUENT = "frequent"
MODES = (FIRST, FREQUENT)


def value_stats(clean: DataFrame) -> DataFrame:
    """One row per (chart_id, value): first_id, n_rows."""
    return clean.groupBy("chart_id", "value").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_rows")
    )


def join_back(clean: DataFrame, per_value: DataFrame, cols: list[str]) -> DataFrame:
    """Attach per-value columns to every row; NULL values match each other."""
    pv = per_value.select(
        F.col("chart_id").alias("_c"), F.col("value").alias("_v"), *[F.col(c) for c in cols]
    )
    joined = clean.join(
        pv, (clean["chart_id"] == pv["_c"]) & clean["value"].eqNullSafe(pv["_v"]), "inner"
    )
    return joined.drop("_c", "_v")


def value_first_id(clean: DataFrame) -> DataFrame:
    """Each clean row with the lowest id of its value in its chart."""
    return join_back(clean.select("chart_id", "id", "value"), value_stats(clean), ["first_id"])


def value_count(clean: DataFrame) -> DataFrame:
    """Each clean row with the number of rows of its value in its chart."""
    stats = value_stats(clean).withColumnRenamed("n_rows", "value_count")
    return join_back(clean.select("chart_id", "id", "value"), stats, ["value_count"])


def rank_key(mode_col):
    """Sort key of a value under a mode column: first_id for 'first', -count for 'frequent'."""
    return F.when(mode_col == F.lit(FIRST), F.col("first_id")).otherwise(-F.col("n_rows"))


def ranked_values(stats: DataFrame, mode) -> DataFrame:
    """Rank values per chart. ``mode`` is 'first', 'frequent' or a column naming the chart's mode."""
    mode_col = F.lit(mode) if isinstance(mode, str) else mode
    keyed = stats.withColumn("_key", rank_key(mode_col))
    ranked = rank_within(keyed, ["chart_id"], [F.col("_key").asc(), F.col("value").asc_nulls_last()])
    return ranked.drop("_key")


def rank_first_seen(clean: DataFrame) -> DataFrame:
    """Distinct values per chart ranked by their lowest id: chart_id, value, first_id, rank."""
    return ranked_values(value_stats(clean), FIRST).select("chart_id", "value", "first_id", "rank")


def rank_frequent(clean: DataFrame) -> DataFrame:
    """Distinct values per chart ranked by count desc, then value (NULL last): chart_id, value, value_count, rank."""
    return ranked_values(value_stats(clean), FREQUENT).select(
        "chart_id", "value", F.col("n_rows").alias("value_count"), "rank"
    )


def chart_settings(valid: DataFrame, palettes: DataFrame) -> DataFrame:
    """Per chart with a palette: mode, others_label, K and fallback color."""
    return valid.select("chart_id", "mode", "others_label").join(palette_sizes(palettes), "chart_id")


def colored_values(stats: DataFrame, settings: DataFrame, palettes: DataFrame, mode=None) -> DataFrame:
    """One row per (chart, value) of charts with a palette, with its rank, slot, color, label and fill.

    ``settings`` holds chart_id, mode, others_label, n_slots, others_color and any
    further chart-level columns, which are carried along. ``mode`` forces one mode
    for all charts; by default each chart uses its own.
    """
    with_settings = stats.join(settings, "chart_id")
    ranked = ranked_values(with_settings, F.col("mode") if mode is None else mode)
    slots = palettes.where(F.col("slot").isNotNull()).select(
        F.col("chart_id").alias("_c"), F.col("slot"), F.col("color")
    )
    colored = ranked.join(
        slots, (ranked["chart_id"] == slots["_c"]) & (ranked["rank"] == slots["slot"]), "left"
    ).drop("_c")
    is_other = F.col("color").isNull()
    passed = [c for c in settings.columns if c not in ("chart_id", "mode")]
    return colored.select(
        "chart_id",
        "value",
        "first_id",
        "n_rows",
        "rank",
        "slot",
        "color",
        is_other.alias("is_other"),
        F.when(is_other, F.col("others_label")).otherwise(F.col("value")).alias("label"),
        F.when(is_other, F.col("others_color")).otherwise(F.col("color")).alias("fill"),
        *passed,
    )


COLORED_COLUMNS = ["chart_id", "id", "value", "rank", "slot", "color", "is_other", "label", "fill"]


def color_rows(clean: DataFrame, values: DataFrame) -> DataFrame:
    """Every clean row of a chart with a palette, with its value's rank, slot, color, label and fill."""
    rows = clean.select("chart_id", "id", "value", "url")
    return join_back(
        rows, values, ["rank", "slot", "color", "is_other", "label", "fill"]
    )


def top_values(values: DataFrame) -> DataFrame:
    """Values that win a palette slot: chart_id, value, slot (= rank <= K)."""
    return values.where(F.col("rank") <= F.col("n_slots")).select(
        "chart_id", "value", F.col("rank").alias("slot")
    )
