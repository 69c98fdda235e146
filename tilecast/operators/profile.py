"""Chart and palette profiles: sizes, overflow, palette use and ranking comparisons.

All of them start from the per-(chart, value) table, never from raw rows
grouped by chart, so a chart's work is spread by its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.ranking import prefix_within, rank_within
from tilecast.operators.encode import value_stats
from tilecast.operators.palette import set_problems
from tilecast.operators.specs import spec_problems, typed_specs


def chart_summary(chart_rows: DataFrame, chart_specs: DataFrame, clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Per chart id in either table: spec status, landed and clean rows, distinct values, load times."""
    landed = chart_rows.groupBy("chart_id").agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    values = value_stats(clean).groupBy("chart_id").agg(
        F.sum("n_rows").cast("long").alias("n_clean_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n_rows"))), F.lit(0)).cast("long").alias("n_null_values"),
    )
    specs = chart_specs.select("chart_id", F.lit(True).alias("has_spec"))
    valid_ids = valid.select("chart_id", F.lit(True).alias("valid_spec"))
    ids = landed.select("chart_id").unionByName(specs.select("chart_id")).distinct()
    out = ids.join(specs, "chart_id", "left").join(valid_ids, "chart_id", "left")
    out = out.join(landed, "chart_id", "left").join(values, "chart_id", "left")
    return out.select(
        "chart_id",
        F.coalesce("has_spec", F.lit(False)).alias("has_spec"),
        F.coalesce("valid_spec", F.lit(False)).alias("valid_spec"),
        F.coalesce("n_raw_rows", F.lit(0)).cast("long").alias("n_raw_rows"),
        F.coalesce("n_clean_rows", F.lit(0)).cast("long").alias("n_clean_rows"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        F.coalesce("n_null_values", F.lit(0)).cast("long").alias("n_null_values"),
        "first_loaded_at",
        "last_loaded_at",
    )


def overflow_report(values: DataFrame) -> DataFrame:
    """Per drawn chart: rows, values, K, colored values, rows in the others bucket and their share."""
    per_chart = values.groupBy("chart_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.first("n_slots").alias("n_slots"),
        F.count_if(F.col("color").isNotNull()).alias("n_colored_values"),
        F.coalesce(F.sum(F.when(F.col("is_other"), F.col("n_rows"))), F.lit(0)).cast("long").alias("n_other_rows"),
    )
    return per_chart.withColumn("other_share", F.col("n_other_rows") / F.col("n_rows"))


def palette_usage(catalog: DataFrame, valid: DataFrame, values: DataFrame) -> DataFrame:
    """Per usable set: charts drawing with it, their clean rows and the rows it colors."""
    per_chart = values.groupBy("chart_id").agg(
        F.sum("n_rows").alias("_rows"),
        F.sum(F.when(~F.col("is_other"), F.col("n_rows")).otherwise(F.lit(0))).alias("_colored"),
    )
    tabled = valid.where(F.col("source") == F.lit("table")).select("chart_id", "set_name")
    users = tabled.join(catalog.select("color_set_id", "color_set_name"), tabled["set_name"] == F.col("color_set_name"))
    usage = users.join(per_chart, "chart_id", "left").groupBy("color_set_id").agg(
        F.count(F.lit(1)).alias("n_charts"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_colored"), F.lit(0)).cast("long").alias("n_colored_rows"),
    )
    return catalog.select("color_set_id", "color_set_name").join(usage, "color_set_id", "left").select(
        "color_set_id",
        "color_set_name",
        F.coalesce("n_charts", F.lit(0)).cast("long").alias("n_charts"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_colored_rows", F.lit(0)).cast("long").alias("n_colored_rows"),
    )


def slot_changes(before: DataFrame, after: DataFrame, before_name: str, after_name: str) -> DataFrame:
    """Values whose slot differs between two value tables (missing counts as NULL; NULL equals NULL)."""
    b = before.select(F.col("chart_id").alias("_cb"), F.col("value").alias("_vb"), F.col("slot").alias(before_name))
    a = after.select(F.col("chart_id").alias("_ca"), F.col("value").alias("_va"), F.col("slot").alias(after_name))
    joined = b.join(a, (F.col("_cb") == F.col("_ca")) & F.col("_vb").eqNullSafe(F.col("_va")), "full_outer")
    return joined.where(~F.col(before_name).eqNullSafe(F.col(after_name))).select(
        F.coalesce("_cb", "_ca").alias("chart_id"),
        F.when(F.col("_cb").isNotNull(), F.col("_vb")).otherwise(F.col("_va")).alias("value"),
        before_name,
        after_name,
    )


def mode_comparison(first_values: DataFrame, frequent_values: DataFrame) -> DataFrame:
    """Values whose slot differs between first-appearance and frequency ranking."""
    return slot_changes(
        first_values.where(F.col("slot").isNotNull()),
        frequent_values.where(F.col("slot").isNotNull()),
        "slot_first",
        "slot_frequent",
    )


def smallest_palette_for_coverage(clean: DataFrame, p: float = 0.9) -> DataFrame:
    """Per chart: the fewest most-frequent values holding at least share ``p`` of its rows."""
    stats = value_stats(clean)
    ranked = rank_within(
        stats, ["chart_id"], [F.col("n_rows").desc(), F.col("value").asc_nulls_last()], name="_rank"
    )
    running = prefix_within(ranked, ["chart_id"], [F.col("_rank").asc()], "n_rows", how="sum", name="_covered")
    totals = stats.groupBy("chart_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_values")
    )
    enough = running.join(totals.select("chart_id", F.col("n_rows").alias("_total")), "chart_id").where(
        F.col("_covered") >= F.lit(p) * F.col("_total")
    )
    first = enough.groupBy("chart_id").agg(F.min(F.struct("_rank", "_covered")).alias("_k"))
    return totals.join(first, "chart_id").select(
        "chart_id", "n_rows", "n_values",
        F.col("_k._rank").cast("long").alias("k_needed"),
        (F.col("_k._covered") / F.col("n_rows")).alias("covered_share"),
    )


def global_frequent_colors(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """One color per value across all charts, ranked by total frequency, from the largest usable set."""
    per_value = value_stats(clean).groupBy("value").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_charts")
    )
    ranked = rank_within(per_value, [], [F.col("n_rows").desc(), F.col("value").asc_nulls_last()])
    largest = catalog.orderBy(F.col("n_colors").desc(), F.col("color_set_id").asc()).limit(1)
    slots = largest.select(F.posexplode("colors").alias("_pos", "color")).select(
        (F.col("_pos") + 1).cast("long").alias("_slot"), "color"
    )
    return ranked.join(slots, ranked["rank"] == slots["_slot"], "left").select(
        "value", "n_rows", "n_charts", "rank", "color"
    )


def value_color_conflicts(values: DataFrame) -> DataFrame:
    """Non-NULL values drawn with two or more distinct fills across charts."""
    per_value = values.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n_charts"), F.count_distinct("fill").alias("n_fills")
    )
    return per_value.where(F.col("n_fills") >= 2)


def invalid_specs(chart_specs: DataFrame, color_sets: DataFrame, clean: DataFrame) -> DataFrame:
    """Every chart that cannot be rendered because of its configuration, one row per reason."""
    charts_with_rows = clean.select("chart_id").distinct()
    tabled = typed_specs(chart_specs).where(F.col("source") == F.lit("table"))
    return spec_problems(chart_specs).unionByName(set_problems(tabled, color_sets, charts_with_rows))


def chart_size_histogram(clean: DataFrame) -> DataFrame:
    """Charts bucketed by row count in powers of two: bucket b holds 2^b <= n < 2^(b+1)."""
    sizes = clean.groupBy("chart_id").agg(F.count(F.lit(1)).alias("n"))
    guess = F.floor(F.log2(F.col("n"))).cast("int")
    bucket = (
        F.when(_power_of_two(guess + 1) <= F.col("n"), guess + 1)
        .when(_power_of_two(guess) > F.col("n"), guess - 1)
        .otherwise(guess)
    )
    return sizes.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_charts"),
        F.sum("n").cast("long").alias("n_rows"),
        F.max("n").alias("max_rows"),
    ).select(
        F.col("bucket").cast("long").alias("bucket"), _power_of_two(F.col("bucket")).alias("lower"),
        "n_charts", "n_rows", "max_rows",
    )


def _power_of_two(exponent):
    """2 ** exponent as an exact long (log2 alone can land just below a power of two)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))
