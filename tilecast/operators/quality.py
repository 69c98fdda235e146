"""Data-quality reports over landed rows, the catalog and the layout.

Every report is an aggregation keyed by chart (or batch, or value), so Spark
combines it map-side and no chart, however large, is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import (
    BAD_SELECTOR_PATTERN,
    COLOR_TOKEN,
    HEX_COLOR_PATTERN,
    blank_to_null,
    has_markup_hazard,
    normal_form,
    url_kind,
)
from tilecast.functions.ranking import prefix_within, rank_within
from tilecast.operators.layout import canvas_of, with_cells

MAX_TEXT_LENGTH = 4000


def validate_rows(chart_rows: DataFrame) -> DataFrame:
    """Per chart: n_rows, n_null, n_duplicate, n_below_one and n_missing ids (1..max id absent).

    The rows are counted by position first, so every number comes from one narrow aggregation.
    """
    n, row_id = F.col("_n"), F.col("id")
    per_id = chart_rows.groupBy("chart_id", "id").agg(F.count(F.lit(1)).alias("_n"))
    per_chart = per_id.groupBy("chart_id").agg(
        F.sum(n).alias("n_rows"),
        F.sum(F.when(row_id.isNull(), n).otherwise(0)).alias("n_null"),
        F.sum(F.when(row_id.isNotNull(), n - 1).otherwise(0)).alias("n_duplicate"),
        F.sum(F.when(row_id < 1, n).otherwise(0)).alias("n_below_one"),
        F.max("id").alias("_max"),
        F.count_if(row_id >= 1).alias("_present"),
    )
    return per_chart.select(
        "chart_id", "n_rows", "n_null", "n_duplicate", "n_below_one",
        F.when(F.col("_max").isNull() | (F.col("_max") < 1), F.lit(0))
        .otherwise(F.col("_max") - F.col("_present"))
        .cast("long")
        .alias("n_missing"),
    )


def id_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of missing ids in 1..max id per chart: chart_id, gap_start, gap_end, gap_len.

    A run lies between an id and the one before it, or 0 for the first. The id
    before is the running maximum in id order, which is found without gathering a chart into one task.
    """
    ids = clean.where(F.col("id") >= 1).select("chart_id", "id")
    before = prefix_within(ids, ["chart_id"], [F.col("id").asc()], "id", how="max", name="_before", inclusive=False)
    gaps = before.select("chart_id", (F.coalesce("_before", F.lit(0)) + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"))
    return gaps.where("gap_end >= gap_start").withColumn("gap_len", F.col("gap_end") - F.col("gap_start") + 1)


def densify_ids(clean: DataFrame) -> DataFrame:
    """Renumber each chart's clean rows 1..N in id order: chart_id, old_id, new_id."""
    ranked = rank_within(clean.select("chart_id", "id"), ["chart_id"], [F.col("id").asc()], name="new_id")
    return ranked.select("chart_id", F.col("id").alias("old_id"), "new_id")


def duplicate_ids(chart_rows: DataFrame) -> DataFrame:
    """Positions delivered more than once: chart_id, id, n_rows, n_versions, first/last loaded_at."""
    landed = chart_rows.where(F.col("id").isNotNull()).select(
        "chart_id", "id", "loaded_at",
        F.struct(blank_to_null(F.col("value")).alias("v"), blank_to_null(F.col("url")).alias("u")).alias("_ver"),
    )
    return landed.groupBy("chart_id", "id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_ver").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("n_rows") >= 2)


def orphan_rows(chart_rows: DataFrame, chart_specs: DataFrame) -> DataFrame:
    """Charts with landed rows but no configuration: chart_id, n_rows, first/last loaded_at."""
    per_chart = chart_rows.groupBy("chart_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_chart.join(chart_specs.select("chart_id"), "chart_id", "left_anti")


def late_rows(chart_rows: DataFrame) -> DataFrame:
    """Per chart: rows with non-NULL id, rows landed after a row with a higher id, last load time.

    A row is late if some row with a greater id has a strictly smaller loaded_at,
    i.e. if its loaded_at exceeds the minimum loaded_at over the greater ids.
    Positions are reduced to (id, earliest loaded_at) first; a distributed
    running minimum over ids in descending order then gives each id its
    threshold, and the rows are compared with it one by one.
    """
    rows = chart_rows.where(F.col("id").isNotNull()).select("chart_id", "id", "loaded_at")
    per_id = rows.groupBy("chart_id", "id").agg(F.min("loaded_at").alias("_min_at"))
    thresholds = prefix_within(
        per_id, ["chart_id"], [F.col("id").desc()], "_min_at", how="min", name="_later_min", inclusive=False
    ).select("chart_id", "id", "_later_min")
    flagged = rows.join(thresholds, ["chart_id", "id"])
    return flagged.groupBy("chart_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.col("loaded_at") > F.col("_later_min"), F.lit(False))).alias("n_late"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def batch_load_report(chart_rows: DataFrame) -> DataFrame:
    """Per batch: rows, charts, NULL ids, re-delivered positions, load time range.

    The rows are summed up by batch and chart where they are read. Only the positions delivered at several times are
    matched with rows again.
    """
    totals = chart_rows.groupBy("batch_id", "chart_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("id").isNull()).alias("n_null"),
        F.min("loaded_at").alias("first_at"),
        F.max("loaded_at").alias("last_at"),
    ).groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"), F.count("chart_id").alias("n_charts"), F.sum("n_null").alias("n_null_id"),
        F.min("first_at").alias("min_loaded_at"), F.max("last_at").alias("max_loaded_at"),
    )
    keyed = chart_rows.where(F.col("id").isNotNull()).select("chart_id", "id", "batch_id", "loaded_at")
    times = keyed.groupBy("chart_id", "id").agg(F.min("loaded_at").alias("_first_at"), F.max("loaded_at").alias("_last_at"))
    late = keyed.join(times.where("_first_at < _last_at"), ["chart_id", "id"]).where("loaded_at > _first_at")
    repeats = late.groupBy(F.col("batch_id").alias("_batch")).agg(F.count(F.lit(1)).alias("_repeats"))
    return totals.join(repeats, F.col("batch_id").eqNullSafe(F.col("_batch")), "left").select(
        "batch_id", "n_rows", "n_charts", "n_null_id", F.coalesce("_repeats", F.lit(0)).cast("long").alias("n_repeat_keys"),
        "min_loaded_at", "max_loaded_at",
    )


def long_values(clean: DataFrame) -> DataFrame:
    """Clean rows whose value or url is longer than 4,000 code points: chart_id, id, field, n_chars."""
    fields = clean.select(
        "chart_id", "id",
        F.inline(F.array(
            F.struct(F.lit("value").alias("field"), F.length("value").cast("long").alias("n_chars")),
            F.struct(F.lit("url").alias("field"), F.length("url").cast("long").alias("n_chars")),
        )),
    )
    return fields.where(F.col("n_chars") > MAX_TEXT_LENGTH)


def unsafe_urls(clean: DataFrame) -> DataFrame:
    """Per chart with clean rows: non-NULL urls split into absolute, relative and unsafe."""
    kind = url_kind(F.col("url"))
    return clean.groupBy("chart_id").agg(
        F.count("url").alias("n_url"),
        F.count_if(kind == "absolute").alias("n_absolute"),
        F.count_if(kind == "relative").alias("n_relative"),
        F.count_if(kind == "unsafe").alias("n_unsafe"),
    )


def markup_hazards(clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Per chart with a valid spec or clean rows: hazardous values, and whether label and message are."""
    per_value = clean.where(has_markup_hazard(F.col("value"))).groupBy("chart_id", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    hazards = per_value.groupBy("chart_id").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_values")
    )
    charts = clean.select("chart_id").distinct().unionByName(valid.select("chart_id")).distinct()
    spec_flags = valid.select(
        "chart_id",
        has_markup_hazard(F.col("others_label")).alias("label_hazard"),
        F.coalesce(has_markup_hazard(F.col("empty_message")), F.lit(False)).alias("message_hazard"),
    )
    return charts.join(hazards, "chart_id", "left").join(spec_flags, "chart_id", "left").select(
        "chart_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        "label_hazard",
        "message_hazard",
    )


def class_collisions(values: DataFrame, drawn: DataFrame) -> DataFrame:
    """Colored values and fallback labels that break or clash as raw CSS class names."""
    colored = values.where(F.col("color").isNotNull()).select(
        "chart_id", F.col("value").alias("name"), F.lit(False).alias("_is_label"), "others_label"
    )
    labels = drawn.select(
        "chart_id", F.col("others_label").alias("name"), F.lit(True).alias("_is_label"), "others_label"
    )
    candidates = colored.unionByName(labels)
    name = F.col("name")
    problems = F.array(
        F.when(~F.col("_is_label") & name.eqNullSafe(F.col("others_label")), F.lit("fallback_clash")),
        F.when(
            name.isNull() | (name == F.lit("")) | name.rlike(BAD_SELECTOR_PATTERN), F.lit("bad_selector")
        ),
        F.when(F.coalesce(name.contains(COLOR_TOKEN), F.lit(False)), F.lit("color_token")),
    )
    return candidates.select(
        "chart_id", "name", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    ).distinct()


def value_variants(clean: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct raw values of a chart.

    The normal form is computed once per distinct (chart, value), not per row.
    """
    per_value = clean.where(F.col("value").isNotNull()).groupBy("chart_id", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    normed = per_value.withColumn("norm_value", normal_form(F.col("value")))
    grouped = normed.groupBy("chart_id", "norm_value").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("_n").cast("long").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def clipped_charts(clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Per chart with rows and a valid spec: the bottom edge of a full column, and off-canvas cells."""
    cells = off_canvas_flags(clean, valid)
    per_chart = cells.groupBy("chart_id").agg(F.count_if("_off").alias("n_off_canvas"))
    s, n = F.col("size"), F.col("per_col")
    info = cells.select("chart_id", "size", "per_col", "height").distinct()
    bottom = (n - 1) * (s + 2) + 24 + s
    return info.join(per_chart, "chart_id").select(
        "chart_id", "size", "per_col", "height",
        bottom.cast("long").alias("bottom"),
        (bottom > F.col("height")).alias("clipped"),
        "n_off_canvas",
    )


def off_canvas_flags(clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Every cell of charts with rows and a valid spec, with canvas size and an off-canvas flag."""
    settings = valid.select("chart_id", "size", "per_col")
    counts = clean.groupBy("chart_id").agg(F.count(F.lit(1)).alias("n_rows"))
    canvas = canvas_of(counts.join(settings, "chart_id")).join(settings, "chart_id")
    cells = with_cells(clean.select("chart_id", "id").join(canvas, "chart_id"))
    s = F.col("size")
    off = (
        (F.col("x") < 0) | (F.col("y") < 0)
        | (F.col("x") + s > F.col("width")) | (F.col("y") + s > F.col("height"))
    )
    return cells.withColumn("_off", off)


def off_canvas_cells(clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Cells drawn partly or wholly outside their canvas: chart_id, id, x, y, width, height."""
    return off_canvas_flags(clean, valid).where("_off").select("chart_id", "id", "x", "y", "width", "height")


def bad_palette_colors(palettes: DataFrame) -> DataFrame:
    """Palette slots (and fallbacks, slot NULL) whose color is NULL or not '#rrggbb'."""
    def bad(c):
        return c.isNull() | ~c.rlike(HEX_COLOR_PATTERN)

    slots = palettes.where(F.col("slot").isNotNull() & bad(F.col("color"))).select("chart_id", "slot", "color")
    fallback = palettes.groupBy("chart_id").agg(F.first("others_color").alias("color")).where(
        bad(F.col("color"))
    ).select("chart_id", F.lit(None).cast("long").alias("slot"), "color")
    return slots.unionByName(fallback)
