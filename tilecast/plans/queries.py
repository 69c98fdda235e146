"""Named jobs over a folder of chart tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds chart_rows, chart_specs, color_sets and colors as Parquet.
Parameters of the parameterised jobs default to the values documented on each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import new_folder
from tilecast.operators import catalog as catalog_ops
from tilecast.operators import approx, candidates, encode, graph, layout, legend, palette, profile, quality, rows, spelling, zoom
from tilecast.operators import specs as specs_ops
from tilecast.functions.ranking import rank_within
from tilecast.functions.text import blank_to_null
from tilecast.plans.pipeline import DOCUMENT_BLOCK, ChartPipeline, joined_text
from tilecast.sources.query import scan_query as run_source_query
from tilecast.sources.tables import ChartTables, table_path

UTC = dt.timezone.utc


def _tables(spark: SparkSession, base_dir: str) -> ChartTables:
    return ChartTables.load(spark, base_dir)


def _pipeline(spark: SparkSession, base_dir: str, **kw) -> ChartPipeline:
    return ChartPipeline(_tables(spark, base_dir), **kw)


# --- ingestion -----------------------------------------------------------------

def ingest_chart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean current rows: one version per (chart_id, id)."""
    return _pipeline(spark, base_dir).clean


def ingest_chart_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid specs with typed options."""
    return specs_ops.valid_specs(_tables(spark, base_dir).chart_specs)


def load_color_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One usable palette per unshared set name."""
    t = _tables(spark, base_dir)
    return catalog_ops.clean_catalog(t.color_sets, t.colors)


def resolve_palettes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Palette slots and fallback color of every valid chart whose palette resolves."""
    return _pipeline(spark, base_dir).palettes


def color_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean row of every renderable chart, colored under the chart's own mode."""
    return _pipeline(spark, base_dir).color_rows()


# --- sources and binding -------------------------------------------------------

LARGEST_CHART = 8999999999990099
DEFAULT_SOURCE_SQL = f"select id, value, url, detail from chart_rows where chart_id = {LARGEST_CHART}"


def scan_query(spark: SparkSession, base_dir: str, sql: str = DEFAULT_SOURCE_SQL) -> DataFrame:
    """Caller SQL over the registered chart tables, bound by position to (id, value, url)."""
    _tables(spark, base_dir).register_views()
    return run_source_query(spark, sql)


def project_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows.project_rows(_tables(spark, base_dir).chart_rows)


# --- palettes ------------------------------------------------------------------

def palette_from_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return palette.palette_from_list(_tables(spark, base_dir).chart_specs)


def palette_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return palette.palette_from_tables(t.chart_specs, t.color_sets, t.colors)


def palette_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return palette.palette_fallback(t.chart_specs, t.color_sets)


# --- encoding ------------------------------------------------------------------

def value_first_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.value_first_id(_pipeline(spark, base_dir).clean)


def value_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.value_count(_pipeline(spark, base_dir).clean)


def rank_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.rank_first_seen(_pipeline(spark, base_dir).clean)


def rank_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.rank_frequent(_pipeline(spark, base_dir).clean)


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.top_values(_pipeline(spark, base_dir).values)


def assign_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir, mode=encode.FIRST).colored.select("chart_id", "id", "value", "slot", "color")


def assign_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir, mode=encode.FREQUENT).colored.select("chart_id", "id", "value", "slot", "color")


def bucket_others(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).colored.select("chart_id", "id", "value", "is_other", "label", "fill")


def legend_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).legend


# --- layout --------------------------------------------------------------------

def grid_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return layout.grid_layout(p.clean, p.specs)


def axis_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return layout.axis_ticks(p.clean, p.specs)


def canvas_size(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return layout.canvas_size(p.clean, p.specs)


# --- markup and documents ------------------------------------------------------

def style_rules(spark: SparkSession, base_dir: str, safe: bool = True) -> DataFrame:
    return _pipeline(spark, base_dir).style_rules(safe)


def cell_markup(spark: SparkSession, base_dir: str, safe: bool = True) -> DataFrame:
    return _pipeline(spark, base_dir).cell_markup(safe)


def legend_markup(spark: SparkSession, base_dir: str, safe: bool = True) -> DataFrame:
    return _pipeline(spark, base_dir).legend_markup(safe)


def empty_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).empty


def render_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One SVG/HTML document per valid chart (the empty message for charts without rows)."""
    return _pipeline(spark, base_dir).documents()


def render_one_chart(spark: SparkSession, base_dir: str, chart_id: int = LARGEST_CHART) -> DataFrame:
    """The document of a single chart; the chart filter reaches the Parquet scans."""
    t = _tables(spark, base_dir)
    only = ChartTables(
        t.chart_rows.where(F.col("chart_id") == F.lit(chart_id)),
        t.chart_specs.where(F.col("chart_id") == F.lit(chart_id)),
        t.color_sets,
        t.colors,
    )
    return ChartPipeline(only).documents()


def render_cell_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).fragments()


INCREMENTAL_SINCE = dt.datetime(2026, 6, 1, tzinfo=UTC)
AS_OF_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=UTC)


def changed_charts(tables: ChartTables, landed_since, configured_since) -> DataFrame:
    """Chart ids with rows landed or a configuration changed after the given times. None stands for any time."""

    def after(column: str, since) -> Column:
        return F.lit(True) if since is None else F.col(column) > F.lit(since).cast("timestamp")

    landed = tables.chart_rows.where(after("loaded_at", landed_since)).select("chart_id")
    configured = tables.chart_specs.where(after("updated_at", configured_since)).select("chart_id")
    return landed.unionByName(configured).distinct()


def incremental_render(spark: SparkSession, base_dir: str, since=INCREMENTAL_SINCE) -> DataFrame:
    """Documents of the charts changed after ``since``, over all of their rows."""
    t = _tables(spark, base_dir)
    return ChartPipeline(t, charts=changed_charts(t, since, since)).documents()


def render_as_of(spark: SparkSession, base_dir: str, cutoff=AS_OF_CUTOFF) -> DataFrame:
    """Documents as they would have been at ``cutoff``, from the rows landed by then."""
    return _pipeline(spark, base_dir, cutoff=cutoff).documents()


# --- data quality ---------------------------------------------------------------


def validate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_rows(_tables(spark, base_dir).chart_rows)


def validate_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return catalog_ops.validate_catalog(t.color_sets, t.colors)


def id_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.id_gaps(_pipeline(spark, base_dir).clean)


def densify_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.densify_ids(_pipeline(spark, base_dir).clean)


def duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_ids(_tables(spark, base_dir).chart_rows)


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.orphan_rows(t.chart_rows, t.chart_specs)


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_rows(_tables(spark, base_dir).chart_rows)


def batch_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.batch_load_report(_tables(spark, base_dir).chart_rows)


def long_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.long_values(_pipeline(spark, base_dir).clean)


def unsafe_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unsafe_urls(_pipeline(spark, base_dir).clean)


def markup_hazards(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return quality.markup_hazards(p.clean, p.specs)


def class_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return quality.class_collisions(p.values, p.drawn)


def value_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.value_variants(_pipeline(spark, base_dir).clean)


def clipped_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return quality.clipped_charts(p.clean, p.specs)


def off_canvas_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return quality.off_canvas_cells(p.clean, p.specs)


def bad_palette_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bad_palette_colors(_pipeline(spark, base_dir).palettes)


def invalid_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return profile.invalid_specs(p.tables.chart_specs, p.tables.color_sets, p.clean)


# --- profiles -------------------------------------------------------------------

def chart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return profile.chart_summary(p.tables.chart_rows, p.tables.chart_specs, p.clean, p.specs)


def overflow_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.overflow_report(_pipeline(spark, base_dir).values)


def palette_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return profile.palette_usage(p.catalog, p.specs, p.values)


def mode_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    first = ChartPipeline(t, mode=encode.FIRST)
    frequent = ChartPipeline(t, mode=encode.FREQUENT)
    frequent.stats = first.stats
    return profile.mode_comparison(first.values, frequent.values)


def smallest_palette_for_coverage(spark: SparkSession, base_dir: str, p: float = 0.9) -> DataFrame:
    return profile.smallest_palette_for_coverage(_pipeline(spark, base_dir).clean, p)


def global_frequent_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return profile.global_frequent_colors(p.clean, p.catalog)


def value_color_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_color_conflicts(_pipeline(spark, base_dir).values)


def chart_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.chart_size_histogram(_pipeline(spark, base_dir).clean)


def chart_value_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.chart_value_components(_pipeline(spark, base_dir).stats)


def component_legends(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consistent legend per group of charts linked through shared values."""
    p = _pipeline(spark, base_dir)
    return graph.component_legends(p.stats, p.catalog)


CHURN_BEFORE = dt.datetime(2026, 5, 1, tzinfo=UTC)
CHURN_AFTER = dt.datetime(2026, 6, 1, tzinfo=UTC)


def legend_churn(spark: SparkSession, base_dir: str, t1=CHURN_BEFORE, t2=CHURN_AFTER) -> DataFrame:
    """Values whose palette slot changed between the cutoffs t1 < t2."""
    t = _tables(spark, base_dir)
    before = encode.top_values(ChartPipeline(t, cutoff=t1).values)
    after = encode.top_values(ChartPipeline(t, cutoff=t2).values)
    return profile.slot_changes(before, after, "slot_before", "slot_after")


def stable_legend_colors(spark: SparkSession, base_dir: str, t1=CHURN_BEFORE, t2=CHURN_AFTER) -> DataFrame:
    """Each chart's legend at t2, with the colors that readers know from t1."""
    t = _tables(spark, base_dir)
    before, after = (ChartPipeline(t, cutoff=cutoff) for cutoff in (t1, t2))
    return legend.stable_slots(encode.top_values(before.values), encode.top_values(after.values), after.palettes)


def palette_contrast_report(spark: SparkSession, base_dir: str, limit: float = legend.TOO_CLOSE) -> DataFrame:
    """Colors of one legend that are hard to tell apart."""
    return legend.palette_contrast(_pipeline(spark, base_dir).legend, limit)


def shared_value_colors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One color per legend value on all charts, shared by values that never meet."""
    p = _pipeline(spark, base_dir)
    return legend.shared_slots(encode.top_values(p.values), p.catalog)


def unify_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean row with one spelling per category of its chart."""
    return spelling.unify_values(_pipeline(spark, base_dir).clean_table)


# --- approximate profiles ----------------------------------------------------------

def approx_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_values(_pipeline(spark, base_dir).clean)


def approx_top_values(spark: SparkSession, base_dir: str, phi: float = 0.01) -> DataFrame:
    return approx.approx_top_values(_pipeline(spark, base_dir).clean, phi)


def chart_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.chart_size_quantiles(_pipeline(spark, base_dir).clean)


def sampled_preview_rows(spark: SparkSession, base_dir: str, m: int = 200, seed: int = 7) -> DataFrame:
    return approx.sampled_preview_rows(_pipeline(spark, base_dir).clean, m, seed)


# --- whole charts and the file sink ----------------------------------------------------

def chart_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole pipeline: one document per valid chart (the empty message for charts without rows)."""
    return _pipeline(spark, base_dir).documents()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by ``write_documents``: chart_id, html. An empty file is a NULL document, as no document is empty.

    Files are read by lines, so several tasks read a large one, and put together like new documents.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("chart_id").cast("long").alias("chart_id"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), "value",
    )
    blocks = lines.groupBy("chart_id", "start", F.floor(F.col("at") / DOCUMENT_BLOCK).alias("block")).agg(joined_text("at", "value").alias("text"))
    documents = blocks.groupBy("chart_id").agg(joined_text("start", "block", "text").alias("html"))
    return documents.select("chart_id", blank_to_null(F.col("html")).alias("html"))


def preview_documents(pipeline: ChartPipeline, m: int = 200, seed: int = 7) -> DataFrame:
    """Documents drawn from a uniform sample of min(n, m) rows per chart, renumbered 1..m in id order.

    Colors, styles and legend come from the ranking over all of the chart's
    clean rows, so a preview shows each value in the color of the full chart.
    """
    sample = approx.sampled_preview_rows(pipeline.clean_table, m, seed)
    renumbered = rank_within(sample, ["chart_id"], [F.col("id").asc()], name="_new_id").select(
        "chart_id", F.col("_new_id").alias("id"), "value", "url"
    )
    preview = ChartPipeline(
        pipeline.tables, mode=pipeline.mode, cutoff=pipeline.cutoff, charts=pipeline.charts,
        clean=pipeline.clean_table, cell_rows=renumbered,
    )
    return preview.documents()


CANDIDATE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def category_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each column of the business tables would color a chart."""
    tables = {name: spark.read.parquet(table_path(base_dir, name)) for name in CANDIDATE_TABLES}
    return candidates.category_candidates(spark, tables)


def render_previews(spark: SparkSession, base_dir: str, m: int = 200, seed: int = 7) -> DataFrame:
    """Quick preview documents of every chart from at most m sampled rows each."""
    return preview_documents(_pipeline(spark, base_dir), m, seed)


def render_source(spark: SparkSession, base_dir: str, chart_id: int = LARGEST_CHART) -> DataFrame:
    """The current rows of the largest chart, rendered as a single chart with the declared
    default options and the built-in palette."""
    from tilecast.plans.chart import render_source as render

    clean = rows.clean_rows(_tables(spark, base_dir).chart_rows.where(F.col("chart_id") == F.lit(chart_id)))
    return render(spark, clean.select("id", "value", "url"), palette_source="2", set_name="default set")
