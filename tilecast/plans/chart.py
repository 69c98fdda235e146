"""Render one chart from a source query and keyword options.

This is the single-chart form of the pipeline: the caller supplies a query (or
DataFrame) whose first three columns are id, value and url, and the options
as keyword arguments. An omitted option takes its declared default; passing
``None`` stores NULL, which the pipeline resolves to its fallback (20 squares
per column, label 'Other values'), exactly as for a configured chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.operators.catalog import default_catalog
from tilecast.plans.pipeline import ChartPipeline
from tilecast.sources.query import bind_positional, scan_query
from tilecast.sources.tables import CHART_SPECS_SCHEMA, ChartTables

_UNSET = object()

# Declared defaults of the options, by option name.
DECLARED_DEFAULTS = {
    "palette_source": "1",
    "color_list": None,
    "others_color": "#000000",
    "set_name": None,
    "rank_mode": "1",
    "square_size": "20",
    "per_col": "15",
    "others_label": "Others",
    "empty_message": None,
}


def chart_spec(spark: SparkSession, chart_id: int = 1, **options) -> DataFrame:
    """A one-row chart_specs table from keyword options (omitted ones take the declared defaults)."""
    unknown = set(options) - set(DECLARED_DEFAULTS)
    if unknown:
        raise ValueError(f"unknown chart options: {sorted(unknown)}")
    values = {**DECLARED_DEFAULTS, **options}
    text = {k: (None if v is None else str(v)) for k, v in values.items()}
    row = {
        "chart_id": chart_id, "region_name": f"chart {chart_id}",
        "updated_at": dt.datetime(1970, 1, 1), **text,
    }
    return spark.createDataFrame([tuple(row[f.name] for f in CHART_SPECS_SCHEMA.fields)], CHART_SPECS_SCHEMA)


def render_source(
    spark: SparkSession,
    source: str | DataFrame,
    chart_id: int = 1,
    color_sets: DataFrame | None = None,
    colors: DataFrame | None = None,
    safe: bool = True,
    **options,
) -> DataFrame:
    """Render the rows of ``source`` (SQL text or a DataFrame, bound by position) as one chart.

    Returns chart_id, html: the drawing, the empty message when there are no
    rows, or no row when the palette cannot be resolved. The catalog defaults
    to the built-in palette. A source that gives one id different contents is
    refused: which of them to draw is the caller's choice.
    """
    rows = scan_query(spark, source) if isinstance(source, str) else bind_positional(source)
    contents = rows.where("id IS NOT NULL").select("id", "value", "url").distinct().groupBy("id").count()
    repeated = [r.id for r in contents.where("count > 1").limit(5).collect()]
    if repeated:
        raise ValueError(f"the source repeats ids with different contents, such as {repeated}")
    landed = rows.select(
        F.lit(chart_id).cast("long").alias("chart_id"), "id", "value", "url",
        F.lit(None).cast("long").alias("record_key"), F.lit(None).cast("string").alias("detail"),
        F.lit(None).cast("double").alias("amount"), F.lit(0).cast("long").alias("batch_id"),
        F.lit(dt.datetime(1970, 1, 1)).cast("timestamp").alias("loaded_at"),
    )
    if color_sets is None or colors is None:
        color_sets, colors = default_catalog(spark)
    tables = ChartTables(landed, chart_spec(spark, chart_id, **options), color_sets, colors)
    return ChartPipeline(tables).documents(safe)
