"""Writing jobs: resumable landing, per-chart documents, incremental watermark."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tilecast.functions.text import HEX_COLOR_PATTERN
from tilecast.operators.approx import approx_distinct_values
from tilecast.operators.catalog import DEFAULT_COLORS
from tilecast.operators.rows import clean_rows
from tilecast.operators.specs import _positive_integer
from tilecast.plans import chart, queries
from tilecast.sources.tables import ChartTables


def test_registered_chart_is_whole_and_colored(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    html = queries.render_source(spark, src).first().html
    n = clean_rows(ChartTables.load(spark, src).chart_rows).where(f"chart_id = {queries.LARGEST_CHART}").count()
    assert html.count("<rect") == n > 0
    assert len({c for c in DEFAULT_COLORS if c in html}) > 10
    clash = spark.createDataFrame([(1, "a", None), (1, "b", None)], "id long, value string, url string")
    with pytest.raises(ValueError, match="repeats ids"):
        chart.render_source(spark, clash)


def test_final_newlines_are_not_digits_or_colors(spark):
    row = spark.createDataFrame([("20\n", "#aabbcc\n", "20", "#aabbcc")], "a string, b string, c string, d string").select(
        _positive_integer(F.col("a"), 20), F.col("b").rlike(HEX_COLOR_PATTERN), _positive_integer(F.col("c"), 20), F.col("d").rlike(HEX_COLOR_PATTERN)
    ).first()
    assert tuple(row) == (None, False, 20, True)


def test_distinct_values_of_small_charts_are_exact(spark):
    rows = spark.range(20000).selectExpr("id % 2 AS chart_id", "CASE WHEN id % 10 > 1 THEN cast(id % 10 AS string) END AS value")
    before = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    assert {tuple(r) for r in approx_distinct_values(rows).collect()} == {(0, 5.0), (1, 5.0)}
    assert before == spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
