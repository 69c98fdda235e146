"""Explicit schemas and readers for the four chart tables.

Reading with a declared schema (rather than inferring one) keeps column types
stable across files and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHART_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("chart_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("record_key", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CHART_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("chart_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("palette_source", T.StringType()),
        T.StructField("color_list", T.StringType()),
        T.StructField("others_color", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("rank_mode", T.StringType()),
        T.StructField("square_size", T.StringType()),
        T.StructField("per_col", T.StringType()),
        T.StructField("others_label", T.StringType()),
        T.StructField("empty_message", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

COLOR_SETS_SCHEMA = T.StructType(
    [
        T.StructField("color_set_id", T.LongType()),
        T.StructField("color_set_name", T.StringType()),
        T.StructField("others_color", T.StringType()),
    ]
)

COLORS_SCHEMA = T.StructType(
    [
        T.StructField("color_id", T.LongType()),
        T.StructField("hex_value", T.StringType()),
        T.StructField("color_set_id", T.LongType()),
    ]
)

SCHEMAS = {
    "chart_rows": CHART_ROWS_SCHEMA,
    "chart_specs": CHART_SPECS_SCHEMA,
    "color_sets": COLOR_SETS_SCHEMA,
    "colors": COLORS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the chart tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class ChartTables:
    """The raw inputs of a rendering job: landed rows, chart options and the palette catalog."""

    chart_rows: DataFrame
    chart_specs: DataFrame
    color_sets: DataFrame
    colors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "ChartTables":
        return cls(*(read_table(spark, base_dir, name) for name in SCHEMAS))

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their own names."""
        for name in SCHEMAS:
            getattr(self, name).createOrReplaceTempView(name)
