"""Chart options: raw option text to typed rendering options.

Options arrive as unchecked free text. The empty string counts as NULL in
every option. Defaults applied when an option is NULL:

* square size and squares per column: 20;
* fallback label: 'Other values'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import blank_to_null

DEFAULT_SIZE = 20
DEFAULT_PER_COL = 20
DEFAULT_OTHERS_LABEL = "Other values"
MAX_COLOR_LENGTH = 7

BAD_SIZE = "bad_size"
BAD_PER_COL = "bad_per_col"
LONG_COLOR_TOKEN = "long_color_token"

SPEC_COLUMNS = [
    "chart_id",
    "source",
    "mode",
    "size",
    "per_col",
    "others_label",
    "empty_message",
    "color_list",
    "others_color",
    "set_name",
]


def _positive_integer(text: Column, default: int) -> Column:
    """NULL gives the default; otherwise digits only (surrounding spaces removed), at least 1; else NULL."""
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("long"))
    return F.when(text.isNull(), F.lit(default).cast("long")).otherwise(
        F.when(parsed >= 1, parsed)
    )


def color_tokens(color_list: Column) -> Column:
    """Maximal runs of non-comma characters, in order, untrimmed; NULL list gives NULL."""
    return F.regexp_extract_all(color_list, F.lit("[^,]+"), 0)


def has_long_token(color_list: Column) -> Column:
    """True if a non-empty token between commas is longer than a color column holds."""
    return F.coalesce(
        F.exists(color_tokens(color_list), lambda t: F.length(t) > MAX_COLOR_LENGTH), F.lit(False)
    )


def is_list_source(palette_source: Column) -> Column:
    """Only the exact text '1' selects the color list; anything else, NULL included, the named set."""
    return F.coalesce(palette_source == F.lit("1"), F.lit(False))


def typed_specs(chart_specs: DataFrame) -> DataFrame:
    """All specs with typed options and their problems (an array of reasons, empty when valid)."""
    opt = {c: blank_to_null(F.col(c)) for c in [
        "palette_source", "color_list", "others_color", "set_name", "rank_mode",
        "square_size", "per_col", "others_label", "empty_message",
    ]}
    typed = chart_specs.select(
        "chart_id",
        F.when(is_list_source(opt["palette_source"]), F.lit("list")).otherwise(F.lit("table")).alias("source"),
        F.when(F.coalesce(opt["rank_mode"] == F.lit("1"), F.lit(False)), F.lit("first"))
        .otherwise(F.lit("frequent"))
        .alias("mode"),
        _positive_integer(opt["square_size"], DEFAULT_SIZE).alias("size"),
        _positive_integer(opt["per_col"], DEFAULT_PER_COL).alias("per_col"),
        F.coalesce(opt["others_label"], F.lit(DEFAULT_OTHERS_LABEL)).alias("others_label"),
        opt["empty_message"].alias("empty_message"),
        opt["color_list"].alias("color_list"),
        opt["others_color"].alias("others_color"),
        opt["set_name"].alias("set_name"),
    )
    problems = F.filter(
        F.array(
            F.when(F.col("size").isNull(), F.lit(BAD_SIZE)),
            F.when(F.col("per_col").isNull(), F.lit(BAD_PER_COL)),
            F.when(
                (F.col("source") == F.lit("list")) & has_long_token(F.col("color_list")),
                F.lit(LONG_COLOR_TOKEN),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return typed.withColumn("problems", problems)


def valid_specs(chart_specs: DataFrame) -> DataFrame:
    """One row per usable chart with typed options (the valid specs)."""
    return typed_specs(chart_specs).where(F.size("problems") == 0).select(*SPEC_COLUMNS)


def spec_problems(chart_specs: DataFrame) -> DataFrame:
    """One row per invalid chart and reason: bad_size, bad_per_col or long_color_token."""
    return typed_specs(chart_specs).select("chart_id", F.explode("problems").alias("reason"))
