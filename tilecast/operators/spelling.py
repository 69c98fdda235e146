"""One spelling for the variants of each chart's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.functions.text import normal_form


def respelled_values(clean: DataFrame) -> DataFrame:
    """chart_id, value, category of every value that another spelling of its category replaces.

    Values of a chart are one category if they differ only by case, white space or
    Unicode composition. The spelling that most rows carry wins, on ties the smallest by code point.
    """
    per_value = clean.where(F.col("value").isNotNull()).groupBy("chart_id", "value").agg(F.count(F.lit(1)).alias("n"))
    formed = per_value.withColumn("form", normal_form("value"))
    elected = formed.groupBy("chart_id", "form").agg(
        F.min(F.struct((-F.col("n")).alias("votes"), "value"))["value"].alias("category"), F.collect_list("value").alias("variants")
    )
    variants = elected.where(F.size("variants") > 1).select("chart_id", "category", F.explode("variants").alias("value"))
    return variants.where("value != category").select("chart_id", "value", "category")


def unify_values(clean: DataFrame) -> DataFrame:
    """Every clean row with the spelling of its category: chart_id, id, value, category (NULL for a NULL value).

    Only values that change are joined to the rows, and most charts have few or none.
    Unifying the categories again changes nothing.
    """
    changed = respelled_values(clean)
    rows = clean.select("chart_id", "id", "value").join(changed, ["chart_id", "value"], "left")
    return rows.select("chart_id", "id", "value", F.coalesce("category", "value").alias("category"))
