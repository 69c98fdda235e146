"""Connected components, and the groups of charts linked through shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.functions.ranking import rank_within


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node it is linked to, directly or not) of every node in the bigint pairs (a, b).

    Each round first ties every node's larger neighbours to its smallest one,
    then its smaller neighbours. Distances shrink by a constant factor, so a
    chain of n nodes takes about log n rounds. All steps are grouped minima and
    joins that can be split, whatever the number of a node's links.
    """
    def pairs(large: F.Column, small: F.Column):
        return large.alias("u"), small.alias("v")

    a, b = F.col("a"), F.col("b")
    edges = materialize(links.where(a != b).select(*pairs(F.greatest(a, b), F.least(a, b))).distinct())
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        tied = both.join(least, "u").where("v > u").select(*pairs(F.col("v"), F.col("m"))).distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        smaller = tied.join(least, "u").where("v != m").select(*pairs(F.col("v"), F.col("m")))
        edges = materialize(smaller.union(least).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def chart_value_components(stats: DataFrame) -> DataFrame:
    """Per chart: component_id (smallest chart id among the charts linked through non-NULL values) and component_size.

    ``stats`` is the per-value table (chart_id, value, ...). Every chart is linked
    to the smallest chart with the same value, so a frequent value adds one link a chart.
    """
    named = stats.where(F.col("value").isNotNull()).select("chart_id", "value")
    smallest = named.groupBy("value").agg(F.min("chart_id").alias("b"))
    groups = connected_components(named.join(smallest, "value").select(F.col("chart_id").alias("a"), "b"))
    labels = materialize(
        stats.select("chart_id").distinct().join(groups.withColumnRenamed("node", "chart_id"), "chart_id", "left")
        .select("chart_id", F.coalesce("component", "chart_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("chart_id", "component_id", "component_size")


def component_legends(per_chart: DataFrame, catalog: DataFrame) -> DataFrame:
    """One shared legend per group of charts linked through values, from the per-value table of all charts.

    Per component (see ``chart_value_components``), the values of all its
    charts (NULL being one value) are ranked by total rows descending, then by
    value with NULL last, and rank r gets the r-th color of the usable set with
    the most colors (ties to the smallest set id); values ranked beyond the
    palette get no color. Output: component_id, value, n_rows, n_charts, rank,
    color. The ranking is range-partitioned, so a large component is not
    ranked by one task.
    """
    components = chart_value_components(per_chart).select("chart_id", "component_id")
    stats = per_chart.join(components, "chart_id")
    per_value = stats.groupBy("component_id", "value").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_charts")
    )
    ranked = rank_within(
        per_value, ["component_id"], [F.col("n_rows").desc(), F.col("value").asc_nulls_last()]
    )
    largest = catalog.orderBy(F.col("n_colors").desc(), F.col("color_set_id").asc()).limit(1)
    slots = largest.select(F.posexplode("colors").alias("_pos", "color")).select(
        (F.col("_pos") + 1).cast("long").alias("_slot"), "color"
    )
    return ranked.join(slots, ranked["rank"] == slots["_slot"], "left").select(
        "component_id", "value", "n_rows", "n_charts", "rank", "color"
    )
