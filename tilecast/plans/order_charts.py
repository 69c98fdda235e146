"""Charts of business tables: one chart per order priority, one square per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.functions.ranking import rank_within
from tilecast.operators import encode, layout
from tilecast.operators.catalog import DEFAULT_COLORS, DEFAULT_OTHERS_COLOR
from tilecast.sources.tables import table_path

SQUARE_SIZE, PER_COLUMN = 20, 15


def order_charts(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """chart, id, o_orderkey, value, slot, fill, x, y of every order.

    A chart holds the orders of one priority (NULL is one), numbered by date and
    key, undated ones last. Squares are colored by the customer's nation, in the order in which
    nations first appear, with the built-in palette. There are few charts and
    each is huge, so they are numbered across tasks, and nations are ranked from one row per chart and nation.
    """
    names = nation.groupBy(F.col("n_nationkey").alias("c_nationkey")).agg(F.min("n_name").alias("value"))
    nation_of = customer.join(names, "c_nationkey").select(F.col("c_custkey").alias("o_custkey"), "value")
    named = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority").join(nation_of, "o_custkey", "left")
    # the priority with a mark before it, so that a NULL one is a key like any other
    keyed = named.withColumn("chart_id", F.coalesce(F.concat(F.lit("="), "o_orderpriority"), F.lit(""))).drop("o_custkey")
    squares = rank_within(keyed, ["chart_id"], [F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey")], name="id")
    ranked = encode.ranked_values(encode.value_stats(squares), encode.FIRST)
    colors = F.array(*map(F.lit, DEFAULT_COLORS))
    has_slot = F.col("rank") <= len(DEFAULT_COLORS)
    values = ranked.select(
        "chart_id", "value", F.when(has_slot, F.col("rank")).alias("slot"),
        F.when(has_slot, F.get(colors, F.col("rank").cast("int") - 1)).otherwise(F.lit(DEFAULT_OTHERS_COLOR)).alias("fill"),
    )
    drawn = encode.join_back(squares, values, ["slot", "fill"]).withColumns({"size": F.lit(SQUARE_SIZE), "per_col": F.lit(PER_COLUMN)})
    return layout.with_cells(drawn).select(F.col("o_orderpriority").alias("chart"), "id", "o_orderkey", "value", "slot", "fill", "x", "y")


def draw_order_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The charts of all orders of the folder's business tables."""
    return order_charts(*(spark.read.parquet(table_path(base_dir, name)) for name in ("orders", "customer", "nation")))
