"""The version history of chart positions, as spans of time.

A position ``(chart_id, id)`` has a state at a time t if the rows landed by then
give it a clean row: its value and url. What counts at t are the versions that
landed last, so the landed rows are first reduced to one *moment* per position
and load time, combined map-side. A position has no more moments than there were loads,
however often it was delivered, so its spans are found by one sorted pass over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilecast.functions.text import blank_to_null

HISTORY_COLUMNS = ["chart_id", "id", "value", "url", "valid_from", "valid_to"]


def landed_moments(chart_rows: DataFrame) -> DataFrame:
    """chart_id, id, at, clear, value, url: what each load left at each position.

    ``clear`` is false if the versions of that load differ; value and url are NULL then.
    """
    version = F.struct(blank_to_null(F.col("value")).alias("value"), blank_to_null(F.col("url")).alias("url"))
    loads = chart_rows.where(F.col("id").isNotNull()).groupBy("chart_id", "id", F.col("loaded_at").alias("at"))
    found = loads.agg(F.max(version).alias("one"), F.min(version).alias("other"))
    clear = F.col("one").eqNullSafe(F.col("other"))
    return found.select("chart_id", "id", "at", clear.alias("clear"), *(F.when(clear, F.col(f"one.{c}")).alias(c) for c in ("value", "url")))


def _spans(moments: DataFrame) -> DataFrame:
    position = Window.partitionBy("chart_id", "id").orderBy("at")
    state = F.struct("clear", "value", "url")
    changes = moments.withColumn("_before", F.lag(state).over(position)).where(~F.col("_before").eqNullSafe(state))
    ended = changes.withColumn("valid_to", F.lead("at").over(position)).where("clear")
    return ended.withColumnRenamed("at", "valid_from").select(*HISTORY_COLUMNS)


def row_history(chart_rows: DataFrame) -> DataFrame:
    """One row per longest span in which a position keeps one state: value and url, valid_from up to valid_to.

    ``valid_to`` is exclusive, and NULL for today's rows. Deliveries that change
    nothing don't split a span. Versions that contradict each other end it, and the
    next clear version starts a new one, even with the old state.
    """
    return _spans(landed_moments(chart_rows))


def extend_history(history: DataFrame, later_rows: DataFrame) -> DataFrame:
    """The history after further loads, all later than those it holds.

    Only open spans can still change, so ended ones are passed through, and the rows of earlier
    loads aren't needed.
    """
    is_open = F.col("valid_to").isNull()
    still_open = history.where(is_open).select("chart_id", "id", F.col("valid_from").alias("at"), F.lit(True).alias("clear"), "value", "url")
    return history.where(~is_open).select(*HISTORY_COLUMNS).unionByName(_spans(still_open.unionByName(landed_moments(later_rows))))


def rows_at(history: DataFrame, time) -> DataFrame:
    """The clean rows of that time: chart_id, id, value, url."""
    t = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select("chart_id", "id", "value", "url")
