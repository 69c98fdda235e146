"""Ranking within groups without putting a whole group into one task.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one
task, so a chart holding a large share of all values would be ranked by a
single core. ``rank_within`` instead range-partitions the rows on
``(group, order...)``, numbers them inside each sorted partition, and adds
per-partition offsets computed from a small summary (one row per partition
and group, so at most partitions + groups rows). A huge group is spread over
as many tasks as its size needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilecast.config import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group under ``order``.

    ``order`` must be a strict order within each group (no ties), which makes the
    position equal to ``row_number`` and ``dense_rank``. The numbered rows are
    checkpointed (one eager job), so the result is fixed once computed and
    survives the loss of executors.
    """
    # Range bounds come from sampling, which differs between two executions of the
    # same plan; the positions are read twice (summary and join), so they are
    # written once to the shared checkpoint folder and both reads see the same rows.
    tagged = _numbered(df, group_cols, order, num_partitions)
    spans = tagged.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_len")
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_len").over(earlier), F.lit(0)))
    return (
        tagged.join(spans.drop("_len"), ["_part", *group_cols])
        .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_start") + 1).cast("long"))
        .drop("_part", "_pos", "_start", "_before")
    )


def _numbered(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _POSITION_BITS))
        .withColumn("_pos", F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_rid")
    )
    return materialize(tagged)


_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def prefix_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    column: str,
    how: str = "sum",
    name: str = "prefix",
    inclusive: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = running ``how`` (sum, min or max) of ``column`` within each group under ``order``.

    With ``inclusive=False`` the row itself is left out (NULL for the first row).
    Like ``rank_within`` it range-partitions instead of sending a group to one
    task: each sorted partition computes its own running values, and the
    totals of earlier partitions of the same group are combined in from a
    summary with one row per partition and group.
    """
    agg = _COMBINE[how]
    tagged = _numbered(df, group_cols, order, num_partitions)
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("_part", *group_cols).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    local = tagged.withColumn("_local", agg(column).over(local_w))
    totals = tagged.groupBy("_part", *group_cols).agg(agg(column).alias("_total"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_prior", agg("_total").over(earlier)).drop("_total")
    joined = local.join(totals, ["_part", *group_cols])
    if how == "sum":
        combined = F.when(F.col("_prior").isNull(), F.col("_local")).when(
            F.col("_local").isNull(), F.col("_prior")
        ).otherwise(F.col("_prior") + F.col("_local"))
    else:
        pick = F.least if how == "min" else F.greatest
        combined = pick(F.col("_prior"), F.col("_local"))
    return joined.withColumn(name, combined).drop("_part", "_pos", "_local", "_prior")
