"""Charts seen from afar: tiles that sum up ever more cells, for charts with too many squares to draw."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilecast.config import materialize, passing_tables

#: A chart's coarsest level is the first with no more tiles than this.
FEW_TILES = 4
TILE = ["chart_id", "tile_col", "tile_row"]


def _next_counts(counts: DataFrame) -> DataFrame:
    """The rows of each entry in tiles twice as wide, with the tile's rows and the entry's turn in it.

    Few rows of one task share a tile, so they are dealt out by tile first and summed up only there.
    """
    half = [F.shiftright(c, 1).alias(c) for c in ("tile_col", "tile_row")]  # rounds down, below zero too
    dealt = counts.select("chart_id", *half, "slot", "fill", "n").repartition(*TILE)
    tile = Window.partitionBy(*TILE)
    return dealt.groupBy(*TILE, "slot").agg(F.sum("n").alias("n"), F.min("fill").alias("fill")).withColumns({
        "n_cells": F.sum("n").over(tile), "turn": F.row_number().over(tile.orderBy(F.desc("n"), F.asc_nulls_last("slot"))),
    })


def _leading(counts: DataFrame, level: int) -> DataFrame:
    """Each tile with its rows and the legend entry that most of them have."""
    return counts.where("turn = 1").select(
        "chart_id", F.lit(level).cast("long").alias("level"), "tile_col", "tile_row", "n_cells",
        "slot", "fill", F.col("n").alias("n_leading"),
    )


def zoom_tiles(cells: DataFrame) -> DataFrame:
    """chart_id, level, tile_col, tile_row, n_cells, slot, fill, n_leading of every tile with a row.

    ``cells`` are colored rows with grid_col and grid_row. A tile of level z covers 2^z by 2^z
    cells, and a chart's levels end with the first of at most 4 tiles. The
    legend entry with the most rows leads a tile; ties go to the lowest slot, and the fallback entry,
    whose slot is NULL, comes last.

    The rows are counted once, by tile and entry, which spreads a huge chart over
    all tasks. Each further level sums up the counts of the one below.
    """
    counts = cells.select(
        "chart_id", F.col("grid_col").alias("tile_col"), F.col("grid_row").alias("tile_row"),
        F.when(~F.col("is_other"), F.col("slot")).alias("slot"), "fill", F.lit(1).cast("long").alias("n"),
    )
    levels: list[DataFrame] = []
    with passing_tables(cells.sparkSession) as write:
        while True:
            counts = write(_next_counts(counts))
            levels.append(materialize(_leading(counts, len(levels) + 1)))
            many = levels[-1].groupBy("chart_id").agg(F.count(F.lit(1)).alias("tiles")).where(F.col("tiles") > FEW_TILES)
            if many.isEmpty():
                return reduce(DataFrame.unionByName, levels)
            counts = counts.join(many, "chart_id", "left_semi")
