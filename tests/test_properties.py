"""Laws of the encoding, and the distributed helpers against their one-task equivalents."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tilecast.functions.ranking import prefix_within, rank_within
from tilecast.plans.pipeline import ChartPipeline
from tilecast.sources.tables import ChartTables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return ChartTables.load(spark, os.path.join(data_dir, "odd"))


def test_rank_within_equals_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), F.xxhash64("id").alias("k"), F.col("id").alias("v")
    )
    got = rank_within(df, ["g"], [F.col("k").asc()], num_partitions=13)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got.select("g", "k", "rank").exceptAll(want.select("g", "k", "rank")).count() == 0
    assert got.count() == 5000


@pytest.mark.parametrize("how", ["sum", "min", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
def test_prefix_within_equals_window(spark, how, inclusive):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("k"), (F.xxhash64("id") % 1000).alias("x")
    )
    got = prefix_within(df, ["g"], [F.col("k").desc()], "x", how=how, inclusive=inclusive, num_partitions=11)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, end)
    agg = {"sum": F.sum, "min": F.min, "max": F.max}[how]
    want = df.withColumn("prefix", agg("x").over(w))
    assert got.select("g", "k", "prefix").exceptAll(want.select("g", "k", "prefix")).count() == 0


def test_encoding_laws(odd):
    p = ChartPipeline(odd)
    colored = p.colored
    drawn = p.drawn.select("chart_id")
    clean_drawn = p.clean.join(drawn, "chart_id", "left_semi")
    assert colored.count() == clean_drawn.count()
    per_value = colored.groupBy("chart_id", "value").agg(
        F.count_distinct(F.coalesce("color", F.lit("<none>"))).alias("n"), F.count_distinct("rank").alias("r")
    )
    assert per_value.where("n > 1 or r > 1").count() == 0
    k = p.values.groupBy("chart_id").agg(
        F.count_if(F.col("color").isNotNull()).alias("colored"), F.first("n_slots").alias("k")
    )
    assert k.where("colored > k").count() == 0
    legend = p.legend.groupBy("chart_id").count()
    expected = k.select("chart_id", (F.col("colored") + 1).alias("count"))
    assert legend.exceptAll(expected).count() == 0
    cells = p.cells.groupBy("chart_id", "grid_col", "grid_row").count()
    assert cells.where("count > 1").count() == 0


def test_repartitioning_changes_nothing(spark, odd):
    base = ChartPipeline(odd).color_rows()
    shuffled = ChartTables(odd.chart_rows.repartition(17), odd.chart_specs.repartition(3), odd.color_sets, odd.colors)
    other = ChartPipeline(shuffled).color_rows()
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
