"""Approximate profiles for very large inputs: distinct counts, heavy hitters, quantiles, samples.

Each trades exactness for a single cheap pass: theta sketches and
hash-ordered sampling, both bounded per chart on the map side; quantile
summaries merged map-side; and per-chart Bernoulli sampling scaled to the
chart's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Log2 of a distinct-count sketch's entries: a relative standard error of about 0.8%.
LOG2_SKETCH_SIZE = 14
# Expected sampled rows of a value at the heavy-hitter threshold; the count
# estimate's relative error is about 1 / sqrt of this.
HEAVY_HITTER_SAMPLES = 4000
# A value is reported when its estimate reaches this share of phi * n, halfway
# between the must-report (phi * n) and must-not-report (phi * n / 2) bounds.
HEAVY_HITTER_CUT = 0.75
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 100000


def _value_key():
    """A 64-bit key per value in which NULL is one more value."""
    return F.xxhash64(F.col("value"), F.col("value").isNull())


def approx_distinct_values(clean: DataFrame, log2_size: int = LOG2_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct values per chart (NULL counts as one), from one theta sketch a chart.

    Sketches are built where the rows are and merged after the shuffle, so a
    chart sends at most one small sketch per task, whatever its number of rows.
    """
    sketch = F.theta_sketch_agg(_value_key(), log2_size)
    return clean.groupBy("chart_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("n_values_est"))


def approx_top_values(clean: DataFrame, phi: float = 0.01, seed: int = 17) -> DataFrame:
    """Heavy hitters per chart (about phi * n rows or more) with estimated counts.

    Each chart is sampled at a rate that gives a value at the threshold about
    ``HEAVY_HITTER_SAMPLES`` sampled rows (rate 1, exact, for small charts);
    sampled counts are scaled back by the rate.
    """
    sizes = clean.groupBy("chart_id").agg(F.count(F.lit(1)).alias("_n"))
    rate = F.least(F.lit(1.0), F.lit(float(HEAVY_HITTER_SAMPLES)) / (F.lit(phi) * F.col("_n")))
    rated = sizes.select("chart_id", "_n", rate.alias("_rate"))
    # a seeded hash of the position, scaled to [0, 1): the same rows are drawn on any retry
    draw = (F.xxhash64(F.lit(seed), F.col("chart_id"), F.col("id")).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    sampled = clean.select("chart_id", "id", "value").join(rated, "chart_id").where(draw < F.col("_rate"))
    counted = sampled.groupBy("chart_id", "value").agg(
        F.count(F.lit(1)).alias("_k"), F.first("_rate").alias("_rate"), F.first("_n").alias("_n")
    )
    est = F.col("_k") / F.col("_rate")
    return counted.where(est >= F.lit(HEAVY_HITTER_CUT * phi) * F.col("_n")).select(
        "chart_id", "value", est.cast("double").alias("est_count")
    )


def chart_size_quantiles(clean: DataFrame) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of rows per chart (approximate) and 1.0 (the exact largest)."""
    sizes = clean.groupBy("chart_id").agg(F.count(F.lit(1)).alias("n"))
    summary = sizes.agg(
        F.percentile_approx("n", list(QUANTILES), QUANTILE_ACCURACY).alias("_qs"), F.max("n").alias("_max")
    )
    pairs = F.array(
        *[F.struct(F.lit(q).alias("q"), F.col("_qs")[i].cast("long").alias("n_rows")) for i, q in enumerate(QUANTILES)],
        F.struct(F.lit(1.0).alias("q"), F.col("_max").cast("long").alias("n_rows")),
    )
    return summary.select(F.inline(pairs))


def sampled_preview_rows(clean: DataFrame, m: int = 200, seed: int = 7) -> DataFrame:
    """min(n, m) distinct clean rows per chart, uniformly at random for a given seed.

    Rows are ordered by a seeded hash of their position; the first m per chart
    are kept. ``m`` is a literal limit per chart, which Spark applies on the map
    side before the shuffle, so no chart sends more than m rows per task.
    """
    key = F.xxhash64(F.lit(seed), F.col("chart_id"), F.col("id"))
    w = Window.partitionBy("chart_id").orderBy(key, F.col("id"))
    return clean.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= m).select(
        "chart_id", "id", "value", "url"
    )
