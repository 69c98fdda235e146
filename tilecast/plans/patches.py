"""What changed in chart documents between two load times, to update published pages in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import new_folder
from tilecast.plans.pipeline import ChartPipeline
from tilecast.plans.queries import CHURN_AFTER, CHURN_BEFORE
from tilecast.sources.files import write_ordered
from tilecast.sources.tables import ChartTables

KEY = ["chart_id", "section", "seq"]


def fragment_changes(tables: ChartTables, t1, t2) -> DataFrame:
    """chart_id, section, seq, change, markup of the document fragments that differ between t1 < t2.

    'added' and 'changed' fragments come with their markup at t2, 'removed' ones with none. Options and
    palettes are today's for both times, so only charts with rows landed in between are rendered.
    """
    landed = tables.chart_rows.where((F.col("loaded_at") > F.lit(t1)) & (F.col("loaded_at") <= F.lit(t2)))
    charts = landed.select("chart_id").distinct()

    def fragments(time, name: str) -> DataFrame:
        return ChartPipeline(tables, cutoff=time, charts=charts).fragments().select(*KEY, F.struct("markup").alias(name))

    both = fragments(t1, "old").join(fragments(t2, "new"), KEY, "full")
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*KEY, change.alias("change"), "new.markup")


def apply_changes(fragments: DataFrame, changes: DataFrame) -> DataFrame:
    """The fragments of t2 from those of t1 and the changes."""
    kept = fragments.join(changes, KEY, "left_anti")
    return kept.unionByName(changes.where("change != 'removed'").select(*KEY, "markup"))


def write_patches_job(spark: SparkSession, source_dir: str, out_dir: str, t1, t2) -> DataFrame:
    """Write the changes between t1 and t2 to ``out_dir``, ordered by chart, and return them."""
    return write_ordered(fragment_changes(ChartTables.load(spark, source_dir), t1, t2), out_dir, *KEY)


def document_patches(spark: SparkSession, base_dir: str, t1=CHURN_BEFORE, t2=CHURN_AFTER) -> DataFrame:
    """The changes of all charts, written to a new folder and read back."""
    return write_patches_job(spark, base_dir, new_folder(spark, "patches"), t1, t2)
