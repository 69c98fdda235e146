"""Taking a faulty load batch back out of the clean rows and the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import new_folder
from tilecast.operators.rows import withdrawal_changes
from tilecast.plans.jobs import ingest_rows_job, kept_tables, replace_documents
from tilecast.plans.pipeline import ChartPipeline
from tilecast.sources.tables import read_table


def withdraw_batch_job(spark: SparkSession, source_dir: str, out_dir: str, batch_id: int) -> DataFrame:
    """Withdraw a batch from everything in ``out_dir`` and return the positions that change.

    The changes are written to ``out_dir/withdrawn/batch=B``. From then on all landing and
    rendering jobs that write to ``out_dir`` leave the batch out. Then the clean rows and the quarantine are
    written anew, and the documents of the charts that change are replaced. A rerun after a stop does
    all of it again, with the same result.
    """
    path = f"{out_dir}/withdrawn/batch={batch_id}"
    others = kept_tables(spark, source_dir, out_dir, but=batch_id).chart_rows
    withdrawal_changes(others, batch_id).write.mode("overwrite").parquet(path)
    changes = spark.read.parquet(path)
    clean = ingest_rows_job(spark, source_dir, out_dir)
    charts = changes.select("chart_id").distinct()
    replace_documents(ChartPipeline(kept_tables(spark, source_dir, out_dir), charts=charts, clean=clean), out_dir)
    return changes


def withdraw_batch(spark: SparkSession, base_dir: str, batch_id: int | None = None) -> DataFrame:
    """Withdraw a batch, by default the one with the most rows, into a new folder."""
    if batch_id is None:
        sizes = read_table(spark, base_dir, "chart_rows").groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
        largest = sizes.orderBy(F.col("n").desc(), "batch_id").first()
        batch_id = largest.batch_id if largest else 0
    return withdraw_batch_job(spark, base_dir, new_folder(spark, "withdrawal"), batch_id)
