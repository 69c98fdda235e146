"""The history table of all chart positions, kept up to date load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import new_folder
from tilecast.operators.history import extend_history, row_history
from tilecast.sources.files import complete_folders
from tilecast.sources.tables import read_table


def update_history_job(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Bring the history in ``out_dir`` up to the latest load of chart_rows and return it.

    Each run writes a version of its own, ``upto=T`` for the latest load time T in
    microseconds, and starts from the newest complete one. So it reads only
    the rows landed since, a stopped run leaves the last version in place, and a run without new
    rows changes nothing. Loads must come in order: rows of a load time that the
    history already covers are taken as known. Files hold ranges of charts in order of time, so
    one chart, or one time, is read from few row groups.
    """
    rows = read_table(spark, source_dir, "chart_rows")
    versions = {int(name.split("=")[1]): path for name, path in complete_folders(spark, out_dir, "upto=").items()}
    known = max(versions, default=None)
    if known is not None:
        rows = rows.where(F.col("loaded_at") > F.timestamp_micros(F.lit(known)))
    latest = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if latest is None and known is not None:
        return spark.read.parquet(versions[known])
    history = row_history(rows) if known is None else extend_history(spark.read.parquet(versions[known]), rows)
    path = f"{out_dir}/upto={latest or 0}"
    ordered = history.repartitionByRange("chart_id", "id").sortWithinPartitions("chart_id", "valid_from")
    ordered.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def chart_row_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every position, written to a new folder and read back."""
    return update_history_job(spark, base_dir, new_folder(spark, "history"))
