"""Session helpers: sensible defaults and a shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "tilecast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs (UI off, AQE on, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one only if none is set.

    On a cluster ``spark.checkpoint.dir`` must name a folder that all executors share;
    a local scratch folder is created only for a local master, as in tests.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tilecast-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder of its own in the shared checkpoint folder, for a job that writes there."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, folder: str, *by: str) -> DataFrame:
    """``df`` in ``folder``. Its shuffle files go as soon as it is written, since nothing reads them again."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP_CONF, "false")
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        df.write.partitionBy(*by).parquet(folder)
    finally:
        spark.conf.set(_CLEANUP_CONF, before)
    return spark.read.parquet(folder)


def materialize(df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared checkpoint folder, parted ``by`` columns, and read it back from there.

    Used for compact intermediate tables that several later steps read: they are
    computed once, their lineage is cut, a lost executor cannot make two readers
    see different rows, and Spark plans later joins with the true file size
    (a checkpointed RDD would carry inherited, often absurd, size estimates).
    """
    return _written(df, new_folder(df.sparkSession, "tables/table"), *by)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``materialize`` whose tables are removed at the end of the block; write what must outlast it with the other."""
    root = new_folder(spark, "tables/passing")
    try:
        yield lambda df: _written(df, f"{root}/{uuid.uuid4().hex}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
