"""Intermediate tables in the shared checkpoint folder."""

import os

import pytest
from pyspark.sql import functions as F

from tilecast.config import materialize, passing_tables


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_passing_tables_go_at_the_end(spark):
    with passing_tables(spark) as write:
        table = write(spark.range(100).groupBy(F.col("id") % 7).count())
        kept = materialize(table.where("count > 14"))
        folder = _folder(table)
        assert table.count() == 7 and os.path.exists(folder)
    assert not os.path.exists(folder)
    assert kept.count() == 2


def test_tables_go_when_the_job_fails(spark):
    with pytest.raises(KeyError), passing_tables(spark) as write:
        folder = _folder(write(spark.range(3)))
        raise KeyError
    assert not os.path.exists(folder)
