"""How well the columns of any table would color a chart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecast.functions.text import blank_to_null
from tilecast.operators.catalog import DEFAULT_COLORS


def _counts(table: DataFrame, name: str, column: str) -> DataFrame:
    """How many of a column's values occur n times. There are few such n, however many values there are."""
    value = F.col(f"`{column}`")
    text = table.schema[column].dataType.typeName() == "string"
    per_value = table.groupBy((blank_to_null(value) if text else value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("n").agg(
        F.count(F.lit(1)).alias("values"), F.max(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null")
    ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "n", "values", "n_null")


def category_candidates(spark: SparkSession, tables: dict[str, DataFrame], n_colors: int = len(DEFAULT_COLORS)) -> DataFrame:
    """table_name, column_name, n_rows, n_null, n_values, n_colored, colored_share of every column of ``tables``.

    n_colored rows carry one of the column's ``n_colors`` most frequent values. The empty string is
    NULL, and NULL is one value. An empty table has zeros and no share.

    Each column is read and counted by itself, so a value travels in its own type and nothing
    is shuffled but one row per task and value.
    """
    columns = [(name, c) for name, table in tables.items() for c in table.columns]
    none = spark.createDataFrame([(*c, 0, 0, None) for c in columns], "table_name string, column_name string, n long, values long, n_null long")
    counts = reduce(DataFrame.unionByName, (_counts(tables[name], name, c) for name, c in columns), none)
    per_column = Window.partitionBy("table_name", "column_name").orderBy(F.col("n").desc())
    before = F.coalesce(F.sum("values").over(per_column.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    colored = F.least("values", F.greatest(n_colors - before, F.lit(0)))
    totals = counts.withColumn("colored", colored).groupBy("table_name", "column_name").agg(
        F.sum(F.col("n") * F.col("values")).alias("n_rows"), F.coalesce(F.max("n_null"), F.lit(0)).alias("n_null"),
        F.sum("values").alias("n_values"), F.sum(F.col("n") * F.col("colored")).alias("n_colored"),
    )
    return totals.withColumn("colored_share", F.try_divide("n_colored", "n_rows"))
