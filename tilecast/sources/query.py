"""Run caller-supplied SQL and bind its first three columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilecast.functions.text import blank_to_null

MIN_COLUMNS = 3
MAX_COLUMNS = 20
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


class SourceQueryError(ValueError):
    """The source query cannot be bound to (id, value, url)."""


def bind_positional(df: DataFrame) -> DataFrame:
    """Bind columns 1, 2, 3 of ``df`` to id, value and url; names are ignored, the rest dropped.

    The id must be an integer type or integer text; any other value fails the job
    when it is read. The empty string becomes NULL in value and url.
    """
    n = len(df.columns)
    if n < MIN_COLUMNS or n > MAX_COLUMNS:
        raise SourceQueryError(
            f"source query must return {MIN_COLUMNS} to {MAX_COLUMNS} columns, got {n}"
        )
    fields = df.schema.fields
    df = df.toDF(*[f"_c{i}" for i in range(n)])
    first = F.col("_c0")
    id_type = fields[0].dataType
    if isinstance(id_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        id_col = first.cast("long")
    elif isinstance(id_type, T.StringType):
        id_col = F.when(first.isNull(), F.lit(None).cast("long")).when(
            first.rlike(_INTEGER_TEXT), F.trim(first).cast("long")
        ).otherwise(
            F.raise_error(F.concat(F.lit("source id is not an integer: "), first)).cast("long")
        )
    else:
        raise SourceQueryError(
            f"source id column must hold integers or integer text, got {id_type.simpleString()}"
        )
    return df.select(
        id_col.alias("id"),
        blank_to_null(F.col("_c1").cast("string")).alias("value"),
        blank_to_null(F.col("_c2").cast("string")).alias("url"),
    )


def scan_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run ``sql`` over the registered views and bind its result by position.

    Only the schema is resolved here, so a wrong column count fails before any data is read.
    """
    return bind_positional(spark.sql(sql))
