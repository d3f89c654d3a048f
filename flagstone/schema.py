"""The flag table every detector returns.

One row per (row_index, detector, columns).  ``score`` is on the detector's
own scale and may be null; ``severity`` is ``low``, ``medium`` or ``high``;
``columns`` names one column or comma-joins all features of a multivariate
detector; ``notes`` holds the fitted parameters as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType(), True),
        T.StructField("detector", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("columns", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)
FLAG_COLUMNS = [f.name for f in FLAG_SCHEMA.fields]



def flag_output_order() -> list[Column]:
    """Order of a flags file: score descending with null scores first, then
    detector, columns and row_index ascending."""
    return [
        F.col("score").desc_nulls_first(),
        F.col("detector").asc(),
        F.col("columns").asc(),
        F.col("row_index").asc(),
    ]


def as_flags(df: DataFrame, *extra: str) -> DataFrame:
    """Project ``df`` onto the flag schema (extra leading columns kept)."""
    cols: list[Column] = [F.col(c) for c in extra]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in FLAG_SCHEMA.fields]
    return df.select(*cols)


def empty_flags(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FLAG_SCHEMA)


def union_flags(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
