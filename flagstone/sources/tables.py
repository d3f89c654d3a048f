"""Reading the input tables: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flagstone.sources.files import read_csv


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read a headed CSV or a Parquet input; its extension gives the format unless ``kind`` does."""
    kind = (kind or os.path.splitext(path.rstrip("/"))[1].lstrip(".")).lower()
    if kind == "csv":
        return read_csv(spark, path)
    if kind == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"format of {path} is neither csv nor parquet: {kind!r}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; a missing table is an error."""
    return spark.read.parquet(table_path(data_dir, name))
