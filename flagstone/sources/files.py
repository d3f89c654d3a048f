"""CSV and Parquet sources and sinks.

CSV keeps text exactly (no whitespace trimming, quoted line breaks) and writes
nulls as ``NA``.  A text that reads ``NA`` itself gets a backslash before it, which
reading takes away again, so nulls, empty texts and the text ``NA`` stay apart.  Flags files are written in flags-file
order: the rows are range-partitioned and sorted on the output order, so
part files follow one another in order and no single task writes them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagstone.operators.ranking import dense_positions
from flagstone.schema import FLAG_COLUMNS, FLAG_SCHEMA, flag_output_order

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _with_marked_na(df: DataFrame) -> DataFrame:
    """``df`` with one backslash more before every text that consists of ``NA`` after any number of them."""
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(r"^\\*NA$"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")) for c in _texts(df)})


def _without_marks(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(r"^\\+NA$"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(f"`{c}`")) for c in _texts(df)})


def write_csv(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, which must not exist yet."""
    out = df.repartition(partitions) if partitions else df
    _with_marked_na(out).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV folder with inferred (or given) types.

    Texts with line breaks need ``multi_line``; each file is then read by one
    task.  A missing path is an error.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return _without_marks(reader.csv(path))


def write_flags(flags: DataFrame, path: str) -> None:
    """Write a flag table as headed CSV in flags-file order (header alone when empty).

    Adaptive execution merges small neighbouring ranges, so few flags give one
    file and many give files that follow one another in order.
    """
    order = flag_output_order()
    ordered = flags.select(*FLAG_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
    _with_marked_na(ordered).write.options(**CSV_OPTIONS).csv(path)


def read_flags(spark: SparkSession, path: str) -> DataFrame:
    """A flags file with ``line``, the 1-based position of each data line over all its parts."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAG_SCHEMA.fields)
    back = read_csv(spark, path, schema).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )
    return dense_positions(back, ["_file", "_block", "_at"], "line", keep=FLAG_COLUMNS).select("line", *FLAG_COLUMNS)


def write_partitioned_parquet(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write Parquet partitioned by ``by`` to the new folder ``path``.

    Rows meet by partition value first, so that a value gets few files; adaptive
    execution splits the large ones.
    """
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
