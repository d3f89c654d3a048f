"""Dense global row positions, flag output order and top-k per detector.

``dense_positions`` numbers rows 1..n under an explicit total order without
sending the table through one task: the rows are range-partitioned on the
order keys and sorted within partitions, the result is checkpointed so the
split is fixed, then each row's position is its partition's offset (from a
table of per-partition counts, one entry per partition) plus its place in
the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.schema import FLAG_COLUMNS, flag_output_order
from flagstone.session import materialize

_LOW_BITS = (1 << 33) - 1


def dense_positions(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_index", partitions: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with a 1-based position column under ``order`` (ties in any order).

    ``keep`` names the columns to carry along (default: all), so that no others are checkpointed.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    fixed = materialize(parted if keep is None else parted.select(*keep))
    counts = fixed.groupBy(F.spark_partition_id().alias("_p")).count().collect()
    per_part = dict((r["_p"], r["count"]) for r in counts)
    offsets, acc = [], 0
    for p in range(fixed.rdd.getNumPartitions()):
        offsets.append(acc)
        acc += per_part.get(p, 0)
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("long"))
    off = F.array(*[F.lit(int(o)).cast("long") for o in offsets])
    mid = F.monotonically_increasing_id()
    pos = F.element_at(off, F.spark_partition_id() + 1) + mid.bitwiseAND(F.lit(_LOW_BITS)) + 1
    return fixed.withColumn(name, pos.cast("long"))


def flags_in_output_order(flags: DataFrame) -> DataFrame:
    """Flags with their 1-based ``position`` in flags-file order."""
    ranked = dense_positions(flags.select(*FLAG_COLUMNS), flag_output_order(), name="position")
    return ranked.select("position", *FLAG_COLUMNS)


def top_flags(flags: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` best flags per detector: score descending (nulls last), row, columns."""
    w = Window.partitionBy("detector").orderBy(
        F.col("score").desc_nulls_last(), F.col("row_index").asc(), F.col("columns").asc()
    )
    ranked = flags.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(
        "detector", F.col("rank").cast("int"), "row_index", "columns", "score", "severity", "notes"
    )
