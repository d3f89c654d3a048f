"""Extendible hashing: shards addressed by hash-prefix bits, split only where they are too large.

A directory maps prefixes of a row's 63-bit code to shards.  A bucket over the
byte limit is split on one more bit, and only that bucket, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.session import materialize

CODE_BITS = 63
#: Bits of the code that come from the key; the others tell rows with equal keys apart.
KEY_BITS = 40
#: Directory levels that one pass over the codes adds below the oversized buckets.
STEP_BITS = 10


def _prefix(code: str, bits: int | str):
    return F.expr(f"shiftright({code}, cast({CODE_BITS} - {bits} as int))")


def extendible_shards(docs: DataFrame, max_bytes: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``n_bytes``, ``shard`` (its prefix bits as text), ``depth``, ``shard_bytes`` and ``shard_rows``.

    A null text has no bytes.  Rows with equal keys share a shard as far as they
    fit; a single document over the limit has a shard to itself.  An empty table
    has no shards.
    """
    row_bits = CODE_BITS - KEY_BITS
    by_key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - KEY_BITS), row_bits)
    by_row = F.shiftrightunsigned(F.xxhash64(F.lit("row"), F.monotonically_increasing_id()), 64 - row_bits)
    codes = materialize(docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), by_key.bitwiseOR(by_row).alias("code")))

    shards, open_codes, depth = None, codes, 0
    while True:
        deep = min(depth + STEP_BITS, CODE_BITS)
        fine = open_codes.groupBy(_prefix("code", deep).alias("fine")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        levels = fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep))))
        levels = levels.groupBy("depth", F.expr(f"shiftright(fine, cast({deep} - depth as int))").alias("prefix")).agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        levels = materialize(levels.withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == CODE_BITS)))
        # A shard is a bucket that fits below one that does not; the first level has no bucket above it in this pass.
        split = levels.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        here = levels.where("fits").withColumn("parent", F.shiftright("prefix", 1))
        here = here.where(F.col("depth") > depth).join(split, ["depth", "parent"], "left_semi").unionByName(here.where(F.col("depth") == depth) if depth == 0 else here.limit(0))
        shards = here.drop("parent", "fits") if shards is None else shards.unionByName(here.drop("parent", "fits"))
        too_large = levels.where((F.col("depth") == deep) & ~F.col("fits")).select(F.col("prefix").alias("wide"))
        if deep == CODE_BITS or too_large.isEmpty():
            break
        open_codes = open_codes.join(too_large, _prefix("code", deep) == F.col("wide"), "left_semi")
        depth = deep

    shards = materialize(shards)
    depths = sorted(r[0] for r in shards.select("depth").distinct().collect())
    prefixes = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), _prefix("code", d).alias("prefix")) for d in depths))) if depths else None
    if prefixes is None:
        return codes.select(F.col("key").alias(key), "n_bytes", F.lit("").alias("shard"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(0).cast("long").alias("shard_rows"))
    found = codes.withColumn("at", prefixes).select("key", "n_bytes", "at.*").join(shards, ["depth", "prefix"])
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return found.select(F.col("key").alias(key), "n_bytes", bits.alias("shard"), "depth", "shard_bytes", "shard_rows")
