"""Segments of similar rows by k-means over standardised features."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagstone.session import materialize


def standardised(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with each feature shifted and scaled to mean 0 and sample standard deviation 1, or 0 if it is constant."""
    stats = rows.agg(*[f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("spread", F.stddev_samp))]).first()
    return rows.withColumns({c: (F.col(c) - stats[f"mean_{c}"]) / stats[f"spread_{c}"] if stats[f"spread_{c}"] else F.lit(0.0) for c in features})


def segment(rows: DataFrame, features: list[str], order: str, k: int = 4, starts: int = 8, seed: int = 1) -> DataFrame:
    """``rows`` with ``cluster``, from 1 by rising mean of the column ``order``, and ``distance`` to the cluster's mean.

    The best of several runs from different starts is taken, by the total squared distance.
    """
    rows = materialize(rows)
    if rows.isEmpty():
        return rows.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    points = materialize(standardised(rows.withColumns({f"_{c}": F.col(c) for c in features}), [f"_{c}" for c in features]))
    points = points.withColumn("_point", array_to_vector(F.array(*[f"_{c}" for c in features])))
    models = [KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-6, featuresCol="_point", predictionCol="_cluster").fit(points) for i in range(starts)]
    placed = materialize(min(models, key=lambda m: m.summary.trainingCost).transform(points).drop("_point"))
    means = placed.groupBy("_cluster").agg(F.avg(order).alias("_order"), *[F.avg(f"_{c}").alias(f"_mean_{c}") for c in features]).orderBy("_order", "_cluster").collect()
    # There are k clusters.
    centres = placed.sparkSession.createDataFrame([(m["_cluster"], i, *[m[f"_mean_{c}"] for c in features]) for i, m in enumerate(means, 1)], ["_cluster", "cluster", *[f"_mean_{c}" for c in features]])
    squares = reduce(lambda a, b: a + b, [F.pow(F.col(f"_{c}") - F.col(f"_mean_{c}"), 2) for c in features])
    return placed.join(F.broadcast(centres), "_cluster").select(*rows.columns, F.col("cluster").cast("int"), F.sqrt(squares).alias("distance"))
