"""Strict loading of related tables: every row is loaded, or set aside with the first reason against it.

Parents are loaded before their children, and a child row needs its parent among
the rows that were loaded.  So every foreign key in the loaded tables has its parent.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.session import stored
from flagstone.sources.contracts import MARKETING_RELATIONS, MARKETING_REQUIRED

#: Reasons in the order in which they are tried.
REASONS = ["repeated", "missing", "invalid", "orphan"]


@dataclass(frozen=True)
class LoadRules:
    """What the rows of one table need: ``required`` columns, all but the ``nullable`` ones filled,
    and the SQL condition ``valid``; ``parents`` has (column, table, column there), of tables listed earlier."""

    required: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    valid: str = "true"
    parents: tuple[tuple[str, str, str], ...] = ()


def marketing_rules(first_day: str = "2023-01-01", last_day: str = "2024-12-31") -> dict[str, LoadRules]:
    """Rules of the five marketing tables for data of the given days."""
    nullable = {"campaigns": ("source_campaign_id",), "funnel_stages": ("campaign_id",), "nps_responses": ("comment",)}
    within = f"between date'{first_day}' and date'{last_day}'"
    valid = {
        "accounts": f"signup_date {within}",
        "usage_daily": f"date {within} and active_minutes >= 0 and sessions >= 0",
        "nps_responses": f"survey_date {within} and score between 0 and 10",
    }
    parents = {table: tuple((column, parent, key) for child, column, parent, key in MARKETING_RELATIONS if child == table) for table in MARKETING_REQUIRED}
    return {t: LoadRules(tuple(columns), nullable.get(t, ()), valid.get(t, "true"), parents[t]) for t, columns in MARKETING_REQUIRED.items()}


def _delivered(spark: SparkSession, load: Callable[[str], DataFrame], name: str, rules: LoadRules) -> tuple[DataFrame, list[str]]:
    """The table with all required columns, those it lacks as nulls, and the names of these."""
    try:
        rows = load(name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in rules.required)), list(rules.required)
    lacking = [c for c in rules.required if c not in rows.columns]
    return rows.withColumns({c: F.lit(None).cast("string") for c in lacking}), lacking


def _judged(rows: DataFrame, rules: LoadRules, lacking: list[str], loaded: Callable[[str], DataFrame]) -> DataFrame:
    """Every distinct row once, with ``_copies``, how often it was delivered, and ``_reason``, null for a good row."""
    out = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    orphan = F.lit(False)
    for i, (column, parent, key) in enumerate(rules.parents):
        found = loaded(parent).select(F.col(key).alias(column)).distinct().withColumn(f"_parent{i}", F.lit(True))
        out = out.join(found, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_parent{i}").isNull())
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required if c not in rules.nullable], F.lit(False))
    # A condition on a column that the table lacks can't be tried; its rows are missing a value anyway.
    invalid = F.lit(False) if lacking else ~F.expr(rules.valid)
    reason = F.when(missing, "missing").when(invalid, "invalid").when(orphan, "orphan")
    return out.select(*rows.columns, "_copies", reason.alias("_reason"))


def strict_load(spark: SparkSession, load: Callable[[str], DataFrame], rules: dict[str, LoadRules], out_dir: str) -> DataFrame:
    """Load the tables of ``rules``, parents first, and report on each.

    Good rows go to ``out_dir/loaded/<table>``, others to ``out_dir/quarantine/<table>``
    with ``reason`` and ``delivered``, the number of equal rows that one stands for.
    Of rows that are equal in all columns one goes on and the others are
    ``repeated``.  The report, also written to ``out_dir/report``, counts rows
    delivered, loaded and set aside for each reason, and says whether the table
    ``passed``: it has all required columns, and every row was loaded.  A table that is
    missing has no rows.
    """
    report = []
    for name, wanted in rules.items():
        rows, lacking = _delivered(spark, load, name, wanted)
        judged = stored(_judged(rows, wanted, lacking, lambda parent: spark.read.parquet(os.path.join(out_dir, "loaded", parent))))
        judged.where("_reason is null").select(rows.columns).write.parquet(os.path.join(out_dir, "loaded", name))
        bad = judged.where("_reason is not null").select(*rows.columns, F.col("_reason").alias("reason"), F.lit(1).cast("long").alias("delivered"))
        again = judged.where("_copies > 1").select(*rows.columns, F.lit("repeated").alias("reason"), (F.col("_copies") - 1).alias("delivered"))
        bad.unionByName(again).withColumn("table_name", F.lit(name)).write.parquet(os.path.join(out_dir, "quarantine", name))
        loaded = spark.read.parquet(os.path.join(out_dir, "loaded", name)).count()
        aside = dict(map(tuple, spark.read.parquet(os.path.join(out_dir, "quarantine", name)).groupBy("reason").agg(F.sum("delivered")).collect()))
        delivered = judged.agg(F.sum("_copies")).first()[0] or 0
        report.append((name, delivered, loaded, *[aside.get(r, 0) for r in REASONS], not lacking and loaded == delivered))
    columns = "table_name string, rows long, loaded long, repeated long, missing long, invalid long, orphans long, passed boolean"
    path = os.path.join(out_dir, "report")
    spark.createDataFrame(report, columns).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def load_passed(report: DataFrame) -> bool:
    """The overall verdict: true if all tables passed, else false with a warning that names the others."""
    failed = [f"{r.table_name}: {r.rows - r.loaded} of {r.rows} rows set aside" for r in report.where("not passed").orderBy("table_name").collect()]
    if failed:
        warnings.warn("; ".join(failed), stacklevel=2)
    return not failed
