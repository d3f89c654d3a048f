"""Table contracts: required columns and foreign keys across related tables."""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Required columns of the five marketing tables (extra columns are allowed).
MARKETING_REQUIRED = {
    "accounts": ["customer_id", "customer_name", "signup_date", "country", "segment", "plan_type", "is_trial", "is_active"],
    "campaigns": ["campaign_id", "channel", "source_campaign_id", "start_date", "end_date", "spend", "impressions", "clicks"],
    "funnel_stages": ["lead_id", "customer_id", "campaign_id", "stage", "stage_date", "amount", "is_won"],
    "usage_daily": ["customer_id", "date", "active_minutes", "sessions", "feature_flag"],
    "nps_responses": ["response_id", "customer_id", "survey_date", "score", "comment"],
}
# Foreign keys of the marketing tables: (child, child column, parent, parent column).
MARKETING_RELATIONS = [
    ("funnel_stages", "customer_id", "accounts", "customer_id"),
    ("usage_daily", "customer_id", "accounts", "customer_id"),
    ("nps_responses", "customer_id", "accounts", "customer_id"),
    ("funnel_stages", "campaign_id", "campaigns", "campaign_id"),
]


def schema_violations(
    spark: SparkSession, load: Callable[[str], DataFrame], required: dict[str, list[str]]
) -> DataFrame:
    """One row per missing table (column null) or missing required column."""
    want = []
    have = []
    missing_tables = []
    for table, cols in required.items():
        try:
            schema_cols = load(table).columns
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing_tables.append(table)
            continue
        want += [(table, c) for c in cols]
        have += [(table, c) for c in schema_cols]
    pairs = "table_name string, column_name string"
    w = spark.createDataFrame(want, pairs)
    h = spark.createDataFrame(have, pairs)
    cols = w.join(h, ["table_name", "column_name"], "left_anti").withColumn("problem", F.lit("missing_column"))
    tabs = spark.createDataFrame([(t, None, "missing_table") for t in missing_tables],
                                 "table_name string, column_name string, problem string")
    return tabs.unionByName(cols)


def tables_pass(violations: DataFrame) -> bool:
    """The verdict on a schema check: true without violations, else false with a warning that lists them."""
    found = [f"{r['problem']}: {r['table_name']} {r['column_name'] or ''}".strip() for r in violations.collect()]
    if found:
        warnings.warn("; ".join(found), stacklevel=2)
    return not found


def foreign_key_report(
    load: Callable[[str], DataFrame], relations: list[tuple[str, str, str, str]]
) -> DataFrame:
    """Per relation: child rows, rows with a null key, rows whose key has no parent."""
    parts = []
    for child, ccol, parent, pcol in relations:
        keys = load(parent).select(F.col(pcol).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        # Counted by key first, so that a large child table isn't exchanged row by row.
        c = load(child).groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        j = c.join(keys, "_k", "left")
        parts.append(
            j.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
                F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"),
            ).select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent_table"),
                F.col("rows").cast("long"), F.col("null_keys").cast("long"), F.col("orphans").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
