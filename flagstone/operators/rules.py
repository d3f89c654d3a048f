"""Validation rules kept as data: learned from earlier rows, applied to new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.functions.numeric import lenient_double
from flagstone.operators.profile import rule_candidates
from flagstone.session import materialize


def learned_rules(history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rules that ``history`` suggests; columns in ``keys`` get no range, as new rows continue them.  No history, no rules."""
    return rule_candidates(history).where(~((F.col("rule") == "range") & F.col("column").isin(*keys)))


def _broken(rule: str, column: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule")))


def with_broken_rules(rows: DataFrame, rules: DataFrame, everything: DataFrame) -> DataFrame:
    """``rows`` with ``broken``, an array of the column and the name of every rule that a row breaks.

    ``range``: a value below ``lower`` or above ``upper``.  ``allowed_values``: text
    that is not in the list, compared exactly.  Nulls and NaN pass both.  ``unique``: a value
    that is null or stands in another row of ``everything``, of which ``rows`` are part.

    A table has few rules, and the driver reads them.
    """
    found, columns = [], rows.columns
    for i, rule in enumerate(rules.collect()):
        value = F.col(f"`{rule.column}`")
        if rule.rule == "range":
            number = lenient_double(value)
            found.append(_broken(rule.rule, rule.column, (number < rule.lower) | (number > rule.upper)))
        elif rule.rule == "allowed_values":
            found.append(_broken(rule.rule, rule.column, ~value.isin(*rule.allowed)))
        else:
            often = everything.where(value.isNotNull()).groupBy(value.alias(rule.column)).count().where("count > 1")
            rows = rows.join(often.withColumnRenamed("count", f"_often{i}"), rule.column, "left")
            found.append(_broken(rule.rule, rule.column, value.isNull() | F.col(f"_often{i}").isNotNull()))
    none = F.array().cast("array<struct<column: string, rule: string>>")
    return rows.select(*columns, (F.array_compact(F.array(*found)) if found else none).alias("broken"))


def hold_against_rules(history: DataFrame, new: DataFrame, out_dir: str, keys: Sequence[str] = ()) -> DataFrame:
    """Learn rules from ``history``, write them as JSON, and part the new rows by them; both frames have the same columns.

    ``out_dir`` gets ``rules``, ``accepted`` with the new rows that break none, and
    ``quarantine`` with the others and the rules they break.  Returns the quarantined rows.
    """
    rules = materialize(learned_rules(history, keys))
    rules.coalesce(1).write.json(f"{out_dir}/rules")
    judged = materialize(with_broken_rules(new, rules, history.unionByName(new)))
    judged.where("size(broken) = 0").drop("broken").write.parquet(f"{out_dir}/accepted")
    judged.where("size(broken) > 0").write.parquet(f"{out_dir}/quarantine")
    return new.sparkSession.read.parquet(f"{out_dir}/quarantine")
