"""Strict loads, rules fed back and alerts, on rows made up for these tests."""

from __future__ import annotations

import glob
import json
import os
from datetime import date, datetime

import pytest

from flagstone.operators import rules
from flagstone.session import checkpoint_dir
from flagstone.sources.contracts import foreign_key_report
from flagstone.sources.strict_load import LoadRules, load_passed, marketing_rules, strict_load
from flagstone.streaming import alerts, jobs


def test_every_row_is_loaded_or_set_aside_with_its_first_reason(spark, out_dir):
    people = [("a", 1), ("a", 1), ("a", 1), ("b", None), ("b", None), ("c", -5), (None, -5), ("d", 7)]
    visits = [("a", "x"), ("b", "x"), ("c", None), (None, "x"), ("d", None), ("A", None), ("d", "gone")]
    tables = {"people": spark.createDataFrame(people, "id string, age int"), "places": spark.createDataFrame([("x", None)], "place string, note string"),
              "visits": spark.createDataFrame(visits, "id string, place string")}
    wanted = {"people": LoadRules(("id", "age"), valid="age >= 0"), "places": LoadRules(("place", "note"), ("note",)),
              "visits": LoadRules(("id", "place"), ("place",), parents=(("id", "people", "id"), ("place", "places", "place")))}
    report = strict_load(spark, tables.__getitem__, wanted, out_dir)
    assert sorted(map(tuple, report.collect())) == [
        ("people", 8, 2, 3, 2, 1, 0, False), ("places", 1, 1, 0, 0, 0, 0, True), ("visits", 7, 2, 0, 1, 0, 4, False)]
    assert sorted(map(tuple, spark.read.parquet(f"{out_dir}/loaded/visits").collect()), key=str) == [("a", "x"), ("d", None)]
    aside = {tuple(r) for r in spark.read.parquet(f"{out_dir}/quarantine/people").collect()}
    assert aside == {("a", 1, "repeated", 2, "people"), ("b", None, "missing", 1, "people"), ("b", None, "repeated", 1, "people"),
                     ("c", -5, "invalid", 1, "people"), (None, -5, "missing", 1, "people")}
    with pytest.warns(UserWarning, match="people: 6 of 8 rows set aside; visits: 5 of 7"):
        assert not load_passed(report)


def test_missing_columns_and_tables_fail_without_stopping_the_load(spark, out_dir):
    spark.createDataFrame([("a",)], "id string").write.parquet(f"{out_dir}/in/a")
    wanted = {"a": LoadRules(("id", "note"), ("note",)), "b": LoadRules(("id",), valid="id > 0"), "c": LoadRules(("id",), parents=(("id", "b", "id"),))}
    spark.createDataFrame([("a",)], "id string").write.parquet(f"{out_dir}/in/c")
    report = strict_load(spark, lambda name: spark.read.parquet(f"{out_dir}/in/{name}"), wanted, out_dir + "/out")
    assert sorted(map(tuple, report.collect())) == [("a", 1, 1, 0, 0, 0, 0, False), ("b", 0, 0, 0, 0, 0, 0, False), ("c", 1, 0, 0, 0, 0, 1, False)]


def test_loaded_rows_are_kept_by_column_and_not_checkpointed(spark, out_dir):
    before = set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/rdd-*"))
    people = spark.createDataFrame([("a", date(2024, 1, 2), datetime(2024, 1, 3, 4, 5, 6, 789)), ("b", None, None)], "id string, day date, at timestamp")
    report = strict_load(spark, {"people": people}.__getitem__, {"people": LoadRules(("id", "day", "at"), ("day", "at"))}, out_dir)
    assert [tuple(r) for r in report.collect()] == [("people", 2, 2, 0, 0, 0, 0, True)]
    assert sorted(map(tuple, spark.read.parquet(f"{out_dir}/loaded/people").collect()), key=str) == sorted(map(tuple, people.collect()), key=str)
    assert set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/rdd-*")) == before


def test_marketing_rules_name_parents_first():
    seen = set()
    for name, wanted in marketing_rules().items():
        assert {parent for _, parent, _ in wanted.parents} <= seen
        seen.add(name)


def test_new_rows_are_parted_by_rules_of_earlier_ones(spark, out_dir):
    schema = "row_id long, spend double, plan string, code string"
    history = spark.createDataFrame([(i, float(i // 2), "ab"[i % 2], f"k{i}") for i in range(24)], schema)
    # Quartiles of the earlier spend are 2.75 and 8.25, so its range ends at -5.5 and 16.5.
    new = [(30, 3.0, "a", "k30"), (31, float("nan"), None, "k31"), (32, 99.0, "a ", "k3"), (33, None, "b", None), (34, -5.5, "b", "twice"), (34, -5.6, "b", "twice")]
    broken = rules.hold_against_rules(history, spark.createDataFrame(new, schema), out_dir, keys=["row_id"])
    assert sorted((r.row_id, *sorted(map(tuple, r.broken))) for r in broken.collect()) == [
        (32, ("code", "unique"), ("plan", "allowed_values"), ("spend", "range")), (33, ("code", "unique")),
        (34, ("code", "unique"), ("row_id", "unique")), (34, ("code", "unique"), ("row_id", "unique"), ("spend", "range"))]
    assert {r.row_id for r in spark.read.parquet(f"{out_dir}/accepted").collect()} == {30, 31}
    written = [json.loads(r.value) for r in spark.read.text(f"{out_dir}/rules").collect()]
    assert {"column": "plan", "rule": "allowed_values", "allowed": ["a", "b"]} in written
    assert not any(r["column"] == "row_id" and r["rule"] == "range" for r in written)


def test_no_history_gives_no_rules(spark, out_dir):
    new = spark.createDataFrame([(1, "a")], "row_id long, plan string")
    assert rules.hold_against_rules(new.limit(0), new, out_dir).count() == 0
    assert spark.read.parquet(f"{out_dir}/accepted").count() == 1


def test_alerts_do_not_depend_on_order_repeats_or_restarts(spark, out_dir):
    def row(customer, minutes, sessions, hour):
        return (customer, date(2024, 8, 1), minutes, sessions, "core", datetime(2024, 8, 2, hour))

    history = spark.createDataFrame([row("C", m, 1, 0) for m in range(9)], jobs.USAGE_SCHEMA)
    fences = out_dir + "/fences"
    alerts.store_fences(history, ["active_minutes", "sessions"], fences)
    # Quartiles of 0 to 8 are 2 and 6, so the fences lie at -10 and 18; sessions have no spread.
    arriving = [row("A", 18, 99, 1), row("A", 20, 1, 5), row("A", 24, 1, 7), row("A", 19, 1, 3), row("B", -11, 1, 2), row("B", None, None, 1), row("C", 22, None, 4), row("C", 22, None, 4)]
    expected = [("A", date(2024, 8, 1), "active_minutes", 1.5, "medium", datetime(2024, 8, 2, 3)),
                ("B", date(2024, 8, 1), "active_minutes", 0.25, "low", datetime(2024, 8, 2, 2)), ("C", date(2024, 8, 1), "active_minutes", 1.0, "medium", datetime(2024, 8, 2, 4))]
    for name, order in (("one", arriving), ("two", arriving[::-1] + arriving[:3])):
        source, checkpoint, table = (os.path.join(out_dir, name, x) for x in ("in", "checkpoint", "table"))
        for part in (order[:4], order[4:]):
            spark.createDataFrame(part, jobs.USAGE_SCHEMA).repartition(3).write.mode("append").parquet(source)
            alerts.run_alerts(spark, source, fences, checkpoint, table, files_per_batch=2)
        assert sorted(map(tuple, alerts.current_alerts(spark, table).collect())) == expected


def test_foreign_keys_are_counted_before_they_are_joined(spark):
    tables = {
        "parent": spark.createDataFrame([("a",), ("b",)], "id string"),
        "child": spark.createDataFrame([("a",)] * 5 + [("x",)] * 3 + [(None,)] * 2, "parent_id string"),
        "empty": spark.createDataFrame([], "parent_id string"),
    }
    report = foreign_key_report(tables.get, [("child", "parent_id", "parent", "id"), ("empty", "parent_id", "parent", "id")])
    assert {r.child_table: (r.rows, r.null_keys, r.orphans) for r in report.collect()} == {"child": (10, 2, 3), "empty": (0, 0, 0)}
    plan = foreign_key_report(tables.get, [("child", "parent_id", "parent", "id")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 3
