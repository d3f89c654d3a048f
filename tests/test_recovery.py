"""The recall table of planted cohorts matches a brute-force count."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from flagstone.plans.model_jobs import recovery_table
from flagstone.schema import FLAG_SCHEMA


def kept(spark, rows):
    return spark.createDataFrame(rows, FLAG_SCHEMA)


def test_recovery_table_matches_brute_force(spark):
    # Row 1 is flagged twice by IQR and once by MAD, row 9 is flagged but not
    # planted, cohort "B" is never flagged and LOF is enabled but flags nothing.
    a_flags = [
        (1, "univariate.IQR", 2.0, "high", "x", None),
        (1, "univariate.IQR", 1.0, "medium", "y", None),
        (1, "univariate.MAD", None, "medium", "x", None),
        (2, "univariate.MAD", 4.0, "high", "x", None),
        (9, "univariate.IQR", 3.0, "high", "x", None),
    ]
    b_flags = [(5, "univariate.IQR", 1.5, "medium", "x", None)]
    results = [
        SimpleNamespace(dataset="a", enabled=["multivariate.LOF", "univariate.IQR", "univariate.MAD"],
                        flags=kept(spark, a_flags)),
        SimpleNamespace(dataset="b", enabled=["univariate.IQR"], flags=kept(spark, b_flags)),
    ]
    planted = [("a", 1, "A"), ("a", 2, "A"), ("a", 3, "A"), ("a", 4, "B"), ("b", 5, "A"), ("b", 6, "C")]
    cohorts = spark.createDataFrame(planted, "dataset string, row_index long, cohort string")
    got = {
        (r.dataset, r.detector, r.cohort): (r.planted_rows, r.flagged_rows, r.recall)
        for r in recovery_table(spark, results, cohorts).collect()
    }

    expect = {}
    for res, flags in ((results[0], a_flags), (results[1], b_flags)):
        for det in [*res.enabled, "any"]:
            for cohort in sorted({c for d, _, c in planted if d == res.dataset}):
                rows = {i for d, i, c in planted if d == res.dataset and c == cohort}
                hit = {f[0] for f in flags if (det == "any" or f[1] == det) and f[0] in rows}
                expect[(res.dataset, det, cohort)] = (len(rows), len(hit), len(hit) / len(rows))
    assert got == expect


def test_recovery_table_without_flags_reports_zero(spark):
    results = [SimpleNamespace(dataset="a", enabled=["univariate.IQR"], flags=kept(spark, []))]
    cohorts = spark.createDataFrame([("a", 1, "A")], "dataset string, row_index long, cohort string")
    rows = recovery_table(spark, results, cohorts).where(F.col("detector") == "any").collect()
    assert [(r.planted_rows, r.flagged_rows, r.recall) for r in rows] == [(1, 0, 0.0)]
