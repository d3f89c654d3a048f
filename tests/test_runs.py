"""Outputs of detection runs, read back from where the runs leave them."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from flagstone.plans import detection_jobs, io_jobs
from flagstone.plans.detect import Controls, DatasetSpec, DetectorSettings, run_detection
from flagstone.plans.outputs import write_outputs
from flagstone.schema import empty_flags
from flagstone.sources import files
from flagstone.sources.tables import read_input


@pytest.fixture(scope="module")
def table(spark):
    """Forty quiet values and two far ones, made up for the test."""
    rows = [(i, float(i % 7), 1.0) for i in range(40)] + [(40, 500.0, 1.0), (41, -90.0, 1.0)]
    return spark.createDataFrame(rows, "row_id long, a double, b double")


def test_batch_run_leaves_flags_records_and_summary(spark, sf0001, out_dir):
    path = os.path.join(out_dir, "run")
    returned = detection_jobs.batch_univariate_run(spark, sf0001, path).collect()
    for name in ("account_metrics", "web_traffic"):
        lines = files.read_flags(spark, f"{path}/flags/dataset={name}").orderBy("line").collect()
        assert [r.line for r in lines] == list(range(1, len(lines) + 1))
        assert [(-r.score, r.detector, r.columns, r.row_index) for r in lines] == sorted(
            (-r.score, r.detector, r.columns, r.row_index) for r in returned if r.dataset == name
        )
        (record,) = [json.loads(x) for f in glob.glob(f"{path}/diagnostics/dataset={name}/*.json") for x in open(f)]
        assert (record["dataset"], record["detectors"]) == (name, ["univariate.IQR", "univariate.MAD"])
        assert record["top_flags"][0]["score"] == max(r.score for r in lines if r.detector == "univariate.IQR")
    totals = {r.dataset: r.total_flags for r in spark.read.json(f"{path}/summary").collect()}
    assert totals == {n: sum(r.dataset == n for r in returned) for n in totals} and len(totals) == 2


def test_flags_file_without_flags_has_its_header(spark, out_dir):
    path = os.path.join(out_dir, "flags")
    files.write_flags(empty_flags(spark), path)
    assert [open(f).read() for f in glob.glob(f"{path}/*.csv")] == ["row_index,detector,score,severity,columns,notes\n"]
    assert files.read_flags(spark, path).count() == 0


def test_failing_detector_is_recorded_and_the_run_goes_on(spark, table):
    def broken(df):
        raise ValueError("no fit")

    result = run_detection(table, DatasetSpec("t", ("a", "b")), extra_detectors=[("broken", broken)])
    metrics = {r.detector: r for r in result.metrics(spark).collect()}
    assert metrics["broken"].flags == 0 and "no fit" in metrics["broken"].error
    assert metrics["univariate.IQR"].error is None
    assert {r.row_index for r in result.flags.collect()} == {40, 41}


def test_record_takes_its_top_flags_from_the_univariate_detectors(spark, sf0001):
    (record,) = io_jobs.diagnostics_record(spark, sf0001).collect()
    top = detection_jobs.top_flags_per_detector(spark, sf0001).orderBy("detector", "rank").collect()
    found = zip(record.top_flag_detectors, record.top_flag_ranks, record.top_flag_rows)
    assert list(found) == [(r.detector, r.rank, r.row_index) for r in top]
    assert record.lof_threshold > 1 and record.detectors[0] == "multivariate.LOF"


def test_datasets_of_a_batch_have_their_own_settings(spark, sf0001):
    own = {"account_metrics": {"mad": False}, "web_traffic": {"iqr_k": 3.0}}
    accounts, traffic = detection_jobs.batch_results(spark, sf0001, own=own)
    assert accounts.enabled == ["univariate.IQR"] and traffic.enabled == ["univariate.IQR", "univariate.MAD"]
    notes = traffic.flags.where("detector = 'univariate.IQR'").select("notes").first()
    assert notes is None or notes[0].endswith("k=3.00")


def test_input_format_comes_from_the_extension_unless_forced(spark, table, out_dir):
    files.write_csv(table, f"{out_dir}/t.csv")
    table.write.parquet(f"{out_dir}/plain")
    for back in (read_input(spark, f"{out_dir}/t.csv"), read_input(spark, f"{out_dir}/plain", "parquet")):
        assert back.agg(F.sum("a"), F.count("*")).first() == table.agg(F.sum("a"), F.count("*")).first()
    with pytest.raises(ValueError):
        read_input(spark, f"{out_dir}/plain")


def test_outputs_never_replace_those_of_another_run(spark, table, out_dir):
    result = run_detection(table, DatasetSpec("t", ("a",)), DetectorSettings(mad=False), Controls())
    write_outputs(spark, [result], out_dir)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_outputs(spark, [result], out_dir)
