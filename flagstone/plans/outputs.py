"""What a detection run leaves behind: flags files, diagnostics records and a summary.

Below the run's folder, ``flags/dataset=<name>`` holds each dataset's flags in
output order (the header alone if there are none), ``diagnostics/dataset=<name>``
its record, and ``summary`` one row per dataset.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagstone.plans.detect import DetectionResult
from flagstone.session import scratch_path
from flagstone.sources import diagnostics, files


def summary(spark: SparkSession, results: Sequence[DetectionResult]) -> DataFrame:
    """Per dataset: rows, columns, enabled detectors and kept flags."""
    rows = [(r.dataset, r.n_rows, r.n_columns, r.enabled, r.flags.count()) for r in results]
    return spark.createDataFrame(
        rows, "dataset string, n_rows long, n_columns int, detectors array<string>, total_flags long"
    )


def write_flag_files(results: Sequence[DetectionResult], path: str) -> None:
    for r in results:
        files.write_flags(r.flags, os.path.join(path, "flags", f"dataset={r.dataset}"))


def write_outputs(spark: SparkSession, results: Sequence[DetectionResult], path: str | None = None) -> str:
    """Write all outputs of a run below ``path`` (default: a new shared folder), and return that folder."""
    path = path or scratch_path(spark, "run")
    write_flag_files(results, path)
    for r in results:
        diagnostics.write_record(diagnostics.record(r), os.path.join(path, "diagnostics", f"dataset={r.dataset}"))
    summary(spark, results).write.json(os.path.join(path, "summary"))
    return path
