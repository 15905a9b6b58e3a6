"""Tests for resuming request batches after interruptions or failures. All input lines are synthetic."""

import pytest

from kentro import run
from kentro.frames import create_local_dataframe
from kentro.plans import requests, text_jobs
from kentro.plans.requests import (
    FailedRunsError,
    validate_requests,
    resume_requests,
    run_requests,
)
from kentro.sources.folders import Folder
from tests.awkward_tables import SCHEMAS
from tests.helpers import write_lines
from tests.test_resume import LINES, read_run_output


class SimulatedCrash(BaseException):
    """Aborts the whole batch immediately, unlike a regular Exception, which fails only one run."""


@pytest.fixture
def locate(tmp_path):
    write_lines(tmp_path / "in", a=[*LINES, "x y"])
    return (f"{tmp_path}/{{}}".format,) * 2


def run_request_checks(spark, *request_args):
    rows = [(i, *args) for i, args in enumerate(request_args)]
    requests_df = create_local_dataframe(spark, rows, SCHEMAS["run_requests"])
    return validate_requests(requests_df, requests_df, requests_df.limit(0))


def files(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_resumed_batch_matches_uninterrupted_batch(
    spark, locate, tmp_path, monkeypatch
):
    batch = run_request_checks(
        spark,
        ("in", "a", "2", "9", "kmeans++"),
        ("in", "b", "0", "9", "kmeans"),
        ("in", "c", "1", "999", "kmeans"),
    )
    log_path = f"{tmp_path}/log"
    original_move_to = Folder.move_to

    def crash(*args):
        raise SimulatedCrash

    def crash_before_outcome_commit(staging_folder, target):
        (crash if "/outcomes/" in target.path else original_move_to)(
            staging_folder, target
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(text_jobs, "write_assignments", crash)
        run_requests(batch, *locate, concurrency=1, log_path=log_path)
    model_mtimes = files(tmp_path / "a" / "centroids")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", crash_before_outcome_commit)
        resume_requests(spark, log_path, *locate, concurrency=1)
    completed_run_mtimes = files(tmp_path / "a")
    report = sorted(resume_requests(spark, log_path, *locate).collect())

    baseline = run(spark, f"{tmp_path}/in", f"{tmp_path}/whole", 2, 9, "kmeans++")
    assert report == [
        (0, "ok", 17, 1, 2, baseline.fit.n_iter),
        (1, "bad_k", None, None, None, None),
        (2, "ok", 17, 1, 1, 1),
    ]
    assert read_run_output(tmp_path / "a") == read_run_output(tmp_path / "whole")
    assert (
        model_mtimes.items() < completed_run_mtimes.items()
        and files(tmp_path / "a") == completed_run_mtimes
    )

    monkeypatch.setattr(requests, "_carry_out", crash)
    assert sorted(resume_requests(spark, log_path, *locate).collect()) == report


def test_failed_requests_are_retried_without_modifying_unrelated_runs(
    spark, locate, tmp_path
):
    batch = run_request_checks(
        spark, *(("late", output, "1", "999", "kmeans") for output in "ab")
    )
    with pytest.raises(FailedRunsError) as exc_info:
        run_requests(batch, *locate, log_path=f"{tmp_path}/log")
    late_input_path = write_lines(tmp_path / "late", a=["x y"])
    with pytest.raises(text_jobs.BadLinesError):
        run(spark, late_input_path, f"{tmp_path}/b", 1, 999, "kmeans", strict=True)
    unrelated_run_mtimes = files(tmp_path / "b")

    report = sorted(resume_requests(spark, f"{tmp_path}/log", *locate).collect())
    assert report == [(0, "ok", 0, 1, 0, 0), (1, "bad_output", None, None, None, None)]
    assert files(tmp_path / "b") == unrelated_run_mtimes
    assert [row.status for row in exc_info.value.report.collect()] == ["failed"] * 2


def test_rejects_folders_without_batch_or_completed_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no batch"):
        resume_requests(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished run"):
        text_jobs.compute_run_totals(spark, str(tmp_path))
    assert not files(tmp_path)
