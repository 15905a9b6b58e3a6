"""Tests for auditing directories on disk. All input lines, including corrupt ones, are synthetic."""

from kentro.operators.input_checks import check_files
from kentro.operators.saved_runs import run_status, saved_models
from kentro.sources.line_tables import read_input_lines, read_run_lines
from tests.helpers import settings, write_lines


def test_finds_first_malformed_line_across_file_splits(spark, tmp_path):
    write_lines(tmp_path / "north", a=["1 2"] * 40 + ["x y", "1 2", "1,2"], b=["3 4"])
    write_lines(tmp_path / "south", a=["5 6"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        report = sorted(check_files(read_input_lines(spark, f"{tmp_path}/*")).collect())
    assert report == [
        (f"{tmp_path}/north", "a", 43, 2, 41, "x y", False),
        (f"{tmp_path}/north", "b", 1, 0, None, None, False),
        (f"{tmp_path}/south", "a", 1, 0, None, None, True),
    ]


def test_reports_status_of_multiple_runs(spark, tmp_path):
    for run, step, lines, is_complete in [
        ("done", 0, ["0\t0 0", "1\t5 5"], True),
        ("done", 1, ["0\t9 9", "0\t0 0.5"], True),
        ("stopped", 9, ["0\t0 0"], True),
        ("stopped", 10, ["0\t3 4"], True),
        ("stopped", 11, ["0\t3 4"], False),
    ]:
        step_dir = tmp_path / run / "centroids" / "phase=lloyd" / f"step={step}"
        write_lines(step_dir, part=lines, **{"_SUCCESS": []} if is_complete else {})
    lines = read_run_lines(spark, f"{tmp_path}/*")
    assert saved_models(lines).count() == 5
    assert sorted(run_status(lines, tol=0.5).collect()) == [
        (f"{tmp_path}/done", 1, 1, 0, True),
        (f"{tmp_path}/stopped", 10, 1, 1, False),
    ]
