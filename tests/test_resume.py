"""Tests for interrupting and resuming runs. All input lines, including corrupt ones, are synthetic."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from kentro import Model, load_model, resume, run, run_history, write_centroids
from kentro.__main__ import main
from kentro.operators import averaging
from kentro.operators.saved_runs import check_folders, find_resume_points
from kentro.plans import text_jobs
from kentro.plans.runs import ChangedInputError
from kentro.sources.folders import Folder
from kentro.sources.line_tables import read_run_lines
from kentro.sources.run_folder import RunFolder
from tests.helpers import read_part_lines, write_lines

# Integer coordinates keep sums independent of summation order. Some lines are duplicates.
LINES = [f"{x * x} {x % 3}" for x in [*range(14), 2, 2, 9]]


@pytest.fixture
def text_input(tmp_path):
    return write_lines(tmp_path / "in", a=LINES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def slow_start(spark, tmp_path):
    """Return the path to initial centroids that take more than three iterations to converge."""
    write_centroids(
        spark, Model({0: (0, 0), 1: (1, 0), 2: (2, 0)}), str(tmp_path / "start")
    )
    return str(tmp_path / "start")


def read_run_output(run_dir) -> tuple[dict, list]:
    """Return a run's committed models, keyed by phase and step, and its sorted labelled lines."""
    committed_dirs = (
        marker.parent for marker in run_dir.glob("centroids/*/*/_SUCCESS")
    )
    models = {
        step_dir.parts[-2:]: read_part_lines(step_dir) for step_dir in committed_dirs
    }
    assert (run_dir / "assignments" / "_SUCCESS").exists()
    return models, sorted(read_part_lines(run_dir / "assignments"))


@pytest.mark.parametrize("algo", ["kmeans", "kmeans++"])
def test_run_interrupted_at_every_save_matches_uninterrupted_run(
    spark, text_input, output, tmp_path, stopping, algo
):
    settings = {"k": np.int64(3), "tol": 0, "algo": algo, "seed": 7, "max_iter": 2}
    baseline = run(spark, text_input, str(tmp_path / "whole"), **settings)
    expected = read_run_output(tmp_path / "whole")
    with stopping(Folder, "mark_finished"):
        run(spark, text_input, str(output), **settings)
    for _ in range(len(expected[0]) - 1):
        with stopping(Folder, "mark_finished", 1):
            resume(spark, text_input, str(output))
    with stopping(text_jobs, "write_assignments"):
        resume(spark, text_input, str(output))
    assert resume(spark, text_input, str(output)) == baseline.fit.n_iter
    assert read_run_output(output) == expected


def test_max_iter_counts_from_step_zero(spark, text_input, slow_start, output):
    args = spark, text_input, str(output)
    assert not run(*args, 3, 0, "kmeans", start=slow_start, max_iter=2).fit.converged
    capped_output = read_run_output(output)
    assert [resume(*args, 0, max_iter=max_iter) for max_iter in (2, 2, None, 1)] == [
        2
    ] * 4
    assert (
        read_run_output(output) == capped_output and not (output / "abandoned").exists()
    )

    assert resume(*args, max_iter=3) == 3
    run(
        spark,
        text_input,
        f"{output}-whole",
        3,
        0,
        "kmeans",
        start=slow_start,
        max_iter=3,
    )
    assert (
        read_run_output(output)
        == read_run_output(output.with_name("out-whole"))
        != capped_output
    )


def test_rounding_error_after_resume_does_not_delay_convergence(
    spark, text_input, slow_start, output, monkeypatch
):
    original_average = averaging.average_clusters
    call_counter = itertools.count(1)

    def average_with_noise(*args):
        noise = next(call_counter) * math.ulp(200)
        return {
            i: replace(cluster, center=(cluster.center[0] + noise, cluster.center[1]))
            for i, cluster in original_average(*args).items()
        }

    monkeypatch.setattr(averaging, "average_clusters", average_with_noise)
    n_iter = run(
        spark, text_input, f"{output}-whole", 3, 0, "kmeans", start=slow_start
    ).fit.n_iter
    run(
        spark,
        text_input,
        str(output),
        3,
        0,
        "kmeans",
        start=slow_start,
        max_iter=n_iter - 1,
    )
    assert resume(spark, text_input, str(output), max_iter=99) == n_iter


def test_resume_reloads_provided_initial_model(
    spark, text_input, slow_start, output, stopping
):
    with stopping(RunFolder, "save_model"):
        run(spark, text_input, str(output), 5, 1000, "kmeans++", start=slow_start)
    assert resume(spark, text_input, str(output)) == 1
    assert RunFolder(spark, str(output)).load_model("lloyd", 0) == load_model(
        spark, slow_start
    )


def test_resume_requires_arguments_if_run_metadata_was_not_saved(
    spark, text_input, output, stopping, monkeypatch
):
    with stopping(Folder, "move_to"):
        run(spark, text_input, str(output), 1, 0, "kmeans")
    with pytest.raises(ValueError, match="tol must be given"):
        resume(spark, text_input, str(output))
    assert resume(spark, text_input, str(output), 0, k=1) is None
    monkeypatch.setattr("kentro.__main__.get_session", lambda: spark)
    assert main([text_input, str(output), "1", "0", "KMeans", "--resume"]) == 0
    assert read_run_output(output)[1] == sorted(f"{line}\t0" for line in LINES)


def test_resume_does_not_start_run_in_missing_or_unrelated_folder(
    spark, text_input, output
):
    for folder in (str(output), text_input):
        assert resume(spark, text_input, folder, 0, k=2, algo="kmeans") is None
    assert not output.exists() and Folder(spark, text_input).children() == ["a"]


@pytest.mark.parametrize(
    "other", [{"k": 4}, {"algo": "kmeans"}, {"seed": 1}, {"dim": 1}]
)
def test_resume_rejects_changed_model_settings(
    spark, text_input, output, stopping, other
):
    with stopping(text_jobs, "parse_points"):
        run(spark, text_input, str(output), 3, 0, "kmeans++")
    with pytest.raises(ValueError, match=f"the run has {next(iter(other))}="):
        resume(spark, text_input, str(output), **other)


@pytest.mark.parametrize("algo", ["kmeans", "kmeans++"])
def test_resume_rejects_changed_input_before_writing(
    spark, text_input, output, tmp_path, stopping, algo
):
    with stopping(RunFolder, "save_model", 1):
        run(spark, text_input, str(output), 3, 0, algo)
    paths_before = sorted(output.rglob("*"))
    changed_inputs = {
        "longer": [*LINES, "5 5"],
        "edited": ["0 1", *LINES[1:]],
        "other_pair": [line.replace("81 0", "82 0") for line in LINES],
        "empty": [],
    }
    for name, lines in changed_inputs.items():
        with pytest.raises(
            ChangedInputError, match=f"17 good lines then, {len(lines)} now"
        ):
            resume(spark, write_lines(tmp_path / name, a=lines), str(output))
    assert sorted(output.rglob("*")) == paths_before


def test_resume_accepts_same_valid_lines_in_different_files(
    spark, slow_start, output, tmp_path
):
    dirty_path = write_lines(tmp_path / "dirty", a=["x y", *LINES])
    cleaned_path = write_lines(tmp_path / "cleaned", b=LINES[:4:-1], c=LINES[:5])
    run(
        spark,
        dirty_path,
        f"{output}-whole",
        3,
        0,
        "kmeans",
        start=slow_start,
        max_iter=2,
    )
    run(spark, dirty_path, str(output), 3, 0, "kmeans", start=slow_start, max_iter=1)
    assert resume(spark, cleaned_path, str(output), max_iter=2) == 2
    assert read_run_output(output) == read_run_output(output.with_name("out-whole"))


def test_input_can_be_corrected_before_first_model_is_saved(spark, output, tmp_path):
    dirty_path = write_lines(tmp_path / "dirty", a=["1,2", *LINES])
    with pytest.raises(ValueError, match="'1,2'"):
        run(spark, dirty_path, str(output), 1, 1000, "kmeans", strict=True)
    assert (
        resume(spark, write_lines(tmp_path / "mended", a=["1 2", *LINES]), str(output))
        == 1
    )
    assert "1 2\t0" in read_run_output(output)[1]


def test_run_without_valid_lines_can_be_resumed(spark, output, tmp_path, stopping):
    invalid_input_path = write_lines(tmp_path / "junk", a=["x y"])
    with stopping(text_jobs, "write_assignments"):
        run(spark, invalid_input_path, str(output), 2, 0, "kmeans")
    assert resume(spark, invalid_input_path, str(output)) == 0
    assert read_run_output(output) == ({("phase=lloyd", "step=0"): []}, [])


def test_strict_run_on_empty_input_can_be_resumed(spark, output, tmp_path, stopping):
    empty_input_path = write_lines(tmp_path / "empty", a=[])
    with stopping(text_jobs, "write_assignments"):
        run(spark, empty_input_path, str(output), 2, 0, "kmeans", strict=True)
    assert resume(spark, empty_input_path, str(output)) == 0
    assert read_run_output(output) == ({("phase=lloyd", "step=0"): []}, [])


def test_resume_preserves_strict_mode_unless_overridden(spark, output, tmp_path):
    args = spark, write_lines(tmp_path / "dirty", a=["x y", *LINES]), str(output)
    with pytest.raises(ValueError, match="'x y'"):
        run(*args, 1, 1000, "kmeans", strict=True)
    with pytest.raises(ValueError, match="'x y'"):
        resume(*args)
    assert resume(*args, strict=False) == 1


@pytest.mark.parametrize("phase", ["init", "lloyd"])
def test_strict_resume_reports_malformed_centroid_line(
    spark, text_input, output, caplog, phase
):
    step_dir = output / "centroids" / f"phase={phase}" / "step=1"
    write_lines(step_dir, part=["0\t0 0", "1\tbroken"], _SUCCESS=[])
    with pytest.raises(
        ValueError, match='bad centroid line in .*step=1/part: "1\tbroken"'
    ):
        resume(spark, text_input, str(output), 1000, k=2, strict=True)
    assert [path.name for path in output.iterdir()] == ["centroids"]
    assert (
        resume(spark, text_input, str(output), 1000, k=2)
        == {"init": 1, "lloyd": 2}[phase]
    )
    assert "broken" in caplog.text


@pytest.mark.parametrize(
    "job, more",
    [
        (text_jobs.extend_model, ()),
        (text_jobs.update_model, (0,)),
        (text_jobs.label_lines, ()),
    ],
)
def test_individual_stages_support_strict_mode(
    spark, text_input, slow_start, output, job, more
):
    corrupt_model_path = write_lines(
        output.with_name("broken"), part=["0\t0 0", "1\tbroken"], _SUCCESS=[]
    )
    with pytest.raises(ValueError, match='"1\tbroken"'):
        job(spark, text_input, corrupt_model_path, str(output), *more, strict=True)
    dirty_path = write_lines(output.with_name("dirty"), a=[*LINES, "1,2"])
    with pytest.raises(ValueError, match="1 bad lines, such as '1,2'"):
        job(spark, dirty_path, slow_start, str(output), *more, strict=True)


def test_resume_points_match_actual_resume_behaviour(spark, text_input, output):
    centroid_lines = ["0\t0 0", "1\t1 0"]
    for name, phase, step, lines, markers in [
        ("begun", "init", 0, ["0\t0 0"], []),
        ("capped", "lloyd", 3, [*centroid_lines, "1\t2 0"], ["_SUCCESS"]),
        ("drawing", "init", 0, ["0\t0 0"], ["_SUCCESS"]),
        ("drawing", "lloyd", 0, centroid_lines, []),
        ("fitting", "init", 7, centroid_lines, ["_SUCCESS"]),
        ("fitting", "lloyd", 1, [*centroid_lines, "2\t1"], ["_SUCCESS"]),
        ("hollow", "lloyd", 1, ["id x y"], ["_SUCCESS"]),
    ]:
        step_dir = output / name / "centroids" / f"phase={phase}" / f"step={step}"
        write_lines(step_dir, part=lines, **dict.fromkeys(markers, []))
    resume_points = sorted(
        find_resume_points(read_run_lines(spark, f"{output}/*"), max_iter=2).collect()
    )
    assert [row[1:] for row in resume_points] == [
        (None, None, "draw_start", 2, None, None, None),
        ("lloyd", 3, "label", 0, 2, 1, None),
        ("init", 0, "finish_start", 2, 1, 0, None),
        ("lloyd", 1, "iterate", 1, 2, 0, "2\t1"),
        ("lloyd", 1, "give_up", 1, 0, 0, "id x y"),
    ]
    settings = {"tol": 0, "k": 2, "algo": "kmeans++", "max_iter": 2}
    final_steps = [
        resume(spark, text_input, row.output_path, **settings) for row in resume_points
    ]
    assert final_steps == [2, 3, 2, 2, None]


def test_resume_points_include_unstarted_and_converged_runs(
    spark, text_input, output, stopping
):
    with pytest.raises(FileNotFoundError, match="no folder"):
        run_history(spark, f"{output}/early")
    with stopping(text_jobs, "parse_points"):
        run(spark, text_input, f"{output}/early", 1, 1000, "kmeans")
    assert run_history(spark, f"{output}/early").collect() == []
    with stopping(text_jobs, "write_assignments"):
        run(spark, text_input, f"{output}/late", 1, 1000, "kmeans")
    lines_df = read_run_lines(spark, f"{output}/*")
    assert sorted(row.step for row in check_folders(lines_df).collect()) == [0, 1]
    for tol, action in [(1000, "label"), (999, "iterate")]:
        resume_points = sorted(find_resume_points(lines_df, 5, tol).collect())
        assert [row[:4] for row in resume_points] == [
            (f"{output}/early", None, None, "draw_start"),
            (f"{output}/late", "lloyd", 1, action),
        ]
    assert [
        resume(spark, text_input, f"{output}/late", tol) for tol in (1000, 999)
    ] == [1, 2]
