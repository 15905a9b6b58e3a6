"""Tests for jobs that read and write text files. All lines, including corrupt ones, are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from kentro import Model, load_model, resume, run, run_history, write_centroids
from kentro.__main__ import main
from kentro.frames import create_local_dataframe
from kentro.operators.saved_runs import saved_models
from kentro.plans.requests import FailedRunsError, validate_requests, run_requests
from kentro.plans.text_jobs import draw_start, extend_model, label_lines, update_model
from kentro.sources.line_tables import read_run_lines
from kentro.sources.run_folder import LLOYD, RunFolder
from kentro.sources.tables import SCHEMAS
from tests.helpers import (
    SQUARES,
    assert_same_model,
    brute_force_lloyd,
    brute_force_nearest,
    column,
    read_part_lines,
    write_lines,
)

GOOD_LINES = [f"{x} {y}" for x, y in SQUARES] + ["0 0", "0.0 0e0 note"]
LOCATIONS = np.array([*SQUARES, (0, 0), (0, 0)], float)
BAD_LINES = ["x y", "NaN 1"]


@pytest.fixture
def text_input(tmp_path):
    return write_lines(tmp_path / "in", a=GOOD_LINES[:5], b=BAD_LINES + GOOD_LINES[5:])


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def saved_model(spark, tmp_path):
    write_centroids(
        spark, Model({0: (0, 0), 3: (2, 2), 5: (99, 99)}), str(tmp_path / "old")
    )
    return str(tmp_path / "old")


@pytest.mark.parametrize("algo", ["kmeans", "KMeans++"])
def test_run_saves_every_step_and_labels_valid_lines(spark, text_input, output, algo):
    report = run(spark, text_input, str(output), 3, 0, algo)
    expected = brute_force_lloyd(LOCATIONS, report.fit.start, 0)
    assert_same_model(report.fit.model, expected.model)
    assert (report.fit.n_iter, report.n_lines, report.n_rejected) == (
        expected.n_iter,
        10,
        2,
    )

    labels, _ = brute_force_nearest(LOCATIONS, expected.model)
    output_lines = read_part_lines(output / "assignments")
    assert sorted(output_lines) == sorted(
        f"{line}\t{i}" for line, i in zip(GOOD_LINES, labels)
    )
    assert [int(line.split("\t")[1]) for line in output_lines] == sorted(labels)
    quarantined = spark.read.parquet(str(output / "quarantine"))
    assert column(quarantined, "status", "line") == ["out_of_range", "malformed"]

    folder = RunFolder(spark, str(output))
    assert folder.finished_steps("init") == ([] if algo == "kmeans" else [0, 1])
    init_models = [
        folder.load_model("init", step) for step in folder.finished_steps("init")
    ]
    assert list(report.fit.seeding) == init_models
    assert folder.finished_steps(LLOYD) == list(range(expected.n_iter + 1))
    history = saved_models(read_run_lines(spark, str(output)))
    final_step = history.filter(f"phase = 'lloyd' AND step = {expected.n_iter}")
    assert Model.from_frame(final_step) == report.fit.model


def test_run_warm_starts_from_saved_model(spark, text_input, saved_model, output):
    report = run(spark, text_input, str(output), 3, 0, "kmeans", start=saved_model)
    assert report.fit.start == load_model(spark, saved_model)
    assert report.sizes == {0: 6, 3: 4}


def test_run_supports_three_dimensions(spark, output, tmp_path):
    path = write_lines(tmp_path / "in", a=["0 0 0", "0 0 2 note", "0 0 900", "0 0"])
    report = run(spark, path, str(output), 2, 0, "kmeans++", dim=3)
    assert (sorted(report.fit.model.values()), report.n_rejected) == (
        [(0, 0, 1), (0, 0, 900)],
        1,
    )


def test_rejected_run_writes_no_output(spark, text_input, output, tmp_path):
    with pytest.raises(ValueError, match="algo"):
        run(spark, text_input, str(output), 2, 0, "other")
    with pytest.raises(AnalysisException):
        run(spark, str(tmp_path / "nowhere"), str(output), 2, 0, "kmeans")
    assert not output.exists()
    output.mkdir()
    with pytest.raises(FileExistsError):
        run(spark, text_input, str(output), 2, 0, "kmeans")
    assert not list(output.iterdir())


def test_strict_run_fails_on_bad_lines(spark, text_input, output):
    with pytest.raises(ValueError, match="2 bad lines"):
        run(spark, text_input, str(output), 2, 0, "kmeans", strict=True)


def test_resume_recovers_from_failure_and_is_idempotent(
    spark, text_input, output, monkeypatch
):
    lloyd_dir = output / "centroids" / "phase=lloyd"
    write_lines(lloyd_dir / "step=3", part=["0\t0 0", "1\t2 2"], _SUCCESS=[])
    write_lines(lloyd_dir / "step=4", part=["0\t50 50", "7\t1"])
    expected = brute_force_lloyd(LOCATIONS, Model({0: (0, 0), 1: (2, 2)}), 0)

    def fail_write(*args, **kwargs):
        raise OSError("stopped")

    assert resume(spark, text_input, str(output), 0, max_iter=4) == 4
    with monkeypatch.context() as patched:
        patched.setattr("kentro.plans.text_jobs.write_assignments", fail_write)
        with pytest.raises(OSError, match="stopped"):
            resume(spark, text_input, str(output), 0)
    for _ in range(2):
        assert resume(spark, text_input, str(output), 0) == 3 + expected.n_iter
        assert [line[-1] for line in read_part_lines(output / "assignments")] == list(
            "0000001111"
        )
    assert_same_model(
        load_model(spark, f"{lloyd_dir}/step={3 + expected.n_iter}"), expected.model
    )
    assert read_part_lines(lloyd_dir / "step=3") == ["0\t0 0", "1\t2 2"]
    [archived_dir] = (output / "abandoned").glob("step-4-*")
    assert read_part_lines(archived_dir) == ["0\t50 50", "7\t1"]


def test_run_interrupted_during_init_matches_uninterrupted_run(
    spark, text_input, output, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "whole"
    save_model = RunFolder.save_model
    run(spark, text_input, str(baseline_dir), 4, 0.01, "kmeans++", seed=7)

    def fail_on_third_init_step(self, phase, step, *args):
        if (phase, step) == ("init", 2):
            raise OSError("stopped")
        save_model(self, phase, step, *args)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(RunFolder, "save_model", fail_on_third_init_step)
        run(spark, text_input, str(output), 4, 0.01, "kmeans++", seed=7)
    assert resume(spark, text_input, str(output), 0.01, k=4, seed=7)
    assert sorted(read_part_lines(output / "assignments")) == sorted(
        read_part_lines(baseline_dir / "assignments")
    )
    history = sorted(run_history(spark, str(output)).collect())
    assert history == sorted(run_history(spark, str(baseline_dir)).collect())
    assert [row.step for row in history if row.phase == "init"] == [0, 1, 1, 2, 2, 2]
    assert sum(row.n_points for row in history if row[:2] == ("lloyd", 1)) == len(
        GOOD_LINES
    )


def test_sampled_line_with_tabs_loads_as_centroid(spark, output, tmp_path):
    path = write_lines(tmp_path / "in", a=["\t1\t 2\t note\tend"])
    assert (
        draw_start(spark, path, str(output), k=1).first().line == "\t1\t 2\t note\tend"
    )
    assert read_part_lines(output / "model") == ["0\t1 2 note\tend"]
    assert load_model(spark, str(output / "model"), strict=True) == {0: (1, 2)}


def test_resume_returns_none_without_completed_step(spark, text_input, output):
    write_lines(output / "centroids" / "phase=lloyd" / "step=0", part=["0\t0 0"])
    assert resume(spark, text_input, str(output), 0) is None


def test_sampled_lines_are_independent_of_file_layout(
    spark, text_input, output, tmp_path
):
    sample = draw_start(spark, text_input, str(output), k=4).collect()
    assert read_part_lines(output / "model") == [
        f"{row.cluster_id}\t{row.line}" for row in sample
    ]
    assert all(
        row.center == LOCATIONS[GOOD_LINES.index(row.line)].tolist() for row in sample
    )
    reordered_path = write_lines(tmp_path / "other", z=GOOD_LINES[::-1])
    assert (
        draw_start(spark, reordered_path, str(tmp_path / "again"), k=4).collect()
        == sample
    )


def test_duplicate_lines_are_bucketed_independently(spark, output, tmp_path):
    path = write_lines(
        tmp_path / "in", a=["0 0"] * 3000 + [f"{i} 1" for i in range(1000)]
    )
    sample = [row.line for row in draw_start(spark, path, str(output), k=200).collect()]
    assert len(sample) == 200
    assert sample.count("0 0") == pytest.approx(150, abs=22)


def test_extend_model_adds_one_centroid(spark, text_input, saved_model, output):
    *existing_rows, new_row = extend_model(
        spark, text_input, saved_model, str(output)
    ).collect()
    base_model = load_model(spark, saved_model)
    assert Model(row[:2] for row in existing_rows if not row.is_new) == base_model
    assert (new_row.cluster_id, new_row.is_new) == (6, True)
    assert tuple(new_row.center) in set(SQUARES) - set(base_model.values())
    assert new_row.total_weight == pytest.approx(
        brute_force_nearest(LOCATIONS, base_model)[1].sum()
    )
    assert load_model(spark, str(output / "model")) == {
        **base_model,
        6: tuple(new_row.center),
    }


def test_update_model_recomputes_centroids(spark, text_input, saved_model, output):
    step = update_model(spark, text_input, saved_model, str(output), tol=1)
    assert read_part_lines(output / "model") == ["0\t0.4 0.4", "3\t9.2 9.2"]
    assert step.n_moved == 1


def test_label_lines_keeps_out_of_range_lines(spark, text_input, saved_model, output):
    label_lines(spark, text_input, saved_model, str(output))
    output_lines = read_part_lines(output / "assignments")
    assert (output_lines[0], len(output_lines)) == ("NaN 1\t-1", 11)


def test_requests_are_validated_in_order_and_only_valid_ones_run(
    spark, text_input, tmp_path
):
    write_lines(tmp_path / "junk", a=BAD_LINES)
    cases = [
        (("in", "a", " 2", "0", "kmeans"), "bad_k"),
        (("in", "a", "2147483648", "0", "kmeans"), "bad_k"),
        ((None, None, None, None, None), "bad_k"),
        (("in", "a", "2", "NaN", "kmeans"), "bad_tol"),
        (("in", "a", "2", "-1", "kmeans"), "bad_tol"),
        (("in", "a", "2", "0", "kmeans "), "bad_algo"),
        (("in", "", "2", "0", "kmeans"), "bad_output"),
        (("in", "taken", "2", "0", "kmeans"), "bad_output"),
        (("IN", "a", "2", "0", "kmeans"), "no_input"),
        (("in", "a", "+1", "1e-2d", "KMEANS++"), "ok"),
        (("IN", "a", "2", "0", "kmeans"), "bad_output"),
        (("junk", "b", "2", "0", "kmeans"), "ok"),
    ]
    rows = [(i, *args) for i, (args, _) in enumerate(cases)]
    validated_df = validate_requests(
        create_local_dataframe(spark, rows, SCHEMAS["run_requests"]),
        create_local_dataframe(
            spark, [("in",), ("in",), ("junk",)], "input_path string"
        ),
        create_local_dataframe(spark, [("taken",)], "output_path string"),
    )
    path_resolvers = (
        lambda path: f"{tmp_path}/{path}",
        lambda path: f"{tmp_path}/out/{path}",
    )
    report = sorted(run_requests(validated_df, *path_resolvers).collect())
    assert [row.status for row in report] == [status for _, status in cases]
    assert [row[2:] for row in report if row.status == "ok"] == [
        (10, 2, 1, 2),
        (0, 2, 0, 0),
    ]
    assert {row[2:] for row in report if row.status != "ok"} == {(None,) * 4}
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == ["a", "b"]


def test_full_report_is_written_when_request_fails(spark, text_input, tmp_path):
    (tmp_path / "there").mkdir()
    paths = [(f"{tmp_path}/gone", "a"), (text_input, "there"), (text_input, "b")]
    rows = [(i, *pair, "1", "9", "kmeans") for i, pair in enumerate(paths)]
    requests = create_local_dataframe(spark, rows, SCHEMAS["run_requests"])
    validated_df = validate_requests(requests, requests, requests.limit(0))
    with pytest.raises(FailedRunsError, match="run 0 failed"):
        run_requests(
            validated_df, str, f"{tmp_path}/{{}}".format, log_path=f"{tmp_path}/log"
        )
    report = sorted(spark.read.parquet(f"{tmp_path}/log/report").collect())
    assert [row.status for row in report] == ["failed", "bad_output", "ok"]
    assert [row.n_lines for row in report] == [None, None, 10]


def test_cli_runs_resumes_and_rejects_overwrite(
    spark, text_input, output, capsys, monkeypatch
):
    monkeypatch.setattr("kentro.__main__.get_session", lambda: spark)
    arguments = [text_input, str(output), "1", "0.5", "KMeans"]
    assert main(arguments) == 0
    assert "10 lines in 1 clusters" in capsys.readouterr().out
    assert main([*arguments, "--resume"]) == 0
    assert main(arguments) == 1
    assert "already exists" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", ["0 1 kmeans", "2 NaN kmeans", "2 1 other", "1_0 1 kmeans"]
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["in", "out", *arguments.split()])
