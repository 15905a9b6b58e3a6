"""Tests for interrupting and resuming table runs. All points and corrupt files are synthetic."""

import math

import pytest

from kentro import (
    Model,
    fit_lloyd,
    fit_table,
    kmeans,
    kmeanspp,
    resume,
    run_history,
    run_table,
    vector_axes,
)
from kentro.frames import create_local_dataframe
from kentro.operators import averaging
from kentro.plans import fitting, fitting_sql, table_runs
from kentro.plans.runs import ChangedInputError
from kentro.sources.folders import Folder
from kentro.sources.run_folder import RunFolder
from tests.compare import assert_same_rows, connect_duckdb
from tests.helpers import write_lines

SCHEMA = "point_id long, x double, y double, tag string"
# Integer coordinates keep sums independent of row order. Some coordinates are duplicated.
ROWS = [(i, x * x, x % 3, f"t{i}") for i, x in enumerate([*range(14), 2, 2, 9])]
# Fitting from this model takes more than three iterations and drops the last centroid.
SLOW_CONVERGING_MODEL = Model({0: (0, 0), 1: (1, 0), 4: (2, 0), 7: (-900, 0)})


@pytest.fixture
def points(spark):
    return create_local_dataframe(spark, ROWS, SCHEMA)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def get_fit_history(fit) -> tuple:
    return fit.seeding, fit.start, [step.rows() for step in fit.steps]


def files(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.mark.parametrize(
    "algo, in_memory, more",
    [("kmeans", kmeans, {}), ("KMeans++", kmeanspp, {"power": 2})],
)
def test_run_interrupted_at_every_save_matches_in_memory_run(
    points, output, stopping, algo, in_memory, more
):
    def run_job():
        return run_table(points, str(output), 3, 0, algo, seed=7, max_iter=2, **more)

    expected = in_memory(points, 3, 0, seed=7, max_iter=2, **more)
    n_later_saves = len(expected.fit.seeding[:-1]) + expected.fit.n_iter
    failure_points = [(Folder, "move_to"), (Folder, "mark_finished")]
    failure_points += [(Folder, "mark_finished", 1)] * n_later_saves
    for failure_point in [*failure_points, (table_runs, "assign_nearest")]:
        with stopping(*failure_point):
            run_job()
    fit, labelled = run_job()
    assert get_fit_history(fit) == get_fit_history(expected.fit)
    assert sorted(labelled.collect()) == sorted(expected.labelled.collect())

    mtimes_before = files(output)
    assert (
        get_fit_history(run_job().fit) == get_fit_history(fit)
        and files(output) == mtimes_before
    )


def test_completed_iterations_are_not_recomputed(spark, points, output, monkeypatch):
    expected = fit_lloyd(points, SLOW_CONVERGING_MODEL, 0)
    scans = []
    average_fn = averaging.average_clusters

    def average_spy(*args):
        scans.append(args)
        return average_fn(*args)

    monkeypatch.setattr(averaging, "average_clusters", average_spy)
    stop_criteria = [(1000, None), (0, 3), (0, 2), (1000, None), (0, None), (0, None)]
    fits = [
        fit_table(points, str(output), SLOW_CONVERGING_MODEL, *args)
        for args in stop_criteria
    ]
    assert [fit.n_iter for fit in fits] == [
        1,
        3,
        3,
        3,
        expected.n_iter,
        expected.n_iter,
    ]
    assert (
        get_fit_history(fits[-1]) == get_fit_history(expected)
        and len(scans) == expected.n_iter > 3
    )
    final_step = run_history(spark, str(output)).filter(f"step = {expected.n_iter}")
    assert Model.from_frame(final_step) == expected.model


def test_additional_iterations_recompute_labels(points, output):
    run_table(points, str(output), 3, 0, "kmeans", max_iter=1)
    labelled = run_table(points, str(output), 3, 0, "kmeans").labelled
    assert sorted(labelled.collect()) == sorted(kmeans(points, 3, 0).labelled.collect())
    assert len(list(output.glob("abandoned/assignments-*"))) == 1


def test_resume_rejects_changed_settings_or_points(spark, points, output, stopping):
    params = {"k": 3, "tol": 0, "algo": "kmeans++", "max_iter": 1}
    with stopping(RunFolder, "save_model", 1):
        run_table(points, str(output), **params)
    mtimes_before = files(output)
    for override in [
        {"k": 4},
        {"algo": "kmeans"},
        {"seed": 1},
        {"power": 2},
        {"axes": ["x"]},
    ]:
        with pytest.raises(ValueError, match="the run has"):
            run_table(points, str(output), **params | override)
    with pytest.raises(ValueError, match="the run has k=3"):
        fit_table(points, str(output), SLOW_CONVERGING_MODEL, 0)
    with pytest.raises(ValueError, match="the run has source=table"):
        resume(spark, write_lines(output.with_name("in"), a=["1 2"]), str(output))
    for rows in [ROWS[1:], [(0, 0, 1, "t0"), *ROWS[1:]], [(99, 0, 0, "t0"), *ROWS[1:]]]:
        with pytest.raises(ChangedInputError):
            run_table(
                create_local_dataframe(spark, rows, SCHEMA), str(output), **params
            )
    assert files(output) == mtimes_before

    invalid_rows = [(50, None, 1, None), (51, math.nan, 1, "")]
    reordered = create_local_dataframe(
        spark, [*invalid_rows, *ROWS[::-1]], SCHEMA
    ).repartition(3)
    fit, labelled = run_table(reordered, str(output), **params)
    assert get_fit_history(fit) == get_fit_history(
        kmeanspp(points, 3, 0, max_iter=1).fit
    )
    assert sorted(
        row.point_id for row in labelled.filter("cluster_id = -1").collect()
    ) == [50, 51]


def test_fit_rejects_changed_initial_model_or_unrelated_output(
    points, output, tmp_path
):
    fit_table(points, str(output), SLOW_CONVERGING_MODEL, 1000)
    with pytest.raises(ValueError, match="another start"):
        fit_table(points, str(output), SLOW_CONVERGING_MODEL.first(2), 1000)
    existing_dir = write_lines(tmp_path / "taken", a=["1 2"])
    mtimes_before = files(tmp_path)
    for path in (existing_dir, f"{existing_dir}/a"):
        with pytest.raises(FileExistsError):
            fit_table(points, path, SLOW_CONVERGING_MODEL, 1000)
    assert files(tmp_path) == mtimes_before


def test_corrupt_initial_model_error_includes_bad_line(points, output, stopping):
    with stopping(RunFolder, "save_model", 1):
        run_table(points, str(output), 3, 0, "kmeans")
    (output / "centroids/phase=lloyd/step=0/more").write_text("9\tbroken\n")
    with pytest.raises(ValueError, match='"9\tbroken"'):
        run_table(points, str(output), 3, 0, "kmeans")


@pytest.mark.parametrize("algo", ["kmeans", "kmeans++"])
@pytest.mark.parametrize("rows", [[], [(1, None, 0, "a")]])
def test_table_without_valid_points_produces_empty_model(spark, output, algo, rows):
    for _ in range(2):
        fit, labelled = run_table(
            create_local_dataframe(spark, rows, SCHEMA), str(output), 2, 0, algo
        )
        assert not fit.model and labelled.collect() == [
            (*row, -1, None) for row in rows
        ]
    assert not (output / "abandoned").exists()


def test_resume_with_high_dimensional_vectors_and_custom_key(spark, output):
    rows = [(i, [x, y] * 40) for i, x, y, _ in ROWS]
    vectors = create_local_dataframe(spark, rows, "id long, features array<double>")
    options = {"axes": vector_axes("features", 80), "key": "id"}
    for max_iter in (1, 2):
        fit, _ = run_table(
            vectors, str(output), 2, 0, "kmeans++", max_iter=max_iter, **options
        )
    assert get_fit_history(fit) == get_fit_history(
        kmeanspp(vectors, 2, 0, max_iter=2, **options).fit
    )


def test_history_resumed_after_max_iter_matches_reference_sql(spark, data_dir, output):
    fitting.centroid_history(spark, data_dir, str(output), max_iter=2)
    actual = fitting.centroid_history(spark, data_dir, str(output))
    expected = connect_duckdb(data_dir).sql(fitting_sql.CENTROID_HISTORY)
    assert_same_rows(actual.toArrow(), expected.to_arrow_table())


def test_stored_run_labels_match_in_memory_run(spark, awkward_tables):
    expected = fitting.kmeanspp(spark, awkward_tables)
    stored_df = fitting.kmeanspp_table_run(spark, awkward_tables)
    valid_df = stored_df.join(expected, "point_id", "left_semi").select(
        expected.columns
    )
    assert_same_rows(valid_df.toArrow(), expected.toArrow())
    assert (
        stored_df.count()
        == spark.read.parquet(f"{awkward_tables}/points.parquet").count()
    )
