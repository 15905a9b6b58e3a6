"""Tests for the table job CLI and the side outputs that jobs write."""

import pytest

from kentro import Model, label_points, load_model
from kentro.plans import choosing, fitting
from kentro.plans.__main__ import main, get_table_jobs
from tests.helpers import brute_force_cost, column, read_table_points


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_table_jobs())


def test_each_saved_step_loads_independently(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("kentro.plans.__main__.get_session", lambda: spark)
    result_path = str(tmp_path / "result")
    output = str(tmp_path / "run")
    main(
        [
            "centroid_history",
            awkward_tables,
            "--result",
            result_path,
            "--output",
            output,
        ]
    )
    rows = spark.read.parquet(result_path).collect()
    for step in {row.step for row in rows}:
        expected = Model(
            (row.cluster_id, (row.x, row.y)) for row in rows if row.step == step
        )
        assert (
            load_model(spark, f"{output}/centroids/phase=lloyd/step={step}") == expected
        )


def test_saved_model_reproduces_saved_labels(spark, awkward_tables, tmp_path):
    fitting.label_points(spark, awkward_tables, str(tmp_path))
    labelled = spark.read.parquet(str(tmp_path / "points"))
    relabelled = label_points(labelled, load_model(spark, str(tmp_path / "model")))
    assert column(relabelled, "cluster_id") == column(labelled, "cluster_id")


def test_best_model_is_saved_for_each_k(spark, awkward_tables, tmp_path):
    rows = (
        choosing.multi_start_fit(spark, awkward_tables, str(tmp_path))
        .filter("best")
        .collect()
    )
    assert sorted(row.start_name for row in rows) == ["again", "ladder"]
    for row in rows:
        model = load_model(spark, f"{tmp_path}/k={row.k}")
        assert brute_force_cost(
            read_table_points(awkward_tables)[1], model.centers
        ) == pytest.approx(row.cost)
