"""Test data builders and brute-force reference implementations for verifying the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kentro.frames import create_local_dataframe
from kentro.model import Model

SQUARES = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]


def make_points_df(spark: SparkSession, locations: Sequence) -> DataFrame:
    """Create a `point_id, x, y` DataFrame with sequential ids starting at 0."""
    rows = [(i, *location) for i, location in enumerate(locations)]
    return create_local_dataframe(spark, rows, "point_id bigint, x double, y double")


def make_vectors_df(spark: SparkSession, locations: Sequence) -> DataFrame:
    """Create a `point_id, features` DataFrame with sequential ids starting at 0."""
    return create_local_dataframe(
        spark, enumerate(locations), "point_id bigint, features array<double>"
    )


def make_blobs(
    centers: Sequence, size: int, spread: float = 1.0, seed: int = 0
) -> np.ndarray:
    """Generate `size` normally distributed points around each centre."""
    means = np.repeat(np.array(centers, float), size, axis=0)
    return means + np.random.default_rng(seed).normal(0, spread, means.shape)


def column(df: DataFrame, name: str, order_by: str = "point_id") -> list:
    return [
        row[1]
        for row in sorted(df.select(order_by, name).collect(), key=lambda row: row[0])
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_output_rows(df: DataFrame, node_text: str = "") -> int:
    """Return the largest `numOutputRows` among plan nodes whose description contains `node_text`.

    The DataFrame must already have been collected.
    """
    max_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("numOutputRows") and node_text in node.simpleString(
            100
        ):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Call `run_case` with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently speeds up the
    suite considerably. Returns futures keyed by test name.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            test.name: pool.submit(run_case, **test.callspec.params) for test in tests
        }


def spy_on(monkeypatch: pytest.MonkeyPatch, module: object, name: str) -> list[tuple]:
    """Patch a module's function and return a list that records `(args, result)` for each call."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append((args, original(*args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(module, name, spy)
    return calls


def write_lines(folder: Path, **files: Sequence[str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of a folder's part files, in file name order."""
    return [
        line
        for part in sorted(folder.glob("part*"))
        for line in part.read_text().splitlines()
    ]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_valid_location(location: Sequence | None, dim: int) -> bool:
    has_expected_dim = location is not None and len(location) == dim
    return has_expected_dim and all(
        value is not None and abs(value) < 1e100 for value in location
    )


def read_table_points(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and locations of the valid points."""
    rows = [
        row
        for row in read_table_rows(data_dir, "points")
        if is_valid_location((row["x"], row["y"]), 2)
    ]
    return np.array([r["point_id"] for r in rows]), np.array(
        [(r["x"], r["y"]) for r in rows]
    )


def read_table_model(data_dir: str, table: str, name: str) -> Model:
    rows = [
        row
        for row in read_table_rows(data_dir, table)
        if next(iter(row.values())) == name
    ]
    return Model(
        (row["cluster_id"], row.get("center") or (row["x"], row["y"])) for row in rows
    )


def pairwise_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    offsets = np.asarray(points, float)[:, None] - np.asarray(centers, float)
    return np.sqrt(sum(offsets[:, :, axis] ** 2 for axis in range(offsets.shape[2])))


def brute_force_nearest(
    points: np.ndarray, model: Model
) -> tuple[np.ndarray, np.ndarray]:
    distances = pairwise_distances(points, model.centers)
    return np.array(list(model))[distances.argmin(axis=1)], distances.min(axis=1)


def brute_force_cost(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1
) -> float:
    return float((weights * pairwise_distances(points, centers).min(axis=1) ** 2).sum())


class BruteForceFit(NamedTuple):
    model: Model
    last_labels: np.ndarray
    n_iter: int


def brute_force_lloyd(
    points: np.ndarray, model: Model, tol: float, max_iter: int = 10_000
) -> BruteForceFit:
    for n_iter in range(1, max_iter + 1):
        labels, _ = brute_force_nearest(points, model)
        previous_model, model = model, Model(
            (i, points[labels == i].mean(axis=0)) for i in set(labels)
        )
        if all(
            np.linalg.norm(np.subtract(model[i], previous_model[i])) <= tol
            for i in model
        ):
            break
    return BruteForceFit(model, labels, n_iter)


def assert_same_model(actual: Model, expected: Model | dict) -> None:
    expected = Model(expected)
    assert list(actual) == list(expected)
    np.testing.assert_allclose(actual.centers, expected.centers, rtol=1e-10, atol=1e-12)
