"""Tests for the text file formats. All lines, including corrupt ones, are synthetic."""

from math import inf

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from kentro import (
    Model,
    init_random,
    label_points,
    load_model,
    read_assignments,
    read_centroids,
    read_points,
    vector_axes,
    write_assignments,
    write_centroids,
)
from kentro.frames import create_local_dataframe
from kentro.functions.numbers import format_number, parse_number, to_number
from kentro.plans import loading
from kentro.sources.tables import SCHEMAS
from kentro.sources.text import parse_points, read_model_folders, write_model_folders
from tests.helpers import (
    column,
    read_part_lines,
    settings,
    read_table_rows,
    write_lines,
)

VALID_NUMBERS = {
    "7": 7,
    "7.": 7,
    ".5": 0.5,
    "+1e3": 1000,
    "-2.5E-4": -0.00025,
    "1.5d": 1.5,
    "0.1f": 0.1,
    "0x1.8p3": 12,
    "-0X.8P-1D": -0.25,
    "\t3\x00": 3,
    "1e999": inf,
    "-0x1p9999": -inf,
    "-Infinity": -inf,
}
INVALID_NUMBERS = ["", "1\x85", *". nan inf infinity NaNd 0x1A 1_000 1,5 1e １".split()]


def test_spark_and_python_number_parsers_match(spark):
    input_df = create_local_dataframe(
        spark, enumerate([*VALID_NUMBERS, *INVALID_NUMBERS]), "i int, text string"
    )
    parsed = column(input_df.withColumn("value", to_number(col("text"))), "value", "i")
    assert parsed == [*VALID_NUMBERS.values(), *[None] * len(INVALID_NUMBERS)]
    assert {text: parse_number(text) for text in VALID_NUMBERS} == VALID_NUMBERS
    for text in INVALID_NUMBERS:
        with pytest.raises(ValueError):
            parse_number(text)


def test_number_formatting():
    values = [0.0, -0.0, -61.0, 0.001, 9999999.5, 1e7, -2.5e-4, 2e23, 123456789.0]
    expected = "0.0 -0.0 -61.0 0.001 9999999.5 1.0E7 -2.5E-4 2.0E23 1.23456789E8"
    assert " ".join(map(format_number, values)) == expected


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_number_round_trip_is_lossless(value):
    assert parse_number(format_number(value)).hex() == value.hex()


def test_parse_points_returns_coordinates_status_and_trailing_text(spark):
    expected = {
        "1 2": ([1, 2], "good", None),
        "1 2 ": ([1, 2], "good", ""),
        "1.5d 0x1p3  a\tb ": ([1.5, 8], "good", " a\tb "),
        "1e100 0": ([1e100, 0], "out_of_range", None),
        **dict.fromkeys(["", "1", "1,2", "x y", "1\t2"], (None, "malformed", None)),
        **dict.fromkeys([" 1 2", "1  2"], (None, "malformed", "2")),
    }
    parsed = parse_points(
        create_local_dataframe(spark, zip(expected), "line string")
    ).collect()
    assert {row.line: row[1:] for row in parsed} == expected


def test_strict_read_keeps_duplicates_and_raises_on_bad_line(spark, tmp_path):
    path = write_lines(tmp_path, a=["1 2 3 tag", "1 2 3 tag"], b=["4 5 6"])
    points = read_points(spark, path, dim=3).collect()
    expected = [
        ([1, 2, 3], "1 2 3 tag"),
        ([1, 2, 3], "1 2 3 tag"),
        ([4, 5, 6], "4 5 6"),
    ]
    assert sorted(row[1:] for row in points) == expected
    assert len({row.point_id for row in points}) == 3
    write_lines(tmp_path, c=["7 8"])
    with pytest.raises(PySparkException, match='"7 8"'):
        read_points(spark, path, dim=3).count()


def test_random_init_is_independent_of_input_splits(spark, tmp_path):
    path = write_lines(tmp_path / "in", a=[f"{i % 700} {i % 3}" for i in range(3000)])
    models = []
    for split_bytes in ("1m", "2k"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            models.append(
                init_random(
                    read_points(spark, path), 9, axes=vector_axes("features", 2)
                )
            )
    assert models[0] == models[1]


def test_bad_model_lines_are_logged_or_raise_in_strict_mode(spark, tmp_path, caplog):
    lines = ["0\t1 1", "id x y", "1\tNaN 0", "00\t2 2"]
    path = write_lines(tmp_path / "m", part=lines, _SUCCESS=[])
    assert load_model(spark, path) == {0: (2, 2)}
    assert '"id x y" (2 in all)' in caplog.text
    with pytest.raises(ValueError, match="id x y"):
        load_model(spark, path, strict=True)


def test_known_cluster_sizes_give_balanced_sorted_files_without_sampling(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kentro.sources.text._MOST_FILE_LINES", 100)
    labelled = spark.range(1000).selectExpr(
        "id", "string(id)", "CASE id % 10 WHEN 0 THEN 12 WHEN 1 THEN -1 ELSE 3 END"
    )
    labelled = labelled.toDF("point_id", "raw", "cluster_id")
    write_assignments(labelled, str(tmp_path / "out"), sizes={12: 100, -1: 100, 3: 800})
    labels = [int(line.split("\t")[1]) for line in read_part_lines(tmp_path / "out")]
    assert labels == [-1] * 100 + [3] * 800 + [12] * 100
    assert (
        max(
            len(part.read_text().split("\n"))
            for part in (tmp_path / "out").glob("part*")
        )
        < 140
    )


def test_model_save_and_load_round_trip(spark, tmp_path):
    model = Model({10: (1 / 3, -2e23), 2: (1, 1e7)})
    path = str(tmp_path / "model")
    write_centroids(spark, model, path)
    assert read_part_lines(tmp_path / "model") == [
        "2\t1.0 1.0E7",
        "10\t0.3333333333333333 -2.0E23",
    ]
    assert load_model(spark, path) == model
    with pytest.raises(FileExistsError):
        write_centroids(spark, model, path)


def test_multi_file_model_keeps_last_line_per_cluster_id(spark, tmp_path):
    path = write_lines(
        tmp_path, part0=["0\t9 9", "1\t8 8", "1\t1 1"], part1=["0\t0 0 " + "x" * 99]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8"}):
        assert sorted(read_centroids(spark, path).collect()) == [
            (0, [0, 0]),
            (1, [1, 1]),
        ]
    with pytest.raises(PySparkException, match="is repeated"):
        read_centroids(spark, path, unique_ids=True).collect()
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_model(spark, path)


@pytest.mark.parametrize(
    "load",
    [
        load_model,
        lambda *args, **kwargs: Model(read_centroids(*args, **kwargs).collect()),
    ],
)
def test_both_model_loaders_apply_same_validation(spark, tmp_path, load):
    duplicates_path = write_lines(
        tmp_path / "a", part=["1\t5 5", "0\t0 0", "01\t1 1"], _SUCCESS=[]
    )
    malformed_path = write_lines(
        tmp_path / "b", part=["0\t0 0", "1\tbroken"], _SUCCESS=[]
    )
    assert load(spark, duplicates_path, strict=True) == {0: (0, 0), 1: (1, 1)}
    assert load(spark, malformed_path, unique_ids=True) == {0: (0, 0)}
    with pytest.raises(
        (ValueError, PySparkException), match="cluster id 1 is repeated"
    ):
        load(spark, duplicates_path, unique_ids=True)
    with pytest.raises((ValueError, PySparkException), match='"1\tbroken"'):
        load(spark, malformed_path, strict=True)


def test_assignments_are_written_in_cluster_id_order(spark, tmp_path):
    lines = ["9 9 a\tb ", "NaN 0", "+0.50 0", *[f"9 9 {i}" for i in range(200)]]
    points = read_points(spark, write_lines(tmp_path / "in", a=lines))
    labelled = label_points(
        points, Model({2: (0, 0), 10: (9, 9)}), vector_axes("features", 2)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_assignments(labelled, str(tmp_path / "out"))
    first, second, *rest = read_part_lines(tmp_path / "out")
    assert [first, second] == ["NaN 0\t-1", "+0.50 0\t2"]
    assert "9 9 a\tb \t10" in rest and all(line.endswith("\t10") for line in rest)
    assert len(list((tmp_path / "out").glob("part*"))) > 3
    assert column(
        read_assignments(spark, str(tmp_path / "out")), "line", "line"
    ) == sorted(lines)
    with pytest.raises(FileExistsError):
        write_assignments(labelled, str(tmp_path / "out"))


def test_write_centroids_partitions_by_model(spark, awkward_tables, tmp_path):
    output = tmp_path / "models"
    written_rows = loading.write_centroids(spark, awkward_tables, str(output)).collect()
    assert sorted(written_rows) == sorted(
        (name, i, f"{i}\t{format_number(x)} {format_number(y)}")
        for name, i, x, y in map(
            dict.values, read_table_rows(awkward_tables, "model_centroids")
        )
    )
    ids = [int(line.split("\t")[0]) for line in read_part_lines(output / "model=fine")]
    assert ids == list(range(169))
    assert load_model(spark, str(output / "model=coarse"))[9] == (-1000, -1000)
    with pytest.raises(FileExistsError):
        loading.write_centroids(spark, awkward_tables, str(output))


def test_loading_reports_rejected_lines_and_incomplete_folders(
    spark, awkward_tables, tmp_path
):
    loading.read_points(spark, awkward_tables, str(tmp_path))
    loading.read_centroids(spark, awkward_tables, str(tmp_path))
    lines, bad_lines, incomplete_folders = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("lines", "bad_lines", "unfinished_folders")
    )
    input_lines = [
        row["line"] for row in read_table_rows(awkward_tables, "point_lines")
    ]
    assert sorted(row.line for row in lines) == sorted(input_lines)
    rejected = [row for row in lines if row.x is None]
    assert {row.status for row in rejected if row.file_name} == {
        "malformed",
        "out_of_range",
    }
    assert spark.read.parquet(f"{tmp_path}/lines/status=good").count() == len(
        lines
    ) - len(rejected)
    assert {"2 1 1", "2\tNaN 1", "3\t8."} < {row.line for row in bad_lines}
    assert sorted(row[:3] for row in incomplete_folders) == [
        ("out/early", "lloyd", 0),
        ("out/harbor", "lloyd", 4),
    ]


def test_empty_model_set_round_trip(spark, tmp_path):
    write_model_folders(
        create_local_dataframe(spark, [], SCHEMAS["set_centroids"]),
        f"{tmp_path}/m",
        "set_id",
    )
    assert read_model_folders(spark, f"{tmp_path}/m", "set_id").isEmpty()
