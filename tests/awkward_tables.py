"""Small synthetic versions of every table, deliberately including many corrupt rows."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kentro.sources.tables import SCHEMAS

_SCHEMAS = SCHEMAS | {
    "embeddings": "vec_id bigint, embedding array<float>",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp",
}
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

_INVALID_LOCATIONS = [
    (None, None),
    (None, 1),
    (nan, 1),
    (2, -inf),
    (1e200, 0),
    (1e100, 0),
]
_VALID_LOCATIONS = [
    *[
        (0, 0),
        (-0.0, 0),
        (0, 0),
        (4, 0),
        (4, 3),
        (1, 0),
        (0, 1),
        (-1, 0),
        (0, -1),
        (0.5, 0.25),
    ],
    *[(8, 0), (9, 1), (9.5, -2), (7.25, 0.5)],
    *[(0.125, 30.125)] * 7,
    *[(-20, -21), (-23, -19.5), (-21, -25), (60, 70), (-300, 150)],
]
_TAGS = [
    None,
    "",
    "  ",
    " Ash ",
    "ASH",
    "ash",
    "ÖL",
    "öl",
    "\tash",
    "点",
    "\U0001f6f0",
    "\uffee",
]

_LINES = [
    *[
        "1 2",
        "1 2",
        "1 2 ",
        "1 2 tag\twith tab",
        "9 1  two spaces",
        "4 0",
        "7. .5",
        "+1e1 -2.5E-1",
    ],
    *[
        "1.5d 0x1.8p3",
        "0X.8P+1f 3F",
        "\t3 4\x01",
        "-20 -21 \u2028 separator",
        "0 30",
        "1 31",
    ],
    *["NaN 1", "1 -Infinity", "1e999 0", "1e150 0", "1e200 0", "1e100 0"],
    *[
        "",
        " ",
        "1",
        "x y",
        "1,2",
        "1\t2",
        " 1 2",
        "1  2",
        "nan 1",
        "inf 1",
        "0x1A 1",
        "1_000 2",
    ],
    *["１ 2", "−1 2", "1 2\u2028", "1 2\x85", "\ufeff1 2", "NaNd 1", "1e 2", ". 2"],
]
_MODEL_FOLDERS = {
    ("out/harbor", "init", 3, True): ["0\t0 0", "7\t9 1 trailing"],
    ("out/harbor", "lloyd", 2, True): ["0\t0 0", "3\t8 0", "5\t1 1"],
    ("out/harbor", "lloyd", 3, True): [
        "3\t50 5",
        "0\t0 0.01",
        "003\t8 1\tx",
        "9\t99 99",
        "4\t0 9",
    ],
    ("out/harbor", "lloyd", 4, False): ["0\t1 1", "3\t8."],
    ("out/gap", "lloyd", 0, True): ["0\t0 0"],
    ("out/gap", "lloyd", 2, True): [
        "0\t0 0",
        "1234567890\t1 1",
        "-1\t1 1",
        "2\tNaN 1",
        "2 1 1",
    ],
    ("out/gap", "lloyd", 3, True): [""],
    ("out/gap", "lloyd", 5, True): ["0\t0 0"],
    ("out/hollow", "lloyd", 0, True): ["0\t0 0"],
    ("out/hollow", "lloyd", 1, True): [None],
    ("out/early", "init", 0, True): ["0\t0 0"],
    ("out/early", "lloyd", 0, False): ["0\t0 0"],
}


def _at(hours: float | None) -> datetime | None:
    return (
        None
        if hours is None
        else datetime(2025, 3, 9, tzinfo=UTC) + timedelta(hours=hours)
    )


def _add_row_ids(rows) -> list[tuple]:
    return [(2**33 + 7 * i, *row) for i, row in enumerate(rows)]


def _make_vector(*leading: float) -> list[float]:
    return [*leading, *[0.0] * (15 - len(leading)), 0.5]


def _make_centroid_tables() -> dict[str, list[tuple]]:
    live_model = {
        0: (0, 0),
        2: (8, 0),
        3: (8, 0),
        5: (0, 30),
        17: (-20, -20),
        40: (5e3, 5e3),
    }
    models = {
        "live": live_model,
        "next": {0: (4, 0), 1: (4, 0), 5: (0.125, 30.125), 6: (-25, -20)},
        "coarse": {1: (0, 0), 4: (0, 30), 9: (-1e3, -1e3)},
        "fine": {i: (i % 13 * 4 - 24, i // 13 * 5 - 25) for i in range(169)},
        "a/b é": {0: (2e23, -2.5e-4)},
    }
    ladder_model = {2 * i: (3.5 * i - 20, (-1) ** i * 1.75 * i) for i in range(16)}
    initial_models = {"main": live_model, "again": live_model, "ladder": ladder_model}
    vectors = [
        _make_vector(1, 0),
        _make_vector(1, 0),
        _make_vector(0, 3, 1),
        [0.0] * 16,
        _make_vector(-90, -90),
    ]
    return {
        "model_centroids": [
            (name, i, *center)
            for name, model in models.items()
            for i, center in model.items()
        ],
        "start_centroids": [
            (name, i, *center)
            for name, model in initial_models.items()
            for i, center in model.items()
        ],
        "set_centroids": [
            (0, 1, 0, 0),
            (0, 4, 8, 0),
            (0, 6, 8, 0),
            (1, 9, 1e9, 0),
            (77, 0, 0, 0),
        ],
        "vector_centroids": [
            (name, 3 * i, vector)
            for name in ("main", "wide")
            for i, vector in enumerate(vectors)
        ],
    }


def _data() -> dict[str, list[tuple]]:
    locations = _VALID_LOCATIONS + _INVALID_LOCATIONS
    weights = [1, 2.5, None, 0.5, 0, 3, -1, nan, 1, inf, 1e100]
    points = _add_row_ids(
        (
            [0, 1, 0, 2, None][i % 5],
            x,
            y,
            weights[i % len(weights)],
            _TAGS[i % len(_TAGS)],
        )
        for i, (x, y) in enumerate(locations)
    )
    first_id, second_id, third_id, fourth_id = (row[0] for row in points[:4])
    changes = _add_row_ids(
        [
            (first_id, _at(50), False, 8, 1),
            (first_id, _at(1), False, 1e90, 0),
            (second_id, _at(2), True, None, None),
            (second_id, _at(24), False, 0, 29),
            (third_id, _at(3), False, 1, 1),
            (third_id, _at(3), True, None, None),
            (fourth_id, _at(23.99), False, None, nan),
            (1, _at(4), True, None, None),
            (2, _at(120), False, -20, -20),
        ]
    )
    feed = _add_row_ids(
        (
            [1, 1, 2, 1, None, 3][i % 6],
            _at(None if i % 11 == 7 else i * 7 % 30 * 3 + (200 if i % 13 == 0 else 0)),
            _at(i * 1.5 + (48 if i > 50 else 0)),
            *locations[i * 5 % len(locations)],
        )
        for i in range(64)
    )
    vectors = [
        *[
            _make_vector(1, 0),
            _make_vector(1, 0),
            _make_vector(2, 0.5),
            _make_vector(0, 4, 1),
            _make_vector(0.5, 3, 2),
        ],
        *[
            _make_vector(1, 1, 7),
            _make_vector(3, 0.25),
            _make_vector(-2, 1),
            _make_vector(0, 5),
            _make_vector(6, 1, -1),
        ],
        *[
            None,
            [],
            [1.0] * 15,
            [1.0] * 17,
            _make_vector(None),
            _make_vector(nan),
            _make_vector(1e200),
        ],
    ]
    labels = ["a", "a", None, "B", "B", "", "a", None, None, "a"]
    embeddings = [
        [0.5] * 64,
        [0.5] * 64,
        [1.0] * 64,
        [-1.0] * 64,
        None,
        [1.0] * 65,
        [nan] * 64,
    ]
    return {
        "points": points,
        "point_changes": changes + changes[:2],
        "point_feed": feed + feed[3:20:4],
        "feature_vectors": _add_row_ids(
            (v, labels[i % 10]) for i, v in enumerate(vectors)
        ),
        "embeddings": _add_row_ids((embedding,) for embedding in embeddings),
        "point_lines": _add_row_ids(
            (
                "in/clean" if i < 5 else "in/mixed" if i < 30 else "in/junk",
                f"{i % 2}.txt",
                line,
            )
            for i, line in enumerate(_LINES)
        ),
        "centroid_lines": _add_row_ids(
            (*folder, name, line)
            for (*folder, is_committed), lines in _MODEL_FOLDERS.items()
            for name, line in [("part", line) for line in lines]
            + [("_SUCCESS", None)] * is_committed
        ),
        "run_requests": _add_row_ids(
            [
                ("in/nowhere", "out/a", "2", "0", "kmeans"),
                ("in/clean", "out/a", "2147483647", "0x0p0", "KMeans++"),
                ("in/nowhere", "out/a", "2", "0", "kmeans"),
                ("in/junk", "../a/", "+02", "Infinity", "kmeans"),
                ("in/clean", "out/harbor", "2", "0", "kmeans"),
                (None, None, None, None, None),
            ]
        ),
        "orders": _add_row_ids(
            [
                *[
                    (1, 10, _at(0)),
                    (1, 5.5, _at(47.9)),
                    (2, 300, _at(48)),
                    (3, -4, _at(-900)),
                ],
                *[
                    (None, 1, _at(999)),
                    (4, nan, _at(999)),
                    (4, None, _at(0)),
                    (5, 1, None),
                ],
            ]
        ),
    }


def write_edge_case_tables(folder: Path, models_only: bool = False) -> str:
    """Write all tables in reverse row order. With `models_only`, only centroid tables have rows."""
    data = {name: [] if models_only else rows for name, rows in _data().items()}
    return write_tables(folder, **_make_centroid_tables(), **data)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table to `<folder>/<name>.parquet` in reverse row order."""
    for name, rows in tables.items():
        fields = (field.split() for field in _SCHEMAS[name].split(", "))
        schema = pa.schema((column, _TYPES[type_name]) for column, type_name in fields)
        records = [dict(zip(schema.names, row, strict=True)) for row in reversed(rows)]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
