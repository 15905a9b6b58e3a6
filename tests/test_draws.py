import shutil
from collections import Counter
from math import nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from kentro import (
    Model,
    UnusablePointError,
    init_kmeanspp,
    init_random,
    kmeanspp_step,
    random_partition,
    sample_per_group,
    weighted_sample,
)
from kentro.frames import create_local_dataframe
from kentro.operators import seeding
from kentro.operators.sampling import count_duplicates, expand_duplicates
from kentro.operators.seeding import Trial, init_kmeanspp_trials
from kentro.plans import assigning, drawing, fitting
from tests.compare import assert_same_rows
from tests.helpers import (
    SQUARES,
    pairwise_distances,
    make_blobs,
    column,
    make_points_df,
    read_table_points,
    read_table_rows,
    spy_on,
)


def test_buckets_are_uniform_and_independent(spark):
    df = spark.range(16_000).toDF("point_id")
    first, second = (
        np.array(column(random_partition(df, 4, seed), "bucket")) for seed in (1, 2)
    )
    for other in (second, np.roll(first, 1)):
        assert np.bincount(4 * first + other) == pytest.approx([1000] * 16, abs=130)


def test_sample_per_group_is_uniform(spark):
    df = spark.range(12_000).selectExpr(
        "id AS point_id", "id div 4 AS team", "id % 4 AS place"
    )
    samples = sample_per_group(df, "team").collect()
    assert all(
        row.point_id == 4 * row.team + row.place and row.n_points == 4
        for row in samples
    )
    assert np.bincount([row.place for row in samples]) == pytest.approx(
        [750] * 4, abs=100
    )


@pytest.mark.parametrize("lots", [1, 4096])
def test_sampling_is_proportional_to_weight(spark, monkeypatch, lots):
    monkeypatch.setattr("kentro.operators.sampling._LOTS", lots)
    weights = [1, 3, 0, -1, None, nan, 1e100]
    df = create_local_dataframe(spark, enumerate(weights), "point_id bigint, w double")
    samples = weighted_sample(df, "w", draws=4000).collect()
    assert sorted(row.draw_no for row in samples) == list(range(1, 4001))
    assert Counter(row.point_id for row in samples) == pytest.approx(
        {0: 1000, 1: 3000}, abs=110
    )
    assert {row.total_weight for row in samples} == {4}
    assert weighted_sample(df.filter("point_id > 1"), "w").isEmpty()


def test_expanded_duplicates_have_unique_ids(spark, monkeypatch):
    monkeypatch.setattr("kentro.operators.sampling.COPIES_PER_ROW", 10)
    locations = [(1, 1)] * 35 + [(2, 2)] * 10 + [(3, 3)]
    expanded_rows = expand_duplicates(
        count_duplicates(make_points_df(spark, locations), "x", "y")
    ).collect()
    assert sorted(row[:2] for row in expanded_rows) == locations
    assert len({row.point_id for row in expanded_rows}) == len(locations)


def test_random_init_samples_one_point_per_nonempty_bucket(spark):
    points = make_points_df(spark, SQUARES)
    buckets = column(random_partition(points, 8), "bucket")
    seeds = init_random(points, 8)
    assert [seed.cluster_id for seed in seeds] == sorted(set(buckets))
    assert len(seeds) < 8
    for seed in seeds:
        assert (seed.cluster_id, seed.center) == (
            buckets[seed.point_id],
            SQUARES[seed.point_id],
        )


@pytest.mark.parametrize("draw", [init_random, init_kmeanspp])
def test_initialization_depends_on_seed_not_partitioning(spark, draw):
    points = make_points_df(spark, make_blobs([(0, 0)], size=200))
    shuffled = points.repartition(5, "y").sortWithinPartitions("x")
    assert (
        draw(points, 3).model
        == draw(shuffled, 3).model
        != draw(points, 3, seed=7).model
    )


@pytest.mark.parametrize(("power", "chance"), [(1, 0.75), (2, 0.9)])
def test_kmeanspp_sampling_is_weighted_by_distance(spark, power, chance):
    points = make_points_df(spark, [(0, 0)] * 98 + [(1, 0), (3, 0)])
    trial_results = init_kmeanspp_trials(
        points, 2, [Trial(seed, power) for seed in range(600)]
    )
    second_centers = [
        centroids[1].center
        for centroids in trial_results
        if centroids[0].center == (0, 0)
    ]
    assert set(second_centers) == {(1, 0), (3, 0)}
    assert second_centers.count((3, 0)) / len(second_centers) == pytest.approx(
        chance, abs=0.055
    )


def test_kmeanspp_step_uses_max_id_plus_one(spark):
    points = make_points_df(spark, [(0, 0), (3, 4)]).selectExpr("*", "2 AS copies")
    new_centroid = kmeanspp_step(points, Model({7: (0, 0)}), weight="copies")
    assert (new_centroid.cluster_id, new_centroid.center, new_centroid.score) == (
        8,
        (3, 4),
        10,
    )


def test_kmeanspp_stops_when_distinct_points_are_exhausted(spark, caplog):
    assert init_kmeanspp(make_points_df(spark, [(1, 1)] * 3), k=2).model == {0: (1, 1)}
    assert "only 1 distinct" in caplog.text


def test_kmeanspp_raises_on_invalid_points(spark):
    with pytest.raises(UnusablePointError):
        init_kmeanspp(make_points_df(spark, [(0, 0), (1, 1), (nan, 1)]), k=2)


def test_kmeanspp_init_on_points_table(spark, data_dir):
    ids, points = read_table_points(data_dir)
    rows = sorted(drawing.init_kmeanspp(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (power, i) for power in (1, 2) for i in range(12)
    ]
    for row in rows:
        assert points[ids == row.point_id].tolist() == [[row.x, row.y]]
        previous_centers = [(r.x, r.y) for r in rows if r.power == row.power][
            : row.cluster_id
        ]
        assert (row.x, row.y) not in previous_centers
        expected_total = (
            (
                pairwise_distances(points, previous_centers).min(axis=1) ** row.power
            ).sum()
            if previous_centers
            else None
        )
        assert row.total_weight == pytest.approx(expected_total)


@pytest.mark.parametrize("data_dir", ["medium_tables", "awkward_tables"], indirect=True)
def test_sampling_jobs_on_points_table(spark, data_dir):
    points = {row["point_id"]: row for row in read_table_rows(data_dir, "points")}
    buckets = dict(drawing.random_partition(spark, data_dir).collect())
    assert buckets.keys() == points.keys()
    uniform_counts = [len(points) / 16] * 16
    assert np.bincount(list(buckets.values())) == pytest.approx(
        uniform_counts, abs=len(points) ** 0.5
    )

    group_sizes = Counter(
        row["set_id"] for row in points.values() if row["set_id"] is not None
    )
    samples = drawing.sample_per_group(spark, data_dir).collect()
    assert {
        points[sample.point_id]["set_id"]: sample.n_points for sample in samples
    } == group_sizes

    weights = np.sort(
        [r["weight"] for r in points.values() if 0 < (r["weight"] or 0) < 1e100]
    )
    sampled_weights = np.sort(
        column(drawing.weighted_sample(spark, data_dir), "weight")
    )
    expected_cdf = (
        weights.cumsum()[weights.searchsorted(sampled_weights, "right") - 1]
        / weights.sum()
    )
    assert (
        np.abs(
            sampled_weights.searchsorted(sampled_weights, "right") / 500 - expected_cdf
        ).max()
        < 0.08
    )


@pytest.mark.parametrize(
    "job",
    [
        drawing.random_partition,
        drawing.sample_per_group,
        drawing.weighted_sample,
        drawing.init_few_passes,
        drawing.coreset_sample,
        fitting.minibatch_kmeans,
        assigning.balanced_assignment,
    ],
)
def test_results_do_not_depend_on_row_order(spark, medium_tables, tmp_path, job):
    points = pq.read_table(f"{medium_tables}/points.parquet")
    shuffled = points.take(np.random.default_rng(0).permutation(len(points)))
    points_dir = tmp_path / "points.parquet"
    points_dir.mkdir()
    for offset in range(0, len(points), 7000):
        pq.write_table(shuffled.slice(offset, 7000), points_dir / f"{offset}.parquet")
    for table in ("model_centroids", "start_centroids"):
        shutil.copy(f"{medium_tables}/{table}.parquet", tmp_path)
    assert_same_rows(
        job(spark, str(tmp_path)).toArrow(), job(spark, medium_tables).toArrow()
    )


def test_incremental_distance_updates_preserve_kmeanspp_result(spark, monkeypatch):
    points = make_points_df(spark, [(i * i % 31, i) for i in range(40)])
    baseline = init_kmeanspp(points, 9)
    monkeypatch.setattr(seeding, "MAX_RECENT_SEEDS", 2)
    step_calls = spy_on(monkeypatch, seeding, "kmeanspp_step")
    assert init_kmeanspp(points, 9).model == baseline.model
    assert max(len(model) for (_, model, *_), _ in step_calls) == 2
