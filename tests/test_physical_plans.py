"""Tests for the physical plan properties that the library relies on to scale."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kentro import Model, assign_nearest, fit_lloyd, kmeanspp, vector_axes
from kentro.operators.assign import MAX_UNROLLED_AXES, MAX_UNROLLED_TERMS
from kentro.operators.joins import join_skewed
from kentro.plans import assigning, reporting
from kentro.sources.tables import read_valid_points
from tests.helpers import SQUARES, get_executed_plan, make_points_df, settings


@pytest.mark.parametrize(
    "job",
    [assigning.assign_nearest, assigning.centroid_distances, reporting.boundary_points],
)
def test_labelling_uses_no_shuffle_or_python_udf(spark, small_tables, job):
    plan = get_executed_plan(job(spark, small_tables))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


def test_range_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = get_executed_plan(read_valid_points(spark, small_tables))
    assert re.search(r"PushedFilters: .*GreaterThan\(x,", plan)


@pytest.mark.parametrize(
    "job", [reporting.cluster_top_tags, reporting.cluster_exemplars]
)
def test_window_group_limit_is_applied_before_shuffle_by_cluster(
    spark, small_tables, job
):
    assert re.search(
        r"WindowGroupLimit \[cluster_id.*Partial",
        get_executed_plan(job(spark, small_tables)),
    )


def test_filters_do_not_duplicate_distance_expressions(spark, small_tables):
    assigned_df = assign_nearest(
        read_valid_points(spark, small_tables), Model(enumerate(SQUARES))
    )
    assert get_executed_plan(
        assigned_df.filter("distance > 1 AND cluster_id != 3")
    ).count("SQRT") == len(SQUARES)


@pytest.mark.parametrize("dim", [1, 2, 3, MAX_UNROLLED_AXES])
def test_largest_unrolled_model_stays_under_jit_method_size_limit(spark, capsys, dim):
    points_df = spark.range(1).selectExpr(
        f"array_repeat(if(id > 0, NULL, 1D), {dim}) AS v"
    )
    model = Model(enumerate(np.ones((MAX_UNROLLED_TERMS // dim, dim))))
    assign_nearest(points_df, model, vector_axes("v", dim)).explain("codegen")
    [method_size] = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_size) < 8000


def test_iterations_reuse_generated_code(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics")
    compilation_counts = []
    fit_lloyd(
        make_points_df(spark, [(x, 0) for x in range(100)]),
        Model({0: (0, 0), 1: (1, 0)}),
        tol=0,
        on_step=lambda _: compilation_counts.append(
            metrics.METRIC_COMPILATION_TIME().getCount()
        ),
    )
    assert (
        len(compilation_counts) > 4 and compilation_counts[1] == compilation_counts[-1]
    )


def test_fit_unpersists_cached_dataframes(spark):
    kmeanspp(make_points_df(spark, SQUARES), k=2, tol=1)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_skewed_join_key_is_split_even_between_two_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS s"
    )
    small_data_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_data_conf):
        joined_df = join_skewed(
            skewed_df, skewed_df.groupBy("key").count(), "key", "left"
        )
        result_df = joined_df.groupBy("key").agg(F.max("s"), F.max("count"))
        assert len(result_df.collect()) == 40_001
    assert "skew=true" in get_executed_plan(result_df)
