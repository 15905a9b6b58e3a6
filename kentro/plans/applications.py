"""Jobs that cluster or classify feature vectors, embeddings, customers and readings."""

from __future__ import annotations

import itertools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, isnull, lit

from kentro.frames import create_local_dataframe, evaluate_once
from kentro.functions.days import day_number
from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.geometry import in_range, vector_axes, vector_in_range
from kentro.model import Model
from kentro.operators import classify
from kentro.operators.assign import label_points
from kentro.operators.incomplete import impute_missing, fit_incomplete, with_known
from kentro.operators.kmeans import kmeanspp
from kentro.operators.lloyd import cluster_means, fit_lloyd
from kentro.operators.projection import Projection
from kentro.operators.scaling import (
    Standardizer,
    assign_most_similar,
    fit_spherical,
    with_direction,
)
from kentro.plans import TOL
from kentro.sources.run_folder import RunFolder
from kentro.sources.scratch import ScratchFolder, materialize, new_path
from kentro.sources.tables import (
    FEATURE_DIM,
    FEATURE_AXES,
    read_table,
    load_initial_model,
    load_vector_model,
    read_valid_readings,
    read_valid_vectors,
)
from kentro.sources.text import parse_points, read_lines, write_centroids, write_points

EMBEDDING_DIM = 64
TRAINING_END = datetime(2025, 3, 11, tzinfo=UTC)

# Initial model for two standardized features, with one centroid per quadrant.
QUADRANTS = Model(enumerate(itertools.product((-1, 1), repeat=2)))


def standardized_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster standardized feature vectors and return the centroids in the original units."""
    vectors = read_valid_vectors(spark, data_dir).select("features")
    scaler = Standardizer.fit(vectors, FEATURE_AXES)
    scaled, axes = scaler.transform(vectors, FEATURE_AXES)
    initial_model = scaler.transform_model(load_vector_model(spark, data_dir, "main"))
    fit = fit_lloyd(scaled, initial_model, TOL, axes=axes)
    last_assignments = label_points(
        scaled, fit.steps[-1].previous if fit.steps else initial_model, axes
    )
    return cluster_means(
        last_assignments.filter("cluster_id >= 0"), axes=FEATURE_AXES
    ).selectExpr(
        "cluster_id",
        "posexplode(center) AS (dim, value)",
        "n_points",
        f"{fit.n_iter} AS n_iter",
    )


def reduce_and_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project feature vectors onto their first two principal components and cluster the result.

    Writes the points to `<output>/points` as `x y vector_id` lines, which any text job can read,
    and the centroids to `<output>/model`. `explained` is the projection's explained variance ratio.
    """
    vectors = read_valid_vectors(spark, data_dir).select("vector_id", "features")
    folder = RunFolder.create(spark, output or new_path(spark, "reduced"))
    projection = Projection.fit(vectors, FEATURE_AXES)
    points_path = (folder.root / "points").path
    write_points(
        projection.transform(vectors, FEATURE_AXES), points_path, extra="vector_id"
    )
    points = parse_points(read_lines(spark, points_path)).selectExpr(
        "bigint(extra) AS vector_id", "features[0] AS x", "features[1] AS y"
    )
    model = fit_lloyd(points, QUADRANTS, TOL).model
    write_centroids(spark, model, folder.model.path)
    return label_points(points, model).withColumn(
        "explained", lit(projection.explained)
    )


def impute_from_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster feature vectors and impute missing values from each vector's centroid.

    Incomplete vectors are included in the fit. Writes all completed vectors to `output` and returns
    the imputed values.
    """
    vectors = with_known(
        read_table(spark, data_dir, "feature_vectors"), "features", FEATURE_DIM
    )
    model = fit_incomplete(
        vectors, load_vector_model(spark, data_dir, "main"), TOL
    ).model
    if not model:
        return create_local_dataframe(
            spark, [], "vector_id bigint, dim int, cluster_id int, value double"
        )
    missing_dims_sql = f"filter(sequence(0, {FEATURE_DIM - 1}), dim -> known[dim] IS NULL) AS filled_dims"
    imputed = impute_missing(vectors, model).selectExpr(
        "vector_id", "filled AS features", "class_label", "cluster_id", missing_dims_sql
    )
    materialized = materialize(imputed, output or new_path(spark, "filled-vectors"))
    return materialized.withColumn("dim", explode("filled_dims")).selectExpr(
        "vector_id", "dim", "cluster_id", "features[dim] AS value"
    )


def spherical_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feature vectors by cosine similarity, ignoring their magnitude."""
    normalized, axes = with_direction(read_valid_vectors(spark, data_dir), FEATURE_AXES)
    initial_model = load_vector_model(spark, data_dir, "main")
    model = fit_spherical(
        normalized, initial_model, tol=0.005, max_iter=20, axes=axes
    ).model
    labelled = assign_most_similar(normalized, model, axes)
    return labelled.select("vector_id", "cluster_id", "similarity")


def kmeanspp_embeddings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the embeddings with k=10; `start_of` marks the rows sampled as initial centroids."""
    embeddings = (
        read_table(spark, data_dir, "embeddings")
        .select(
            "vec_id",
            evaluate_once(col("embedding").cast("array<double>")).alias("embedding"),
        )
        .filter(vector_in_range("embedding", EMBEDDING_DIM))
    )
    axes = vector_axes("embedding", EMBEDDING_DIM)
    seeds, _, labelled = kmeanspp(
        embeddings, k=10, tol=0.001, seed=seed, axes=axes, key="vec_id"
    )
    seed_ids = seeds.to_frame(spark).selectExpr(
        "point_id AS vec_id", "cluster_id AS start_of"
    )
    return labelled.drop("embedding").join(broadcast(seed_ids), "vec_id", "left")


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled vector by its nearest class mean."""
    vectors = read_valid_vectors(spark, data_dir)
    means = classify.class_means(vectors, "class_label", FEATURE_AXES)
    unlabelled = vectors.filter(isnull("class_label"))
    predictions = classify.classify(
        unlabelled, means, "class_label", FEATURE_AXES, "vector_id"
    )
    return predictions.select("vector_id", "predicted", "distance")


def class_prototypes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit four centroids per class as a compact classifier for multimodal classes."""
    vectors = read_valid_vectors(spark, data_dir)
    prototypes = classify.fit_class_prototypes(
        vectors, "class_label", 4, FEATURE_AXES, "vector_id", seed
    )
    return prototypes.selectExpr("*", "posexplode(center) AS (dim, value)").drop(
        "center"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by total spend and days since their last order."""
    orders = read_table(spark, data_dir, "orders").dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    last_day = F.max(day_number(orders, "o_orderdate")).alias("last_day")
    totals = (
        orders.filter(in_range(["o_totalprice"]))
        .groupBy("o_custkey")
        .agg(F.sum("o_totalprice").alias("spend"), last_day)
    )
    totals = materialize(totals, new_path(spark, "customers"))
    as_of_day = lit(totals.agg(F.max("last_day")).first()[0]).cast("int")
    customers = totals.select(
        "o_custkey", "spend", (as_of_day - col("last_day")).alias("idle_days")
    )
    feature_cols = ("spend", "idle_days")
    scaled, axes = Standardizer.fit(customers, feature_cols).transform(
        customers, feature_cols
    )
    model = fit_lloyd(scaled, QUADRANTS, TOL, axes=axes).model
    return label_points(scaled, model, axes).select(
        "o_custkey", *feature_cols, "cluster_id"
    )


def novelty_scoring(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit clusters and radius thresholds on readings before `training_end`; flag later outliers."""
    readings = read_valid_readings(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir)
    is_training = col("received_at") < training_end
    with ScratchFolder(spark) as scratch:
        training = scratch.materialize(readings.filter(is_training).select("x", "y"))
        detector = classify.NoveltyDetector.fit(
            training, initial_model, percent=99, tol=TOL
        )
    scored = detector.score(readings.filter(~is_training))
    return scored.select("reading_id", "cluster_id", "distance", "radius", "is_novel")
