"""Centroid clustering of very large point tables on Apache Spark.

The core operators are exported here. Variants and reports are in `kentro.operators`, streaming
jobs in `kentro.streaming`, and end-to-end jobs in `kentro.plans`.
"""

import sys

from pyspark import cloudpickle

from kentro.fit import Fit, Step, centroid_history
from kentro.functions.geometry import XY, Metric, in_range, vector_axes, vector_in_range
from kentro.model import Model, ModelTooLargeError
from kentro.operators.assign import (
    UNASSIGNED,
    assign_nearest,
    centroid_distances,
    label_points,
    nearest_distance,
    total_distance,
)
from kentro.operators.averaging import UnusablePointError
from kentro.operators.kmeans import Clustering, kmeans, kmeanspp
from kentro.operators.lloyd import (
    centroid_shift,
    cluster_means,
    count_moved,
    fit_lloyd,
    lloyd_step,
)
from kentro.operators.sampling import (
    random_partition,
    sample_per_group,
    weighted_sample,
)
from kentro.operators.seeding import init_kmeanspp, init_random, kmeanspp_step
from kentro.plans.table_runs import fit_table, run_table
from kentro.plans.text_jobs import resume, run, run_history
from kentro.session import get_session
from kentro.sources.text import (
    load_model,
    read_assignments,
    read_centroids,
    read_points,
    write_assignments,
    write_centroids,
    write_points,
)

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "UNASSIGNED",
    "XY",
    "Clustering",
    "Fit",
    "Metric",
    "Model",
    "ModelTooLargeError",
    "Step",
    "UnusablePointError",
    "assign_nearest",
    "centroid_distances",
    "centroid_history",
    "centroid_shift",
    "cluster_means",
    "count_moved",
    "fit_lloyd",
    "fit_table",
    "get_session",
    "in_range",
    "init_kmeanspp",
    "init_random",
    "kmeans",
    "kmeanspp",
    "kmeanspp_step",
    "label_points",
    "lloyd_step",
    "load_model",
    "nearest_distance",
    "random_partition",
    "read_assignments",
    "read_centroids",
    "read_points",
    "resume",
    "run",
    "run_history",
    "run_table",
    "sample_per_group",
    "total_distance",
    "vector_axes",
    "vector_in_range",
    "weighted_sample",
    "write_assignments",
    "write_centroids",
    "write_points",
]
