"""Readers and writers for the three text formats.

points          x y [free text]      tokens are separated by exactly one space
model           id<TAB>x y
labelled lines  <input line><TAB>id
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    isnull,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    split,
    struct,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

from kentro.frames import create_local_dataframe, evaluate_once
from kentro.functions.geometry import MAX_MAGNITUDE, XY, Axes
from kentro.functions.numbers import (
    NUMBER_TOKEN,
    PLAIN_NUMBER,
    format_number,
    format_number_column,
)
from kentro.model import Model, collect_centroids
from kentro.operators.joins import join_local_values
from kentro.operators.sampling import count_duplicates, expand_duplicates
from kentro.sources.folders import Folder, for_each_name

logger = logging.getLogger(__name__)

GOOD = "good"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"

_MODEL_FILE = "part-00000.txt"
_DUPLICATE_ID_MESSAGE = "cluster id %d is repeated"

# Write one assignments file per core, subject to these bounds on lines per file.
_LEAST_FILE_LINES = 10_000
_MOST_FILE_LINES = 5_000_000


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files as `line_id`, `file_name`, `split_start` and `line`.

    Ids are unique, and sorting by `file_name, split_start, line_id` restores the original order.
    """
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def parse_points(lines_df: DataFrame, dim: int = 2) -> DataFrame:
    """Parse `line` into `features`, `status` and `extra` in a batch or streaming DataFrame.

    A line is `MALFORMED`, with null features, unless its first `dim` tokens are numbers. It is
    `OUT_OF_RANGE` if any is NaN or reaches `MAX_MAGNITUDE`. `extra` is the text after the next space.
    """
    line = col("line")
    return _with_coordinates(lines_df, line, dim, "features").withColumn(
        "extra", get(split(line, " ", dim + 1), dim)
    )


def parse_centroids(lines_df: DataFrame, dim: int = 2) -> DataFrame:
    """Parse the `line` column into `center`, `status` and, for valid lines, `cluster_id`."""
    fields = split("line", "\t", 3)
    point_text = when(col("line").rlike(r"\A[0-9]{1,9}\t"), fields[1])
    return _with_coordinates(lines_df, point_text, dim, "center").withColumn(
        "cluster_id", when(col("status") == GOOD, fields[0].try_cast("int"))
    )


def read_points(spark: SparkSession, path: str, dim: int = 2) -> DataFrame:
    """Read `point_id, features, raw`. A malformed line fails the job and is quoted in the error.

    Each id is a hash of the line and its index among duplicates, so sampling does not depend on
    file splits. Counting duplicates requires one shuffle. To skip id generation or quarantine
    invalid lines, use `parse_points` on `read_lines`.
    """
    distinct_df = count_duplicates(
        read_lines(spark, path), "line", file_name=F.min("file_name")
    )
    parsed_df = parse_points(distinct_df, dim)
    validated_df = parsed_df.filter(
        _fail_if(col("status") == MALFORMED, _format_bad_line_error("point"))
    )
    return expand_duplicates(validated_df).selectExpr(
        "point_id", "features", "line AS raw"
    )


def write_points(
    points_df: DataFrame, path: str, axes: Axes = XY, extra: str | None = None
) -> None:
    """Write points to a new folder as text. In-range points round-trip losslessly.

    `extra` names a column to append after the coordinates, with line breaks replaced by spaces.
    """
    Folder(points_df.sparkSession, path).refuse_existing()
    tokens = [expr(f"string(double({axis}))") for axis in axes]
    if extra:
        tokens.append(translate(col(extra).cast("string"), "\r\n", "  "))
    points_df.select(concat_ws(" ", *tokens)).write.text(path)


def read_centroids(
    spark: SparkSession,
    path: str,
    dim: int = 2,
    strict: bool = False,
    unique_ids: bool = False,
) -> DataFrame:
    """Read `cluster_id, center` from all files in a model folder.

    Invalid lines are skipped; with `strict` they fail the job and are quoted in the error. Ids are
    deduplicated by keeping the last line; with `unique_ids` a duplicate is an error.
    """
    parsed_df = parse_centroids(read_lines(spark, path), dim)
    is_invalid = col("status") != GOOD
    valid_df = parsed_df.filter(
        _fail_if(is_invalid, _format_bad_line_error("centroid"))
        if strict
        else ~is_invalid
    )
    position = struct("file_name", "split_start", "line_id")
    centroids_df = valid_df.groupBy("cluster_id").agg(
        max_by("center", position).alias("center"), count("*").alias("n_lines")
    )
    if unique_ids:
        error_message = format_string(_DUPLICATE_ID_MESSAGE, "cluster_id")
        centroids_df = centroids_df.filter(_fail_if(col("n_lines") > 1, error_message))
    return centroids_df.select("cluster_id", "center")


def load_model(
    spark: SparkSession,
    path: str,
    dim: int = 2,
    strict: bool = False,
    unique_ids: bool = False,
) -> Model:
    """Load a model folder, raising `FileNotFoundError` if it is not committed.

    Invalid lines are skipped with a warning that reports their count and quotes the first. With
    `strict` they are an error, as is a model without centroids. Ids are deduplicated by keeping
    the last line; with `unique_ids` a duplicate is an error.
    """
    if not Folder(spark, path).is_finished():
        raise FileNotFoundError(f"no finished model folder at {path}")
    position = struct("file_name", "split_start", "line_id")
    grouped = parse_centroids(read_lines(spark, path), dim).groupBy("cluster_id")
    error_message = when(isnull("cluster_id"), _format_bad_line_error("centroid"))
    centroids_df = grouped.agg(
        max_by("center", position), count("*"), min_by(error_message, position)
    )
    rows = {
        cluster_id: rest for cluster_id, *rest in collect_centroids(centroids_df, dim)
    }
    if None in rows:
        _, n_invalid, first_error = rows.pop(None)
        if strict:
            raise ValueError(f"{first_error} ({n_invalid} in all)")
        logger.warning("skipped a %s (%d in all)", first_error, n_invalid)
    if strict and not rows:
        raise ValueError(f"no centroid in {path}")
    if unique_ids and (
        duplicate_ids := [i for i, (_, n_lines, _) in rows.items() if n_lines > 1]
    ):
        raise ValueError(_DUPLICATE_ID_MESSAGE % min(duplicate_ids))
    return Model({cluster_id: center for cluster_id, (center, *_) in rows.items()})


def write_centroids(
    spark: SparkSession,
    model: Model,
    path: str,
    metadata_files: Mapping[str, str] | None = None,
) -> None:
    """Write a model losslessly to a new folder, with `metadata_files` keyed by file name."""
    center_texts = {
        i: " ".join(map(format_number, center)) for i, center in model.items()
    }
    write_centroid_texts(spark, center_texts, path, metadata_files)


def write_centroid_texts(
    spark: SparkSession,
    center_texts: Mapping[int, str],
    path: str,
    metadata_files: Mapping[str, str] | None = None,
) -> None:
    """Write point lines, keyed by cluster id, as a model folder.

    Avoids launching a Spark job, since the model is already in memory and is saved every iteration.
    """
    folder = Folder(spark, path).create()
    folder.write_file(
        _MODEL_FILE, "".join(f"{i}\t{center_texts[i]}\n" for i in sorted(center_texts))
    )
    for name, content in (metadata_files or {}).items():
        folder.write_file(name, content)
    folder.mark_finished()


def write_model_folders(
    centroids_df: DataFrame, path: str, name_col: str, axes: Axes = XY
) -> None:
    """Write multiple models to `<path>/model=<name>`, partitioned by `name_col`."""
    root = Folder(centroids_df.sparkSession, path)
    root.refuse_existing()
    point_text = concat_ws(
        " ", *(format_number_column(expr(f"double({axis})")) for axis in axes)
    )
    lines_df = centroids_df.select(
        url_encode(name_col).alias("model"),
        "cluster_id",
        concat_ws("\t", "cluster_id", point_text).alias("line"),
    )
    lines_df.orderBy("model", "cluster_id").drop("cluster_id").write.partitionBy(
        "model"
    ).text(path)
    partitions = (child for child in root.children() if child.startswith("model="))
    for_each_name(lambda partition: (root / partition).mark_finished(), partitions)


def read_model_folders(
    spark: SparkSession, path: str, name_col: str, dim: int = 2
) -> DataFrame:
    """Read the output of `write_model_folders` as `name_col`, `cluster_id`, `center` and `line`."""
    schema = "line string, model string"
    if any(child.startswith("model=") for child in Folder(spark, path).children()):
        lines_df = spark.read.schema(schema).text(path)
    else:
        lines_df = create_local_dataframe(spark, [], schema)
    model_name = url_decode(coalesce("model", lit(""))).alias(name_col)
    valid_df = parse_centroids(lines_df, dim).filter(col("status") == GOOD)
    return valid_df.select(model_name, "cluster_id", "center", "line")


def write_assignments(
    assignments_df: DataFrame,
    path: str,
    line_col: str = "raw",
    key_col: str = "point_id",
    sizes: Mapping[int, int] | None = None,
) -> None:
    """Write labelled lines to a new folder, sorted by ascending cluster id across files.

    `key_col` spreads a skewed cluster across tasks. If `sizes` is given for all clusters, it
    determines the partition boundaries. Otherwise Spark scans the input again to sample them.
    """
    Folder(assignments_df.sparkSession, path).refuse_existing()
    df = assignments_df.select("cluster_id", key_col, line_col)
    sorted_df = (
        _repartition_by_cluster_size(df, key_col, sizes)
        if sizes
        else df.orderBy("cluster_id", key_col)
    )
    sorted_df.select(concat_ws("\t", line_col, "cluster_id")).write.text(path)


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled lines as the raw `out_line` plus the parsed `line` and `cluster_id`."""
    out_line = col("value")
    label = substring_index(out_line, "\t", -1)
    return spark.read.text(path).select(
        out_line.alias("out_line"),
        left(out_line, length(out_line) - length(label) - 1).alias("line"),
        label.cast("int").alias("cluster_id"),
    )


def _repartition_by_cluster_size(
    df: DataFrame, key_col: str, sizes: Mapping[int, int]
) -> DataFrame:
    """Range-partition rows evenly by cumulative cluster offset plus a hashed in-cluster offset."""
    n_rows = sum(sizes.values())
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files = max(
        min(n_cores, n_rows // _LEAST_FILE_LINES), -(-n_rows // _MOST_FILE_LINES)
    )
    ids = sorted(sizes)
    offsets = itertools.accumulate((sizes[i] for i in ids), initial=0)
    cluster_ranges = {i: (offset, sizes[i]) for i, offset in zip(ids, offsets)}
    position_expr = f"bigint(_first) + pmod(xxhash64({key_col}), bigint(_size))"
    return (
        join_local_values(df, "cluster_id", cluster_ranges, ["_first", "_size"])
        .repartitionById(
            n_files, expr(f"int(({position_expr}) DIV {-(-n_rows // n_files)})")
        )
        .sortWithinPartitions("cluster_id")
    )


def _with_coordinates(
    lines_df: DataFrame, text: Column, dim: int, output_col: str
) -> DataFrame:
    """Parse the first `dim` numbers of `text` into `output_col` and add a validation `status`."""
    matches_plain, matches_any_format = (
        text.rlike(rf"\A{' '.join([token] * dim)}(?: |\z)")
        for token in (PLAIN_NUMBER, NUMBER_TOKEN)
    )
    coordinates = F.slice(split(text, " ", dim + 1), 1, dim).try_cast("array<double>")
    parsed = evaluate_once(when(matches_plain | matches_any_format, coordinates))
    in_range = (array_min(output_col) > -MAX_MAGNITUDE) & (
        array_max(output_col) < MAX_MAGNITUDE
    )
    status = (
        when(isnull(output_col), MALFORMED).when(in_range, GOOD).otherwise(OUT_OF_RANGE)
    )
    return lines_df.withColumn(output_col, parsed).withColumn("status", status)


def _format_bad_line_error(record_type: str) -> Column:
    return format_string(f'bad {record_type} line in %s: "%s"', "file_name", "line")


def _fail_if(condition: Column, message: Column) -> Column:
    """Build a filter that raises on `condition`, else keeps the row. Column pruning cannot skip it."""
    return when(condition, raise_error(message).cast("boolean")).otherwise(True)
