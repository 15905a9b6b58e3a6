"""Validate and execute a table of run requests whose arguments are raw, user-entered strings."""

from __future__ import annotations

import itertools
import json
import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnan,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from kentro.functions.numbers import INTEGER, to_number
from kentro.operators.joins import join_skewed
from kentro.plans.runs import ALGORITHMS
from kentro.plans.text_jobs import RunTotals, resume, run, compute_run_totals
from kentro.sources.folders import Folder
from kentro.sources.run_folder import RunFolder
from kentro.sources.scratch import materialize, new_path

logger = logging.getLogger(__name__)

ACCEPTED = "ok"
FAILED = "failed"

# A batch's log folder holds the validated requests and one small file per completed attempt.
_CHECKED, _OUTCOMES = "checked", "outcomes"
_REQUEST_COLUMNS = (
    "run_id",
    "input_path",
    "output_path",
    "k",
    "tol",
    "algo",
    "status",
    "owner",
)
_OUTCOME_SCHEMA = (
    "run_id bigint, attempt int, outcome string, error string, "
    "n_lines bigint, n_rejected bigint, n_clusters int, n_iter int"
)


class FailedRunsError(RuntimeError):
    """Some accepted requests failed. The others ran, and `report` has a row for every request."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def validate_requests(
    requests: DataFrame, inputs: DataFrame, used_outputs: DataFrame
) -> DataFrame:
    """Add a `status` to each request: the name of its first failed check, or `ok`.

    `requests` has `run_id, input_path, output_path, k, tol, algo`; `k` and `tol` are cast to
    numbers. `inputs` lists every known `input_path` and `used_outputs` every `output_path` already
    in use. An accepted request reserves its output path, so requests with the same path and a
    higher `run_id` are rejected.
    """
    k = when(col("k").rlike(rf"\A{INTEGER}\z"), col("k").try_cast("int"))
    input_lookup_df = inputs.select(
        "input_path", lit(True).alias("is_known")
    ).distinct()
    output_lookup_df = used_outputs.select(
        "output_path", lit(True).alias("is_used")
    ).distinct()
    typed_df = requests.withColumns({"k": k, "tol": to_number(col("tol"))})
    typed_df = join_skewed(typed_df, input_lookup_df, "input_path", "left")
    typed_df = join_skewed(typed_df, output_lookup_df, "output_path", "left")
    checks = {
        "bad_k": col("k") >= 1,
        "bad_tol": (col("tol") >= 0) & ~isnan("tol"),
        "bad_algo": lower("algo").isin(*ALGORITHMS),
        "bad_output": (col("output_path") != "") & isnull("is_used"),
        "no_input": col("is_known"),
    }
    valid_df = typed_df
    for check in checks.values():
        valid_df = valid_df.filter(check)
    claims_df = valid_df.groupBy("output_path").agg(F.min("run_id").alias("claimed_by"))
    checks["bad_output"] &= isnull("claimed_by") | (col("run_id") <= col("claimed_by"))
    failures = [when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    status = coalesce(*failures, lit(ACCEPTED)).alias("status")
    return join_skewed(typed_df, claims_df, "output_path", "left").select(
        *requests.columns, status
    )


def run_requests(
    validated_df: DataFrame,
    locate_input: Callable[[str], str] = str,
    locate_output: Callable[[str], str] = str,
    concurrency: int = 4,
    log_path: str | None = None,
) -> DataFrame:
    """Run the accepted requests concurrently and return a report covering every request.

    `locate_input` and `locate_output` resolve a request's paths to actual folders. A rejected
    request writes nothing and has null counts; one whose output folder already exists at run time
    is rejected as `bad_output`. Each outcome is written to the new folder `log_path` as its run
    ends, and the full report to `<log_path>/report`. If any run has `failed`, `FailedRunsError` is
    raised after the report is written. Use `resume_requests` for an interrupted or failed batch.
    """
    spark = validated_df.sparkSession
    log_folder = Folder(spark, log_path or new_path(spark, "requests")).create()
    logger.info("the outcomes of the requests go to %s", log_folder.path)
    owner = concat_ws("/", lit(uuid.uuid4().hex), "run_id")
    validated_df.withColumn("owner", owner).write.parquet((log_folder / _CHECKED).path)
    return resume_requests(
        spark, log_folder.path, locate_input, locate_output, concurrency
    )


def resume_requests(
    spark: SparkSession,
    log_path: str,
    locate_input: Callable[[str], str] = str,
    locate_output: Callable[[str], str] = str,
    concurrency: int = 4,
) -> DataFrame:
    """Resume the batch logged in `log_path` and return the same report as an uninterrupted batch.

    Completed and rejected requests are skipped. Failed or interrupted ones resume from their last
    saved model, and the rest run from scratch. An output folder is resumed only if the owner in its
    settings matches the request, so another owner's run is never continued. Each call writes its
    report to a new folder: `report`, `report-2` and so on. Concurrent calls on the same batch are
    not supported.
    """
    log_folder = Folder(spark, log_path)
    if not (log_folder / _CHECKED).is_finished():
        raise FileNotFoundError(f"no batch of requests to resume in {log_path}")
    if not (outcomes_folder := log_folder / _OUTCOMES).exists():
        outcomes_folder.create()
    pending_df = _get_latest_outcomes(log_folder).filter(
        col("status").isin(ACCEPTED, FAILED) & isnull("n_lines")
    )
    pending_requests = pending_df.orderBy("run_id").toLocalIterator()
    lock = threading.Lock()

    def process_request(request: Row) -> dict:
        try:
            paths = locate_input(request.input_path), locate_output(request.output_path)
            return {"outcome": ACCEPTED, **_carry_out(spark, request, *paths)._asdict()}
        except FileExistsError:
            return {"outcome": "bad_output"}
        except Exception as error:
            logger.exception("run %s failed", request.run_id)
            return {"outcome": FAILED, "error": str(error)}

    def get_next_request() -> Row | None:
        with lock:
            return next(pending_requests, None)

    @inheritable_thread_target(spark)
    def run_worker() -> None:
        while request := get_next_request():
            attempt = {"run_id": request.run_id, "attempt": (request.attempt or 0) + 1}
            outcome_json = json.dumps(attempt | process_request(request))
            outcomes_folder.publish_file(f"{uuid.uuid4().hex}.json", outcome_json)

    with ThreadPoolExecutor(concurrency) as pool:
        for future in [pool.submit(run_worker) for _ in range(concurrency)]:
            future.result()
    return _build_report(log_folder)


def _carry_out(
    spark: SparkSession, request: Row, input_path: str, output: str
) -> RunTotals:
    if RunFolder(spark, output).settings().get("owner") == request.owner:
        resume(spark, input_path, output)
        return compute_run_totals(spark, output)
    run_args = request.k, request.tol, request.algo
    return run(spark, input_path, output, *run_args, owner=request.owner).totals


def _get_latest_outcomes(log_folder: Folder) -> DataFrame:
    """Return each request with the `status`, `attempt`, `error` and counts of its latest outcome."""
    outcomes_df = log_folder.spark.read.schema(_OUTCOME_SCHEMA).json(
        (log_folder / _OUTCOMES).path
    )
    latest = max_by(struct(*outcomes_df.columns), "attempt").alias("latest")
    outcomes_df = outcomes_df.groupBy("run_id").agg(latest).select("latest.*")
    validated_df = log_folder.spark.read.parquet((log_folder / _CHECKED).path).select(
        *_REQUEST_COLUMNS
    )
    joined_df = validated_df.join(outcomes_df, "run_id", "left")
    return joined_df.withColumn("status", coalesce("outcome", "status"))


def _build_report(log_folder: Folder) -> DataFrame:
    names = itertools.chain(["report"], map("report-{}".format, itertools.count(2)))
    target = next(
        log_folder / name for name in names if not (log_folder / name).exists()
    )
    report_df = _get_latest_outcomes(log_folder).select(
        "run_id", "status", "error", *RunTotals._fields
    )
    stored_df = materialize(report_df, target.path)
    if failure := stored_df.filter(col("status") == FAILED).orderBy("run_id").first():
        message = f"run {failure.run_id} failed: {failure.error}; all outcomes are in {target.path}"
        raise FailedRunsError(message, stored_df)
    return stored_df.drop("error")
