"""However a feed is ordered, batched, repeated or interrupted, the result is that of one batch."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kentro import Model
from kentro.plans import streams, streams_sql
from kentro.sources.keyed_table import KeyedTable
from kentro.sources.tables import load_model
from kentro.streaming import decay, tracking
from kentro.streaming.feed import FeedJob
from kentro.streaming.lines import LineLabeller
from tests.compare import assert_same_rows, connect_duckdb
from tests.helpers import run_cases_concurrently

FEED_JOBS = [
    (streams.stream_cluster_windows, streams_sql.STREAM_CLUSTER_WINDOWS),
    (streams.stream_drift_alerts, streams_sql.STREAM_DRIFT_ALERTS),
    (streams.stream_kmeans_decay, streams_sql.STREAM_KMEANS_DECAY),
    (streams.stream_latest_cluster, streams_sql.STREAM_LATEST_CLUSTER),
    (streams.stream_cluster_transitions, streams_sql.STREAM_CLUSTER_TRANSITIONS),
]


class SimulatedFeed:
    """A data folder into which a table's rows arrive shuffled, in overlapping thirds."""

    def __init__(self, source: str, name: str, folder):
        self.rows = pq.read_table(f"{source}/{name}.parquet")
        self.order = random.Random(3).sample(range(len(self.rows)), len(self.rows))
        self.files = folder / f"{name}.parquet"
        self.files.mkdir(parents=True)
        self.data_dir = str(folder)
        shutil.copy(f"{source}/model_centroids.parquet", folder)

    def deliver(self, first_row: int, repeats: int = 5) -> None:
        chosen = self.order[first_row::3] + self.order[:repeats]
        pq.write_table(self.rows.take(chosen), self.files / f"{first_row}.parquet")

    def expected(self, sql: str):
        return connect_duckdb(self.data_dir).sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def feed_outcomes(request, spark, awkward_tables, tmp_path_factory):
    root, stops = tmp_path_factory.mktemp("feeds"), {}

    def stoppable(method):
        def call(self, *arguments, **options):
            result = method(self, *arguments, **options)
            job_name = Path(self.folder.path).relative_to(root).parts[0]
            if stops.get(job_name) == method.__name__:
                raise OSError(f"stopped after {stops.pop(job_name)}")
            return result

        return call

    def outcome(job, sql):
        feed = SimulatedFeed(awkward_tables, "point_feed", root / job.__name__)
        catch_up = partial(job, spark, feed.data_dir, f"{feed.data_dir}/out")
        snapshots = []
        # One stop follows a batch's first upsert, the other its last write but not yet its commit.
        for first_row, stop in [(0, None), (1, "upsert"), (2, "process"), (5, None)]:
            feed.deliver(first_row)
            if stop:
                stops[job.__name__] = stop
                with pytest.raises(
                    StreamingQueryException, match=f"stopped after {stop}"
                ):
                    catch_up()
            snapshots.append((catch_up().toArrow(), feed.expected(sql)))
        return snapshots

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(KeyedTable, "upsert", stoppable(KeyedTable.upsert))
        patched.setattr(FeedJob, "process", stoppable(FeedJob.process))
        return run_cases_concurrently(request, outcome)


@pytest.mark.parametrize(
    ("job", "sql"), FEED_JOBS, ids=[job.__name__ for job, _ in FEED_JOBS]
)
def test_feed_jobs_are_right_after_every_delivery(request, feed_outcomes, job, sql):
    for actual, expected in feed_outcomes[request.node.name].result():
        assert_same_rows(actual, expected)


def test_lines_are_labelled_or_quarantined_once(spark, awkward_tables, tmp_path):
    lines = SimulatedFeed(awkward_tables, "point_lines", tmp_path / "in")
    output = tmp_path / "out"
    for third in range(3):
        lines.deliver(third, repeats=0)
        labelled = streams.stream_label_lines(spark, lines.data_dir, str(output))
        assert_same_rows(
            labelled.toArrow(), lines.expected(streams_sql.STREAM_LABEL_LINES)
        )
        # Without its commit record, the batch is run again on the next start.
        for record in (output / "checkpoint" / "commits").glob(f"*{third}*"):
            record.unlink()
    rejected = LineLabeller(
        spark, str(output), load_model(spark, awkward_tables)
    ).quarantine()
    line_ids = [row.line_id for part in (labelled, rejected) for row in part.collect()]
    assert sorted(line_ids) == sorted(lines.rows["line_id"].to_pylist())


def make_daily_readings(spark, first: int, end: int, x: str = "id % 2 * 10"):
    """One reading a day from a single source, whose id is the day's number."""
    times = (
        f"timestamp_seconds(id * 86400) AS {name}"
        for name in ("event_time", "received_at")
    )
    return spark.range(first, end, 1, 1).selectExpr(
        "id AS reading_id", "1L AS source_id", *times, f"double({x}) AS x", "0D AS y"
    )


def test_a_batch_stopped_part_way_keeps_its_finished_days(spark, tmp_path, monkeypatch):
    job = decay.DecayingModel(spark, str(tmp_path), Model({0: (0, 0)}), decay=0.5)
    batch = make_daily_readings(spark, 0, 4, x="if(id = 0, 105, 0)")
    steps = [decay.lloyd_step] * 2
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(decay, "lloyd_step", lambda *arguments: steps.pop()(*arguments))
        job.process(batch, 0)
    expected = [(1, 105, 0, 1), (1, 35, 0, 1.5), (1, 15, 0, 1.75), (1, 7, 0, 1.875)]
    assert [row[2:] for row in sorted(job.read().collect())] == expected[:2]
    job.process(batch, 0)
    assert [row[2:] for row in sorted(job.read().collect())] == expected


@pytest.mark.parametrize("n_days", [3, 300])
def test_a_late_reading_is_ordered_among_its_neighbours_only(
    spark, tmp_path, monkeypatch, n_days
):
    job = tracking.ClusterTransitions(
        spark, str(tmp_path), Model({0: (0, 0), 1: (10, 0)})
    )
    job.process(make_daily_readings(spark, 0, n_days).filter("reading_id != 1"), 0)
    n_sorted, cut = [], tracking._slice
    monkeypatch.setattr(
        tracking, "_slice", lambda rows: n_sorted.append(rows.count()) or cut(rows)
    )
    job.process(make_daily_readings(spark, 1, 2), 1)
    assert n_sorted == [3]
    assert sorted(row.reading_id for row in job.read().collect()) == list(
        range(1, n_days)
    )
