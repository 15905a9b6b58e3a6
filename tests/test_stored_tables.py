import datetime
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from kentro import Model
from kentro.frames import create_local_dataframe
from kentro.operators.upkeep import LabelledPoints, daily_totals, open_totals_table
from kentro.plans import upkeep, upkeep_sql
from kentro.sources.folders import Folder
from kentro.sources.keyed_table import KeyedTable
from kentro.sources.scratch import ScratchFolder, new_path
from kentro.sources.tables import read_table, load_model
from tests.compare import assert_same_rows, connect_duckdb
from tests.helpers import get_max_output_rows, make_points_df

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])


def rows(spark, **id_by_value):
    return create_local_dataframe(
        spark, [(key, value) for value, key in id_by_value.items()], SCHEMA
    )


def test_compaction_preserves_upserts_and_deletes(spark, table, monkeypatch):
    monkeypatch.setattr("kentro.sources.keyed_table.MAX_CHANGE_FOLDERS", 3)
    assert table.read().isEmpty()
    table.replace(rows(spark, a=1, b=2, c=3))
    table.upsert(rows(spark, d=2, e=4))
    table.upsert(rows(spark, f=2, gone=3), delete_where=col("value") == "gone")
    snapshot_df = table.read()
    assert not table.obsolete_folders()
    table.upsert(rows(spark, g=3))
    assert dict(snapshot_df.collect()) == {1: "a", 2: "f", 4: "e"}
    assert len(table.obsolete_folders()) == 4
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)
    assert sorted(table.read().collect()) == [(1, "a"), (2, "f"), (3, "g"), (4, "e")]


def test_upsert_is_idempotent_per_version(spark, table):
    table.upsert(rows(spark, a=1), version=5)
    table.upsert(rows(spark, b=1), version=5)
    assert table.read().collect() == table.changes(5).collect() == [(1, "a")]


def test_failed_write_leaves_table_readable(spark, table):
    table.replace(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "int(id) id", "if(id = 7, raise_error('lost'), 'b') value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert table.read().collect() == [(1, "a")]
    table.upsert(rows(spark, c=1))
    assert table.read().collect() == [(1, "c")]


def test_scratch_folder_uses_shared_storage_and_is_cleaned_up(spark):
    shared_dir = new_path(spark, "probe").rsplit("/", 1)[0]
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    with ScratchFolder(spark) as scratch:
        [file_path] = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        assert shared_dir in file_path and Folder(spark, file_path).exists()
    assert not Folder(spark, file_path).exists()


def test_merge_handles_late_and_duplicate_changes_across_batches(
    spark, awkward_tables, tmp_path
):
    labelled_points = LabelledPoints(spark, str(tmp_path))
    model = load_model(spark, awkward_tables)
    labelled_points.load(read_table(spark, awkward_tables, "points"), model)
    changes_df = read_table(spark, awkward_tables, "point_changes")
    is_deleted_or_recent = col("deleted") | (
        col("changed_at") > lit("2025-03-10 12:00:00Z")
    )
    for batch_df in (
        changes_df.filter(is_deleted_or_recent),
        changes_df.filter(~is_deleted_or_recent),
        changes_df,
    ):
        labelled_points.merge(batch_df, model)
    assert labelled_points.table.changes(labelled_points.table.version).isEmpty()
    expected = connect_duckdb(awkward_tables).sql(upkeep_sql.MERGE_POINT_CHANGES)
    assert_same_rows(labelled_points.read().toArrow(), expected.to_arrow_table())


def test_model_swap_is_idempotent(spark, awkward_tables, tmp_path):
    labelled_points = LabelledPoints(spark, str(tmp_path))
    flows = upkeep.relabel_on_model_swap(spark, awkward_tables, str(tmp_path)).collect()
    labels = sorted(labelled_points.read().collect())
    moves = sorted(labelled_points.moves.read().collect())
    assert (
        len(moves)
        == sum(flow.n_points for flow in flows if flow.old_id != flow.new_id)
        > 0
    )
    rerun_flows = upkeep.relabel_on_model_swap(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    assert sorted(rerun_flows) == sorted(flows)
    assert sorted(labelled_points.read().collect()) == labels
    assert sorted(labelled_points.moves.read().collect()) == moves


def test_reprocessing_a_day_overwrites_its_totals(spark, awkward_tables, tmp_path):
    before = upkeep.refresh_cluster_totals(
        spark, awkward_tables, str(tmp_path)
    ).collect()
    points_df, changes_df = (
        read_table(spark, awkward_tables, t) for t in ("points", "point_changes")
    )
    day = datetime.date(2025, 3, 10)
    totals_table = open_totals_table(spark, str(tmp_path))
    model = load_model(spark, awkward_tables)
    totals_table.upsert(daily_totals(points_df.limit(0), changes_df, model, [day]))
    after = totals_table.read().collect()
    assert len(after) == len(before)
    assert {row for row in after if row.day != day} == {
        row for row in before if row.day != day
    }
    assert sum(row.n_points for row in after if row.day == day) == 2


def test_model_swap_excludes_flows_from_previous_swaps(spark, tmp_path):
    labelled_points = LabelledPoints(spark, str(tmp_path))
    labelled_points.load(
        make_points_df(spark, [(0, 0), (4, 0), (9, 0)]), Model({0: (0, 0)})
    )
    labelled_points.swap_model(Model({0: (0, 0), 1: (9, 0)}))
    flows = labelled_points.swap_model(Model({0: (0, 0), 1: (5, 0)})).collect()
    assert sorted(flow[:3] for flow in flows) == [(0, 0, 1), (0, 1, 1), (1, 1, 1)]


def test_daily_totals_avoid_cross_joining_intervals_with_days(spark):
    # For every pair of days a < b in a year, point (a, b) is inserted on day a and deleted on day b.
    day_pairs_df = spark.range(365 * 365).selectExpr(
        "id", "id DIV 365 AS a", "id % 365 AS b"
    )
    changes_df = (
        day_pairs_df.filter("a < b")
        .selectExpr("*", "explode(array(a, b)) AS day")
        .selectExpr(
            "id * 365 + day AS change_id",
            "id AS point_id",
            "timestamp_seconds(day * 86400) AS changed_at",
            "day = b AS deleted",
            "double(a) AS x",
            "if(b = 1, 9e99, 1D) AS y",
        )
    )
    totals_df = daily_totals(make_points_df(spark, []), changes_df, Model({0: (0, 0)}))
    rows = sorted(totals_df.collect())
    expected = [((day + 1) * (364 - day), day / 2, 1) for day in range(1, 364)]
    assert [row[2:] for row in rows[1:-1]] == expected
    assert get_max_output_rows(totals_df) <= 365 * 365
