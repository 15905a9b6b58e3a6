"""Tests for the shared helpers that the operators rely on to scale."""

import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from kentro.llm import corpus
from kentro.llm.arrays import to_struct
from kentro.llm.texts import LOWERCASE_TABLE, TextBuffer
from tests.helpers import get_executed_plan, settings
from tests.llm.corpora import documents


def test_round_robin_assigns_one_partition_per_group_in_one_shuffle(spark):
    groups = corpus.group_round_robin(
        spark.range(99).selectExpr("int(id % 9) AS part"), 9, "part"
    )
    sizes = groups.applyInArrow(lambda rows: pa.table({"n": [len(rows)]}), "n long")
    partition_sizes = sizes.select(spark_partition_id(), "n")
    assert get_executed_plan(partition_sizes).count("Exchange") == 1
    assert partition_sizes.collect() == [
        (partition_id, 11) for partition_id in range(9)
    ]


def test_filter_on_added_column_does_not_reevaluate_udf(spark):
    def count_words(texts):
        return to_struct(n=TextBuffer.of(texts).words(LOWERCASE_TABLE).counts)

    docs = documents(spark, {1: "a b", 2: None})
    word_counts = corpus.add_columns(docs, count_words, "n long", col("text")).filter(
        "n > 0"
    )
    assert get_executed_plan(word_counts).count("ArrowEvalPython") == 1
    assert word_counts.collect() == [(1, "a b", 2)]


def test_broadcasts_only_tables_within_size_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        right_dfs = (
            corpus.broadcast_if_small(spark.range(100), size) for size in (8, 2**20)
        )
        plans = [
            get_executed_plan(spark.range(9).join(right_df, "id"))
            for right_df in right_dfs
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_preserves_user_session_settings(spark):
    user_settings = dict(zip(corpus.SETTINGS, ["false", "1m"]))
    with settings(spark, user_settings), corpus.working_space(spark):
        assert {name: spark.conf.get(name) for name in user_settings} == user_settings
