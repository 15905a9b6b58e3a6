"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory holding the
labelled documents used to train the classifiers. All stages but the last preserve the input
columns, whatever their names. Empty input yields empty output, and null text is treated as empty.
Texts are never truncated; a task processes very long texts one at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kentro.llm import jobs
from kentro.llm.corpus import column
from kentro.llm.jaccard import drop_near_duplicates
from kentro.llm.packing import BinPackingRule, assemble_sequences, pack_with_ids
from kentro.llm.quality import score_quality
from kentro.llm.repeats import remove_repeats
from kentro.llm.toxicity import score_toxicity
from kentro.sources.folders import Folder
from kentro.sources.scratch import ScratchFolder, materialize, new_path
from kentro.sources.tables import read_table

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability of at least 0.5. Duplicate rows get the same result."""
    scored = score_toxicity(_wrap_rows(docs), jobs.toxicity_model(spark, data_dir))
    return scored.filter("score < 0.5").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows whose probability of being well written is at least 0.5.

    Duplicate rows get the same result. If the ratings have fewer than two distinct grades, the
    model cannot discriminate and all rows are kept.
    """
    model = jobs.quality_model(spark, data_dir)
    if len(model.grades) == 1:
        return docs
    scored = score_quality(_wrap_rows(docs), model, jobs.WELL_WRITTEN_GRADE)
    return scored.filter("tail_probability >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by id and keep the smallest id in each group of near duplicates.

    Rows with a null id or no words never count as near duplicates and are kept.
    """
    return drop_near_duplicates(docs, threshold=0.75, n_words=5)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte passages at character boundaries and update `n_chars`.

    A document whose text is removed entirely is kept with empty text. Null text stays null, rows
    with a null id are unchanged, and rows that share an id are deduplicated.
    """
    deduplicated = remove_repeats(_wrap_rows(docs), width=100, whole_characters=True)
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length(text)).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the pieces of all rows, including rows with a null id, into training sequences.

    Each piece includes its token `ids`. A text longer than one sequence is split into several pieces.
    """
    return pack_with_ids(
        jobs.build_checksummed_pieces(docs), BinPackingRule(tokens=jobs.SEQUENCE_TOKENS)
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next one to read.

    The last stage must be a packing stage. Creates the `output` folder (by default under the shared
    folder) and writes the cleaned `documents`, the training `sequences`, the `pieces` that map
    documents to positions in those sequences, and finally `_SUCCESS`. Returns the pieces.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = Folder(spark, output or new_path(spark, "corpus")).create()
    *cleaning_stages, packing_stage = (stage for _, stage in stages)
    with ScratchFolder(spark) as scratch:
        paths = [
            *(scratch.new_path() for _ in cleaning_stages[1:]),
            (folder / "documents").path,
        ]
        for stage, path in zip(cleaning_stages, paths, strict=True):
            docs = materialize(stage(spark, docs, data_dir), path)
        packed = scratch.materialize(packing_stage(spark, docs, data_dir))
        assemble_sequences(packed).write.parquet((folder / "sequences").path)
        pieces = materialize(packed.drop("ids"), (folder / "pieces").path)
    folder.mark_finished()
    logger.info("the training sequences are in %s", folder.path)
    return pieces


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects input columns from overwrites."""
    return docs.select(
        "doc_id", "text", struct(*map(column, docs.columns)).alias("row")
    )
