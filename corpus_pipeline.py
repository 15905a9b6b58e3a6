"""From raw documents to packed training sequences: filter, deduplicate, pack.

    python corpus_pipeline.py DATA_DIR OUTPUT

Reads `documents.parquet` and `labels.parquet` from DATA_DIR. Writes the token `sequences`, the
cleaned `documents` and the `pieces` table that maps between them to the new directory OUTPUT.
See `kentro.llm.stages`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kentro.llm import corpus, stages
from kentro.session import get_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_copies),
    ("repeated_passages", stages.cut_repeats),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return each piece's packed position.

    Results are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(get_session(settings=corpus.SETTINGS), arguments.data_dir, arguments.output)
