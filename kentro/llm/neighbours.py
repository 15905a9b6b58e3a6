"""Pair each document with the next one in ID order, without a single-partition sort."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lead, lit, xxhash64

from kentro.llm.corpus import select_id_and_text

# Target rows per ID range, and the approximate maximum number of ranges (8 MB of boundaries).
RANGE_ROWS = 32
MAX_RANGES = 2**20


def with_next_text(
    docs: DataFrame,
    range_rows: int = RANGE_ROWS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text` and the next text by ID as `following`, wrapping around at the end.

    Texts are shuffled once, partitioned by ID range, so consecutive documents in a range are
    adjacent in the output. The first row of each range is also replicated to the previous range.

    Null text is treated as empty, and text length is unrestricted. Rows with the same ID are
    ordered by text, and a row with a null ID is paired with itself. Other columns are ignored, and
    empty input gives empty output.
    """
    docs = select_id_and_text(docs, key, text).fillna({"text": ""})
    range_starts = _sample_range_starts(docs.select("doc_id").dropna(), range_rows)

    @arrow_udf("long")
    def encode_range(ids: pa.Array) -> pa.Array:
        """Return twice each ID's 1-based range number, minus one if the ID starts the range."""
        values = ids.to_numpy()
        return pa.array(
            range_starts.searchsorted(values)
            + range_starts.searchsorted(values, "right")
        )

    partitioned = (
        docs.withColumn("code", encode_range(coalesce("doc_id", lit(0))))
        .selectExpr(
            "*", "explode(sequence(0L, if(doc_id IS NULL, 0L, code % 2))) AS lent"
        )
        .selectExpr(
            "doc_id",
            "text",
            "lent",
            f"if(doc_id IS NULL, -1 - pmod(hash(text), {MAX_RANGES}), "
            f"pmod((code + 1) DIV 2 - lent, {max(1, len(range_starts))})) AS part",
        )
    )
    next_text = lead("text").over(
        Window.partitionBy("part").orderBy("lent", "doc_id", "text")
    )
    paired = partitioned.withColumn("following", next_text).filter("lent = 0")
    return paired.selectExpr(
        "doc_id", "text", "if(doc_id IS NULL, text, following) AS following"
    )


def _sample_range_starts(ids: DataFrame, range_rows: int) -> np.ndarray:
    """Return sorted range boundaries: the minimum ID and a bounded, uniform sample of the rest."""
    n_ids, min_id = ids.agg(count("*"), F.min("doc_id")).first()
    step = max(range_rows, n_ids // MAX_RANGES)
    sampled_ids = ids.filter(
        (xxhash64("doc_id") % step == 0) | (col("doc_id") == min_id)
    )
    return np.unique(sampled_ids.distinct().toArrow()["doc_id"].to_numpy())
