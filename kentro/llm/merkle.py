"""Document Merkle trees: compare root hashes to test equality, and subtrees to locate edits.

Each line is a paragraph. Paragraphs are grouped into sections, and sections under the root. A
section ends at a blank line, before a heading, or at a paragraph whose digest marks a boundary.
These boundaries depend only on local content (content-defined chunking), so an insertion leaves all
later sections unchanged. The leaves are sentences, which end at a space after `.`, `!` or `?`, so
edits can be located even in a text that is one long line.

`merkle_tree` and `compare_trees` are column functions that process each row independently and leave
other columns untouched. `take_snapshot` and `compare_snapshots` apply them to two versions of a
corpus, and `compare_versions` compares texts within a row. Tree construction and comparison are
implemented in `kentro.llm.forest`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kentro.frames import quote_identifier
from kentro.llm.arrays import to_struct
from kentro.llm.corpus import (
    add_columns,
    broadcast_if_small,
    column,
    select_id_and_text,
    materialize_result,
    deduplicate_by_id,
    limit_arrow_batch_size,
)
from kentro.llm.forest import DIFF_SCHEMA, TREE_SCHEMA, MerkleForest
from kentro.llm.texts import text_chunks


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of each full text as a `TREE_SCHEMA` struct.

    The `root` field is the text's fingerprint. Null text is treated as empty.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(TREE_SCHEMA))

    @arrow_udf(TREE_SCHEMA)
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_chunks(texts):
                yield MerkleForest.of(texts[rows]).store().cast(arrow_type)

    return build_trees(make_valid_utf8(text.cast("string")))


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees without their texts. Return a `DIFF_SCHEMA` struct, or null if either is null.

    `removed` and `added` are the spans, in code points, of sentences found only in the old or only
    in the new text. `likeness` is the fraction of both texts outside those spans, from 0 to 1. Moved
    content does not count as an edit, although `equal` is then false. Sections are matched first,
    then paragraphs, then sentences; among duplicates, the earliest occurrences are matched.
    """

    @arrow_udf(DIFF_SCHEMA)
    def diff_trees(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        forest = MerkleForest.load(pa.concat_arrays([old_trees, new_trees]))
        return forest.differences(*np.arange(2 * len(old_trees)).reshape(2, -1))

    return diff_trees(old, new)


def compare_versions(docs: DataFrame, *versions: str, text: str = "text") -> DataFrame:
    """Add a `fingerprint` for each text and diff the text against each column in `versions`.

    Each version adds a `<version>_fingerprint` column and a `to_<version>` diff in the format of
    `compare_trees`. Trees stay local to their task, and duplicate texts within a batch of rows are
    hashed only once.

    Texts are not truncated, and null text is treated as empty. Rows are processed independently, so
    duplicate rows get identical results. Existing columns with the output names are overwritten.
    """
    fields = {"fingerprint": "string"}
    for name in versions:
        fields |= {
            f"{name}_fingerprint": "string",
            f"to_{name}": f"struct<{DIFF_SCHEMA}>",
        }

    def compare_batch(*columns: pa.Array) -> pa.StructArray:
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        forest = MerkleForest.of(texts.dictionary)
        base_indices, *version_indices = texts.indices.to_numpy().reshape(
            len(columns), -1
        )
        results = [forest.roots.take(base_indices)]
        for indices in version_indices:
            results += [
                forest.roots.take(indices),
                forest.differences(base_indices, indices),
            ]
        return to_struct(**dict(zip(fields, results, strict=True)))

    schema = ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in fields.items()
    )
    text_columns = (
        make_valid_utf8(column(name).cast("string")) for name in (text, *versions)
    )
    return add_columns(docs, compare_batch, schema, *text_columns)


def take_snapshot(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's `doc_id` and `tree`, to be stored and compared with a later snapshot.

    Rows are deduplicated by ID, keeping the lexicographically greatest text. Rows with a null ID
    are dropped because they cannot be matched across snapshots.
    """
    limit_arrow_batch_size(docs.sparkSession)
    unique_docs = deduplicate_by_id(
        select_id_and_text(docs, key, text).dropna(subset="doc_id"), "doc_id", "text"
    )
    return unique_docs.select("doc_id", merkle_tree(col("text")).alias("tree"))


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `doc_id` and `change` for each document that differs between two stored snapshots.

    `change` is "created", "deleted" or "edited". Edited documents also have `likeness`, `removed`
    and `added` from `compare_trees`; these are null otherwise. Only root hashes are joined at
    first, so the full trees of unchanged documents are never decoded.
    """
    old, new = old.selectExpr("doc_id", "tree AS old"), new.selectExpr(
        "doc_id", "tree AS new"
    )
    old_roots = old.selectExpr("doc_id", "old.root AS old")
    new_roots = new.selectExpr("doc_id", "new.root AS new")
    changed_roots = old_roots.join(new_roots, "doc_id", "full").where(
        "old IS DISTINCT FROM new"
    )
    change_sql = "if(old IS NULL, 'created', if(new IS NULL, 'deleted', 'edited'))"
    changes = materialize_result(
        changed_roots.selectExpr("doc_id", f"{change_sql} AS change"), "changes"
    )
    edited_ids = broadcast_if_small(changes.where("change = 'edited'").select("doc_id"))
    old, new = (
        snapshot.join(edited_ids, "doc_id", "left_semi") for snapshot in (old, new)
    )
    diff_column = compare_trees(col("old"), col("new")).alias("edit")
    diffs = old.join(new, "doc_id").select("doc_id", diff_column)
    return changes.join(diffs, "doc_id", "left").select(
        "doc_id", "change", "edit.likeness", "edit.removed", "edit.added"
    )
