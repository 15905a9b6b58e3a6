import hashlib
import itertools
import random
import re
from collections import Counter, namedtuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from kentro.frames import create_local_dataframe
from kentro.llm import corpus
from kentro.llm.forest import MerkleForest
from kentro.llm.merkle import (
    compare_snapshots,
    compare_trees,
    compare_versions,
    merkle_tree,
    take_snapshot,
)
from kentro.llm.neighbours import with_next_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

TEXTS = st.text("ab#é \n", max_size=25)
PUNCTUATED_TEXTS = st.lists(
    st.sampled_from(["a", "é", ". ", "! ", "?", " ", "\n", "#"])
).map("".join)

Difference = namedtuple("Difference", "equal likeness removed added")


def plain_root(text: str | None) -> str:
    def hash_node(level: int, *parts: bytes) -> bytes:
        return hashlib.sha256(bytes([level]) + b"".join(parts)).digest()[
            : 32 if level == 3 else 16
        ]

    sections, section_ended = [], True
    for line in (text or "").split("\n"):
        line_digest = hash_node(
            1, *(hash_node(0, part.encode()) for part in re.split(r"(?<=[.!?]) ", line))
        )
        if section_ended or line.startswith("#"):
            sections.append([])
        sections[-1].append(line_digest)
        section_ended = not line.strip() or line_digest[0] % 8 == 0
    return hash_node(3, *(hash_node(2, *section) for section in sections)).hex()


def count_sentences(*texts: str) -> Counter:
    return Counter(part for text in texts for part in re.split(r"\n|(?<=[.!?]) ", text))


def reference_similarity(old: str, new: str) -> float:
    shared_chars = sum(
        len(sentence) + 1
        for sentence in (count_sentences(old) & count_sentences(new)).elements()
    )
    return 2 * shared_chars / (len(old) + len(new) + 2)


def diff_texts(old: str, new: str) -> Difference:
    """Diff two texts as the middle pair of a three-pair batch."""
    forest = MerkleForest.of(pa.array([old + new, old, None, new]))
    diff = forest.differences(np.array([0, 1, 3]), np.array([3, 3, 2]))[1].as_py()
    spans = (
        [tuple(span.values()) for span in diff[name]] for name in ("removed", "added")
    )
    return Difference(diff["equal"], diff["likeness"], *spans)


@given(
    st.lists(
        TEXTS | PUNCTUATED_TEXTS | st.text("a\n\r\x1c\x85\u2003") | st.none(),
        min_size=1,
    )
)
def test_batched_roots_match_per_text_reference(texts):
    assert MerkleForest.of(pa.array(texts, pa.string())).roots.to_pylist() == [
        *map(plain_root, texts)
    ]


@given(TEXTS, TEXTS)
def test_diff_reports_equality_and_shared_paragraph_similarity(old, new):
    unmatched, shared_chars = new.split("\n"), 0
    for paragraph in old.split("\n"):
        if paragraph in unmatched:
            unmatched.remove(paragraph)
            shared_chars += len(paragraph) + 1
    diff = diff_texts(old, new)
    assert diff.equal == (old == new)
    assert diff.likeness == pytest.approx(2 * shared_chars / (len(old) + len(new) + 2))
    added = [part for start, end in diff.added for part in new[start:end].split("\n")]
    assert sorted(added) == sorted(unmatched)


@given(PUNCTUATED_TEXTS, PUNCTUATED_TEXTS)
def test_tree_diff_matches_brute_force_sentence_diff(old, new):
    diff = diff_texts(old, new)
    before = count_sentences(old)
    after = count_sentences(new)
    assert diff.equal == (old == new)
    assert (
        count_sentences(*(old[start:end] for start, end in diff.removed))
        == before - after
    )
    assert (
        count_sentences(*(new[start:end] for start, end in diff.added))
        == after - before
    )
    assert diff.likeness == pytest.approx(reference_similarity(old, new))


def test_diff_locates_edit_within_a_paragraph():
    diff = diff_texts("One. Two? Three! Four.", "One. Two? 3! Four.")
    assert (diff.removed, diff.added) == ([(10, 16)], [(10, 12)])


def test_added_line_break_changes_root_but_not_sentences():
    assert diff_texts("One. Two.", "One.\nTwo.") == (False, 1.0, [], [])


def test_diff_locates_edits_and_other_section_digests_are_unchanged():
    rng = random.Random(12)
    paragraphs = [generate_text(rng, 10) for _ in range(400)]
    changed = [
        *paragraphs[:5],
        "inserted",
        *paragraphs[5:200],
        "new",
        "text",
        *paragraphs[201:],
    ]
    old = "\n".join(paragraphs)
    new = "\n".join(changed)
    diff = diff_texts(old, new)
    assert [old[start:end] for start, end in diff.removed] == [paragraphs[200]]
    assert [new[start:end] for start, end in diff.added] == ["inserted", "new\ntext"]
    old_digests, new_digests = (
        MerkleForest.of(pa.array([old, new]))
        .store()
        .field("section_digests")
        .to_pylist()
    )
    sections = [
        old_digests[start : start + 16] for start in range(0, len(old_digests), 16)
    ]
    assert (
        len(sections) > 30
        and sum(digest not in new_digests for digest in sections) <= 3
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "line\n" * 50_000]
    df = with_extra_columns(
        create_local_dataframe(spark, [(text,) for text in texts], "text string"),
        "root",
    )
    tree = merkle_tree(col("text"))
    result_df = df.coalesce(1).select(
        tree["root"],
        compare_trees(tree, merkle_tree(lit("x")))["likeness"],
        compare_trees(tree, when(col("text") == "x", tree))["equal"],
    )
    assert result_df.collect() == [
        (plain_root(text), float(text == "x"), text == "x" or None) for text in texts
    ]
    assert result_df.limit(0).collect() == []


def test_compare_versions_handles_edge_cases_across_multiple_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "x", "One. Two.\n" * 50_000, "One. Two. Six."]
    paired_df = with_next_text(
        documents(spark, [*enumerate(texts), (3, "x"), (None, None)])
    )
    docs = with_extra_columns(
        paired_df.selectExpr("*", "nullif(left(text, 9), '') AS `a.c`"), "fingerprint"
    )
    rows = compare_versions(docs, "following", "a.c").collect()
    assert len(rows) == len(texts) + 2
    for row, name in itertools.product(rows, ["following", "a.c"]):
        roots = row.fingerprint, row[f"{name}_fingerprint"]
        assert roots == (plain_root(row.text), plain_root(row[name]))
        similarity = reference_similarity(row.text, row[name] or "")
        assert row[f"to_{name}"].likeness == pytest.approx(similarity)
    assert compare_versions(docs.limit(0), "following").collect() == []


@pytest.fixture(scope="module")
def snapshots(spark) -> list:
    unchanged = [*enumerate(EDGE_CASE_TEXTS, start=10)] * 2
    old = [*unchanged, (1, "One. Two. Six."), (2, "gone"), (4, None), (None, "a")]
    new = [
        *unchanged,
        (1, "One. Ten. Six."),
        (1, "A lesser text"),
        (3, None),
        (4, ""),
        (None, "b"),
    ]
    tables = (
        with_extra_columns(documents(spark, rows), "tree").coalesce(1)
        for rows in (old, new)
    )
    return [
        corpus.materialize_result(take_snapshot(docs), "snapshot") for docs in tables
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_snapshot_diff_reports_change_types_and_spans(
    snapshots, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert sorted(compare_snapshots(*snapshots).collect()) == [
        (1, "edited", pytest.approx(2 / 3), [(5, 9)], [(5, 9)]),
        (2, "deleted", None, None, None),
        (3, "created", None, None, None),
    ]


def test_equal_and_empty_snapshots(spark, snapshots):
    old = snapshots[0]
    empty = take_snapshot(documents(spark, []))
    assert compare_snapshots(old, old).collect() == []
    changes = [row.change for row in compare_snapshots(old, empty).collect()]
    assert changes == ["deleted"] * (len(EDGE_CASE_TEXTS) + 3)
