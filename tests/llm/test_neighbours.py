import pytest

from kentro.llm.neighbours import with_next_text
from tests.llm.corpora import documents, with_extra_columns


@pytest.mark.parametrize("range_rows", [1, 3, 1000])
def test_adds_next_text_to_every_row(spark, range_rows):
    keyed_rows = [
        (-(2**62), "a"),
        (0, None),
        (5, "b"),
        (5, "b"),
        (5, "c"),
        (9, "d"),
        (2**62 + 1, "e"),
    ]
    docs = with_extra_columns(
        documents(spark, [*keyed_rows, (None, "x")]), "following", "part", "lent"
    )
    expected = [
        (doc_id, text or "", next_text or "")
        for (doc_id, text), (_, next_text) in zip(
            keyed_rows, [*keyed_rows[1:], keyed_rows[0]]
        )
    ]
    actual = map(tuple, with_next_text(docs, range_rows).collect())
    assert sorted(actual, key=str) == sorted([*expected, (None, "x", "x")], key=str)


def test_single_document_wraps_around_and_empty_table_returns_no_rows(spark):
    docs = documents(spark, {1: "a"})
    assert with_next_text(docs).collect() == [(1, "a", "a")]
    assert with_next_text(docs.limit(0)).collect() == []
