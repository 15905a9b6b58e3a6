import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.llm import packs, repeats
from kentro.llm.repeats import remove_repeats, find_repeated_spans
from kentro.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)


def brute_force_spans(texts: dict, width: int) -> list[tuple[int, int, int]]:
    seen, spans = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans += [
            (doc_id, *match.span()) for match in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


def make_repetitive_corpus() -> dict:
    rng = random.Random(1)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 40)
    line = generate_text(rng, 9)
    texts = [
        base,
        base,
        *(replace_random_words(rng, base, n) for n in (1, 5, 20)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)} {line}"
        for _ in range(30)
    ]
    texts += [
        generate_text(rng, 30) + generate_text(rng, 20)[:n] * (2 + 130 // n)
        for n in range(1, 80, 3)
    ]
    texts.append(generate_text(rng, 15_000) + base + generate_text(rng, 50) * 2)
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


@settings(deadline=None)
@given(st.text("ab\0é", max_size=120), st.integers(1, 20))
def test_suffixes_are_sorted_and_grouped_by_fixed_length_prefix(text, depth):
    data = text.encode() * 2
    starts = np.arange(max(0, len(data) - depth + 1))
    order, is_first = sort_suffixes(
        np.frombuffer(data + bytes(8), np.uint8), starts, depth
    )
    windows = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(is_first) == [
        i == 0 or windows[i - 1] != window for i, window in enumerate(windows)
    ]


@pytest.mark.parametrize(
    "width, hot_runs", [(100, 10**6), (100, 4), (50, 1), (7, 40), (1, 9)]
)
def test_spans_match_brute_force(spark, monkeypatch, width, hot_runs):
    monkeypatch.setattr(packs, "MAX_LANES", 3)
    monkeypatch.setattr(repeats, "ANCHORS_PER_BUCKET", 2**15)
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 2**18)
    texts = make_repetitive_corpus()
    spans_df = find_repeated_spans(documents(spark, texts), width, hot_runs=hot_runs)
    assert sorted(map(tuple, spans_df.collect())) == brute_force_spans(texts, width)


def test_match_requires_full_window_within_one_document(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=100))
    texts = {1: f"<{text}>", 2: text[:99], 3: text[99:], 4: f"[{text}]", 5: text}
    assert sorted(
        find_repeated_spans(documents(spark, texts).coalesce(1)).collect()
    ) == [
        (4, 1, 101),
        (5, 0, 100),
    ]


def test_removes_only_repeated_spans_and_preserves_other_columns(spark):
    texts = make_repetitive_corpus()
    result = collect_by_id(
        remove_repeats(
            with_extra_columns(documents(spark, texts), "kept", "start", "runs")
        )
    )
    spans = brute_force_spans(texts, 100)
    for doc_id, text in texts.items():
        data = bytearray((text or "").encode())
        n_bytes = len(data)
        doc_spans = [span for span in spans if span[0] == doc_id]
        for _, start, end in reversed(doc_spans):
            del data[start:end]
        row = result[doc_id]
        assert (row.kept, row.n_bytes, row.n_spans) == (data, n_bytes, len(doc_spans))
        assert (row.n_removed, row.text, row.start) == (
            n_bytes - len(data),
            text,
            "mine",
        )


def test_whole_characters_extends_spans_to_utf8_boundaries(spark):
    # The repeated span starts and ends in the middle of a multi-byte character.
    docs = documents(
        spark, {1: "é" + "0123456789" + "ä", 2: "<©" + "0123456789" + "ö>"}
    )
    assert collect_by_id(remove_repeats(docs, 10))[2].kept == b"<\xc2\xb6>"
    assert (
        collect_by_id(remove_repeats(docs, 10, whole_characters=True))[2].kept == b"<>"
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (1, "aaa"),
        (None, "abcdef"),
        (None, None),
        (2, "abcdeX"),
    ]
    result = (
        remove_repeats(documents(spark, rows), 4).select("doc_id", "kept").collect()
    )
    expected = [(1, b"abcdef"), (2, b"X"), (None, b""), (None, b"abcdef")]
    assert sorted(map(tuple, result), key=str) == expected


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
