"""Test periodic run detection against a brute-force reference, using synthetic repetitive texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kentro.llm import periodic
from kentro.llm.periodic import (
    PeriodicRunRule,
    collapse_periodic_runs,
    find_periodic_runs,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    words,
)


def brute_force_scan(text, min_repeats=4, min_length=6) -> dict:
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    runs = []
    word_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    for period in range(1, len(tokens) // min_repeats + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        min_matches = max(min_length, min_repeats * period) - period
        for match in re.finditer(b"\1{%d,}" % min_matches, match_mask):
            run = tokens[match.start() : match.end() + period]
            if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                runs.append((match.start(), period, len(run)))
    dropped = {i for start, period, n in runs for i in range(start + period, start + n)}
    return {
        "n_words": len(tokens),
        "runs": [
            {"start": start, "length": n, "period": period}
            for start, period, n in sorted(runs)
        ],
        "collapsed": " ".join(
            word for i, word in enumerate(tokens) if i not in dropped
        ),
    }


def brute_force_cut(text, *rule_args) -> dict:
    data = (text or "").encode()
    cuts = []
    dropped = set()
    for run in brute_force_scan(text, *rule_args)["runs"]:
        dropped.update(
            range(run["start"] + run["period"], run["start"] + run["length"])
        )
    tokens = list(re.finditer(rb"\s*\S+|\s+", data))
    for i in sorted(dropped):
        if i - 1 not in dropped:
            cuts.append({"start": tokens[i].start(), "length": 0})
        cuts[-1]["length"] += len(tokens[i][0])
    retained = b"".join(token[0] for i, token in enumerate(tokens) if i not in dropped)
    return {"n_dropped": len(dropped), "cuts": cuts, "kept": text and retained.decode()}


def run_scan(texts, *rule_args) -> list[dict]:
    rows = PeriodicRunRule(*rule_args).apply(pa.array(texts, pa.string())).to_pylist()
    return [row | {"collapsed": row["collapsed"].decode()} for row in rows]


REPETITIVE_TEXTS = st.recursive(
    st.sampled_from(["a ", "b\n", "A\t", "語  "]),
    lambda children: st.builds(
        lambda parts, n: ("".join(parts) * n)[:400],
        st.lists(children, max_size=4),
        st.integers(1, 6),
    ),
)


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_TEXTS, max_size=4), st.integers(2, 5), st.integers(1, 9))
def test_nested_runs_match_brute_force(texts, min_repeats, min_length):
    rule_args = min_repeats, min_length
    assert run_scan(texts, *rule_args) == [
        brute_force_scan(text, *rule_args) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(REPETITIVE_TEXTS | REPETITIVE_TEXTS.map(str.strip), max_size=4),
    st.integers(2, 5),
    st.integers(1, 9),
)
def test_cuts_match_brute_force(texts, min_repeats, min_length):
    rows = (
        PeriodicRunRule(min_repeats, min_length)
        .cut(pa.array(texts, pa.string()))
        .to_pylist()
    )
    actual = [row | {"kept": row["kept"].decode()} for row in rows]
    assert actual == [brute_force_cut(text, min_repeats, min_length) for text in texts]


def test_collapse_preserves_formatting_of_edge_case_rows(spark):
    repetitive_text = "Été\n\n  - go on\n" + "  - go on\n" * 5 + "\nEnd.\n"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, repetitive_text),
        (None, repetitive_text),
    ]
    docs = with_extra_columns(documents(spark, rows), "kept", "cuts", "start")
    collapsed_df = collapse_periodic_runs(docs)
    collected = [row.asDict(recursive=True) for row in collapsed_df.collect()]
    assert len(collected) == len(rows) and {row["start"] for row in collected} == {
        "mine"
    }
    assert all(brute_force_cut(row["text"]).items() <= row.items() for row in collected)
    assert collected[-1]["kept"] == "Été\n\n  - go on\n\nEnd.\n"
    assert "Exchange" not in get_executed_plan(collapsed_df)
    assert collapse_periodic_runs(docs.limit(0)).collect() == []


def test_detects_and_collapses_nested_runs():
    [result] = run_scan(["so " + "ha ha ha ha ha ha no " * 4 + "ha end"])
    assert [tuple(run.values()) for run in result["runs"]] == [
        *((1, 6, 1), (1, 29, 7)),
        *((8, 6, 1), (15, 6, 1), (22, 6, 1)),
    ]
    assert result["collapsed"] == "so ha no end"


@pytest.mark.parametrize("joint_rounds", [1, 2, 1000])
def test_segments_are_split_until_no_rare_words_remain(monkeypatch, joint_rounds):
    def split(segment, start):
        rare_indices = [i for i, word in enumerate(segment) if segment.count(word) < 4]
        if len(segment) < 6 or not rare_indices:
            return [(start, len(segment))] * (len(segment) >= 6)
        return split(segment[: rare_indices[0]], start) + split(
            segment[rare_indices[0] + 1 :], start + rare_indices[0] + 1
        )

    monkeypatch.setattr(periodic, "_JOINT_ROUNDS", joint_rounds)
    word_ids = np.random.default_rng(1).geometric(0.55, (40, 60))
    expected = [
        span
        for row, segment in enumerate(word_ids)
        for span in split(list(segment), 60 * row)
    ]
    actual = PeriodicRunRule().stable_segments(
        word_ids.ravel(), 60 * np.arange(40), np.full(40, 60)
    )
    assert expected and sorted(map(tuple, actual.T)) == expected


def test_handles_long_worst_case_texts():
    unit = words(random.Random(2), 30_000)
    captions = " ".join(f"w{i + j}" for i in range(30_000) for j in range(4))
    result = run_scan(
        ["a " * 200_000, " ".join(unit * 5), ("a " * 20_000 + "b ") * 5, captions]
    )
    assert [[tuple(run.values()) for run in row["runs"]] for row in result] == [
        [(0, 200_000, 1)],
        [(0, 150_000, 30_000)],
        [
            (0, 20_000, 1),
            (0, 100_005, 20_001),
            *((20_001 * i, 20_000, 1) for i in range(1, 5)),
        ],
        [],
    ]


def test_edge_case_rows_are_scanned_without_a_shuffle(spark):
    rng = random.Random(3)
    repetitive_texts = [
        f"{generate_text(rng, 30)} {(generate_text(rng, n) + ' ') * 4}{generate_text(rng, 9)}"
        for n in range(1, 9)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]),
        (None, repetitive_texts[3]),
        (None, repetitive_texts[3]),
    ]
    docs = with_extra_columns(documents(spark, rows), "runs", "collapsed", "start")
    runs_df = find_periodic_runs(docs)
    collected = [row.asDict(recursive=True) for row in runs_df.collect()]
    assert len(collected) == len(rows) and {row["start"] for row in collected} == {
        "mine"
    }
    assert all(
        brute_force_scan(row["text"]).items() <= row.items() for row in collected
    )
    assert "Exchange" not in get_executed_plan(runs_df)
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        find_periodic_runs(documents(spark, []), min_repeats=1)
