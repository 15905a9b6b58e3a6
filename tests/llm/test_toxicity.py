import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kentro.frames import create_local_dataframe
from kentro.llm import toxicity
from kentro.llm.corpus import materialize_result
from kentro.llm.lexicon import N_FOLDS, count_entries, fit_lexicons
from kentro.llm.texts import ALPHANUMERIC_TABLE, TextBuffer, span_prefixes
from kentro.llm.toxicity import (
    fit_extreme_values,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.helpers import spy_on
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words that stand in for insults.
INSULTS = ["grobnik", "grobniks", "grobnikish", "zurf"]


def generate_labelled_text(rng: random.Random, is_toxic: bool) -> str:
    tokens = words(rng, rng.randint(20, 300))
    for insult in rng.choices(INSULTS, k=3 * is_toxic):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def brute_force_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int]]:
    """Find all maximal segments by taking the shortest maximum-sum segment and recursing on both sides."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    max_sum, _, start, end = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0,) * 4
    )
    if max_sum <= 0:
        return []
    before = brute_force_segments(scores[:start], offset)
    after = brute_force_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end - 1), *after]


def tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def token_scores(lexicon, tokens: list[bytes]) -> list[float]:
    spans = TextBuffer.of(pa.array(tokens, pa.binary())).words(ALPHANUMERIC_TABLE)
    scores = lexicon.log_odds(
        spans.hashes(), span_prefixes(spans.data, spans.starts, spans.lengths)
    )
    return [score or lexicon.background for score in scores]


def brute_force_log_odds(
    examples: list[tuple], held_out_fold: int, query_tokens: list[bytes]
) -> list[float]:
    """Compute each token's log-odds score, refining it from the shortest prefix to the full token."""

    def get_entry_keys(token: bytes) -> list[tuple]:
        return [(n_bytes, token[:n_bytes]) for n_bytes in (4, 6, 7, None)]

    def count_distinct_contexts(rows: list[tuple]) -> Counter:
        contexts = set()
        for text, label, _ in rows:
            padded_tokens = [None, *tokenize(text), None]
            contexts |= {
                (label, *padded_tokens[padded_tokens.index(token) - 1 :][:3])
                for token in padded_tokens[1:-1]
            }
        return Counter(
            (context[0], key)
            for context in contexts
            for key in ["all", *get_entry_keys(context[2])]
        )

    global_counts = count_distinct_contexts(examples)
    counts = count_distinct_contexts(
        [row for row in examples if row[2] != held_out_fold]
    )
    base_odds = counts[1, "all"] / counts[0, "all"]
    base_rate = counts[1, "all"] / (counts[0, "all"] + counts[1, "all"])

    def has_min_support(key: tuple) -> bool:
        return (
            global_counts[0, key] + global_counts[1, key] > 1
            and counts[0, key] + counts[1, key] > 0
        )

    def log_likelihood_ratio(key: tuple, toxic_rate: float) -> float:
        outcomes = (counts[1, key], toxic_rate), (counts[0, key], 1 - toxic_rate)
        return sum(
            count * math.log(count / (counts[0, key] + counts[1, key]) / p)
            for count, p in outcomes
            if count
        )

    def score_token(token: bytes) -> float:
        score = 0.0
        for key in filter(has_min_support, get_entry_keys(token)):
            expected_rate = base_odds / (base_odds + math.exp(-score))
            prior = expected_rate + base_rate
            log_odds = math.log(
                (counts[1, key] + prior) / (counts[0, key] + 2 - prior) / base_odds
            )
            if (
                log_odds >= 2
                and log_likelihood_ratio(key, base_rate) >= 8
                or score
                and log_likelihood_ratio(key, expected_rate) >= 2
            ):
                score = log_odds if log_odds >= 2 else 0.0
        return score

    toxic_keys = {
        key
        for _, key in counts
        if key[0] is None and has_min_support(key) and score_token(key[1])
    }
    n_clean, n_toxic = (
        counts[label, "all"] - sum(counts[label, key] for key in toxic_keys) + 1
        for label in (0, 1)
    )
    return [
        score_token(token) or min(math.log(n_toxic / n_clean / base_odds), -1e-3)
        for token in query_tokens
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    texts = [generate_labelled_text(rng, n % 8 == 0) for n in range(600)]
    # Many near-duplicates of one toxic text must not cause its harmless words to score as toxic.
    texts += [replace_random_words(rng, texts[0], 1) for _ in range(200)]
    labels = [(n, int(n % 8 == 0 or n >= 600)) for n in range(800)]
    labels += [(0, 0), (None, 1), (801, None), (800, 0)]
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, "x")]
    )
    return fit_toxicity(
        with_extra_columns(docs_df, "toxic", "fold"),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_finds_all_maximal_segments(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_scores, -2)
    ] == brute_force_segments(scores)


def test_log_odds_match_brute_force_in_every_fold(spark):
    rng = random.Random(23)
    examples = [
        (generate_labelled_text(rng, n % 9 == 0), int(n % 9 == 0), n % N_FOLDS)
        for n in range(250)
    ]
    examples += [
        (f"{generate_text(rng, 2)} grobnikal {generate_text(rng, 2)}", 0, n % N_FOLDS)
        for n in range(9)
    ]
    examples_df = create_local_dataframe(
        spark, examples, "text string, label int, fold int"
    )
    query_tokens = tokenize(
        " ".join([*INSULTS, "grobnikal grobnix zurfs", generate_text(rng, 3000)])
    )
    for held_out_fold, lexicon in enumerate(
        fit_lexicons(materialize_result(count_entries(examples_df), "entries"))
    ):
        expected = brute_force_log_odds(examples, held_out_fold, query_tokens)
        assert token_scores(lexicon, query_tokens) == pytest.approx(expected)
        assert [score > 0 for score in expected[:7]] == [True] * 4 + [False, True, True]


def test_scores_match_brute_force_segment_search(spark, model):
    rng = random.Random(24)
    gap_lengths = (rng.choices([0, 1, 250], k=n % 4 + 1) for n in range(12))
    texts = [
        f" {rng.choice(INSULTS)} ".join(generate_text(rng, n) for n in lengths)
        for lengths in gap_lengths
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        scores = token_scores(model.lexicon, tokenize(row.text))
        segment_scores = [
            sum(scores[first : last + 1])
            for first, last in brute_force_segments(scores)
        ]
        p_values = [
            -math.expm1(-len(scores) * math.exp(model.log_k - model.rate * s))
            for s in segment_scores
        ]
        significant = [p for p in p_values if p <= model.significance]
        evidence = -sum(map(math.log, significant or [min(p_values, default=1)]))
        assert [passage.p_value for passage in row.passages] == pytest.approx(
            significant
        )
        logit = model.slope * evidence + model.intercept
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_detects_rare_insult_in_large_vocabulary(spark):
    rng = random.Random(25)
    common_tokens = [f"{n:05}word" for n in range(50_000)]
    clean_texts = [
        " ".join(rng.sample(common_tokens, len(common_tokens))) for _ in range(4)
    ]
    texts = [*clean_texts, *(f"{n} zurf" for n in range(3))]
    labels_df = create_local_dataframe(
        spark,
        [(n, int(n >= len(clean_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )
    fitted_model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    assert token_scores(fitted_model.lexicon, [b"zurf"])[0] > 2


def test_deduplicates_only_identical_texts(spark, monkeypatch):
    rng = random.Random(26)
    scan_calls = spy_on(monkeypatch, toxicity, "_scan_unseen")
    footer = generate_text(rng, 20)
    texts = [f"{generate_text(rng, 20)} {footer}" for _ in range(2000)]
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(2100)], LABELS_SCHEMA
    )
    fit_toxicity(documents(spark, enumerate(texts + texts[:100])), labels_df)
    assert [len(is_toxic) for _, (is_toxic, *_) in scan_calls] == [2000, 2000]


def test_recovers_known_gumbel_parameters():
    rng = np.random.default_rng(19)
    n_tokens = rng.integers(10, 2000, 20_000)
    max_scores = np.maximum(0, rng.gumbel(np.log(0.002 * n_tokens) / 0.6, 1 / 0.6))
    fitted_params = fit_extreme_values(max_scores, n_tokens)
    assert fitted_params == pytest.approx(
        {"rate": 0.6, "log_k": np.log(0.002)}, abs=0.03
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(20)
    docs_df = documents(
        spark, {n: generate_labelled_text(rng, n % 2 == 1) for n in range(300)}
    )
    rows = score_toxicity(docs_df.coalesce(2), model).collect()
    assert [row.score >= 0.5 for row in rows] == [False, True] * 150


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(21)
    passages = ["Zurf, you grobnik zurf", "grobniklike GROBNIKS and zurf"]
    text = " ".join(
        [
            generate_text(rng, 50_000),
            passages[0],
            generate_text(rng, 100_000),
            passages[1],
        ]
    )
    (row,) = score_toxicity(documents(spark, {1: text}), model).collect()
    assert [
        text.encode()[passage.start : passage.end].decode() for passage in row.passages
    ] == passages
    assert row.score > 0.5


def test_edge_case_texts_score_as_non_toxic(spark, model):
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "score"
    )
    rows = score_toxicity(docs_df.coalesce(1), model).collect()
    assert len(rows) == 14 and all(
        0 < row.score < 0.5 and row.passages == [] for row in rows
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, {1: "zurf zurf"})
    model = fit_toxicity(
        docs_df.limit(0), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, model).first().score < 0.5
    assert score_toxicity(docs_df.limit(0), model).collect() == []
