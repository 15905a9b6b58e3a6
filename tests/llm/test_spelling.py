"""Test spelling variant detection against all-pairs comparison, using synthetic words and misspellings."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kentro.frames import create_local_dataframe
from kentro.llm.bloom import BloomBlocks, BloomShards
from kentro.llm.edits import EncodedWords, code_points
from kentro.llm.spelling import (
    count_words,
    group_variants,
    find_similar_word_pairs,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)

LETTERS = "abé語🙂"


def are_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def grouped(counts: dict[str, int], neighbors: dict) -> dict[str, tuple]:
    preferred_forms = {}
    for word in counts:
        most_frequent = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        preferred_forms[word] = (
            most_frequent if counts[most_frequent] >= 2 * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return {
        word: (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in preferred_forms.items()
    }


def generate_word_counts(seed: int, n_samples: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(LETTERS, k=rng.randint(1, 6))) for _ in range(n_samples)
    )
    return {word: 2 ** rng.randrange(9) for word in words}


def make_vocabulary_df(spark, rows):
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_local_dataframe(spark, rows, "word string, n long")


def test_edits_generate_each_neighbor_pair_once_with_consistent_hashes():
    words = list(generate_word_counts(1, 300))
    encoded_words = EncodedWords(pa.array(words))
    pair_counts = Counter()
    for edits in encoded_words.edits(code_points(LETTERS[::-1])):
        edited_words = encoded_words.spell(edits, np.arange(len(edits.rows)))
        assert (EncodedWords(edited_words).hashes == edits.hashes).all()
        assert (EncodedWords(edited_words).lengths == edits.lengths).all()
        pairs = zip((words[row] for row in edits.rows), edited_words.to_pylist())
        pair_counts.update(frozenset(pair) for pair in pairs if pair[1] in words)
    assert pair_counts == {
        frozenset([a, b]): 1 for a in words for b in words if are_within_one_edit(a, b)
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(2).integers(
        0, 2**64, (2, 100_000), np.uint64
    )
    shards = BloomShards.of({7: len(members)}, bits_per_letter=3)
    lengths = np.full(len(members), 7)
    blocks = BloomBlocks.holding(
        range(shards.n_blocks), shards.blocks(members, lengths), members
    )
    assert len(blocks.positives(shards.blocks(members, lengths), members)) == len(
        members
    )
    assert (
        len(blocks.positives(shards.blocks(non_members, lengths), non_members))
        < len(non_members) / 1000
    )
    assert len(blocks.positives(shards.blocks(members, lengths + 1), members)) == 0


@pytest.mark.parametrize(
    "options", [{}, {"bits_per_letter": 0.01}, {"max_filter_bytes": 256}]
)
def test_groups_match_brute_force_regardless_of_bloom_filter_options(spark, options):
    counts = generate_word_counts(3, 700)
    result_df = group_variants(make_vocabulary_df(spark, counts), **options)
    neighbors = {
        word: [other for other in counts if are_within_one_edit(word, other)]
        for word in counts
    }
    assert collect_by_id(result_df, "word") == grouped(counts, neighbors)


def test_broadcasts_respect_max_filter_bytes(spark, monkeypatch):
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(bits):
        sizes.append(bits.nbytes)
        return original_broadcast(bits)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    counts = generate_word_counts(4, 400)
    pairs = find_similar_word_pairs(
        make_vocabulary_df(spark, counts), max_filter_bytes=384
    ).collect()
    assert len(sizes) > 1 and max(sizes) <= 384
    expected = sorted(
        [a, b] for a in counts for b in counts if a < b and are_within_one_edit(a, b)
    )
    assert sorted(sorted([row.word, row.other]) for row in pairs) == expected


def test_long_variant_chain_resolves_to_single_root(spark):
    result_df = group_variants(
        make_vocabulary_df(spark, {"a" * n: 2**n for n in range(1, 20)})
    )
    assert {row.root for row in result_df.collect()} == {"a" * 19}


def test_group_variants_handles_edge_cases(spark):
    long_word = "".join(random.Random(5).choices(LETTERS, k=50_000))
    counts = {
        long_word: 9,
        long_word[:700] + long_word[701:]: 4,
        "b" * 256: 1,
        "b" * 255: 2,
        "a\0": 3,
        "a": 7,
    }
    rows = [*counts.items(), ("a\0", 1), (None, 5), ("", 99), ("b", None), ("ab", 0)]
    vocabulary_df = with_extra_columns(
        make_vocabulary_df(spark, rows), "form", "root", "other", "best"
    )
    actual = collect_by_id(group_variants(vocabulary_df), "word")
    assert [actual[word][1:] for word in counts] == [
        *((None, long_word, 9, 1, None), (long_word, long_word, 4, 1, 9)),
        *(("b" * 255, "b" * 255, 1, 1, 2), (None, "b" * 255, 2, 1, None)),
        *((None, "a\0", 4, 1, None), (None, "a", 7, 1, None)),
    ]
    assert (
        len(actual) == len(counts)
        and group_variants(vocabulary_df.limit(0)).collect() == []
    )
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(vocabulary_df, min_ratio=1)


def test_counts_words_across_all_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (None, "ÉCOLE, École;école"),
        *[(1, "ÉcoLe4Words")] * 2,
    ]
    words_df = split_words(with_extra_columns(documents(spark, rows), "word", "n"))
    assert dict(count_words(words_df).collect()) == {
        "zürich": 3,
        "a" * 3000: 3,
        "École": 4,
    }
