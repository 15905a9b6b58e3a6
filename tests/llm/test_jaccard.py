import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from kentro.frames import create_local_dataframe
from kentro.llm import corpus, packs, shingles
from kentro.llm.components import connected_components
from kentro.llm.count_tree import CountTree, count_vectors
from kentro.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from kentro.llm.tiles import TilePartitioner
from kentro.sources.scratch import ScratchFolder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_templated_texts,
    generate_text,
    with_extra_columns,
    words,
)


def brute_force_shingles(text: str | None, n_words: int = 5) -> frozenset:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - n_words + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + n_words]) for start in starts)


def brute_force_similar_pairs(
    sets: dict, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    pairs = itertools.combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = ((high, low, len(sets[low] & sets[high])) for low, high in pairs)
    edges = (
        (high, low, n, len(sets[low]) + len(sets[high]) - n)
        for high, low, n in overlaps
        if n
    )
    return sorted(edge for edge in edges if edge[2] >= threshold * edge[3])


def brute_force_components(sets: dict, threshold: Fraction = Fraction(3, 4)) -> dict:
    labels = {doc_id: doc_id for doc_id in sets}
    for high, low, *_ in brute_force_similar_pairs(sets, threshold):
        new_label, old_label = sorted([labels[high], labels[low]])
        if new_label != old_label:
            labels = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(sets[doc_id]), label) for doc_id, label in labels.items()}


def make_near_duplicates() -> dict:
    rng = random.Random(3)
    base = generate_text(rng, 120)
    footer = generate_text(rng, 40)
    long_text = generate_text(rng, 20_000)
    texts = [
        base,
        base.replace("Pra", "pRA"),
        base.replace(" ", "\n "),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(70)]
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {footer}" for _ in range(40)]
    chain_words = words(rng, 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "one two",
        "One  two",
        "one two three",
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True))


def test_count_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(4)
    token_pools = rng.integers(0, 2**63, (30, 60), np.uint64)
    sets = [
        rng.choice(token_pools[i % 30], rng.integers(40, 60), replace=False)
        for i in range(700)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    points = count_vectors(np.concatenate(sets), sizes)
    tree = CountTree(points)
    for query_index in range(0, 700, 23):
        bound = np.minimum(points, points[query_index]).sum(axis=1, dtype=np.int64)
        expected = np.flatnonzero(
            (4 * bound >= 3 * (sizes + sizes[query_index] - bound)) & (sizes <= 57)
        )
        assert sorted(tree.search(points[query_index], Fraction(3, 4), 57)) == list(
            expected
        )
        assert len(expected) < 30


@pytest.mark.parametrize(
    "threshold, n_words, tile_sets", [(0.75, 5, 512), (0.6, 3, 16)]
)
def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(
    spark, threshold, n_words, tile_sets
):
    texts = make_near_duplicates()
    sets = {
        doc_id: brute_force_shingles(text, n_words) for doc_id, text in texts.items()
    }
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
        if shingle_set
    }
    members, edges = jaccard_join(
        documents(spark, texts), threshold, n_words, tile_sets=tile_sets
    )
    assert sorted(members.collect()) == sorted(
        (doc_id, len(shingle_set), min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    )
    distinct_sets = {
        doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()
    }
    assert sorted(edges.collect()) == brute_force_similar_pairs(
        distinct_sets, Fraction(str(threshold))
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_components_match_brute_force(spark, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(shingles, "HOT_FREQUENCY", 3)
        monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 100)
        monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 2**14)
        monkeypatch.setattr(packs, "MAX_LANES", 3)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    texts = make_near_duplicates()
    tile_sets = 4 if as_if_huge else 512
    actual = collect_by_id(
        jaccard_components(documents(spark, texts), tile_sets=tile_sets)
    )
    expected = brute_force_components(
        {doc_id: brute_force_shingles(text) for doc_id, text in texts.items()}
    )
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == expected


def test_sketches_prune_most_templated_texts_before_verification(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = []
    original_verify = TilePartitioner._verify
    templated_texts = generate_templated_texts(rng, 400)
    texts = dict(
        enumerate(
            [
                *templated_texts,
                *(replace_random_words(rng, text, 2) for text in templated_texts[:10]),
            ]
        )
    )

    def verify_spy(self, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(self, candidates)

    monkeypatch.setattr(TilePartitioner, "_verify", verify_spy)
    actual = collect_by_id(jaccard_components(documents(spark, texts), tile_sets=8))
    expected = brute_force_components(
        {doc_id: brute_force_shingles(text) for doc_id, text in texts.items()}
    )
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == expected
    n_neighbour_rows, n_cross_tile_rows = candidate_counts
    assert 0 < n_cross_tile_rows < len(texts) / 2 < n_neighbour_rows


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "k l m n o p q"),
        (4, "k l m n o p"),
        (5, None),
        (6, None),
        (None, "a b c d e f g h"),
    ]
    docs = with_extra_columns(documents(spark, rows), "component_id", "cell")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    # A Jaccard similarity of 3/4 exactly meets the threshold; 2/3 falls below it.
    assert collect_by_id(deduplicated).keys() == {1, 3, 4, 5, 6, None}


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [(999, leaf) for leaf in range(500, 600)]
    with ScratchFolder(spark) as scratch:
        roots = connected_components(
            create_local_dataframe(spark, edges, "high long, low long"), scratch
        )
        assert sorted(roots.collect()) == [(node, 0) for node in range(1, 100)] + [
            (node, 500) for node in [*range(501, 600), 999]
        ]
