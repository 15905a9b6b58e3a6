import random
from fractions import Fraction

import numpy as np
import pytest

from kentro.llm import corpus, signatures
from kentro.llm.arrays import GOLDEN_GAMMA, mix64
from kentro.llm.components import UnionFind
from kentro.llm.minhash import drop_minhash_duplicates, minhash_components
from kentro.llm.overlaps import OverlapCounter
from kentro.llm.parities import ParityIndex, parity_bitmaps
from kentro.llm.signatures import SLOT_DTYPE, LshBanding, super_minhash
from kentro.llm.tiles import TilePartitioner
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_templated_texts,
    with_extra_columns,
)
from tests.llm.test_jaccard import (
    brute_force_components,
    brute_force_shingles,
    make_near_duplicates,
)


def reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
    """Compute a SuperMinHash signature over every element and slot, without early stopping."""
    signature = [2**64 - 1] * n_slots
    for element in elements:
        draws = mix64(
            element + GOLDEN_GAMMA * np.arange(1, n_slots + 1, dtype=np.uint64)
        ).tolist()
        slots = list(range(n_slots))
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw >> 32) * (n_slots - rank) // 2**32
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank * 2**32 + draw % 2**32
            )
    return signature


def make_signature_pairs(
    n_pairs: int, n_shared: int, n_exclusive: int, n_slots: int
) -> list[np.ndarray]:
    unions = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    sizes = np.full(n_pairs, n_shared + n_exclusive)
    sides = unions[:, n_exclusive:], unions[:, :-n_exclusive]
    return [
        super_minhash(side.ravel(), sizes, n_slots).astype(SLOT_DTYPE) for side in sides
    ]


@pytest.mark.parametrize("n_slots", [1, 64, 300])
def test_early_stopping_and_chunking_do_not_change_signatures(monkeypatch, n_slots):
    monkeypatch.setattr(signatures, "_ELEMENTS_AT_ONCE", 100)
    sizes = np.array([3, 0, 1, 450, 40, 100, 2, 0])
    elements = np.random.default_rng(2).integers(0, 2**64, sizes.sum(), np.uint64)
    expected = [
        reference_signature(members, n_slots)
        for members in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert super_minhash(elements, sizes, n_slots).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    estimates = np.equal(*make_signature_pairs(2000, 30, 15, 256)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 256)


def test_lsh_false_negative_rate_at_threshold_is_within_bound():
    banding = LshBanding.of(Fraction(17, 20), 128, miss_chance=0.02)
    left, right = make_signature_pairs(5000, 34, 3, 128)
    is_candidate = (banding.buckets(left) == banding.buckets(right)).any(axis=1)
    assert (
        0.98
        <= (
            is_candidate & ((left == right).sum(axis=1) >= banding.least_agreeing)
        ).mean()
        < 1
    )
    with pytest.raises(ValueError, match="slots"):
        LshBanding.of(Fraction(1, 100), 16, 1e-6)


def test_overlaps_are_exact():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 300))) for _ in range(200)]
    overlaps = OverlapCounter(np.concatenate(sets), np.array([*map(len, sets)]))
    for i in range(0, 200, 9):
        expected = [len(np.intersect1d(sets[i], other)) for other in sets]
        assert overlaps.shared(i, np.arange(200)).tolist() == expected


@pytest.mark.parametrize("n_lanes", [1, 3, 2**12])
def test_parity_bitmaps_give_upper_bound_on_intersection_size(n_lanes):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 200, n, np.uint64)) for n in range(0, 600, 10)]
    sizes = np.array([*map(len, sets)])
    bitmaps = parity_bitmaps(np.concatenate(sets), sizes, np.full(len(sets), n_lanes))
    index = ParityIndex(bitmaps := bitmaps.reshape(len(sets), n_lanes), sizes)
    for query, bitmap in zip(sets, bitmaps, strict=True):
        excess = index.most_shared(bitmap, len(query)) - [
            len(np.intersect1d(query, s)) for s in sets
        ]
        assert excess.min() == 0 and (n_lanes < 2**12 or excess.max() <= 1)


def test_union_find_maps_each_label_to_its_component_minimum():
    union_find = UnionFind(np.array([*range(100, 0, -1), 100, 500]))
    for row in range(99):
        union_find.unite(np.array([row, row + 1]))
    assert [labels.tolist() for labels in union_find.links()] == [
        list(range(2, 101)),
        [1] * 99,
    ]


@pytest.mark.parametrize(
    "threshold, n_words, tile_sets", [(0.75, 5, 512), (0.85, 3, 2)]
)
def test_components_match_brute_force(
    spark, monkeypatch, threshold, n_words, tile_sets
):
    if tile_sets == 2:
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    texts = make_near_duplicates() | dict(
        enumerate(generate_templated_texts(random.Random(4), 120, n_words=60))
    )
    components_df = minhash_components(
        documents(spark, texts), threshold, n_words, tile_sets=tile_sets
    )
    sets = {key: brute_force_shingles(text, n_words) for key, text in texts.items()}
    expected = brute_force_components(sets, Fraction(str(threshold)))
    assert collect_by_id(components_df) == {
        key: (key, *fields, key == fields[1]) for key, fields in expected.items()
    }


def test_templated_texts_shuffle_few_sets_for_cross_tile_verification(
    spark, monkeypatch
):
    rng = random.Random(6)
    row_counts = []
    original_verify = TilePartitioner._verify
    templated = generate_templated_texts(rng, 400) + generate_templated_texts(
        rng, 60, n_words=900
    )
    texts = dict(
        enumerate(
            [
                *templated,
                *(replace_random_words(rng, text, 4) for text in templated[::40]),
            ]
        )
    )

    def verify_spy(self, candidates_df):
        row_counts.append(candidates_df.count())
        return original_verify(self, candidates_df)

    monkeypatch.setattr(TilePartitioner, "_verify", verify_spy)
    result = collect_by_id(
        minhash_components(documents(spark, texts), 0.85, 3, tile_sets=8)
    )
    sets = {key: brute_force_shingles(text, 3) for key, text in texts.items()}
    assert {key: row[1:3] for key, row in result.items()} == brute_force_components(
        sets, Fraction(17, 20)
    )
    n_neighbour_rows, n_cross_tile_rows = row_counts
    assert 0 < n_cross_tile_rows < len(texts) / 10 < n_neighbour_rows


def test_deduplication_keeps_one_document_per_component(spark):
    letters = "abcdefghijklmnopqrst"
    rows = [
        (1, letters),
        (1, letters),
        (2, letters[3:]),
        (3, letters[:16]),
        (None, letters),
    ]
    rows = [(key, " ".join(text)) for key, text in rows] + [(5, None), (6, None)]
    docs = with_extra_columns(
        documents(spark, rows), "kept", "signature", "cell", "places"
    )
    deduplicated_df = drop_minhash_duplicates(docs, threshold=0.85, n_words=1)
    assert deduplicated_df.columns == docs.columns
    # Sharing 17 of 20 words exactly meets the threshold; 16 of 20 is below it.
    assert collect_by_id(deduplicated_df).keys() == {1, 3, 5, 6, None}


def test_empty_table(spark):
    assert minhash_components(documents(spark, [])).collect() == []
