"""Tests near-duplicate clusters against brute force, and MinHash against exact similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import near_dedup
from riskloom.llm.bag_minhash import Bags, rows_per_band, compute_signatures
from riskloom.llm.components import connected_components
from riskloom.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from riskloom.runtime import local_table
from tests.llm.samples import documents, edge_case_rows, prose


def make_bags(*weight_lists) -> Bags:
    nonzero_indices = [np.flatnonzero(weights) for weights in weight_lists]
    weights = np.concatenate(weight_lists)
    sizes = np.array([len(indices) for indices in nonzero_indices])
    return Bags(
        sizes,
        np.concatenate(nonzero_indices).astype(np.uint64) << 32,
        weights[weights > 0],
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([3], [5]),
        ([1, 1, 0], [0, 1, 1]),
        ([1000, 7, 2], [600, 300, 2]),
        ([1] * 900, [2] * 900),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    signatures = compute_signatures(make_bags(one, other), 4096)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (compute_signatures(make_bags(other), 4096)[0] == signatures[1]).all()


def test_selects_widest_band_within_false_negative_rate():
    assert rows_per_band(128, 0.8, 1e-6) == 4
    with pytest.raises(ValueError, match="too short"):
        rows_per_band(4, 0.5, 1e-6)


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(300)]
    labels = dict(
        connected_components(local_table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [61, 301]
    assert all(labels[a] == labels[b] for a, b in edges)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def near_duplicate_rows() -> list[tuple]:
    edit_chain = [prose(1, 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    texts = edit_chain + [
        apply_random_edits(prose(2, 120), 100 + i, i % 6) for i in range(60)
    ]
    texts += [f"{prose(3, 100)} {prose(200 + i, i)}" for i in range(40)]
    texts += [
        f"{prose(3, 100)} {apply_random_edits(prose(4, 40), 300 + i, 2)}"
        for i in range(4)
    ]
    texts += [f"{prose(5, 20)} " * repeats for repeats in (2, 10, 11)]
    texts += [
        prose(6, 84),
        prose(6, 104),
        prose(7, 83),
        prose(7, 104),
        prose(7, 104).upper(),
    ]
    texts += [prose(8, 60_000), prose(8, 59_000), "one"] + [
        prose(400 + i, 50) for i in range(20)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows(prose(9, 30))


def brute_force_clusters(rows: list[tuple]) -> Counter:
    bags = []
    for _, text in rows:
        words = (text or "").lower().split()
        n_shingles = max(len(words) - 4, bool(words))
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(n_shingles)))
    clusters = [{i} for i in range(len(rows))]
    sizes = [bag.total() for bag in bags]
    for left, right in combinations(sorted(range(len(rows)), key=sizes.__getitem__), 2):
        overlap = (bags[left] & bags[right]).total()
        if overlap and 5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    return Counter(
        (
            doc_id,
            min({rows[member][0] for member in members} - {None}, default=None),
            len(members),
        )
        for (doc_id, _), members in zip(rows, clusters)
    )


def collect_clusters(spark, rows: list[tuple]) -> Counter:
    clustered_rows = cluster_near_duplicates(documents(spark, rows)).collect()
    return Counter((row.doc_id, row.class_id, row.class_size) for row in clustered_rows)


def test_clusters_match_brute_force_components(spark):
    rows = near_duplicate_rows()
    assert collect_clusters(spark, rows) == brute_force_clusters(rows)


def test_clusters_documents_near_threshold_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_verified = near_dedup._verified
    pair_counts = []

    def count_and_verify(texts, threshold, width, pairs):
        pair_counts.append(pairs.count())
        return original_verified(texts, threshold, width, pairs)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    rows = [
        (i, f"{prose(2, 4)} {apply_random_edits(prose(1, 230), i, 4)} {prose(3, 4)}")
        for i in range(450)
    ]
    expected = brute_force_clusters(rows)
    assert 20 < len({cluster_id for _, cluster_id, _ in expected}) < 430
    assert collect_clusters(spark, rows) == expected
    _, *later_round_counts = pair_counts
    assert len(later_round_counts) > 1 and sum(later_round_counts) < 5 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    df = documents(spark, edge_case_rows(prose(1, 30)))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected_ids = [900, 901, 902, None, 903, 904, 904]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
