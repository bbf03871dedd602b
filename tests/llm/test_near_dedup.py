import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from starsift.llm import components, minhash, open_buckets
from starsift.llm.near_dedup import find_near_duplicates
from starsift.plans.staging import Workspace
from starsift.sources.tables import local_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, generate_text, words


def reference_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def brute_force_clusters(texts, width: int, min_percent: int) -> dict:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} for w in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(range(len(shingles)), edges)


@pytest.fixture(scope="module")
def hard_texts() -> list[str]:
    """Return variants of an omitted original, overlapping windows, and texts sharing a passage."""
    rng = random.Random(0)
    original = words("original", 120)
    chain_words = words("drifting", 400)
    edits = [set(rng.sample(range(120), rng.randint(1, 3))) for _ in range(150)]
    texts = [
        *(
            " ".join("x" if n in edit else w for n, w in enumerate(original))
            for edit in edits
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{generate_text('passage', 80)} {generate_text(n, 8 + n % 15)}"
            for n in range(90)
        ),
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_with_large_buckets(
    spark, hard_texts, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(open_buckets, "DOCUMENTS_PER_BLOCK", 30)
    monkeypatch.setattr(open_buckets, "SHINGLES_PER_PRODUCT", 50)
    actual_df = find_near_duplicates(documents(spark, hard_texts)).select(
        "doc_id", "component_id"
    )
    expected = brute_force_clusters(hard_texts, 5, 80)
    assert dict(actual_df.collect()) == expected
    assert 20 < len(set(expected.values())) < 200


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text("a", 102),
        generate_text("a", 87),
        generate_text("b", 102),
        generate_text("b", 86),
    ]
    actual_df = find_near_duplicates(
        documents(spark, texts), shingle_words=3, min_percent=85
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(actual_df, expected)


def test_duplicate_rows_get_identical_results(repeated_rows):
    expected = [(1, 1, 1, True)] * 3 + [(2, 1, 1, False)]
    assert_same_rows(find_near_duplicates(repeated_rows), expected)


def test_half_bands_collide_independently_at_expected_rate():
    n_half_bands = minhash.min_half_bands(0.8, 4, 1e-6)
    unions = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    shingle_sets = unions[:, :90], unions[:, 10:]
    left_keys, right_keys = (
        minhash.compute_half_band_keys(list(sets), n_half_bands, 4)
        for sets in shingle_sets
    )
    n_collisions = (left_keys == right_keys).sum(axis=1)
    prob = 0.8**4
    assert n_collisions.mean() == pytest.approx(n_half_bands * prob, rel=0.02)
    assert n_collisions.var() == pytest.approx(
        n_half_bands * prob * (1 - prob), rel=0.1
    )
    assert n_collisions.min() >= 2


def test_connected_components_handles_path_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [*pairwise(nodes[:200]), *((leaf, nodes[200]) for leaf in nodes[200:])]
    with Workspace(spark) as workspace:
        edges_df = local_table(spark, edges, components.LINK_SCHEMA)
        actual = components.connected_components(edges_df, workspace).collect()
    expected = reference_connected_components(nodes, edges)
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
