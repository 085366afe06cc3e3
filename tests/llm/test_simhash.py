import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterloom.llm.components import connected_components
from meterloom.llm.queries import simhash_classes
from meterloom.llm.simhash import drop_near_duplicates, near_duplicate_classes
from meterloom.llm.vantage import (
    find_close_pairs,
    build_vp_tree,
    route_to_leaves,
    find_spanning_edges,
)
from tests.compare import assert_same_rows, frame
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    make_texts_df,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Label each fingerprint with the lowest index in its connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def reference_clusters(rows):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    labels = reference_components(fingerprints, 2)
    for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels):
        members = (rows[n][0] for n in np.flatnonzero(labels == label))
        yield doc_id, fingerprint, min(
            (member for member in members if member is not None), default=None
        )


@pytest.fixture(scope="module")
def points():
    """Return random fingerprints, a near neighbour for half of them, and one dense cluster."""
    rng = np.random.default_rng(3)

    def make_flip_masks(count, num_flips):
        positions = rng.integers(64, size=(num_flips, count)).astype(np.uint64)
        return np.bitwise_xor.reduce(np.uint64(1) << positions)

    fingerprints = rng.integers(2**64, size=1000, dtype=np.uint64)
    neighbours = [
        fingerprints[:250] ^ make_flip_masks(250, 2),
        fingerprints[250:500] ^ make_flip_masks(250, 3),
    ]
    cluster = fingerprints[0] ^ make_flip_masks(500, 2)
    return np.unique(
        np.concatenate([fingerprints, *neighbours, cluster]).view(np.int64)
    )


def test_vp_tree_prunes_most_comparisons():
    rng = np.random.default_rng(0)
    values = rng.integers(2**64, size=20_000, dtype=np.uint64)
    leaf_sizes = [
        len(members)
        for _, members in route_to_leaves(build_vp_tree(values, 2, 100, rng), values, 2)
    ]
    assert sum(size**2 for size in leaf_sizes) < 0.05 * len(values) ** 2


@pytest.mark.parametrize("radius, shard_size", [(2, 50), (3, 100_000)])
def test_finds_close_pairs_across_partition_boundaries(
    spark, points, radius, shard_size
):
    bits = points.view(np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1)
    )
    pairs_df = find_close_pairs(
        frame(spark, zip(points.tolist()), "value long"), radius, shard_size
    )
    assert_same_rows(pairs_df, zip(points[left].tolist(), points[right].tolist()))


def test_spanning_edges_preserve_components_with_small_shards(spark, points):
    labels = reference_components(points.view(np.uint64), 2)
    has_neighbour = np.bincount(labels)[labels] > 1
    edges_df = find_spanning_edges(
        frame(spark, zip(points.tolist()), "value long"), 2, shard_size=50
    )
    expected = zip(
        points[has_neighbour].tolist(), points[labels][has_neighbour].tolist()
    )
    assert_same_rows(connected_components(edges_df), expected)


def test_long_chain_across_partitions_is_one_component(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b").repartition(6)
    assert_same_rows(connected_components(chain_df), [(node, 0) for node in range(301)])


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    clusters = list(
        reference_clusters(read_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in clusters)
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ]
    assert_same_rows(simhash_classes(spark, sample_dir), expected)


def test_matches_brute_force_on_edge_cases(spark):
    rows = [*EDGE_CASE_TEXTS, (1, generate_text(6, 70).upper()), (2, "two words")]
    expected = [
        (doc_id, int(bits.view(np.int64)), cluster_id)
        for doc_id, bits, cluster_id in reference_clusters(rows)
    ]
    assert_same_rows(near_duplicate_classes(make_texts_df(spark, rows)), expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    retained_rows = [
        (1, long_text + " end"),
        (4, other_text),
        (None, generate_text(3, 50)),
        (6, None),
    ]
    duplicate_rows = [
        (2, long_text),
        (None, long_text),
        (4, other_text),
        (None, generate_text(3, 50)),
        (7, ""),
    ]
    result_df = drop_near_duplicates(
        make_texts_df(spark, retained_rows + duplicate_rows)
    )
    assert_same_rows(
        result_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in retained_rows],
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_texts_df(spark, [])).collect() == []
