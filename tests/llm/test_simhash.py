import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_texts,
    make_dirty_documents,
    split_words,
)
from tests.support import make_df
from weirlake.llm.queries import near_duplicate_documents
from weirlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_pairs_within_distance(fingerprints, max_distance):
    return {
        (node, other_node)
        for node, fingerprint in enumerate(fingerprints)
        for other_node, other_fingerprint in enumerate(fingerprints)
        if ((fingerprint ^ other_fingerprint) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_near_duplicate_groups_match_brute_force(vast, odd_corpus):
    fingerprints = list(map(plain_fingerprint, make_edge_case_texts()))
    labels = find_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(labels)
    ]
    assert sorted(near_duplicate_documents(vast, odd_corpus).collect()) == expected


def test_simhash_counts_all_shingles_of_very_long_text():
    text = "x " * 70_000 + "y z " * 40_000
    assert simhash(text.encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_are_within_distance_and_connect_all_near_duplicates(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    for _ in range(60):
        flipped_bits = rng.sample(
            [0, 1, 2, 9, 17, 31, 32, 40, 55, 62, 63], rng.randint(1, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = [
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in set(fingerprints)
    ]
    nodes_df = make_df(spark, enumerate(signed), "node long, fingerprint long")
    edges = set(find_near_duplicate_edges(nodes_df, distance).collect())
    pairs = find_pairs_within_distance(signed, distance)
    assert edges <= pairs and find_connected_components(
        len(signed), edges
    ) == find_connected_components(len(signed), pairs)


def test_deduplication_keeps_one_row_per_group_on_dirty_input(spark):
    long_text = " ".join(f"w{i}" for i in range(20_000))
    docs_df = make_dirty_documents(
        make_documents_df(
            spark, [long_text, "other", f"{long_text.upper()} end", None, " "]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "row").collect()) == [
        (0, "mine"),
        (1, "mine"),
        (3, "mine"),
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert near_duplicate_documents(spark, empty_corpus).collect() == []
