import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortspark.llm import queries
from cohortspark.llm.components import find_component_roots
from cohortspark.llm.simhash import (
    find_hamming_ball_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cohortspark.session import temporary_settings
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents,
    make_edge_case_texts,
    prose,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


def reference_simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def roots_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(texts):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    fingerprints = {fingerprint for _, fingerprint in rows}
    roots = roots_of(fingerprints, find_near_duplicate_pairs(fingerprints, 2))
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def test_edge_cases_match_brute_force_without_broadcasts(spark):
    texts = make_edge_case_texts() + [
        (n, f"{prose(900, 7)} {prose(n - 1000, n)}") for n in range(1000, 1012)
    ]
    with temporary_settings(spark, NO_BROADCAST_CONF):
        groups = find_near_duplicate_groups(make_documents(spark, texts)).collect()
    assert_same_rows(
        [(n, fingerprint % 2**64, root) for n, fingerprint, root in groups],
        brute_force_clusters(texts),
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_ball_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(11) - rng.choice([0, 2**63]) for _ in range(60)}
    edges = find_hamming_ball_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert roots_of(fingerprints, edges) == roots_of(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 130), 30)
    edges = [(n, n + 1) for n in range(30)] + list(zip(shuffled, shuffled[1:]))
    edges += [(250, n) for n in range(200, 300)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = roots_of({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(
        create_small_df(spark, edges, "one long, other long")
    )
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicate_text = prose(50, 1)
    unique_text = prose(50, 2)
    texts = [
        (3, duplicate_text),
        (None, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (2, unique_text),
        (8, None),
        (9, ""),
    ]
    docs_df = make_documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, duplicate_text), (2, unique_text), (8, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in brute_force_clusters(texts)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
