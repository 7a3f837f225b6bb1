"""Test SimHash fingerprints, Golay keys and connected components against brute-force results."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from ordermill.llm import golay, queries
from ordermill.llm.components import connected_components
from ordermill.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicates,
)
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, table


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_near_duplicate_pairs(fingerprints):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]


def brute_force_clusters(rows):
    hashed = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fp for _, fp in hashed]
    components = groups(fingerprints, find_near_duplicate_pairs(fingerprints))
    min_doc_ids = {}
    for doc_id, fp in sorted(pair for pair in hashed if pair[0] is not None):
        min_doc_ids.setdefault(components[fp], doc_id)
    return [(doc_id, fp, min_doc_ids.get(components[fp])) for doc_id, fp in hashed]


@pytest.fixture(scope="module")
def rows():
    """Build a near-duplicate chain, exact duplicates (a third of rows), a very long text and edge cases."""
    rng = random.Random(0)
    words, texts = generate_text(rng, 400).split(), []
    for _ in range(60):
        words[rng.randrange(len(words))] = "Edited"
        texts.append(" ".join(words))
    texts += [generate_text(rng, 30)] * 40 + [
        generate_text(rng, count) for count in (1, 3, 4, 5, 200_000)
    ]
    texts.append(texts[0].upper().replace("Ö", "ö").replace(" ", "\n\t"))
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_every_word_has_one_or_six_nearby_codewords():
    flips = (
        bits for count in range(4) for bits in itertools.combinations(range(23), count)
    )
    hamming_ball = [sum(1 << bit for bit in bits) for bits in flips]
    codewords = golay.find_nearby_codewords(np.array(hamming_ball))
    assert not codewords[:, 0].any()
    assert (codewords >= 0).sum(axis=1).tolist() == [
        6 if w.bit_count() == 3 else 1 for w in hamming_ball
    ]


@pytest.mark.parametrize("segments", [1, 2, 3])
@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance, segments):
    rng = np.random.default_rng(distance)
    original = rng.integers(-(2**63), 2**63, 2000)
    flips = rng.permuted(np.tile(np.arange(64) < distance, (len(original), 1)), axis=1)
    perturbed = original ^ np.packbits(flips, axis=1).view(np.int64).ravel()
    plans = golay.build_key_plans(distance, segments)
    key_sets = [
        set(zip(*golay.generate_fuzzy_keys(side, plans), strict=True))
        for side in (original, perturbed)
    ]
    assert len({row_index for _, row_index in key_sets[0] & key_sets[1]}) == len(
        original
    )


def test_rejects_distance_above_maximum():
    with pytest.raises(ValueError, match="distance"):
        golay.build_key_plans(golay.MAX_DISTANCE + 1, 2)


@pytest.mark.usefixtures("at_any_scale")
def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(22), 9)) for _ in range(300)
    }
    edges = values(
        build_similarity_edges(
            make_df(spark, {"fingerprint": "bigint"}, zip(fingerprints)),
            4,
            block_size=32,
        )
    )
    expected = groups(fingerprints, find_near_duplicate_pairs(fingerprints))
    assert 10 < len(set(expected.values())) < 200
    assert groups(fingerprints, edges) == expected


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *itertools.pairwise(range(150)),
        *((-1, -i) for i in range(2, 60)),
        (500, 500),
    ]
    actual = values(
        connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges))
    )
    assert sorted(node for node, _ in actual) == list(range(-59, 150))
    assert (
        len({(node < 0, root) for node, root in actual})
        == len({root for _, root in actual})
        == 2
    )


@pytest.mark.usefixtures("as_at_scale")
def test_components_match_all_pairs_comparison(spark, rows):
    actual = values(
        find_near_duplicates(make_documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    unsigned = [
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ]
    assert Counter(unsigned) == Counter(brute_force_clusters(rows))


def test_deduplication_keeps_one_row_per_component(spark, rows):
    input_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    components = zip(rows, brute_force_clusters(rows), strict=True)
    expected = {
        row for row, (doc_id, _, component_id) in components if doc_id == component_id
    }
    assert deduplicated_df.columns == input_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(make_documents(spark, []))) == []


def test_near_duplicate_report_matches_reference_on_sample_data(
    spark, larger_sample_dir
):
    expected = brute_force_clusters(
        table(larger_sample_dir, "documents", "doc_id", "text")
    )
    actual = values(queries.near_duplicate_components(spark, larger_sample_dir))
    assert sorted(actual) == sorted(
        (i, f"{fp:016x}", component_id) for i, fp, component_id in expected
    )
