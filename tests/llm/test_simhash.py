import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stakebook.llm.golay import GolayCode
from stakebook.llm.jobs import run_near_duplicates
from stakebook.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import create_df


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= max_distance),
    )


def brute_force_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = group_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    ids_by_component = defaultdict(set)
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component[components[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_nearby_codewords_match_decoded_one_bit_neighbours():
    code = GolayCode()
    words = np.random.default_rng(0).integers(1 << 23, size=3000)
    neighbour_codewords = code.nearest(
        words[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    )
    assert list(map(set, code.nearby(words))) == list(map(set, neighbour_codewords))
    assert set(np.bincount(code.nearest(np.arange(1 << 23)))) == {2048}


@pytest.mark.parametrize("value", [0, (1 << 64) - 1, 0x9E3779B97F4A7C15])
def test_fingerprints_within_hamming_distance_three_share_a_key(value):
    variants = [
        value ^ sum(1 << bit for bit in bits)
        for num_flips in range(4)
        for bits in combinations(range(64), num_flips)
    ]
    code = GolayCode()
    variant_indices, index_keys = code.keys(to_int64(variants), probing=False)
    assert len(
        set(
            variant_indices[
                np.isin(index_keys, code.keys(to_int64([value]), probing=True)[1])
            ]
        )
    ) == len(variants)


@pytest.mark.parametrize("distance", [1, 3])
def test_dense_fingerprints_yield_exact_components_with_few_edges(cluster, distance):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = {centres[0] ^ rng.getrandbits(10) << 16 for _ in range(700)}
    for num_flips in [1, 2, 3] * 3:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for centre in centres
        }
    fingerprints |= set(centres[::2])
    fingerprints = to_int64(list(fingerprints)).tolist()
    edges = link_similar_fingerprints(
        create_df(cluster, "fingerprint long", zip(fingerprints)),
        distance,
        block_size=16,
    ).collect()
    assert find_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )
    assert len(edges) < 20 * len(fingerprints)


def test_edge_case_documents_match_brute_force(spark):
    base_text = random_text(900, 1)
    rows = [
        *edge_case_documents(),
        (1, "One"),
        (2, "one"),
        (3, "Two words"),
        (4, "É"),
        (5, "é"),
        (None, base_text),
    ]
    rows += [(n, f"{base_text} {random_text(n % 5, n)}") for n in range(10, 60)]
    docs = documents(spark, rows)
    expected = brute_force_dedup(rows)
    actual = find_near_duplicates(docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in actual
    ) == Counter(expected)

    deduped_df = drop_near_duplicates(docs)
    components = group_by_hamming_distance(
        [fingerprint for _, fingerprint, _ in expected]
    )
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, components[reference_simhash(row.text)])
        for row in deduped_df.collect()
    ) == {
        (component_id, components[fingerprint]): 1
        for _, fingerprint, component_id in expected
    }


def test_rejects_hamming_distance_above_three(spark):
    with pytest.raises(ValueError, match="up to 3"):
        link_similar_fingerprints(create_df(spark, "fingerprint long", []), 4)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, corpus_dir):
    expected = brute_force_dedup(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    expected_hex = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
    assert collect_multiset(run_near_duplicates(spark, corpus_dir), "*") == expected_hex
