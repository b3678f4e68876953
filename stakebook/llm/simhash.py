"""Near-duplicate detection with SimHash fingerprints and Golay-code fuzzy hashing.

Documents are deduplicated by fingerprint before any join. The distinct fingerprints are then joined on the bucket keys
from `golay`, which find every pair within three bits, and each candidate is verified by its exact Hamming distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.batches import slice_batches
from stakebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts, filter_documents
from stakebook.llm.golay import MAX_DISTANCE, GolayCode
from stakebook.operators.components import connected_components
from stakebook.operators.joins import lookup_join
from stakebook.storage.files import materialize

SHINGLE_WORDS = 3
SEED = 42

# Each bucket is split into blocks of about this many fingerprints, so a hot key is spread across many tasks.
BLOCK_SIZE = 256

_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the smallest document id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. `kept` flags each component's
    representative document. Texts without words, including nulls, have fingerprint 0 and are matched as usual.
    Duplicate rows are preserved, and null ids sort last. Columns other than `doc_id` and `text` are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    first_doc = F.min(
        F.expr("struct(doc_id IS NULL AS unnamed, doc_id, text_key)")
    ).alias("first")
    deduplicated = materialize(fingerprints.groupBy("fingerprint").agg(first_doc))

    components = connected_components(
        link_similar_fingerprints(deduplicated, max_distance), "fingerprint", "other"
    )
    labeled = deduplicated.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = lookup_join(
        labeled.drop("first"),
        labeled.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
    )
    return lookup_join(fingerprints, leaders, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AND text_key = leader.text_key AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per connected component of near-duplicates, preserving all columns."""
    return filter_documents(
        docs,
        partial(
            find_near_duplicates, shingle_words=shingle_words, max_distance=max_distance
        ),
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the `DOCUMENT_KEY` columns and each document's `fingerprint` as a signed 64-bit integer."""
    fingerprint_fn = partial(_fingerprint_batches, shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id long, text_key long, fingerprint long"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text`: a bit is set if it is set in the XXH64 of more than half the shingles.

    A text with fewer than `shingle_words` words forms a single shingle. Only ASCII letters are lowercased, words are
    split on ASCII whitespace, and every occurrence of a shingle is counted.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    digest = xxhash.xxh64_digest
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        digest(shingle, SEED) for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges with the same connected components as all pairs within `max_distance`.

    Each batch of verified pairs is reduced to a spanning forest to avoid emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances up to {MAX_DISTANCE}, not {max_distance}"
        )
    fingerprints = distinct_fingerprints.select("fingerprint").repartition(
        "fingerprint"
    )
    indexed, probes = (
        fingerprints.mapInArrow(
            partial(_generate_bucket_keys, probing), "fingerprint long, key long"
        )
        for probing in (False, True)
    )

    hot_keys = (
        indexed.groupBy("key")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    grouped = lookup_join(indexed, hot_keys, ["key"], "left").groupBy("key", salt)
    blocks = grouped.agg(
        F.collect_list("fingerprint").alias("others"),
        F.min("fingerprint").alias("least"),
    )
    # Matching is symmetric, so only the larger fingerprint of each pair needs to probe.
    candidates = lookup_join(
        probes,
        blocks.hint("shuffle_hash"),
        ["key"],
        where=F.col("least") < F.col("fingerprint"),
    )
    verify_fn = partial(_verify_candidate_pairs, max_distance)
    return candidates.select("fingerprint", "others").mapInArrow(
        verify_fn, "fingerprint long, other long"
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield batch.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _generate_bucket_keys(
    probing: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    for batch in batches:
        yield pa.record_batch(
            list(code.keys(batch["fingerprint"].to_numpy(), probing)),
            ["fingerprint", "key"],
        )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["others"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["others"].value_lengths()
        )
        is_match = (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            list(_build_spanning_forest(probes[is_match], candidates[is_match])),
            ["fingerprint", "other"],
        )


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]
