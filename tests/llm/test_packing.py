import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stakebook.llm.jobs import run_packed_sequences
from stakebook.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    split_into_pieces,
    pack_pieces,
    plan_windows,
)
from stakebook.llm.tokenizing import TOKEN_DTYPE
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import create_df


def sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    totals = []
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        totals.append(sum(lengths))
    return totals


def split_into_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array(encode(text), TOKEN_DTYPE)
        yield from (
            (doc_id, start, len(ids), ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
@settings(deadline=None, database=None, derandomize=True)
def test_subset_sum_matches_brute_force(available, capacity):
    sums = (
        np.dot(list(available), counts)
        for counts in product(*(range(n + 1) for n in available.values()))
    )
    selected = solve_subset_sum(available, capacity)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(available)


def test_plan_beats_first_fit_and_does_not_grow_with_corpus_size():
    assert (
        sum(
            num_windows for _, num_windows in plan_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )

    histogram = {length: 10**12 // length for length in range(1, 513)}
    plan = list(plan_windows(histogram, 512))
    planned_counts = Counter()
    for pattern, num_windows in plan:
        planned_counts.update(
            {length: count * num_windows for length, count in pattern.items()}
        )
    assert planned_counts == histogram and len(plan) < 3 * 512


def test_edge_case_packing_is_lossless_and_independent_of_partitioning(
    spark, cluster, vocabulary, encode
):
    rows = [
        *edge_case_documents(),
        *((n, random_text(n, n)) for n in range(80)),
        *((n, "one length") for n in range(100, 400)),
    ]
    packed_df, cluster_packed_df = (
        pack_pieces(split_into_pieces(documents(session, rows), vocabulary, 128), 128)
        for session in (spark, cluster)
    )

    expected = Counter(
        (*metadata, ids.tobytes())
        for *metadata, ids in split_into_chunks(rows, encode, 128)
    )
    assert (
        collect_multiset(packed_df, "doc_id", "start", "doc_tokens", "token_ids")
        == expected
    )
    assert (
        sum(128 - length for length in sequence_lengths(packed_df.collect(), 128))
        < 2 * 128
    )
    assert collect_multiset(packed_df, "*") == collect_multiset(cluster_packed_df, "*")


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    placements = [(0, 2, [7, 8, 9]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, TOKEN_DTYPE).tobytes())
        for sequence_id, offset, ids in placements
    ]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    sequences = (
        assemble_sequences(packed_df, pad_id=300, capacity=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.offsets, np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist())
        for row in sequences
    ] == [
        ([0, 2], [5, 6, 7, 8, 9, 300, 300, 300]),
        ([0], [1, 2, 3, 4]),
    ]


def test_extra_columns_pass_through_despite_name_conflicts(spark):
    pieces_df = create_df(
        spark,
        "length long, piece string, line string, sequence_id string",
        [(3, "a", "b", "stale")],
    )
    assert collect_multiset(pack_pieces(pieces_df, 8), "*") == {(3, "a", "b", 0, 0): 1}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(create_df(spark, "length long", [(3,), (length,)]), 8)


def test_empty_input(spark, vocabulary):
    assert pack_pieces(split_into_pieces(documents(spark, []), vocabulary)).isEmpty()


def test_job_packs_every_token_with_little_padding(spark, corpus_dir, encode):
    pieces = run_packed_sequences(spark, corpus_dir).collect()
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert Counter(
        (p.doc_id, p.start, p.doc_tokens, p.length, p.ids_crc32) for p in pieces
    ) == Counter(
        (*metadata, len(ids), zlib.crc32(ids))
        for *metadata, ids in split_into_chunks(rows, encode, 4096)
    )
    lengths = sequence_lengths(pieces, 4096)
    assert len(lengths) <= sum(lengths) // 4096 + 2
