"""Pack documents into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the packing plan is built from a length histogram, which has at most
`capacity` rows regardless of corpus size. Spark assigns row numbers in length order, and the plan maps each number to
a sequence. See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.batches import to_binary_array, sizes_to_offsets
from stakebook.llm.corpus import select_texts
from stakebook.llm.tokenizing import TOKEN_DTYPE, Encoder, Vocabulary
from stakebook.operators.ranking import add_global_row_number
from stakebook.storage.files import materialize

CAPACITY = 4096

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_line",
    "last_line",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize `docs` and split those longer than `capacity` into full-length pieces plus a remainder.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `token_ids`. A null or
    empty text yields one piece containing only the end token. Each row is treated as a separate document, including
    duplicates and rows with a null id. Columns other than `doc_id` and `text` are ignored.
    """
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split_batches, vocabulary, capacity), _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Only `length` is required, and it must be between 1 and `capacity`; other columns pass through. Pieces of equal
    length are assigned in content hash order, so the result does not depend on partitioning.
    Empty input produces no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            "length",
            F.xxhash64("*").alias("content"),
            F.monotonically_increasing_id().alias("piece_id"),
        ),
        compression="zstd",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    numbered = add_global_row_number(
        materialized.drop("piece"), ["length", "content", "piece_id"], "line"
    )
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    with_slots = numbered.join(slots, "length").filter(
        "line BETWEEN first_line AND last_line"
    )
    assignments = with_slots.selectExpr(
        "piece_id",
        "first_sequence + (line - first_line) div per_sequence AS sequence_id",
        "first_offset + (line - first_line) % per_sequence * length AS offset",
    )
    return materialized.join(assignments.hint("shuffle_hash"), "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, the start `offsets` of its pieces, and its `token_ids`.

    Token ids are padded to `capacity` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("token_ids"),
    )


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length for one sequence) and the number of sequences that use it.

    Each pattern takes the longest remaining piece, then the pieces that minimize slack. It is repeated until too few
    pieces of one of its lengths remain, so the number of patterns depends on `capacity` rather than corpus size.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_sequences


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum up to `max_sum`, preferring those earlier in `length_counts`.

    Bit n of the bitset is set if the sum n is reachable. Each length's count is split into groups of 1, 2, 4 and so
    on (binary decomposition), which can be combined to form any count.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in length_counts.items():
        if length > max_sum:
            continue
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable.bit_length() > max_sum:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Express the packing plan as ranges of row numbers, with pieces numbered in length order."""
    lengths = sorted(histogram)
    next_row = dict(
        zip(
            lengths,
            (1 + sizes_to_offsets([histogram[length] for length in lengths])).tolist(),
        )
    )
    slots, sequence_id = [], 0
    for pattern, num_sequences in plan_windows(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_row = next_row[length]
            next_row[length] += count * num_sequences
            slots.append(
                (length, first_row, next_row[length] - 1, sequence_id, count, offset)
            )
            offset += length * count
        sequence_id += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _tokenize_and_split_batches(
    vocabulary: Vocabulary, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, doc_offsets in Encoder(vocabulary).encode_batches(batches):
        doc_lengths = np.diff(doc_offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        starts = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        ) * capacity
        piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": to_binary_array(token_ids, piece_offsets),
            }
        )
