"""Executor-side steps of substring deduplication: splitting texts into phrases and comparing boundary windows.

A window is a substring of `min_bytes` bytes. An anchor is a position where the minimum hash of the next few 8-byte
n-grams changes, so it depends only on the bytes that follow it. A phrase runs from an anchor through the bytes that
determine the next one. Identical substrings are therefore split into identical phrases, regardless of position.
See Kempa and Kociumaka, "String Synchronizing Sets" (2019).
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from stakebook.llm.batches import slice_batches
from stakebook.llm.corpus import DOCUMENT_KEY

MIN_WINDOW_BYTES = 11

# A phrase has an `index` within its text and spans `start` to `end`. `left` and `right` are the two halves of its
# digest. It is the first complete phrase in each window that starts between `first` and `last`, inclusive.
PHRASE_SCHEMA = "doc_id long, text_key long, index int, start int, end int, first int, last int, left long, right long"

# Text that repeats with a short period has no anchors. Its windows belong to an empty phrase with this index.
UNANCHORED = -1

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
_ROWS_PER_BATCH = 256

_LOCATION_FIELDS = {"doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int32()}
MATCH_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "share": pa.int64(),
        "spans": pa.list_(pa.struct({**_LOCATION_FIELDS, "end": pa.int32()})),
        "windows": pa.list_(pa.struct({"digest": pa.binary(), **_LOCATION_FIELDS})),
    }
)


def split_into_phrases(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `PHRASE_SCHEMA` batches for texts of at least `min_bytes`. Each window belongs to exactly one phrase."""
    digest = xxhash.xxh3_128_digest
    for batch in slice_batches(batches, _SLICE_BYTES):
        row_indices, tables, digests = [], [], []
        for row_index, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            if len(text) >= min_bytes:
                table = _build_phrase_table(text, min_bytes)
                digests += [
                    digest(text[start:end]) for start, end in zip(*table[1:3].tolist())
                ]
                row_indices += [row_index] * table.shape[1]
                tables.append(table)
        if tables:
            digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            columns = [
                *batch.select(DOCUMENT_KEY).take(row_indices).columns,
                *np.hstack(tables).astype(np.int32),
                *digest_halves,
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in PHRASE_SCHEMA.split(", ")]
            )


def compare_windows(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows among the occurrences of each phrase. Input must be grouped by `rank` and `part`.

    Each occurrence has a `context`: the bytes of its windows, with a marker in place of the phrase. Yields
    `MATCH_SCHEMA` batches with the duplicate `spans` of occurrences flagged `open`. If a phrase is split across several
    `parts`, each part also emits its distinct `windows`, hashed into that many buckets (`share`), for comparison
    across parts.
    """
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    parts = groupby(rows, itemgetter("rank", "parts", "part"))
    matches = chain.from_iterable(
        _compare_part(rank, num_parts, part, min_bytes)
        for (rank, num_parts, _), part in parts
    )
    for has_windows, group in groupby(matches, lambda match: "windows" in match):
        for chunk in batched(group, 1 if has_windows else _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, MATCH_SCHEMA)


def _find_anchors(text: bytes, lookahead: int) -> np.ndarray:
    ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
    min_hashes = (ngrams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    width = 1
    while width < lookahead:
        step = min(width, lookahead - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return np.flatnonzero(min_hashes[1:] != min_hashes[:-1])


def _build_phrase_table(text: bytes, min_bytes: int) -> np.ndarray:
    """Return an array with one column per phrase and the rows index, start, end, first and last."""
    # This lookahead guarantees at least two anchors per window, unless its text is periodic.
    lookahead = (min_bytes - _GRAM_BYTES) // 3
    anchors = _find_anchors(text, lookahead)
    last_window = len(text) - min_bytes
    start = anchors[:-1]
    end = anchors[1:] + lookahead + _GRAM_BYTES
    after_prev_anchor = np.append(0, start + 1)
    first = np.maximum(after_prev_anchor[:-1], end - min_bytes)
    last = np.minimum(start, last_window)
    tables = [np.stack([np.arange(len(start)), start, end, first, last])]

    last_unanchored = np.append(np.minimum(first - 1, last), last_window)
    for gap in np.flatnonzero(after_prev_anchor <= last_unanchored):
        first = np.arange(after_prev_anchor[gap], last_unanchored[gap] + 1, min_bytes)
        last = np.minimum(first + min_bytes - 1, last_unanchored[gap])
        tables.append(
            np.stack([np.full(len(first), UNANCHORED), first, first, first, last])
        )
    return np.hstack(tables)


def _compare_part(
    rank: int, num_parts: int, occurrences: Iterable[dict], min_bytes: int
) -> Iterator[dict]:
    rows_by_context = defaultdict(list)
    for row in occurrences:
        rows_by_context[row["context"], row["last"] - row["first"] + 1].append(row)

    digest = xxhash.xxh3_128_digest
    window_counts = Counter()
    open_groups = []
    for (context, num_windows), rows in rows_by_context.items():
        width = len(context) - num_windows + 1
        windows = [
            digest(context[start : start + width]) for start in range(num_windows)
        ]
        window_counts.update(windows * min(len(rows), 2))
        if open_rows := [row for row in rows if row["open"]]:
            open_groups.append((windows, open_rows))

    spans, unmatched = [], {}
    for windows, rows in open_groups:
        # All windows of an occurrence overlap, so its duplicate windows merge into a single span.
        if hits := [
            start for start, window in enumerate(windows) if window_counts[window] > 1
        ]:
            spans += [
                (*_window_location(row, hits[0]), row["first"] + hits[-1] + min_bytes)
                for row in rows
            ]
        if num_parts > 1:
            unmatched |= {
                window: _window_location(rows[0], start)
                for start, window in enumerate(windows)
                if window_counts[window] == 1
            }
    if spans:
        yield {"spans": spans}
    if num_parts > 1:
        buckets = defaultdict(list)
        for window in window_counts:
            buckets[int.from_bytes(window) % num_parts].append(
                (window, *unmatched.get(window, (None, None, None)))
            )
        yield from (
            {"rank": rank, "share": bucket, "windows": windows}
            for bucket, windows in buckets.items()
        )


def _window_location(row: dict, window_offset: int) -> tuple[int | None, int, int]:
    return row["doc_id"], row["text_key"], row["first"] + window_offset
