"""Storage for a tokenized corpus as compressed shards with random access to individual documents.

A store is a directory containing a Parquet `manifest` and its `shards`. Each shard is a seekable Zstandard file
covering one range of document ids. It holds the concatenated token ids, as 16-bit integers if they fit and 32-bit
otherwise, and its metadata frame holds an Arrow table of document ids and lengths.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm import task_files
from stakebook.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunk_ranges_by_size,
)
from stakebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from stakebook.llm.seekable import SeekableReader, SeekableWriter
from stakebook.llm.tokenizing import TOKEN_DTYPE, Encoder, Vocabulary
from stakebook.operators.joins import get_shuffle_partitions
from stakebook.operators.ranking import add_running_total
from stakebook.storage.files import (
    qualify_path,
    materialize,
    scratch_scope,
    write_and_reread,
)

FRAME_BYTES = 64 << 10

_TOKENS_PER_BATCH = 1 << 21
_MANIFEST_SCHEMA = (
    "shard int, file string, first_id long, last_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Tokenize `docs` into a new store at `path`, sorted by document id, and return its manifest.

    Null or empty texts are stored as just the end-of-document token, and long texts span multiple frames. Duplicate
    rows are preserved. Null ids sort first, and ties on id are broken by the text hash.
    Empty input produces a store with no shards. Columns other than `doc_id` and `text` are ignored.
    """
    path = qualify_path(docs.sparkSession, path)
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    write_fn = partial(_write_shard, f"{path}/shards", vocabulary, frame_bytes)
    with scratch_scope():
        shards = materialize(sorted_docs.mapInArrow(write_fn, _MANIFEST_SCHEMA))
        with_end_offsets = add_running_total(shards, [], ["shard"], "n_tokens", "end")
        manifest = with_end_offsets.select(
            *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
        )
        return write_and_reread(manifest, f"{path}/manifest")


def read_token_store(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a store, or only those whose `doc_id` is in `requested_ids`.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `token_ids` (packed as
    `TOKEN_DTYPE`). Unneeded shards and frames are skipped. Null, unknown and duplicate ids in `requested_ids` produce
    no extra rows. A corrupt frame fails the read.
    """
    folder = f"{qualify_path(spark, path)}/shards"
    manifest = spark.read.parquet(f"{path}/manifest")
    shards = (
        manifest.select("file", "start")
        if requested_ids is None
        else _locate_requested_rows(manifest, folder, requested_ids)
    )
    return shards.repartition(get_shuffle_partitions(shards)).mapInArrow(
        partial(_read_shards, folder), _DOCUMENT_SCHEMA
    )


class Shard:
    """Reader for a single shard. Training jobs can use it without Spark."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.content = SeekableReader(source)
        index = pa.ipc.open_stream(self.content.note()).read_all()
        self._stored = np.dtype(index.schema.metadata[b"token"].decode())
        self.doc_ids = index["doc_id"].combine_chunks()
        self.offsets = sizes_to_offsets(index["n_tokens"].to_numpy())

    def tokens(self, row: int) -> np.ndarray:
        """Return the token ids of the document at index `row` in `doc_ids`."""
        start, end = self.offsets[row : row + 2] * self._stored.itemsize
        return np.frombuffer(self.content.read(start, end), self._stored)


def _locate_requested_rows(
    manifest: DataFrame, folder: str, requested_ids: DataFrame
) -> DataFrame:
    """Return the shards containing `requested_ids`, each with its matching row indices in `rows`.

    A shard is opened only if its id range includes a requested id.
    """
    doc_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna()
    # Safe to collect: the manifest has one row per writer task, regardless of the number of documents.
    ranges = manifest.dropna().toArrow()
    candidates = doc_ids.mapInArrow(
        partial(_prune_shards, ranges), "file string, start long"
    ).distinct()
    shards = candidates.repartition(get_shuffle_partitions(candidates))
    doc_locations = shards.mapInArrow(
        partial(_list_shards, folder), "file string, start long, doc_id long, row int"
    )
    matched = doc_locations.join(doc_ids, "doc_id", "semi")
    return matched.groupBy("file", "start").agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )


def _prune_shards(
    ranges: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_ids = ranges["first_id"].to_numpy()
    max_ids = ranges["last_id"].to_numpy()
    mask = np.zeros(len(ranges), bool)
    for batch in batches:
        doc_ids = np.sort(batch["doc_id"].to_numpy())
        mask |= np.searchsorted(doc_ids, min_ids) < np.searchsorted(
            doc_ids, max_ids, side="right"
        )
    yield from ranges.filter(mask).select(["file", "start"]).to_batches()


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    frame_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(vocabulary)
    storage_dtype = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    file_name = task_files.unique_file_name(".tokens.zst")
    index_chunks = []
    with task_files.create(f"{folder}/{file_name}") as sink:
        writer = SeekableWriter(sink, frame_bytes)
        for doc_ids, token_ids, offsets in encoder.encode_batches(
            chain([first_batch], batches)
        ):
            writer.write(token_ids.astype(storage_dtype).tobytes())
            # Copy `doc_ids` so that the batch's texts, which share the same buffer, can be freed.
            index_chunks.append(
                pa.table(
                    {
                        "doc_id": pa.concat_arrays([doc_ids]),
                        "n_tokens": np.diff(offsets),
                    }
                )
            )
        index = pa.concat_tables(index_chunks).replace_schema_metadata(
            {"token": storage_dtype}
        )
        writer.finish(_serialize_table(index))
    shard = pa.array([TaskContext.get().partitionId()], pa.int32())
    bounds = pa.array([pc.min(index["doc_id"]), pc.max(index["doc_id"])], pa.int64())
    counts = {"n_docs": [len(index)], "n_tokens": [index["n_tokens"].to_numpy().sum()]}
    yield pa.record_batch(
        {
            "shard": shard,
            "file": [file_name],
            "first_id": bounds[:1],
            "last_id": bounds[1:],
            **counts,
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _open_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[dict, Shard]]:
    for batch in batches:
        for entry in batch.to_pylist():
            with task_files.open_file(f"{folder}/{entry['file']}") as source:
                yield entry, Shard(source)


def _list_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry, shard in _open_shards(folder, batches):
        rows = np.arange(len(shard.doc_ids), dtype=np.int32)
        shard_columns = {
            name: pa.repeat(value, len(rows)) for name, value in entry.items()
        }
        yield pa.record_batch({**shard_columns, "doc_id": shard.doc_ids, "row": rows})


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry, shard in _open_shards(folder, batches):
        token_counts = np.diff(shard.offsets)
        requested_rows = (
            np.array(entry["rows"]) if "rows" in entry else np.arange(len(token_counts))
        )
        for start, end in chunk_ranges_by_size(
            token_counts[requested_rows], _TOKENS_PER_BATCH
        ):
            rows = requested_rows[start:end]
            token_ids = np.concatenate(
                [shard.tokens(row) for row in rows], dtype=TOKEN_DTYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids.take(rows),
                    "start": entry["start"] + shard.offsets[rows],
                    "n_tokens": token_counts[rows],
                    "token_ids": to_binary_array(
                        token_ids, sizes_to_offsets(token_counts[rows])
                    ),
                }
            )
