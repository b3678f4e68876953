"""Web archives: writing pages, making whole-file gzip archives seekable, and reading them in parallel.

An archive compressed as a single gzip stream can only be read sequentially. Normalising decompresses it once and
writes each record as a separate gzip member, with a sidecar Parquet index of the member offsets. This allows random
access to any record, and lets multiple tasks read one archive in parallel.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stakebook.llm import task_files
from stakebook.llm.batches import chunk_ranges_by_size
from stakebook.llm.corpus import coalesce_empty
from stakebook.llm.warc_format import (
    CorruptArchiveError,
    read_header,
    serialize_record,
    iter_record_chunks,
    split_block,
)
from stakebook.operators.joins import get_shuffle_partitions
from stakebook.storage.files import (
    qualify_path,
    materialize,
    scratch_scope,
    write_and_reread,
)

MIN_REVISIT_BYTES = 100
RECORDS_PER_SECTION = 4096

_PAGE_URN = "urn:stakebook:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_STORED_BYTES_PER_BATCH = 4 << 20

# Column name to WARC header field: the fields stored in the index, and the full set returned to readers.
_INDEX_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
}
_RECORD_HEADER_FIELDS = {
    **_INDEX_HEADER_FIELDS,
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_INDEX_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "length": pa.int64(),
        **dict.fromkeys(_INDEX_HEADER_FIELDS, pa.string()),
    }
)
_ENTRY_SCHEMA = _INDEX_SCHEMA.insert(0, pa.field("file", pa.string()))
_RECORD_SCHEMA = pa.schema(
    {
        "file": "string",
        "offset": "int64",
        **dict.fromkeys([*_RECORD_HEADER_FIELDS, "http_headers"], "string"),
        "payload": "binary",
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives under the new `folder`, and return each archive's `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` is a response and
    the others are revisits of it. A null `html` is an empty payload, and a null `url` is written as about:blank.
    Duplicate rows produce duplicate records. A page with a null id is always a response, and is never referenced.
    Empty input produces no archives. Other columns are ignored.
    """
    folder = qualify_path(pages.sparkSession, folder)
    payload = coalesce_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    id_bounds = by_digest.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    with scratch_scope():
        # Materialize so Spark knows the size: a small set of duplicates is broadcast, which avoids shuffling the pages.
        originals = materialize(id_bounds.where("original < last").drop("last"))
        is_revisit = F.col("original") < F.col("page_id")
        records = hashed_pages.join(originals, "digest", "left").withColumn(
            "original", F.when(is_revisit, F.col("original"))
        )
        records = records.withColumn(
            "payload", F.when(is_revisit, b"").otherwise(F.col("payload"))
        )
        manifest = records.mapInArrow(
            partial(_write_archive, f"{folder}/archives", captured_at), "path string"
        )
        return write_and_reread(manifest, f"{folder}/manifest")


def normalize_archives(
    archives: DataFrame,
    folder: str,
    level: int = 3,
    records_per_section: int = RECORDS_PER_SECTION,
) -> DataFrame:
    """Rewrite the archive at each `path` under the new `folder`, with one gzip member per record and a sidecar index.

    The input may be single-stream gzip, multi-stream gzip or uncompressed; it is streamed, so it can be any size.
    Returns the manifest: `source`, `file`, the counts of `records` and index `sections`, and an `error` if the archive
    is corrupt. Complete records before the corruption are kept. Null and duplicate paths are skipped.
    """
    folder = qualify_path(archives.sparkSession, folder)
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives))
    )
    normalize = partial(
        _normalize_archive_batches, f"{folder}/archives", level, records_per_section
    )
    manifest = paths.mapInArrow(
        normalize,
        "source string, file string, records long, sections long, error string",
    )
    return write_and_reread(manifest, f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of the normalised archives in `folder`, distributing the work by index section."""
    read = partial(_read_sections, f"{qualify_path(spark, folder)}/archives")
    return _list_sections(spark, folder).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `file`, `offset`, `length`, `record_type`, `record_id` and `target_uri`. No archive is opened."""
    read = partial(
        _read_index_entries,
        f"{qualify_path(spark, folder)}/archives",
        _INDEX_SCHEMA.names,
    )
    return _list_sections(spark, folder).mapInArrow(
        read, from_arrow_schema(_ENTRY_SCHEMA)
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for `entries` from `read_index`, in the `read_records` schema. No others are decompressed.

    Duplicate entries produce duplicate records, and entries with a null location are skipped. Other columns are ignored.
    """
    locations = entries.select("file", "offset", "length").dropna()
    sorted_locations = locations.repartition(
        get_shuffle_partitions(locations)
    ).sortWithinPartitions("file", "offset")
    fetch = partial(
        _fetch_record_batches, f"{qualify_path(entries.sparkSession, folder)}/archives"
    )
    return sorted_locations.mapInArrow(fetch, from_arrow_schema(_RECORD_SCHEMA))


def read_record(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """Read the single record at an index entry's `offset` and `length`."""
    stream = io.BytesIO(zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS))
    header = read_header(stream)
    http_headers, payload = split_block(
        header, stream.read(int(header.fields["content-length"]))
    )
    fields = {
        column: header.fields.get(field)
        for column, field in _RECORD_HEADER_FIELDS.items()
    }
    return {
        "offset": offset,
        **fields,
        "http_headers": http_headers,
        "payload": payload,
    }


def extract_page_id(record_id_column: str) -> Column:
    """Extract the page id from a record id generated by `write_archives`. Return null for any other record id."""
    return F.regexp_extract(record_id_column, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _write_archive(
    folder: str, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/{task_files.unique_file_name('.warc.gz')}"
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    with task_files.create(path) as sink:
        for batch in chain([first_batch], batches):
            for start, end in chunk_ranges_by_size(
                batch["size"].to_numpy(), _STORED_BYTES_PER_BATCH
            ):
                for page in batch[start:end].to_pylist():
                    sink.write(
                        compressor.compress(_serialize_page_record(page, captured_at))
                    )
        sink.write(compressor.flush())
    yield pa.record_batch({"path": [path]})


def _serialize_page_record(page: dict, captured_at: str) -> bytes:
    is_revisit = page["original"] is not None
    is_id_missing = page["page_id"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if is_id_missing
            else f"<{_PAGE_URN}{page['page_id']}>"
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{_PAGE_URN}{page['original']}>" if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return serialize_record(fields, http_headers.encode() + page["payload"])


def _normalize_archive_batches(
    folder: str, level: int, records_per_section: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source_path in chain.from_iterable(
        batch["path"].to_pylist() for batch in batches
    ):
        file_name = task_files.unique_file_name(".warc.gz")
        section_sizes = []
        errors = []
        with (
            task_files.open_file(source_path) as source,
            task_files.create(f"{folder}/{file_name}") as sink,
            task_files.create(_sidecar_path(f"{folder}/{file_name}")) as sidecar,
            pq.ParquetWriter(
                sidecar, _INDEX_SCHEMA, compression="zstd"
            ) as index_writer,
        ):
            for entries in batched(
                _copy_records(source, sink, level, errors), records_per_section
            ):
                index_writer.write_table(
                    pa.Table.from_pylist(entries, _INDEX_SCHEMA),
                    row_group_size=records_per_section,
                )
                section_sizes.append(len(entries))
        summary = {
            "records": [sum(section_sizes)],
            "sections": [len(section_sizes)],
            "error": pa.array(errors or [None], "str"),
        }
        yield pa.record_batch({"source": [source_path], "file": [file_name], **summary})


def _copy_records(
    source: pa.NativeFile, sink: pa.NativeFile, level: int, errors: list[str]
) -> Iterator[dict]:
    """Write each record as a gzip member and yield its index entry. On corrupt input, append to `errors` and stop."""
    is_gzip = source.read(2) == b"\x1f\x8b"
    source.seek(0)
    stream = gzip.GzipFile(fileobj=source) if is_gzip else io.BufferedReader(source)
    offset = 0
    try:
        while header := read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            member = b"".join(
                [
                    *map(compressor.compress, iter_record_chunks(header, stream)),
                    compressor.flush(),
                ]
            )
            sink.write(member)
            fields = {
                column: header.fields.get(field)
                for column, field in _INDEX_HEADER_FIELDS.items()
            }
            yield {"offset": offset, "length": len(member), **fields}
            offset += len(member)
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        errors.append(str(exc))


def _list_sections(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/manifest").where("sections > 0")
    sections = manifest.selectExpr(
        "file", "explode(sequence(0, sections - 1)) AS section"
    )
    return sections.repartition(get_shuffle_partitions(sections))


def _read_sections(
    folder: str, sections: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _fetch_record_batches(
        folder, _read_index_entries(folder, ["offset", "length"], sections)
    )


def _read_index_entries(
    folder: str, columns: list[str], sections: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for section in chain.from_iterable(batch.to_pylist() for batch in sections):
        with task_files.open_file(
            _sidecar_path(f"{folder}/{section['file']}")
        ) as sidecar:
            index = pq.ParquetFile(sidecar).read_row_group(
                section["section"], columns, use_threads=False
            )
        yield from index.add_column(
            0, "file", pa.repeat(section["file"], len(index))
        ).to_batches()


def _fetch_record_batches(
    folder: str, entries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in entries:
        for file in batch["file"].unique().to_pylist():
            locations = batch.filter(pc.equal(batch["file"], file)).drop_columns("file")
            with task_files.open_file(f"{folder}/{file}") as archive:
                for start, end in chunk_ranges_by_size(
                    locations["length"].to_numpy(), _STORED_BYTES_PER_BATCH
                ):
                    records = [
                        {"file": file, **read_record(archive, **location)}
                        for location in locations[start:end].to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _sidecar_path(path: str) -> str:
    return f"{path}.index.parquet"
