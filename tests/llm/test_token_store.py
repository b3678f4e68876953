import io
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stakebook.llm import tokenizing
from stakebook.llm.jobs import run_token_store
from stakebook.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from stakebook.llm.token_store import Shard, read_token_store, write_token_store
from stakebook.llm.tokenizing import TOKEN_DTYPE, Encoder, Vocabulary
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import create_df

FRAGMENTS = [
    *"aZéİßΣяЁ.,!?'-1 \t\n\x1c\x85\xa0́",
    "'s",
    "tower",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def build_seekable_file(content, frame_bytes):
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes)
    writer.write(content[:77])
    writer.write(content[77:])
    writer.finish(b"a note")
    return sink.getvalue().to_pybytes()


@given(TEXTS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encoder.by_word
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_word_cache_eviction_does_not_change_encoding(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)
    for seed in (1, 2, 1):
        assert encode_texts(encoder, [random_text(50, seed)]) == [
            encode(random_text(50, seed))
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=50256)
    text = "Two  spaces,\n a line."
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode_texts(Encoder(vocabulary), [text, ""]) == [
        [*expected, 50256],
        [50256],
    ]


def test_range_read_loads_only_overlapping_frames():
    content = random_text(2000, 1).encode()
    compressed = build_seekable_file(content, frame_bytes=100)
    reader = SeekableReader(pa.BufferReader(compressed))
    assert (reader.read(950, 1200), reader.frames_read, reader.note()) == (
        content[950:1200],
        3,
        b"a note",
    )
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
        == content
    )


def test_corruption_is_detected_and_other_frames_remain_readable():
    # Deliberately corrupt two bytes: one in the first frame and one in the last frame's checksum.
    content = random_text(200, 1).encode()[:300]
    compressed = bytearray(build_seekable_file(content, frame_bytes=100))
    compressed[30] ^= 1
    compressed[-9 - 12 - 1] ^= 1
    reader = SeekableReader(pa.BufferReader(bytes(compressed)))
    assert reader.read(100, 200) == content[100:200]
    for start in (0, 200):
        with pytest.raises(CorruptFileError):
            reader.read(start, start + 10)
    with pytest.raises(CorruptFileError):
        SeekableReader(pa.BufferReader(bytes(compressed[:-1])))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_documents_round_trip_in_order(
    cluster, vocabulary, encode, tmp_path, end_id
):
    rows = [*edge_case_documents(), *((n, random_text(40, n)) for n in range(60))]
    path = str(tmp_path / "a store %")
    manifest_df = write_token_store(
        documents(cluster, rows), path, Vocabulary(vocabulary.definition, end_id), 512
    )
    stored_rows = read_token_store(cluster, path).orderBy("start").collect()

    assert manifest_df.count() > 1
    assert Counter(
        (row.doc_id, *np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist())
        for row in stored_rows
    ) == Counter((doc_id, *encode(text)[:-1], end_id) for doc_id, text in rows)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_reads_documents_by_id_and_ignores_orphan_files(
    spark, vocabulary, encode, tmp_path
):
    rows = [(n, random_text(100, n)) for n in range(50)]
    (manifest_entry,) = write_token_store(
        documents(spark, rows), str(tmp_path), vocabulary, frame_bytes=1024
    ).collect()
    (tmp_path / "shards" / "000000-lost-attempt.tokens.zst").write_bytes(b"half a file")

    result_df = read_token_store(
        spark,
        str(tmp_path),
        create_df(spark, "doc_id long", [(7,), (31,), (31,), (99,)]),
    )
    expected = {
        (doc_id, np.array(encode(rows[doc_id][1]), TOKEN_DTYPE).tobytes()): 1
        for doc_id in (7, 31)
    }
    assert collect_multiset(result_df, "doc_id", "token_ids") == expected
    shard = Shard(pa.OSFile(str(tmp_path / "shards" / manifest_entry.file)))
    assert shard.tokens(20).tolist() == encode(rows[20][1])
    assert shard.content.frames_read <= 2


def test_empty_store(spark, vocabulary, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_job_stores_every_document(spark, corpus_dir, encode):
    expected, start = Counter(), 0
    for doc_id, text in sorted(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(encode(text), TOKEN_DTYPE)
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert (
        collect_multiset(
            run_token_store(spark, corpus_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


def test_read_prunes_shards_without_requested_ids(
    cluster, tmp_path, vocabulary, encode
):
    rows = [
        *((2 * n, random_text(5, n)) for n in range(200)),
        *((None, random_text(5, n)) for n in range(100)),
    ]
    shards = (
        write_token_store(documents(cluster, rows), str(tmp_path), vocabulary)
        .orderBy("shard")
        .collect()
    )
    assert shards[0].first_id is None
    target_shard = shards.pop(-2)
    # Truncate the other shards so that opening any of them fails.
    for shard in shards:
        (tmp_path / "shards" / shard.file).write_bytes(b"")

    def read_token_counts(*doc_ids):
        ids_df = create_df(cluster, "doc_id long", [(doc_id,) for doc_id in doc_ids])
        return collect_multiset(
            read_token_store(cluster, str(tmp_path), ids_df), "doc_id", "n_tokens"
        )

    boundary_ids = target_shard.first_id, target_shard.last_id
    assert read_token_counts(
        *boundary_ids, *boundary_ids, boundary_ids[0] + 1, None, -5
    ) == {(doc_id, len(encode(dict(rows)[doc_id]))): 1 for doc_id in boundary_ids}
    assert not read_token_counts()
