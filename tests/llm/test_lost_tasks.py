"""Tasks that write files directly can fail mid-write, and their retries must still produce correct output."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from stakebook.llm import task_files
from stakebook.llm.token_store import read_token_store, write_token_store
from stakebook.llm.warc import (
    normalize_archives,
    extract_page_id,
    read_records,
    write_archives,
)
from tests.llm.support import collect_multiset, documents, random_text
from tests.support import create_df

ROWS = [(n, random_text(40, n)) for n in range(60)]


@pytest.fixture(autouse=True)
def first_attempts_are_lost(monkeypatch):
    original_create = task_files.create

    def fail_on_first_attempt(path):
        sink = original_create(path)
        if TaskContext.get().attemptNumber() == 0:
            with sink:
                sink.write(b"half a file")
            raise OSError("a failure made up for the test")
        return sink

    monkeypatch.setattr(task_files, "create", fail_on_first_attempt)


def has_partial_files(directory):
    return any(
        file.read_bytes() == b"half a file" for file in Path(directory).iterdir()
    )


def test_token_store_contains_each_document_once_after_retry(
    cluster, tmp_path, vocabulary, encode
):
    write_token_store(documents(cluster, ROWS), str(tmp_path), vocabulary)
    assert has_partial_files(tmp_path / "shards")

    lengths = [len(encode(text)) for _, text in ROWS]
    expected = Counter(
        (doc_id, sum(lengths[:doc_id]), lengths[doc_id]) for doc_id, _ in ROWS
    )
    assert (
        collect_multiset(
            read_token_store(cluster, str(tmp_path)), "doc_id", "start", "n_tokens"
        )
        == expected
    )


def test_archives_contain_each_page_once_after_retry(cluster, tmp_path):
    pages_df = create_df(
        cluster, "page_id long, html string, url string", ROWS
    ).repartition(3)
    normalize_archives(
        write_archives(pages_df, f"{tmp_path}/whole", "2024-01-01T00:00:00Z"),
        f"{tmp_path}/members",
    )
    assert has_partial_files(tmp_path / "whole/archives") and has_partial_files(
        tmp_path / "members/archives"
    )

    records_df = read_records(cluster, f"{tmp_path}/members")
    assert collect_multiset(
        records_df, extract_page_id("record_id"), "payload"
    ) == Counter((page_id, text.encode()) for page_id, text in ROWS)
