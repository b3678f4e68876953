import gzip
from collections import Counter

import pyarrow.parquet as pq

from stakebook.llm.jobs import run_web_archive
from stakebook.llm.warc import (
    fetch_records,
    normalize_archives,
    extract_page_id,
    read_index,
    read_records,
    write_archives,
)
from stakebook.llm.warc_format import serialize_record
from tests.llm.support import (
    collect_multiset,
    run_sql_spec,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, records

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 50

PAGES = [
    (1, "https://example.org/a b\r\nWARC-Type: é", WARC_LIKE_PAYLOAD),
    (-2, None, WARC_LIKE_PAYLOAD),
    *(
        (3, "u", None),
        (4, "u", ""),
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (7, "u", "é" * 50),
        (8, "u", "é" * 50),
    ),
    (9, "u", random_text(400_000, 9)),
    *((n, f"https://example.org/{n}", "a common page " * 10) for n in range(10, 200)),
]


def test_edge_case_pages_match_sql_spec(cluster, tmp_path):
    pages = with_conflicting_columns(
        create_df(cluster, PAGE_SCHEMA, [*PAGES, PAGES[0]])
    )
    pq.write_table(pages.toArrow(), tmp_path / "pages.parquet")
    assert_same_rows(
        records(run_web_archive(cluster, str(tmp_path))),
        run_sql_spec("web_archive", str(tmp_path), "pages"),
    )


def test_payloads_round_trip_byte_for_byte(spark, tmp_path):
    pages = create_df(
        spark, PAGE_SCHEMA, [*PAGES[:4], (None, "u", WARC_LIKE_PAYLOAD)]
    ).repartition(2)
    normalize_archives(
        write_archives(pages, f"{tmp_path}/whole", "2024-01-01T00:00:00Z"),
        f"{tmp_path}/members",
    )
    assert collect_multiset(
        read_records(spark, f"{tmp_path}/members"),
        extract_page_id("record_id"),
        "target_uri",
        "payload",
    ) == {
        (1, "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9", b""): 1,
        (-2, "about:blank", WARC_LIKE_PAYLOAD.encode()): 1,
        (3, "u", b""): 1,
        (4, "u", b""): 1,
        (None, "u", WARC_LIKE_PAYLOAD.encode()): 1,
    }


def test_fetch_records_reads_only_selected_index_entries(spark, tmp_path):
    pages = create_df(spark, PAGE_SCHEMA, PAGES[10:]).repartition(3)
    output_dir = f"{tmp_path}/members"
    archives = write_archives(pages, f"{tmp_path}/whole", "2024-01-01T00:00:00Z")
    normalize_archives(archives, output_dir, records_per_section=7)
    index = read_index(spark, output_dir)
    is_selected = extract_page_id("record_id") % 10 == 1
    expected = collect_multiset(
        read_records(spark, output_dir).filter(is_selected), "*"
    )

    # Zero out all other gzip members to verify that the fetch does not depend on them.
    for entry in index.filter(~is_selected).collect():
        with open(f"{output_dir}/archives/{entry.file}", "r+b") as archive:
            archive.seek(entry.offset)
            archive.write(bytes(entry.length))

    entries = index.filter(is_selected).unionByName(
        create_df(spark, "file string", [(None,)]), allowMissingColumns=True
    )
    assert (
        len(expected) == 19
        and collect_multiset(fetch_records(entries.union(entries), output_dir), "*")
        == expected + expected
    )
    assert fetch_records(index.limit(0), output_dir).isEmpty()


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    raw_records = [
        serialize_record({"WARC-Record-ID": f"<{n}>"}, random_text(n, n).encode())
        for n in range(24)
    ]
    raw_records.append(
        b"WARC/1.0\r\nwarc-type: metadata\r\nNote: on two\r\n lines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    warc_bytes = b"".join(raw_records)
    # The last two archives are intentionally corrupt.
    inputs = {
        "one_stream.gz": gzip.compress(warc_bytes),
        "uneven_members.gz": gzip.compress(warc_bytes[:500])
        + gzip.compress(warc_bytes[500:]),
        "plain": warc_bytes,
        "empty": b"",
        "cut.gz": gzip.compress(warc_bytes)[:-200],
        "junk": raw_records[0] + b"no record",
    }
    for name, content in inputs.items():
        (tmp_path / name).write_bytes(content)
    paths = create_df(
        spark,
        "path string",
        [(None,), *((str(tmp_path / name),) for name in [*inputs, "plain"])],
    )
    manifest = normalize_archives(
        paths, f"{tmp_path}/out", records_per_section=10
    ).collect()

    results = {
        row.source.rpartition("/")[2]: (row.records, row.sections, bool(row.error))
        for row in manifest
    }
    assert (
        results["one_stream.gz"]
        == results["uneven_members.gz"]
        == results["plain"]
        == (25, 3, False)
    )
    assert (results["empty"], results["junk"], len(manifest)) == (
        (0, 0, False),
        (1, 1, True),
        6,
    )
    assert 0 < results["cut.gz"][0] < 25 and results["cut.gz"][2]
    for row in manifest:
        archive = tmp_path / "out" / "archives" / row.file
        index = pq.read_table(f"{archive}.index.parquet").to_pylist()
        members = [
            archive.read_bytes()[entry["offset"] :][: entry["length"]]
            for entry in index
        ]
        assert list(map(gzip.decompress, members)) == raw_records[: row.records]
        assert b"".join(members) == archive.read_bytes()
    manifest_counts = Counter({(row.file,): row.records for row in manifest})
    assert (
        collect_multiset(read_records(spark, f"{tmp_path}/out"), "file")
        == manifest_counts
    )


def test_empty_input(spark, tmp_path):
    pq.write_table(
        create_df(spark, PAGE_SCHEMA, []).toArrow(), tmp_path / "pages.parquet"
    )
    assert run_web_archive(spark, str(tmp_path)).isEmpty()


def test_job_matches_sql_spec(spark, corpus_dir):
    assert_same_rows(
        records(run_web_archive(spark, corpus_dir)),
        run_sql_spec("web_archive", corpus_dir, "pages"),
    )
