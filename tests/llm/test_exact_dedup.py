import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stakebook.llm.exact_dedup import HashIndex, drop_exact_duplicates, exact_duplicates
from stakebook.llm.jobs import run_exact_duplicates
from tests.llm.support import (
    collect_multiset,
    run_sql_spec,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, records

ROWS = [
    *edge_case_documents(),
    *((n, random_text(5, n % 150)) for n in range(200)),
    *((n, "the same" + " " * (n % 7) + "text") for n in range(200, 400)),
    *(
        (400, "no break"),
        (401, "nobreak"),
        (402, "NOBREAK"),
        (403, "ab"),
        (None, "a b"),
        (404, "c d"),
        (None, "c\td"),
    ),
]


def group_by_normalised_text(rows):
    """Group rows by normalised text, with the row that deduplication keeps first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return groups


def assert_groups(groups_df, rows):
    expected = Counter(
        (
            member[0],
            members[0][0],
            len(members),
            member == members[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, members in group_by_normalised_text(rows).items()
        for member in members
    )
    assert (
        collect_multiset(
            groups_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("hash_bits", [63, 3])
def test_groups_match_brute_force_despite_hash_collisions(cluster, hash_bits):
    assert_groups(
        exact_duplicates(documents(cluster, ROWS), capacity=4, hash_bits=hash_bits),
        ROWS,
    )


def test_incremental_inserts_grow_directory_and_match_full_build(spark, tmp_path):
    first_batch = ROWS[::10]
    second_batch = [row for n, row in enumerate(ROWS) if n % 10]
    empty_index = HashIndex.build(documents(spark, []), f"{tmp_path}/0", capacity=10)
    partial_index = empty_index.insert(documents(spark, first_batch), f"{tmp_path}/1")
    full_index = HashIndex(spark, f"{tmp_path}/1").insert(
        documents(spark, second_batch), f"{tmp_path}/2"
    )

    depths = [
        index.directory().first().global_depth
        for index in (empty_index, partial_index, full_index)
    ]
    assert 0 == depths[0] < depths[1] < depths[2]
    assert_groups(full_index.groups(), ROWS)
    assert_groups(partial_index.groups(), first_batch)


def test_insert_writes_only_changed_buckets(spark, tmp_path):
    longer_duplicate = 500, "  a  b  "
    base_index = HashIndex.build(documents(spark, ROWS), f"{tmp_path}/0", capacity=10)
    updated_index = base_index.insert(
        documents(spark, [longer_duplicate]), f"{tmp_path}/1"
    )
    unchanged_index = updated_index.insert(documents(spark, []), f"{tmp_path}/2")

    assert (
        len(
            collect_multiset(
                spark.read.parquet(f"{updated_index.path}/buckets"), "bucket"
            )
        )
        == 1
    )
    assert spark.read.parquet(f"{unchanged_index.path}/buckets").isEmpty()
    assert_groups(unchanged_index.groups(), [*ROWS, longer_duplicate])


def test_overfull_buckets_split_and_duplicates_use_overflow_pages(spark, tmp_path):
    index = HashIndex.build(documents(spark, ROWS), str(tmp_path), capacity=10)
    slots = index.directory().collect()
    depth = slots[0].global_depth
    assert sorted(slot.slot for slot in slots) == list(range(1 << depth))
    assert len({slot.local_depth for slot in slots}) > 1
    assert all(
        slot.bucket == slot.slot >> depth - slot.local_depth << depth - slot.local_depth
        for slot in slots
    )

    entries_df = spark.read.parquet(f"{tmp_path}/buckets")
    assert (
        entries_df.groupBy("bucket")
        .agg(F.count_distinct("hash").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        <= 10
    )
    assert (
        entries_df.groupBy("bucket", "page")
        .agg(F.sum("group_size").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 40
    )

    lookup_docs = documents(
        spark, [(1, "thesame text"), (2, "never seen"), (3, None), (4, "no break")]
    )
    assert set(collect_multiset(index.lookup(lookup_docs), "*")) == {
        (1, 202, 200),
        (2, None, 0),
        (3, 902, 4),
        (4, 401, 1),
    }


def test_dedup_keeps_one_complete_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text", "row") == {
        (*members[0], "row"): 1 for members in group_by_normalised_text(ROWS).values()
    }


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_sql_spec(spark, corpus_dir):
    expected = run_sql_spec("exact_duplicates", corpus_dir, "documents")
    assert_same_rows(records(run_exact_duplicates(spark, corpus_dir)), expected)
