"""Test that streaming results reflect all messages despite out-of-order arrival, redelivery and restarts."""

import os
from datetime import datetime, timedelta

import pytest

from stakebook.jobs import JOBS
from stakebook.sources.tables import stream_table, table_path
from stakebook.storage.tables import StoredTable
from stakebook.storage.targets import OPERATIONS
from stakebook.streaming.deliveries import ReportDeliveries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_input_file,
    get_expected_rows,
    create_df,
    records,
    collect_sorted_tuples,
)

STREAMING_SOURCES = ["fund_feed", "company_feed", "extract_files"]


def fail_after_first_write(monkeypatch):
    """Make the stream fail immediately after its micro-batch writes to the first table."""
    original_write = StoredTable._write
    completed_writes = []

    def write_then_fail(table, *args):
        if not completed_writes:
            completed_writes.append(original_write(table, *args))
        raise RuntimeError("cut off")

    monkeypatch.setattr(StoredTable, "_write", write_then_fail)


def test_late_message_merges_report_sessions_after_compaction(spark, warehouse):
    def make_timestamp(minutes):
        return datetime(2025, 4, 1) + timedelta(minutes=minutes)

    def make_batch(*minute_offsets):
        valuation = {
            "fund_name": "Oak",
            "company_id": "1",
            "transaction_type": "Valuation",
        }
        return create_df(
            spark,
            "company_feed",
            [
                valuation | {"event_id": n, "received_at": make_timestamp(n)}
                for n in minute_offsets
            ],
        )

    job = ReportDeliveries(warehouse)
    job.apply(make_batch(0, 60, 200), "first")
    assert job.read().count() == 3

    job.compact()
    job.apply(make_batch(30, 60), "second")
    reports = collect_sorted_tuples(
        job.read(), "first_received", "last_received", "message_count", "company_count"
    )
    assert reports == [
        (make_timestamp(0), make_timestamp(60), 3, 1),
        (make_timestamp(200), make_timestamp(200), 1, 1),
    ]


def test_restart_with_new_checkpoint_does_not_lose_or_duplicate_messages(
    spark, warehouse, tmp_path
):
    messages = generate_edge_case_tables(seed=2)["company_feed"]
    job = ReportDeliveries(warehouse)
    for attempt in range(2):
        append_input_file(tmp_path, "company_feed", messages[attempt::2])
        # Renaming the job changes its checkpoint location but keeps the existing tables.
        job.name = f"attempt_{attempt}"
        reports_df = job.catch_up(stream_table(spark, str(tmp_path), "company_feed"))
    assert_same_rows(
        records(reports_df), get_expected_rows("stream_company_reports", tmp_path)
    )
    assert collect_sorted_tuples(
        warehouse.read(OPERATIONS, "company_report_deliveries")
    ) == collect_sorted_tuples(reports_df)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / table_path(".", "company_feed")).mkdir()
    assert JOBS["stream_company_reports"](spark, str(tmp_path)).isEmpty()
