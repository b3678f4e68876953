"""Tests for build and load outputs: catalog objects, files, quarantine tables and check results."""

from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest

from stakebook.jobs import JOBS
from stakebook.plans.loading import run_load_fund_files
from stakebook.plans.publishing import run_dim_funds
from stakebook.quality.profiling import run_unreadable_values
from stakebook.reports.company_nav import run_company_nav_statement
from stakebook.sources.tables import FUND_COLUMNS, read_table
from stakebook.storage.targets import GOLD, OPERATIONS, Target
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    records,
    collect_sorted_tuples,
    write_tables,
)

CHECK_SPECS = [
    "checks_raw_extracts",
    "checks_silver_views",
    "checks_dimensions",
    "checks_facts",
]


def get_parquet_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    }


def test_view_job_does_not_overwrite_existing_seed(spark, warehouse, data_dirs):
    loaded_count = run_load_fund_files(spark, data_dirs["awkward"], warehouse).count()
    assert (
        JOBS["stage_fund_events"](spark, data_dirs["awkward"], warehouse).count()
        == loaded_count
    )


def test_files_read_in_multiple_splits_match_sql_spec(cluster, data_dirs, tmp_path):
    extracts = records(read_table(cluster, data_dirs["ordinary"], "extract_files"))
    for kind in ("fund", "company"):
        (tmp_path / kind).mkdir()
        for extract in (row for row in extracts if row["extract_kind"] == kind):
            (tmp_path / kind / f"{extract['file_id']}.csv").write_bytes(
                (extract["csv_text"] or "").encode()
            )
    cluster.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    assert any(len(extract["csv_text"] or "") > 3 * 8192 for extract in extracts)

    loaded_df = JOBS["load_files_by_header"](
        cluster, "", folders=[f"{tmp_path}/fund", f"{tmp_path}/company"]
    )
    expected = [
        dict(list(row.items())[1:])
        for row in get_expected_rows("load_files_by_header", data_dirs["ordinary"])
    ]
    assert_same_rows(records(loaded_df.drop("file_id")), expected)


def test_other_targets_do_not_modify_production(spark, warehouse, data_dirs):
    prod_warehouse = replace(warehouse, target=Target("prod"))
    expected = collect_sorted_tuples(
        run_dim_funds(spark, data_dirs["awkward"], prod_warehouse)
    )
    for name in ("dev", "ci_prod", "ops_prod"):
        other_warehouse = replace(
            warehouse, target=Target(name, schema="analytics", ci_schema="analytics")
        )
        assert run_dim_funds(spark, data_dirs["empty"], other_warehouse).count() == 1
    assert collect_sorted_tuples(prod_warehouse.read(GOLD, "dim_funds")) == expected


def test_rejected_files_and_records_are_quarantined(spark, warehouse, tmp_path):
    # These synthetic files are intentionally malformed.
    header = ",".join(FUND_COLUMNS)
    record = 'A 5" disk,"1,0",Call,"",," ""x"" ",,,'
    csv_texts = [
        f'{header}\r\n{record}\n\n"open,{record}\n"a"b{record}\n{record},',
        f"{header},\n{record}",
        None,
    ]
    files = [
        {"file_id": file_id, "extract_kind": "fund", "csv_text": text}
        for file_id, text in enumerate(csv_texts)
    ]

    loaded_df = run_load_fund_files(
        spark, write_tables(tmp_path, {"extract_files": files}), warehouse
    )
    assert collect_sorted_tuples(loaded_df) == [
        ("0", 'A 5" disk', "1,0", "Call", None, None, ' "x" ', None, None, None)
    ]
    assert collect_sorted_tuples(
        warehouse.read(OPERATIONS, "rejected_fund_lines"),
        "file_id",
        "record_number",
        "problem",
    ) == [
        (0, 2, "bad_quotes"),
        (0, 3, "bad_quotes"),
        (0, 4, "wrong_field_count"),
        (1, 0, "bad_header"),
        (1, 1, "bad_header"),
        (2, 0, "empty"),
    ]


def test_rows_with_invalid_values_are_quarantined(spark, warehouse, tmp_path):
    valid_row = ("Oak", "10", "Call", "1", "1/1/2021", "5", None, None, None)
    tables = {
        "fund_extract": [
            valid_row,
            (" ", "10", "Call", "1", "soon", "5", None, None, None),
        ],
        "company_extract": [],
    }
    run_unreadable_values(spark, write_tables(tmp_path, tables), warehouse)
    quarantined_df = warehouse.read(OPERATIONS, "fund_extract_quarantine")
    assert collect_sorted_tuples(quarantined_df, "transaction_date", "bad_columns") == [
        ("soon", ["fund_name", "transaction_date"])
    ]


def test_nav_statement_is_ordered_by_line_number(cluster, data_dirs):
    lines = records(run_company_nav_statement(cluster, data_dirs["awkward"]))
    assert lines == sorted(
        get_expected_rows("company_nav_statement", data_dirs["awkward"]),
        key=itemgetter("line_number"),
    )
