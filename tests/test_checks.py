"""Tests for each type of data quality check, using data with known violations."""

import pytest

from stakebook.quality import checks
from stakebook.quality.suites import ALL_CHECKS
from stakebook.sources.tables import read_table
from tests.support import create_df, records, collect_sorted_tuples


@pytest.fixture
def datasets(spark):
    child_rows = [
        (1, "a", 5),
        (1, "a", -1),
        (1, "x", None),
        (2, None, 0),
        (2, None, 0),
        (None, "it's", 1),
        (None, "", 1),
    ]
    return {
        "children": create_df(spark, "id int, code string, amount int", child_rows),
        "parents": create_df(spark, "number int", [(2,), (2,), (None,)]),
    }


def test_counts_failures_per_check(datasets):
    suite = {
        "children": [
            checks.not_null("id"),
            checks.unique("id"),
            checks.unique("code"),
            checks.accepted_values("code", ["a", "it's"]),
            checks.expression_is_true("amount", "amount > 0"),
            checks.unique_combination("id", "code"),
            checks.unique_combination("id", "amount", where="id IS NULL"),
            checks.relationships("id", "parents", "number"),
        ],
        "parents": [checks.accepted_values("number", [2])],
    }
    assert collect_sorted_tuples(
        checks.evaluate_suite(suite, datasets), "check_name", "column_name", "failures"
    ) == [
        ("accepted_values", "code", 2),
        ("accepted_values", "number", 0),
        ("expression_is_true", "amount", 3),
        ("not_null", "id", 2),
        ("relationships", "id", 3),
        ("unique", "code", 1),
        ("unique", "id", 2),
        ("unique_combination", "id,amount", 1),
        ("unique_combination", "id,code", 2),
    ]


def test_warnings_are_logged_and_errors_raised(datasets, caplog):
    checks.report_failures(
        checks.evaluate_suite({"children": [checks.not_null("id")]}, datasets)
    )
    assert "not_null on children.id: 2 failures" in caplog.text
    with pytest.raises(checks.CheckFailed, match="children.code"):
        checks.report_failures(
            checks.evaluate_suite(
                {"children": [checks.not_null("code", checks.ERROR)]}, datasets
            )
        )


def test_warehouse_declares_64_checks_with_warn_severity():
    assert [
        check.severity
        for dataset_checks in ALL_CHECKS.values()
        for check in dataset_checks
    ] == [checks.WARN] * 64
