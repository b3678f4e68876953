"""Test warehouse-wide jobs: refresh, build monitoring, build comparison and documentation."""

from collections import Counter
from dataclasses import replace

import pytest

from stakebook.jobs import JOBS
from stakebook.plans.layers import DOCUMENTATION, GOLD_TABLES
from stakebook.sources.tables import read_table
from stakebook.specs import spec_sql
from stakebook.storage.targets import GOLD, OPERATIONS, Target
from tests.support import fetch_dicts, open_database, records, collect_sorted_tuples


def test_release_impact_report_for_earlier_calendar_start(spark, warehouse, data_dirs):
    report_df = JOBS["release_impact_report"](
        spark, data_dirs["awkward"], warehouse=warehouse
    )
    impact_by_model = {row.model: row for row in report_df.collect()}
    database = open_database(data_dirs["awkward"])
    prod_warehouse = replace(warehouse, target=Target("prod"))
    for model in GOLD_TABLES:
        compared_columns = [
            column
            for column, data_type in prod_warehouse.read(GOLD, model).dtypes
            if data_type != "double"
        ]
        prod_rows, dev_rows = (
            Counter(
                tuple(row[column] for column in compared_columns)
                for row in fetch_dicts(database, query)
            )
            for query in (spec_sql(model), spec_sql(model).replace("2020", "2019"))
        )
        diffs, key_indices = (prod_rows - dev_rows, dev_rows - prod_rows), list(
            map(compared_columns.index, DOCUMENTATION[model].key)
        )
        changed_keys = set.intersection(
            *(
                {tuple(row[index] for index in key_indices) for row in diff}
                for diff in diffs
            )
        )
        expected_counts = (
            prod_rows.total(),
            dev_rows.total(),
            *(diff.total() for diff in diffs),
            len(changed_keys) if key_indices else None,
        )
        assert impact_by_model[model][1:] == expected_counts, model
    added_days_df = warehouse.read(OPERATIONS, "dim_date_differences")
    assert collect_sorted_tuples(added_days_df.groupBy("build", "year").count()) == [
        ("dev", 2019, 365)
    ]
