"""Test the storage layouts and shuffle keys that keep large runs efficient."""

import re
from datetime import date

from stakebook import Book
from stakebook.jobs import JOBS
from stakebook.operators.ranking import add_group_row_number
from stakebook.plans.layers import GOLD_TABLES
from stakebook.plans.releases import diff_rows
from stakebook.quality import checks
from stakebook.reports import exposure
from stakebook.storage import tables
from stakebook.storage.targets import GOLD
from tests.support import get_final_plan, create_df, collect_sorted_tuples

MARCH, JUNE = date(2021, 3, 31), date(2021, 6, 30)
DATED_SCHEMA = "k string, day date, v int"


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the query plan."""
    shuffles = re.findall(r"- Exchange hashpartitioning(.*)", get_final_plan(df))
    return [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]


def test_rows_with_copy_counts_are_stored_once_and_expanded_on_read(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AT", 2)
    table = warehouse.table(GOLD, "things", ["k"])
    table.replace(
        create_df(spark, "k string, v int", [("a", 1), ("b", 2), ("b", 2), ("c", 3)])
    )
    counted_df = create_df(
        spark,
        f"k string, v int, {tables.COPIES_COLUMN} int",
        [("a", 4, 1000), (None, 5, 2)],
    )
    table.upsert(counted_df, replacing=create_df(spark, "k string", [("c",)]))
    assert spark.read.parquet(table.changes()[-1].path).count() == 3
    expected = [(None, 5)] * 2 + [("a", 4)] * 1000 + [("b", 2)] * 2
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(warehouse.publish_stored(GOLD, "things", table))
        == expected
    )

    table.upsert(create_df(spark, "k string, v int", [("d", 6)]))
    assert len(table.changes()) == 2
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(warehouse.publish_stored(GOLD, "things", table))
        == [*expected, ("d", 6)]
    )


def test_diff_rows_uses_single_shuffle_on_key(cluster):
    prod_df = create_df(cluster, "k string, v int", [("a", 1)] * 3 + [(None, 2)])
    dev_df = create_df(cluster, "k string, v int", [("a", 1), (None, 2), (None, None)])
    diff_df = diff_rows(prod_df, dev_df, ["k"])
    assert get_shuffle_keys(diff_df) == [{"k"}]
    assert collect_sorted_tuples(diff_df) == [
        ("dev", 1, None, None),
        ("prod", 2, "a", 1),
    ]


def test_scaled_fact_shuffles_valuations_once(cluster, data_dirs):
    book = Book.open(cluster, data_dirs["awkward"])
    book.keep("valuations", "fund_nav")
    shuffle_keys = get_shuffle_keys(GOLD_TABLES["fact_company_nav_scaled"](book))
    assert shuffle_keys.count({"_slot"}) == 1 and not any(
        "company_id" in keys for keys in shuffle_keys
    )


def test_unique_per_day_check_shuffles_by_key_only(cluster, monkeypatch):
    monkeypatch.setattr(checks, "materialize", lambda df: df)
    df = create_df(
        cluster,
        DATED_SCHEMA,
        [
            ("a", MARCH, 1),
            ("a", MARCH, 2),
            ("a", JUNE, 3),
            (None, None, 4),
            (None, None, 5),
        ],
    )
    results_df = checks.evaluate_suite(
        {"rows": [checks.unique_per_day("k", "day")]}, {"rows": df}
    )
    assert get_shuffle_keys(results_df) == [{"k"}]
    assert collect_sorted_tuples(
        results_df, "check_name", "rows_checked", "failures"
    ) == [("unique_combination", 5, 2)]


def test_stored_table_lookup_does_not_shuffle_by_date(cluster, tmp_path):
    table = tables.StoredTable(cluster, str(tmp_path), ["k", "day"])
    table.replace(
        create_df(
            cluster,
            DATED_SCHEMA,
            [("a", MARCH, 1), ("a", JUNE, 2), ("a", None, 3), (None, None, 4)],
        )
    )
    table.upsert(create_df(cluster, DATED_SCHEMA, [("a", None, 5), (None, MARCH, 6)]))
    matched_df = table.read(
        only=create_df(
            cluster, DATED_SCHEMA, [("a", MARCH, 0), ("a", None, 0), (None, None, 0)]
        )
    )
    assert not any("_other_day" in keys for keys in get_shuffle_keys(matched_df))
    assert collect_sorted_tuples(matched_df) == [
        (None, None, 4),
        ("a", None, 5),
        ("a", MARCH, 1),
    ]


def test_owned_fact_shuffles_valuations_once(cluster, data_dirs):
    book = Book.open(cluster, data_dirs["awkward"])
    book.keep("valuations", "ownership_periods")
    shuffle_keys = get_shuffle_keys(GOLD_TABLES["fact_company_nav_owned"](book))
    assert {"_slot"} in shuffle_keys and not any(
        "company_id" in keys for keys in shuffle_keys
    )


def test_valuation_anomaly_scores_do_not_shuffle_by_comparison_dates(
    cluster, data_dirs
):
    shuffle_keys = get_shuffle_keys(
        JOBS["valuation_anomaly_scores"](cluster, data_dirs["awkward"])
    )
    assert shuffle_keys and not any(
        keys & {"compared_date", "end_date"} for keys in shuffle_keys
    )


def test_relationship_checks_look_up_each_distinct_value_once(cluster, monkeypatch):
    lookup_inputs = []
    original_flag_exists = checks.flag_exists
    monkeypatch.setattr(
        checks,
        "flag_exists",
        lambda df, *args: lookup_inputs.append(df) or original_flag_exists(df, *args),
    )
    pairs_df = cluster.range(400).selectExpr(
        "nullif(id % 20, 0) AS a", "id div 20 AS b"
    )
    suite = [
        checks.unique_combination("a", "b"),
        *(checks.relationships(key, "parents", "id") for key in "ab"),
    ]
    results_df = checks.evaluate_suite(
        {"pairs": suite}, {"pairs": pairs_df, "parents": cluster.range(1, 19)}
    )
    assert collect_sorted_tuples(results_df, "column_name", "failures") == [
        ("a", 20),
        ("a,b", 0),
        ("b", 40),
    ]
    assert [df.count() for df in lookup_inputs] == [40, 40]


def test_published_valuations_are_shuffled_by_fund_and_slice(
    spark, warehouse, data_dirs
):
    shuffle_keys = get_shuffle_keys(
        JOBS["company_valuations"](spark, data_dirs["awkward"], warehouse)
    )
    assert {"fund_name", "slice"} in shuffle_keys


def test_valuations_are_deduplicated_per_company_when_fund_spans_slices(cluster):
    raw_df = cluster.range(60_000).selectExpr(
        "if(id % 7 = 0, 'oak', 'Oak') AS fund_name",
        "concat(if(id % 11 = 0, 'c', 'C'), id % 300) AS company_id",
        "'Acorn' AS company_name",
        "'Valuation' AS transaction_type",
        "string(id div 300) AS transaction_index",
        "'31/03/2021' AS transaction_date",
        "string(id) AS transaction_amount",
    )
    assert collect_sorted_tuples(
        Book(cluster, lambda _: raw_df).valuations, "valuation_amount"
    ) == list(zip(range(300)))


def test_mastered_holdings_are_not_shuffled_by_date(cluster, data_dirs):
    shuffle_keys = get_shuffle_keys(
        JOBS["company_nav_mastered"](cluster, data_dirs["awkward"])
    )
    company_shuffle_keys = [
        keys for keys in shuffle_keys if keys & {"company_id", "group_id"}
    ]
    assert company_shuffle_keys and not any(
        keys & {"valuation_date", "nav_date"} for keys in company_shuffle_keys
    )


def test_quarters_are_shuffled_as_bitmasks_and_decoded_to_dates(cluster):
    quarter_ends = [
        date(year, month, 31)
        for year in (1, *range(2014, 2034), 9999)
        for month in (3, 12)
    ]
    rows = [(day, k) for day in quarter_ends for k in (None, "a")]
    distinct_df = exposure._distinct_by_quarter(
        create_df(cluster, "nav_date date, k string", rows * 2)
    )
    assert not any("nav_date" in keys for keys in get_shuffle_keys(distinct_df))
    assert collect_sorted_tuples(distinct_df) == rows


def test_group_row_number_avoids_second_shuffle_for_low_cardinality_keys(cluster):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = cluster.range(100_000).selectExpr("id", "id % 2 AS k")
    numbered_df = add_group_row_number(df, ["k"], ["id"], "number")
    assert get_shuffle_keys(numbered_df) == []
    assert numbered_df.filter("number = id div 2 + 1").count() == 100_000


def test_fund_nav_shuffle_partitions_are_not_coalesced(spark, data_dirs):
    fund_nav_df = Book.open(spark, data_dirs["ordinary"]).fund_nav
    assert fund_nav_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
