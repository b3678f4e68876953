"""Test the generic operators against brute-force results, using cluster-style plans and a hot key."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from stakebook.functions.dates import MONTHS_PER_QUARTER
from stakebook.functions.text import bounded_edit_distance
from stakebook.operators import ranking, timelines
from stakebook.operators.allocation import (
    allocate_pro_rata,
    apply_largest_remainder_rounding,
)
from stakebook.operators.components import connected_components
from stakebook.operators.dimensions import lookup_surrogate_key, append_literal_row
from stakebook.operators.edit_distance import (
    edit_distance_join,
    find_similar_text_pairs,
)
from stakebook.operators.joins import (
    lookup_join,
    flag_exists,
    join_periods,
    salted_join,
)
from stakebook.operators.pairs import (
    generate_linked_group_pairs,
    generate_within_group_pairs,
)
from tests.support import (
    edit_distance,
    get_final_plan,
    create_df,
    collect_sorted_tuples,
)


def date_from_offset(offset):
    return date(2020, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def scores():
    """Return skewed (group, id, value) rows: about half share one group and about half share one value."""
    rng = random.Random(3)
    groups = ["hot"] * 5 + ["a", "b", "c", "z", None]
    return [
        (rng.choice(groups), id_, rng.choice([5, rng.randrange(-50, 50)]))
        for id_ in range(600)
    ]


def make_scores_df(session, scores):
    return create_df(session, "grp string, id int, value int", scores)


def test_add_global_row_number(cluster, scores):
    numbered_df = ranking.add_global_row_number(
        make_scores_df(cluster, scores), ["value", "id"], "line"
    )
    sorted_rows = sorted(scores, key=lambda row: (row[2], row[1]))
    assert collect_sorted_tuples(numbered_df, "line", "id") == [
        (row_number, row[1]) for row_number, row in enumerate(sorted_rows, 1)
    ]


def test_rank_descending(cluster, scores):
    ranked_df = ranking.rank_descending(
        make_scores_df(cluster, scores), ["grp"], "value", "id", "rank"
    )
    expected = [
        (id_, 1 + sum(g == group and v > value for g, _, v in scores))
        for group, id_, value in scores
    ]
    assert collect_sorted_tuples(ranked_df, "id", "rank") == expected


def test_add_running_total(cluster, scores):
    totals_df = ranking.add_running_total(
        make_scores_df(cluster, scores), ["grp"], ["id"], "value", "total"
    )
    expected = [
        (id_, sum(v for g, i, v in scores if g == group and i <= id_))
        for group, id_, _ in scores
    ]
    assert collect_sorted_tuples(totals_df, "id", "total") == expected


def test_add_group_median(cluster, scores):
    medians_df = ranking.add_group_median(
        make_scores_df(cluster, scores), ["grp"], "id", "id", "median"
    )
    expected = {
        group: statistics.median(i for g, i, _ in scores if g == group)
        for group, _, _ in scores
    }
    assert dict(collect_sorted_tuples(medians_df, "grp", "median")) == expected


def test_top_n_per_group_applies_partial_limit_before_shuffle(cluster, scores):
    top_df = ranking.top_n_per_group(
        make_scores_df(cluster, scores), ["grp"], [F.desc("id")], 2, "place"
    )
    assert "Partial" in get_final_plan(top_df)
    assert (
        collect_sorted_tuples(top_df.filter("grp = 'hot'"), "id")
        == [(id_,) for group, id_, _ in scores if group == "hot"][-2:]
    )


def test_lookups_are_null_safe_and_do_not_fan_out_on_duplicates(spark):
    left_df = create_df(spark, "k string", [("a",), ("",), (None,)])
    right_df = create_df(spark, "k string", [(None,), (None,)])
    assert collect_sorted_tuples(flag_exists(left_df, right_df, ["k"], "found")) == [
        (None, True),
        ("", False),
        ("a", False),
    ]
    assert collect_sorted_tuples(lookup_join(left_df, right_df, ["k"], "anti")) == [
        ("",),
        ("a",),
    ]


def test_surrogate_key_lookup_matches_only_regular_members(spark):
    members_df = create_df(spark, "key string, name string", [("k1", "A")])
    dimension_df = append_literal_row(members_df, {"key": "_UNKNOWN", "name": "A"})
    result_df = lookup_surrogate_key(
        create_df(spark, "name string", [("A",), ("B",), (None,)]),
        dimension_df,
        "name",
        "key",
    )
    assert collect_sorted_tuples(result_df) == [
        (None, "_UNKNOWN"),
        ("A", "k1"),
        ("B", "_UNKNOWN"),
    ]


def test_join_periods_across_years(cluster):
    periods = [
        ("a", date_from_offset(start), date_from_offset(end - 1))
        for start, end in pairwise([0, 1, 365, 366, 1200])
    ]
    probes = [
        ("a", date_from_offset(offset))
        for offset in (-1, 0, 364, 365, 366, 800, 1199, 1200)
    ] + [("b", date_from_offset(0)), ("a", None)]
    joined_df = join_periods(
        create_df(cluster, "k string, day date", probes),
        create_df(cluster, "k string, lo date, hi date", periods),
        ["k"],
        F.col("day"),
        "lo",
        "hi",
    )
    expected = [
        (k, d, lo, hi)
        for k, d in probes
        for p, lo, hi in periods
        if k == p and d and lo <= d <= hi
    ]
    assert collect_sorted_tuples(joined_df) == expected


def test_salted_join_matches_plain_join_and_balances_partitions(cluster):
    left_df = cluster.range(900).selectExpr("if(id < 300, 0, id) AS k", "id")
    right_df = cluster.range(900).selectExpr("if(id < 400, 0, id) AS k", "id AS n")
    size_estimates_df = create_df(
        cluster, "k bigint, output_rows bigint", [(0, 120_000), (500, 1)]
    )
    joined_df = salted_join(
        left_df,
        right_df,
        ["k"],
        size_estimates_df,
        F.col("n") >= F.col("id"),
        rows_per_salt=1000,
    )

    actual = joined_df.select("id", "n", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == collect_sorted_tuples(
        left_df.join(right_df, "k").filter("n >= id"), "id", "n"
    )
    assert max(Counter(row[2] for row in actual).values()) < 0.3 * len(actual)


def test_asof_join_matches_same_day_and_preserves_null_values(spark):
    left_df = create_df(
        spark,
        "k string, day date",
        [("a", date_from_offset(n)) for n in range(4)]
        + [("b", date_from_offset(3)), ("a", None)],
    )
    right_df = create_df(
        spark,
        "k string, since date, v int",
        [
            ("a", date_from_offset(1), 7),
            ("a", date_from_offset(3), None),
            ("a", None, 9),
        ],
    )
    joined_df = timelines.asof_join(left_df, right_df, ["k"], "day", "since")
    assert [row[2:] for row in collect_sorted_tuples(joined_df)] == [
        *[(None, None)] * 2,
        *[(date_from_offset(1), 7)] * 2,
        (date_from_offset(3), None),
        (None, None),
    ]


def test_scd2_treats_null_as_value_and_adds_version_when_value_reverts(spark):
    values = [None, None, "x", "x", None]
    daily_df = create_df(
        spark,
        "k int, day date, v string",
        [(1, date_from_offset(n), value) for n, value in enumerate(values)],
    )
    assert collect_sorted_tuples(
        timelines.build_scd2_versions(daily_df, ["k"], "day", ["v"])
    ) == [
        (1, 1, None, date_from_offset(0), date_from_offset(2)),
        (1, 2, "x", date_from_offset(2), date_from_offset(4)),
        (1, 3, None, date_from_offset(4), None),
    ]


def test_expands_periods_to_days_and_period_ends(spark):
    periods_df = create_df(
        spark,
        "lo date, hi date",
        [
            (date_from_offset(90), date_from_offset(181)),
            (date_from_offset(182), date_from_offset(272)),
            (date_from_offset(5), date_from_offset(4)),
        ],
    )
    assert timelines.expand_days(periods_df, "lo", "hi", "day").count() == 183
    quarter_ends_df = timelines.expand_period_ends(
        periods_df, "lo", "hi", "day", MONTHS_PER_QUARTER
    )
    assert collect_sorted_tuples(quarter_ends_df, "day") == [
        (date(2020, 3, 31),),
        (date(2020, 6, 30),),
    ]


def test_rounded_allocations_sum_to_total_when_group_spans_slices(cluster, scores):
    weights_df = make_scores_df(cluster, scores).withColumn(
        "value", F.col("value").cast("decimal(18,2)")
    )
    amounts = {"hot": Decimal("1000.01"), "a": Decimal("-0.07"), None: Decimal("0.00")}
    totals_df = create_df(cluster, "grp string, pot decimal(38,2)", amounts.items())
    allocated_df = allocate_pro_rata(weights_df, totals_df, ["grp"], "value", "pot")
    rounded_df = apply_largest_remainder_rounding(
        allocated_df, ["grp"], "value", "pot", ["id"]
    )
    assert dict(rounded_df.groupBy("grp").sum("allocated").collect()) == amounts
    for row in rounded_df.collect():
        assert abs(row.allocated - row.value * row.pot / row.total_weight) < Decimal(
            "0.01"
        )


def test_generates_within_group_pairs_in_blocks(cluster, scores):
    pairs_df = generate_within_group_pairs(
        make_scores_df(cluster, scores[:150]), "grp", "id", block_size=7
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(scores[:150], 2)
        if a[0] == b[0] and a[0]
    ]
    assert collect_sorted_tuples(
        pairs_df, "left", "left_member", "right_member"
    ) == sorted(expected)


def test_large_linked_group_pairs_are_spread_across_partitions(spark, scores):
    links_df = create_df(
        spark, "one string, other string", [("hot", "a"), ("b", "absent")]
    ).toDF("left", "right")
    pairs_df = generate_linked_group_pairs(
        make_scores_df(spark, scores), "grp", "id", links_df, block_size=10
    )
    actual = pairs_df.select(
        "left_member", "right_member", F.spark_partition_id()
    ).collect()
    expected = [
        (left[1], right[1])
        for left in scores
        for right in scores
        if (left[0], right[0]) == ("hot", "a")
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row[2] for row in actual).values()) < 0.3 * len(actual)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_on_long_chain_and_star_graph(spark, shuffled):
    chain = list(range(300))
    if shuffled:
        random.Random(1).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (5, None),
    ]
    roots_df = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    star_nodes = [*range(1001, 1200), 1500]
    assert collect_sorted_tuples(roots_df) == [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in star_nodes
    ]


@pytest.fixture(scope="module")
def texts():
    """Return short strings over a small alphabet and successive edits of a long string, giving many varied matches."""
    rng = random.Random(5)
    alphabet = "abé\N{DECIDUOUS TREE}"

    def apply_random_edit(text, _):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )

    short_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(120)
    ]
    return sorted(
        {
            *short_texts,
            *accumulate(
                range(40), apply_random_edit, initial="the same partners iii, l.p."
            ),
        }
    )


@pytest.mark.parametrize("max_edits, crowding", [(1, 100), (2, 100), (2, 1), (3, 5)])
def test_find_similar_text_pairs_matches_brute_force(spark, texts, max_edits, crowding):
    result_df = find_similar_text_pairs(
        create_df(spark, "t string", zip([*texts, None])), "t", max_edits, crowding
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in combinations(texts, 2)]
    assert collect_sorted_tuples(result_df) == [
        pair for pair in distances if pair[2] <= max_edits
    ]


@pytest.mark.parametrize("max_edits, crowding", [(1, 0), (2, 100)])
def test_edit_distance_join_matches_brute_force(spark, texts, max_edits, crowding):
    left, right = texts[::3], texts[::2]
    input_dfs = (create_df(spark, "t string", zip(side)) for side in (left, right))
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert collect_sorted_tuples(
        edit_distance_join(*input_dfs, "t", max_edits, crowding)
    ) == [p for p in distances if p[2] <= max_edits]


@pytest.mark.parametrize("max_edits", [0, 2])
def test_bounded_edit_distance_matches_reference_implementation(
    spark, texts, max_edits
):
    pairs_df = create_df(
        spark, "a string, b string", [(a, b) for a in texts[::2] for b in texts[::3]]
    )
    for a, b, actual in pairs_df.select(
        "*", bounded_edit_distance(F.col("a"), F.col("b"), max_edits)
    ).collect():
        distance = edit_distance(a, b)
        assert actual == (distance if distance <= max_edits else None)


def test_very_long_texts_are_compared_without_truncation(spark):
    body = "parallel vehicle " * 10_000
    result_df = find_similar_text_pairs(
        create_df(spark, "t string", zip([body, f"x{body}y", f"x{body}yzz"])), "t", 2
    )
    assert collect_sorted_tuples(result_df) == [
        (body, f"x{body}y", 2),
        (f"x{body}y", f"x{body}yzz", 2),
    ]
