import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from stakebook.llm.jobs import run_source_mixture, build_source_mixture
from stakebook.llm.mixing import Mixture
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    read_table_rows,
)
from tests.support import create_df


def count_words(text):
    return len(re.findall("[^ \t-\r]+", text or ""))


def compute_target_sizes(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        shares = {
            source: Fraction(remaining_budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mixed(decisions, rows):
    assert Counter((row.doc_id, row.size) for row in decisions) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in decisions:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_target_sizes(sizes).items():
        source_rows = rows_by_source[source]
        max_size = max(row.size * count for row, count in Counter(source_rows).items())
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2


def test_edge_case_sources_meet_target_sizes(cluster):
    sources = cycle(["a", None, "é", "", "😀", "￿", "Z"])
    rows = [(doc_id, text, "odd") for doc_id, text in edge_case_documents()] + [
        (950, None, "wordless"),
        (951, "tiny source", "A"),
    ]
    rows += [
        (n, "word " * (1 + n % 9), "hot" if n % 2 else next(sources))
        for n in range(1000, 40_000)
    ]
    docs = documents(cluster, rows)
    mixture = build_source_mixture(docs)
    decisions = mixture.decisions().collect()
    assert_mixed(decisions, rows)

    assert mixture.documents().dtypes == docs.dtypes
    assert collect_multiset(mixture.documents(), "doc_id") == Counter(
        (row.doc_id,) for row in decisions for _ in range(row.copies)
    )


def test_smaller_budget_samples_are_subsets_of_larger_ones(spark):
    docs = documents(
        spark, [(n, "word " * (1 + n % 5), "abc"[n % 3]) for n in range(600)]
    )
    weights_df = create_df(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("absent", 9.0)]
    )
    mixture = Mixture(docs, weights_df, budgets=(0.2, 0.5, 9))
    small, medium, large = (
        collect_multiset(mixture.documents(budget), "doc_id", "source")
        for budget in (0.2, 0.5, 9)
    )
    assert Counter() < small < medium < large
    assert large == {(n, "abc"[n % 3]): 3 for n in range(600) if n % 3 < 2}
    assert small == collect_multiset(
        Mixture(docs.repartition(7), weights_df, [0.2]).documents(0.2),
        "doc_id",
        "source",
    )


def test_empty_input(spark):
    mixture = build_source_mixture(documents(spark, []))
    assert mixture.decisions().isEmpty() and mixture.documents().isEmpty()


def test_job_meets_target_sizes(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text", "source")
    assert_mixed(run_source_mixture(spark, corpus_dir).collect(), rows)
