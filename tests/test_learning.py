"""Tests for ML models: held-out accuracy, data leakage and determinism across partitionings."""

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakebook import Book
from stakebook.jobs import JOBS
from stakebook.learning import peers
from stakebook.learning.anomalies import valuation_anomaly_scores
from stakebook.learning.forecast import forecast_company_valuations
from stakebook.learning.sectors import impute_company_sector
from stakebook.reports.performance import fund_period_returns
from stakebook.storage.targets import OPERATIONS
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    create_df,
    records,
    collect_sorted_tuples,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "ordinary", "empty"])
CUTOFF = date(2024, 9, 30)


@pytest.fixture
def book(spark, data_dirs):
    return Book.open(spark, data_dirs["ordinary"])


def drop_columns(rows, *columns):
    return [
        {column: value for column, value in row.items() if column not in columns}
        for row in rows
    ]


@parametrize_datasets
def test_every_company_is_assigned_a_sector_seen_in_training(
    spark, warehouse, data_dirs, data
):
    rows = records(
        JOBS["impute_company_sector"](spark, data_dirs[data], warehouse=warehouse)
    )
    assert_same_rows(
        drop_columns(rows, "predicted_sector", "confidence"),
        get_expected_rows("sector_splits", data_dirs[data]),
    )
    train_sector_counts = Counter(
        row["known_sector"] for row in rows if row["split"] == "train"
    )
    assert all(
        row["predicted_sector"] in train_sector_counts and 0 < row["confidence"] <= 1
        for row in rows
    )

    if data == "ordinary":
        held_out = [row for row in rows if row["split"] == "test"]
        model_correct = sum(
            row["predicted_sector"] == row["known_sector"] for row in held_out
        )
        baseline_correct = sum(
            train_sector_counts.most_common(1)[0][0] == row["known_sector"]
            for row in held_out
        )
        assert model_correct > max(2 * baseline_correct, 0.6 * len(held_out))
        published_metrics = collect_sorted_tuples(
            warehouse.read(OPERATIONS, "sector_model_accuracy")
        )
        assert published_metrics == [(len(held_out), model_correct / len(held_out))]


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"company_extract": [{"company_id": "1", "company_name": "Anvil"}]}
    )
    assert collect_sorted_tuples(JOBS["impute_company_sector"](spark, data_dir)) == [
        ("1", "missing", None, None, None)
    ]


def test_predictions_are_independent_of_test_labels_and_partitioning(
    cluster, book, data_dirs
):
    masked_book = Book.open(cluster, data_dirs["ordinary"])
    is_held_out = F.md5(F.upper("company_id")).rlike("^[012]")
    masked_book.company_events = masked_book.company_events.withColumn(
        "sector", F.when(is_held_out, "?").otherwise(F.col("sector"))
    )
    expected, actual = (
        collect_sorted_tuples(
            impute_company_sector(input_book.companies, input_book.company_events).drop(
                "split", "known_sector"
            )
        )
        for input_book in (book, masked_book)
    )
    assert expected == actual


@parametrize_datasets
def test_forecasts_cover_holdings_and_beat_last_value_baseline(
    spark, warehouse, data_dirs, data
):
    rows = records(
        JOBS["forecast_company_valuations"](spark, data_dirs[data], warehouse=warehouse)
    )
    assert_same_rows(
        drop_columns(rows, "forecast_amount"),
        get_expected_rows("holdings_to_forecast", data_dirs[data]),
    )
    assert all(0 < row["forecast_amount"] < float("inf") for row in rows)

    if data == "ordinary":
        rows_with_actuals = [row for row in rows if (row["actual_amount"] or 0) > 0]
        model_error, baseline_error = (
            median(
                abs(float(row[column]) / float(row["actual_amount"]) - 1)
                for row in rows_with_actuals
            )
            for column in ("forecast_amount", "last_amount")
        )
        assert model_error < 0.85 * baseline_error
        published_metrics = tuple(warehouse.read(OPERATIONS, "forecast_errors").first())
        assert published_metrics == pytest.approx(
            (len(rows_with_actuals), model_error, baseline_error), rel=0.02
        )


def test_forecasts_are_independent_of_post_cutoff_rows_and_partitioning(
    cluster, book, data_dirs
):
    history_df = Book.open(cluster, data_dirs["ordinary"]).valuations.filter(
        F.col("valuation_date") <= CUTOFF
    )
    expected, actual = (
        collect_sorted_tuples(
            forecast_company_valuations(valuations, CUTOFF).drop("actual_amount")
        )
        for valuations in (book.valuations, history_df)
    )
    assert expected == actual


@parametrize_datasets
def test_peer_groups_converge(spark, data_dirs, data):
    assert_peer_groups_converged(spark, data_dirs[data])


def test_peer_groups_are_exact_with_thousands_of_sectors(spark, tmp_path):
    holdings = [(f"F{company_id % 60}", company_id) for company_id in range(5000)]
    holdings += [
        (f"F{fund}", company_id)
        for fund in range(60)
        for company_id in range(fund % 9 * 40, fund % 9 * 40 + fund)
    ]
    rows = [
        {
            "fund_name": fund,
            "company_id": str(company_id),
            "transaction_type": "Valuation",
            "sector": f"Sector {company_id}",
        }
        for fund, company_id in holdings
    ]
    assert_peer_groups_converged(
        spark, write_tables(tmp_path, {"company_extract": rows})
    )


def assert_peer_groups_converged(spark, data_dir):
    counts_by_fund = defaultdict(Counter)
    for row in get_expected_rows("fund_sector_counts", data_dir):
        counts_by_fund[row["fund_name"]][row["sector"]] = row["companies"]
    sectors = sorted(
        {
            sector
            for sector_counts in counts_by_fund.values()
            for sector in sector_counts
        }
    )
    rows = records(JOBS["fund_peer_groups"](spark, data_dir))
    company_counts = sorted((row["fund_name"], row["company_count"]) for row in rows)
    assert company_counts == sorted(
        (fund, sector_counts.total()) for fund, sector_counts in counts_by_fund.items()
    )

    profiles = [
        tuple(
            counts_by_fund[row["fund_name"]][sector] / row["company_count"]
            for sector in sectors
        )
        for row in rows
    ]
    groups = [row["peer_group"] for row in rows]
    assert set(groups) == set(range(min(8, len(set(profiles)))))
    assert len(set(zip(profiles, groups))) == len(set(profiles))

    centroids = [
        np.mean([p for p, g in zip(profiles, groups) if g == group], axis=0)
        for group in sorted(set(groups))
    ]
    distances = [
        np.linalg.norm(np.array(centroids) - profile, axis=1) for profile in profiles
    ]
    assert [row["distance"] for row in rows] == pytest.approx(
        [d[g] for d, g in zip(distances, groups)], abs=1e-12
    )
    assert sum(d[g] <= d.min() + 1e-9 for d, g in zip(distances, groups)) >= 0.95 * len(
        rows
    )


def test_peer_groups_are_independent_of_partitioning(spark, cluster, data_dirs):
    expected, actual = (
        collect_sorted_tuples(JOBS["fund_peer_groups"](session, data_dirs["ordinary"]))
        for session in (spark, cluster)
    )
    assert expected == actual


def test_empty_peer_group_is_reseeded(spark, monkeypatch):
    shares = {f"F{i}": i / 20 for i in range(21)} | {"TWIN": 0.5, "TRIPLET": 0.5}
    rows = [
        row
        for fund, share in shares.items()
        for row in [(fund, "A", 20, share), (fund, "B", 20, 1 - share)]
    ]
    profiles = create_df(
        spark,
        "fund_name string, sector string, company_count bigint, share double",
        rows,
    )
    monkeypatch.setattr(
        peers, "_seed_funds", lambda *_: {"F10": 0, "TWIN": 1, "TRIPLET": 2}
    )
    assert set(
        collect_sorted_tuples(peers.fund_peer_groups(profiles, 3), "peer_group")
    ) == {(0,), (1,), (2,)}


def test_only_injected_anomalies_are_flagged(spark, data_dirs):
    rng = random.Random(11)
    rows = []
    injected_anomalies = set()
    quarters = [
        date(year, month, 30) for year in (2021, 2022, 2023) for month in (3, 6, 9, 12)
    ]
    for company in map(str, range(120)):
        valuations = 1e6 * np.exp(np.cumsum([rng.gauss(0.02, 0.05) for _ in quarters]))
        if company == "1":
            # A real drop in value that every holder reports, so it must not be flagged.
            valuations[6:] *= 0.65
        for fund in "ABC"[: 1 + int(company) % 3]:
            anomaly_date = (
                rng.choice(quarters)
                if rng.random() < 0.2 and company not in "01"
                else None
            )
            injected_anomalies |= (
                {(fund, company, anomaly_date)} if anomaly_date else set()
            )
            factor = rng.choice([1000, 0.001, 3, -1, 0])
            for day, value in zip(quarters, valuations):
                rows.append(
                    (
                        fund,
                        company,
                        day,
                        round(value * factor if day == anomaly_date else value),
                    )
                )

    schema = "fund_name string, company_id string, valuation_date date, valuation_amount decimal(18,2)"
    empty_book = Book.open(spark, data_dirs["empty"])
    empty_returns = fund_period_returns(empty_book.fund_days)
    scores = valuation_anomaly_scores(
        create_df(spark, schema, rows), empty_book.companies, empty_returns
    )
    assert (
        set(
            collect_sorted_tuples(
                scores.filter("is_suspect"), "fund_name", "company_id", "valuation_date"
            )
        )
        == injected_anomalies
    )


def test_valuation_deviations_and_unscored_reasons(spark, tmp_path):
    def make_valuation_rows(fund, company, sector, *amounts):
        base_row = {
            "fund_name": fund,
            "company_id": company,
            "sector": sector,
            "transaction_type": "Valuation",
        }
        dates = ("31/3/2021", "30/6/2021")
        return [
            base_row | {"transaction_date": day, "transaction_amount": amount}
            for day, amount in zip(dates, amounts)
        ]

    # Amounts are log1p-transformed, so these log returns are exactly log(1.1) and log(0.8).
    company_rows = [
        *make_valuation_rows("Oak", "1", "Mining", "999", "1099"),
        *make_valuation_rows("Oak", "2", "Retail", "999", "799"),
    ]
    company_rows += [
        *make_valuation_rows("Elm", "1", "Mining", "999999"),
        *make_valuation_rows("Elm", "3", "Energy", "5"),
    ]
    company_rows += [
        *make_valuation_rows("Oak", "0", "N/A", "7"),
        *make_valuation_rows("Oak", "4", "Retail", "pending"),
    ]
    fund_rows = make_valuation_rows("Oak", None, None, "100", "110")
    data_dir = write_tables(
        tmp_path, {"company_extract": company_rows, "fund_extract": fund_rows}
    )
    scores = defaultdict(list)
    for row in JOBS["valuation_anomaly_scores"](spark, data_dir).collect():
        scores[row.fund_name, row.company_id].append(row)

    # Each sector has one return, so its spread combines three prior pseudo-observations with one zero residual.
    shrinkage_factor = np.sqrt(3 / 4)
    assert [
        row.sector_deviation for row in scores["OAK", "1"] + scores["OAK", "2"]
    ] == pytest.approx([0] * 4, abs=1e-4)
    assert [row.fund_deviation for row in scores["OAK", "1"]] == pytest.approx(
        [0, 0], abs=1e-9
    )
    expected_fund_deviation = np.log(0.8 / 1.1) / (0.1 * shrinkage_factor)
    assert [row.fund_deviation for row in scores["OAK", "2"]] == pytest.approx(
        [expected_fund_deviation] * 2, rel=1e-4
    )
    (outlier,) = scores["ELM", "1"]
    assert (outlier.sector_deviation, outlier.other_holders_deviation) == pytest.approx(
        [np.log(1000) / shrinkage_factor] * 2
    )
    assert outlier.is_suspect
    reasons = [
        scores[holding][0].unscored_because
        for holding in [("ELM", "3"), ("OAK", "0"), ("OAK", "4")]
    ]
    assert reasons == ["no_witness", "residual_line", "no_valuation_amount"]


@parametrize_datasets
def test_every_company_valuation_is_scored_once(spark, data_dirs, data):
    rows = records(JOBS["valuation_anomaly_scores"](spark, data_dirs[data]))
    valuations = drop_columns(
        get_expected_rows("company_valuations", data_dirs[data]), "company_name"
    )
    assert_same_rows([dict(list(row.items())[:4]) for row in rows], valuations)
    assert all(
        (row["anomaly_score"] is None) == bool(row["unscored_because"]) for row in rows
    )
    assert all(
        row["move"] is None or 0 <= row["anomaly_score"] < float("inf") for row in rows
    )
    if data == "ordinary":
        assert 0 < sum(row["is_suspect"] for row in rows) < 0.02 * len(rows)
