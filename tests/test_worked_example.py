"""Test the models against a small synthetic portfolio with manually calculated expected values."""

from datetime import date

import pytest

from stakebook import Settings
from stakebook.cli import main
from stakebook.models.calendar import build_calendar_days, dim_date
from stakebook.models.valuations import company_valuations
from tests.support import create_df, collect_sorted_tuples

EXTRACTS = {
    "fund_extract": """\
fund_name, fund_size ,transaction_type,transaction_index,transaction_date, transaction_amount ,sector,country,region
Oak," 1,000 ",Commitment,1,30/12/2020," 100.00 ",Buyout,Arden,North
Oak," 2,000 ",Commitment,1,31/12/2020," 100.00 ",Buyout,Arden,North
Oak," 2,000 ",Valuation,1,31/12/2020," 120.00 ",Buyout,Arden,North
oak ," 2,000 ",Valuation,1.25,31/12/2020," 100.00 ",Buyout,ARD,North
Oak," 2,000 ",Call,1,15/1/2021," 30.00 ",Buyout,Arden,North
Oak," 2,000 ",Distribution,1,11/02/2021,"-30.00 ",Buyout,Arden,North
Oak," 2,000 ",Valuation,1,31/03/2021," 140.00 ",Buyout,Arden,North
Oak," 2,000 ",Call,1,31/03/2021," 10.00 ",Buyout,Arden,North
"Yew ""B"", L.P.", 50 ,Commitment,1,31/12/2020,75,Growth,,
""",
    "company_extract": """\
fund_name,company_id,company_name,transaction_type,transaction_index,transaction_date,transaction_amount,\
sector,country,region,,
Oak,1,Anvil,Valuation,1,30/06/2020,250,Mining,Arden,North,,
Oak,1,Anvil,Valuation,1,31/12/2020,300,Mining,Arden,North,,
Oak,1,Anvil Ltd,Valuation,2,31/12/2020," 9,000 ",Mining,Arden,North,,
Oak,2,Bell,Valuation,1,31/12/2020,300,Retail,Bree,South,,
Oak,0,Cash,Valuation,1,31/12/2020,300,N/A,N/A,N/A,,
Oak,1,Anvil,Valuation,1,31/03/2021,600,Mining,Arden,North,,
"Yew ""B"", L.P.",2,Bell,Valuation,1,31/12/2020,40,Retail,Bree,South,,
""",
}
YEW_FUND_NAME = 'YEW "B", L.P.'
DECEMBER = date(2020, 12, 31)
MARCH = date(2021, 3, 31)


@pytest.fixture(scope="module")
def csv_files(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for table, text in EXTRACTS.items():
        (csv_dir / table).write_text(text)
    return [str(csv_dir / table) for table in EXTRACTS]


def test_calendar_with_fiscal_year_starting_in_february(spark):
    settings = Settings(
        calendar_start=date(2021, 1, 1),
        calendar_end=date(2021, 12, 31),
        fiscal_start_month=2,
    )
    holidays_df = create_df(spark, "holiday_date date", [(date(2021, 1, 29),)] * 2)
    rows_by_date = {
        row.date: row
        for row in build_calendar_days(spark, settings, holidays_df).collect()
    }

    thursday = rows_by_date[date(2021, 1, 28)]
    assert (thursday.fiscal_year, thursday.fiscal_quarter) == (2020, 4)
    assert thursday.fiscal_year_end_date == date(2021, 1, 31)
    assert (thursday.business_day_of_month, thursday.business_day_seq) == (28, 20)
    assert thursday.is_last_business_day_of_month
    assert sorted(
        day.month for day, row in rows_by_date.items() if row.is_fiscal_quarter_end
    ) == [1, 4, 7, 10]
    assert rows_by_date[date(2021, 1, 1)].iso_week == 53
    assert collect_sorted_tuples(
        dim_date(spark, settings).groupBy("is_holiday").count()
    ) == [(False, 366)]


def test_cli_builds_from_csv(spark, csv_files, tmp_path, capsys):
    target_args = ["--root", str(tmp_path), "--target", "ci_dev", "--ci-schema", "cli"]
    main(
        [
            "build",
            "--csv",
            *csv_files,
            *target_args,
            "--calendar-end",
            "2021-12-31",
            "--only",
            "dim_date",
            "dim_funds",
        ]
    )
    assert "dim_funds" in capsys.readouterr().out
    assert spark.table("gold_dev__cli.dim_date").count() == 732
    assert collect_sorted_tuples(
        spark.table("gold_dev__cli.dim_funds"), "fund_name"
    ) == [("OAK",), ("UNKNOWN",), (YEW_FUND_NAME,)]


def test_cli_maps_columns_by_name_and_quarantines_malformed_records(
    spark, csv_files, tmp_path
):
    # The malformed header and records in these files are synthetic test data.
    reordered_header = "Fund_Name,transaction_amount,transaction_type,transaction_index,transaction_date,fund_size"
    files = {
        "swapped.csv": f"{reordered_header},sector,country,region\nOak,5,Valuation,1,1/1/2021,1000000,,,\n"
        'Oak,7,Call,1,2/1/2021\nOak,125,Call,1,3/1/2021,1000000,,,"Nor',
        "misnamed.csv": f"{reordered_header},sector,country,country\nElm,9,Valuation,1,1/1/2021,10,,,",
    }
    (tmp_path / "funds").mkdir()
    for name, text in files.items():
        (tmp_path / "funds" / name).write_text(text)
    target_args = [
        "--root",
        str(tmp_path / "warehouse"),
        "--target",
        "ci_dev",
        "--ci-schema",
        "damage",
    ]
    main(
        [
            "build",
            "--csv",
            str(tmp_path / "funds"),
            csv_files[1],
            *target_args,
            "--only",
            "fact_fund_nav",
        ]
    )

    assert collect_sorted_tuples(
        spark.table("gold_dev__damage.fact_fund_nav"), "fund_name", "nav"
    ) == [("OAK", 5)]
    rejected_rows = collect_sorted_tuples(
        spark.table("operations_dev__damage.rejected_lines"),
        "file_name",
        "record_number",
        "problem",
    )
    assert [(name.rpartition("/")[2], *rest) for name, *rest in rejected_rows] == [
        ("misnamed.csv", 0, "bad_header"),
        ("misnamed.csv", 1, "bad_header"),
        ("swapped.csv", 2, "wrong_field_count"),
        ("swapped.csv", 3, "bad_quotes"),
    ]


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    main(["list"])
    assert "fund_nav_daily" in capsys.readouterr().out

    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "navs")
    main(
        [
            "run",
            "fund_nav_daily",
            "--data",
            data_dir,
            "--run-date",
            "2022-05-05",
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).agg({"nav_date": "max"}).first()[0] == date(
        2022, 5, 5
    )
