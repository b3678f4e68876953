"""Generators for edge-case input tables.

All names, amounts and malformed files here are synthetic. Values are sampled from short lists so that
ties, duplicates and unusual combinations are common.
"""

import random
from datetime import datetime, timedelta

from stakebook.sources.tables import COMPANY_COLUMNS, FUND_COLUMNS

SHARED_FUNDS = [
    "Alder I",
    "ALDER I ",
    " alder i",
    "Alder II",
    "Birch, L.P.",
    'Cédar "B"',
    "Dahlia",
    "Elm",
    "Fir\t",
]
EDGE_CASE_FUNDS = [
    "Unknown",
    "\N{DECIDUOUS TREE} Fund",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "Gum " * 300,
    "",
    " ",
    None,
]
ORPHAN_FUNDS = [
    "Alder III",
    "Alder X",
    'Cedar "B"',
    "Fir",
    "El",
    "Zinnia",
    "Gum " * 299 + "Gun",
    "Late One",
]
COMPANY_IDS = [
    "0",
    "0",
    " 0 ",
    "9",
    "10",
    "11",
    "12",
    "13",
    "14",
    "px-1",
    "PX-1",
    "unknown",
    "_UNKNOWN",
    "",
    None,
]
NAMES = [
    stem + suffix
    for stem in ("Acme", "acmé", "Bolt", "X", "Crane Co")
    for suffix in ("", "s", " 1", " 22")
]
SECTORS = ["Mining", "mining", "Retail", "Éco", "N/A", "", None]
COUNTRIES = ["Arden", "arden ", "ARD", "Bree", "Twin", "Nowhere", "n/a", None]
REGIONS = ["North", "South", "N/A", None]

QUARTER_ENDS = [
    f"{day}/{year}"
    for year in range(2020, 2025)
    for day in ("31/03", "30/6", "30/09", "31/12")
]
OTHER_DATES = [
    "1/1/2020",
    "2/1/2020",
    "29/02/2020",
    " 15/07/2021 ",
    "1/4/2022",
    "25/12/2022",
    "30/11/2024",
    "30/6/2025",
]
REPORT_DATES = QUARTER_ENDS[:7] + QUARTER_ENDS[-2:] + OTHER_DATES
BOUNDARY_DATES = [
    "01/01/0001",
    "10/10/1582",
    "30/06/2019",
    "31/12/2019",
    "31/12/2035",
    "1/1/2036",
    "31/12/9999",
]
INVALID_DATES = [
    "31/02/2022",
    "29/02/2100",
    "1/1/0000",
    "2021-03-31",
    "1/1/21",
    "31/03/2021\n",
    "001/1/2021",
    "",
    None,
]

AMOUNTS = [
    "100",
    "100",
    "300",
    "-100",
    "0",
    " 1,000.00 ",
    "33.33",
    "0.01",
    "0.005",
    "-0.005",
    "+7",
    "1 2,5.125",
    "500",
]
INVALID_AMOUNTS = [
    "1e3",
    "(12.00)",
    "NaN",
    "1.",
    ".5",
    "--1",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "12\n",
    "1" * 22,
    "",
    None,
]
HUGE_AMOUNTS = ["9999999999999999.99", "9999999999999999.995", "-1234567890123456.78"]
INDEXES = ["1", "1", "1", "2", "10", "0", "-1", "1.000034", "1.0000004", "first", None]
FUND_SIZES = [
    ["1,000", "2,000"],
    ["300"],
    ["0"],
    [None],
    ["-500"],
    ["100.5", "n/a"],
    ["7" * 22],
    ["10,000", None],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    # One fund's running total of streamed commitments fluctuates around its fund size.
    base_commitment = {
        "fund_name": "Hazel",
        "fund_size": "100",
        "transaction_type": "Commitment",
    }
    commitments = [
        base_commitment | {"transaction_amount": amount}
        for amount in ["100", "-100", "0.01", "-0.01"] * 8
    ]
    return {
        "fund_extract": generator.with_repeats(
            [generator.fund_row() for _ in range(700)]
        )
        + [dict(commitments[0])],
        "company_extract": generator.with_repeats(
            [generator.company_row() for _ in range(1200)]
        ),
        "fund_feed": generator.feed(
            [generator.fund_row(late=True) for _ in range(300)] + commitments
        ),
        "company_feed": generator.feed(
            [generator.company_row(late=True) for _ in range(400)]
        ),
        "extract_files": generator.files(),
        "fund_register": [
            {
                "fund_id": i,
                "fund_name": name,
                "fund_size": generator.pick([300, 2000, None]),
                **generator.places(name),
            }
            for i, name in enumerate([*SHARED_FUNDS, " ", "unknown", "Only Listed"])
        ],
        "holidays": [
            {"holiday_date": day}
            for day in [
                "2020-01-01",
                "2020-01-01",
                " 2021-03-31 ",
                "2022-4-1",
                "1/4/2022",
                "2021-07-15\t",
                "",
                None,
            ]
            + [f"2023-02-{day:02d}" for day in range(1, 30)]
        ],
        "country_spellings": [
            dict(zip(("spelling", "country", "region"), entry))
            for entry in [
                ("Arden", "Arden", "North"),
                (" ARDEN ", "Arden", "West"),
                ("ard", "Arden", None),
                ("Bree", "Bree", None),
                ("Twin", "Arden", "North"),
                ("Twin", "arden", "North"),
                ("N/A", "Arden", "North"),
                (" ", "Bree", "South"),
            ]
        ],
    }


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.seed = seed
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, common_values: list, *rare_value_lists: list) -> object:
        return self.pick(
            self.pick(rare_value_lists)
            if self.random.random() < 0.15
            else common_values
        )

    def own(self, entity_key: str | None, values: list) -> object:
        """Choose a value deterministically for a given fund or company."""
        return random.Random(
            f"{self.seed}{(entity_key or '').strip().upper()}{values}"
        ).choice(values)

    def places(self, entity_key: str | None) -> dict:
        choices = {"sector": SECTORS, "country": COUNTRIES, "region": REGIONS}
        return {
            column: self.mostly([self.own(entity_key, values)], [None, values[0]])
            for column, values in choices.items()
        }

    def transaction(self, transaction_type: str | None, dates: list[str]) -> dict:
        return {
            "transaction_type": transaction_type,
            "transaction_index": self.pick(INDEXES),
            "transaction_date": self.mostly(dates, BOUNDARY_DATES, INVALID_DATES),
            "transaction_amount": self.mostly(
                AMOUNTS, INVALID_AMOUNTS, INVALID_AMOUNTS + HUGE_AMOUNTS
            ),
        }

    def fund_row(self, late: bool = False) -> dict:
        small_fund = f"Small {self.random.randrange(40)}"
        name = self.mostly(
            [*SHARED_FUNDS, small_fund, small_fund],
            ["Late One", None] if late else EDGE_CASE_FUNDS,
        )
        transaction_type = self.mostly(
            ["Valuation"] * 3 + ["Call", "Distribution", "Commitment"],
            [" call", "Fee", "", None],
        )
        row = self.transaction(transaction_type, QUARTER_ENDS + OTHER_DATES)
        if transaction_type == "Commitment" and name != small_fund:
            # Each ownership day fans out to all later company valuations, so keep large funds' commitments days apart.
            row["transaction_date"] = self.pick(
                ["27/03/2020", "31/03/2020", "2/4/2020", None]
            )
        size = self.pick(self.own(name, FUND_SIZES))
        return {"fund_name": name, "fund_size": size, **row, **self.places(name)}

    def company_row(self, late: bool = False) -> dict:
        rare_id = f"R{self.random.randrange(90 if late else 60)}"
        company_id = self.pick([*COMPANY_IDS, rare_id, rare_id])
        fund_name = self.mostly(
            SHARED_FUNDS,
            EDGE_CASE_FUNDS,
            ORPHAN_FUNDS,
            [f"Small {i}" for i in range(40)],
        )
        return {
            "fund_name": fund_name,
            "company_id": company_id,
            "company_name": self.mostly(
                [self.own(company_id, NAMES)],
                ["", None, self.own(company_id, NAMES[::-1])],
            ),
            **self.transaction(
                self.mostly(["Valuation"], ["VALUATION ", "Fee", None]), REPORT_DATES
            ),
            **self.places(company_id),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def feed(self, rows: list[dict]) -> list[dict]:
        base_times = [
            datetime(2025, 1, 31, 21),
            datetime(2025, 3, 30),
            datetime(2025, 9, 28, 22),
        ]
        for i, row in enumerate(rows):
            delay = timedelta(
                minutes=30 * self.random.randrange(12),
                microseconds=self.pick([0, 0, 1]),
            )
            row.update(
                event_id=i,
                received_at=self.pick(base_times) + delay,
                fund_id=self.pick([*range(15), None]),
            )
        return self.with_repeats(rows)

    def files(self) -> list[dict]:
        extracts = [(kind, self.csv_text(kind)) for kind in ["fund", "company"] * 12]
        extracts += [
            *extracts[:3],
            extracts[0],
            ("company", extracts[0][1]),
            ("Fund", extracts[0][1]),
            ("other", None),
        ]
        empty_contents = [
            None,
            None,
            "",
            "",
            "\n\r\n",
            "\N{BYTE ORDER MARK}",
            ",".join(FUND_COLUMNS),
        ]
        extracts += [("fund", text) for text in empty_contents]
        return [
            {
                "file_id": 100 - i,
                "file_name": f"inbox/{i}.csv",
                "extract_kind": kind,
                "delivered_at": datetime(2025, 1, 1) + timedelta(hours=i),
                "csv_text": text,
            }
            for i, (kind, text) in enumerate(extracts)
        ]

    def csv_text(self, kind: str) -> str:
        layouts = {
            "fund": (FUND_COLUMNS, self.fund_row, ""),
            "company": (COMPANY_COLUMNS, self.company_row, ",,"),
        }
        columns, generate_row, trailing_commas = layouts[kind]
        header = (
            ",".join(
                self.mostly([name], [f" {name} ", f'" {name}"']) for name in columns
            )
            + trailing_commas
        )
        lines = [
            self.mostly(
                [header], [header + ",", header.upper(), '"' + header, "\n" + header]
            )
        ]
        for _ in range(self.random.randrange(60)):
            row = generate_row()
            line = (
                ",".join(self.csv_field(row[name] or "") for name in columns)
                + trailing_commas
            )
            malformed = [
                "",
                " ",
                line[:-9],
                line + ",",
                line + "x",
                line + '"',
                '"a"b' + line,
                'a"b' + line,
                " " + line,
            ]
            lines.append(self.mostly([line], malformed))
        bom = self.pick(["", "\N{BYTE ORDER MARK}"])
        trailing_newline = self.pick(["", "\n", "\r\n", "\r"])
        return bom + self.pick(["\n", "\r\n"]).join(lines) + trailing_newline

    def csv_field(self, value: str) -> str:
        quoted = '"' + value.replace('"', '""') + '"'
        return quoted if "," in value else self.mostly([value], [quoted])
