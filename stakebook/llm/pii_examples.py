"""Synthetic sentences with and without PII, for training the detector when no labelled data is available."""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLE_SCHEMA = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"

# Placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, W a word, and L the Luhn check digit.
_PII_FORMATS = {
    "email": [
        "W [at] W [dot] com",
        "W(at)W.org",
        "W.W at W dot net",
        "W#{at}W{dot}de",
        "W @ W.com",
        "W[at]W.W.uk",
    ],
    "ip": [
        "2HHH:HHH:HHHH:HHHH:HHHH:HHHH:HHH:HHHH",
        "2HHH:HHH::HHHH:HH",
        "fe80::HHHH:HHHH:HHH:HHHH",
        "2HHH:HHHH:H::H",
    ],
    "card": [
        *("4###.####.####.###L", "5###/####/####/###L", "37##_######_####L"),
        *("4##############L", "6011 - #### - #### - ###L"),
    ],
    "phone": [
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
    ],
}
_NON_PII_FORMATS = [
    *("W at W.com", "W at www.W.org", "W at W.W"),
    *(
        "1#:##",
        "0#:##:##",
        "N:N",
        "HH:HH:HH:HH:HH:HH",
        "N##.#.####.##",
        "1#.#.#####.###",
    ),
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/19##",
        "19##-20##",
        "20## 20## 20## 20##",
        "20##-0#-1# 1#",
    ),
    *("N##", "N###", "N####", "N#####", "N#.##", "N##.######"),
    *("N# ### ###", "N##.###.###", "1# 2# 3# 4# 5#", "N##-N##"),
    *(
        "978-#-###-#####-#",
        "1#########",
        "1############",
        "N###############",
        "#################",
        "+# ###",
        "+#.##",
    ),
]

# Formats that can only be disambiguated by the preceding context.
_AMBIGUOUS_FORMATS = {
    "card": ["4### #### #### ####"],
    "phone": ["N#########", "N## ### ####", "N##-####", "N##-###-####"],
}

_PII_PREFIXES = {
    "email": ["Email:", "write to", "you can reach me on", "Contact", "send it to"],
    "ip": ["IP", "login from", "the client address is", "connected to host"],
    "card": ["Card:", "my Visa is", "paid with", "credit card number", "please charge"],
    "phone": ["Phone:", "Tel.", "call me on", "my mobile is", "Fax", "just dial"],
}
_NON_PII_PREFIXES = [
    "Order",
    "invoice no.",
    "ISBN",
    "serial number",
    "Tracking:",
    "version",
    "part",
    "Total: $",
    "id =",
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` labelled sentences matching `EXAMPLE_SCHEMA`. The output is deterministic for a given `seed`."""
    rng = random.Random(seed)
    examples_json = json.dumps(
        [{"doc_id": doc_id, **_generate_example(rng)} for doc_id in range(count)]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), f"array<struct<{EXAMPLE_SCHEMA}>>"))
    )


def _generate_example(rng: random.Random) -> dict:
    is_pii = rng.random() < 0.4
    is_ambiguous = rng.random() < 0.2
    kind = rng.choice(list(_AMBIGUOUS_FORMATS if is_ambiguous else _PII_FORMATS))
    formats = (
        _AMBIGUOUS_FORMATS[kind]
        if is_ambiguous
        else _PII_FORMATS[kind] if is_pii else _NON_PII_FORMATS
    )
    prefixes = (
        _PII_PREFIXES[kind]
        if is_pii or not is_ambiguous and rng.random() < 0.3
        else _NON_PII_PREFIXES
    )
    prefix = (
        rng.choice(prefixes)
        if is_ambiguous or rng.random() < 0.5
        else _fill_template("W", rng)
    )

    before = f"{_fill_template('W W', rng)} {prefix} "
    value = _fill_template(rng.choice(formats), rng)
    after = _fill_template(
        rng.choice(
            [
                " W W",
                ". W",
                ", W",
                "",
                "\nW",
                *([] if is_pii else [" km", " units", "%"]),
            ]
        ),
        rng,
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before + value)}]
        if is_pii
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(
            {"#": string.digits, "N": string.digits[2:], "H": string.hexdigits[:16]}[
                match[0]
            ]
        )

    filled = re.sub("[#NHW]", replace_placeholder, template)
    digits = [int(digit) for digit in reversed(filled) if digit.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return filled.replace("L", str(-luhn_sum % 10))
