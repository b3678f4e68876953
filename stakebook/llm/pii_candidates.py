"""Spans that might be personal data, and the features by which they are judged. All of it is SQL expressions.

Repetitions in the patterns are possessive or bounded, and start only where a run starts. So matching takes linear
time and no stack, however long a run of digits or letters is.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts

KINDS = ("email", "ip", "card", "phone")

# A row of the input: its `DOCUMENT`, which decides where it is shuffled to, and a number that sets copies apart.
ROW_KEY = [*DOCUMENT_KEY, "row"]

_CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A pattern for spans of one kind, tried only in texts that match `needs`.

    A `base` generator's matches are personal data whenever they pass the check of their kind.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    base: bool = False


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at|@) )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", base=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    # Addresses that are spelt out, as in "kim [at] example dot org".
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        rf"{_AT}[A-Za-z0-9-]++{_DOT}[A-Za-z0-9-]",
    ),
    # Version 6 addresses, and anything else of hexadecimal groups and colons.
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){1,7}+(?![\w:])",
        ":",
    ),
    # Cards in groups with any separator, and in one piece beside other numbers.
    CandidateGenerator(
        "card", r"[0-9](?<![\w.].)[0-9]{3}(?:[ ./_-]{1,3}+[0-9]{4,6}+){2,3}(?!\w)"
    ),
    CandidateGenerator("card", r"[0-9](?<!\w.)[0-9]{12,18}+(?!\w)"),
    # Phone numbers without a country code.
    CandidateGenerator(
        "phone", r"[(0-9](?<![\w+].)[0-9]{1,5}+\)?+(?:[ ./-]?+[0-9]{2,8}+){1,5}+(?!\w)"
    ),
)

# The words that announce each kind, and those that announce some other number or name.
_PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|reach|reply|send",
    "ip": "ip|ipv6|address|host|server|client|login|connect(ed|ion)",
    "card": "card|visa|mastercard|amex|credit|debit|pa(y|id|yment)|charged?",
    "phone": "(tele)?phone|tel|call|mobile|cell|fax|dial|text|ring",
}
_NON_PII_CONTEXT_PATTERN = "order|invoice|isbn|serial|tracking|ticket|version|build|part|ref(erence)?|total|price|mac|id|no|sku"


def extract_candidates(docs: DataFrame) -> DataFrame:
    """What each generator proposes: `kind`, `start` and `end` in code points, the `value`, and the text around it.

    A generator's spans are leftmost and do not overlap; those of different generators may. `base` marks those that
    are certain. Every `ROW` also gets one candidate that is all null, so that none is lost.
    """
    text = F.col("text")
    generator = F.col("generator")
    matches = [
        F.struct(
            F.lit(number).alias("generator"),
            F.when(
                text.rlike(each.needs),
                F.regexp_extract_all(text, F.lit(each.pattern), 0),
            ).alias("value"),
        )
        for number, each in enumerate(GENERATORS)
    ]
    rows = select_keyed_texts(docs).withColumn("row", F.monotonically_increasing_id())
    matched = rows.select(
        "*",
        F.inline_outer(
            F.filter(F.array(*matches), lambda found: F.size(found.value) > 0)
        ),
    )

    # No function gives the positions of matches, but they follow from the lengths of the gaps between them.
    splits = (
        F.when(generator == number, F.split(text, each.pattern))
        for number, each in enumerate(GENERATORS)
    )
    gaps = matched.select(
        *ROW_KEY, "generator", "value", F.coalesce(*splits).alias("gaps")
    )
    around = f"""transform(value, (found, i) -> struct(
        found AS value,
        length(gaps[i]) + length(found) AS advance,
        right(gaps[i], {_CONTEXT_CHARS}) AS before,
        left(gaps[i + 1], {_CONTEXT_CHARS}) AS after,
        i AS nth
    ))"""
    spans = gaps.select(*ROW_KEY, "generator", F.inline_outer(F.expr(around)))
    end = F.sum("advance").over(
        Window.partitionBy(*ROW_KEY, "generator").orderBy("nth")
    )
    located = spans.repartition(*DOCUMENT_KEY).select(
        *ROW_KEY,
        "generator",
        F.get(F.lit([each.kind for each in GENERATORS]), generator).alias("kind"),
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )
    from_base = F.get(F.lit([each.base for each in GENERATORS]), generator)
    return located.withColumn("well_formed", _is_well_formed()).withColumn(
        "base", from_base & F.col("well_formed")
    )


def build_feature_columns() -> dict[str, Column]:
    """Numbers that describe a candidate's format and context."""
    value = F.col("value")
    before = F.lower("before")
    after = F.lower("after")
    runs = F.transform(F.regexp_extract_all(value, F.lit("[0-9A-Za-z]+"), 0), F.length)
    cued = (
        F.when(F.col("kind") == kind, before.rlike(rf"\b({words})\b"))
        for kind, words in _PII_CONTEXT_PATTERNS.items()
    )
    described = {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "passes_check": F.col("well_formed"),
        "digits": F.length(_extract_digits()),
        "letters": F.regexp_count(value, F.lit("[A-Za-z]")),
        "runs": F.size(runs),
        "first_run": F.get(runs, 0),
        "last_run": F.try_element_at(runs, F.lit(-1)),
        "longest_run": F.array_max(runs),
        "first_digit": F.ascii(_extract_digits()),
        "dots": F.regexp_count(value, F.lit(r"\.")),
        "has_brackets": value.rlike(r"[\[({]"),
        "has_spelt_dot": value.rlike(r"(?i)\bdot\b"),
        "has_double_colon": value.contains("::"),
        "has_year": value.rlike(r"\b(19|20)[0-9]{2}\b"),
        "announced": F.coalesce(*cued),
        "announced_otherwise": before.rlike(
            rf"\b({_NON_PII_CONTEXT_PATTERN})\b\W*(\w+\W+)?$"
        ),
        "follows_amount_sign": before.rlike("[#$€£=] ?$"),
        "precedes_unit": after.rlike(r"^ ?(%|(eur|usd|km|kg|ms|bytes|people|units)\b)"),
        "continues_number": before.rlike("[0-9][.,:/-]$")
        | after.rlike("^[.,:/-][0-9]"),
    }
    return {
        name: F.coalesce(feature.cast("int"), F.lit(0))
        for name, feature in described.items()
    }


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]+", "")


def _is_well_formed() -> Column:
    """Whether a value passes the check of its kind: the range of an address, the Luhn sum, or the number of digits."""
    kind = F.col("kind")
    count = F.length(_extract_digits())
    in_range = F.forall(
        F.split("value", r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )
    # From the right, every second digit counts as the digit sum of its double.
    counted = F.transform(
        F.split(F.reverse(_extract_digits()), ""),
        lambda digit, place: F.when(
            place % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    luhn = (
        F.aggregate(
            counted, F.lit(0), lambda total, digit: total + digit.try_cast("int")
        )
        % 10
        == 0
    )
    return (
        F.when(kind == "ip", in_range)
        .when(kind == "card", F.when(count.between(13, 19), luhn).otherwise(False))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(F.col("value").contains("@"))
    )
