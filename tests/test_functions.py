"""Tests for column expressions, using edge cases and exact rational arithmetic."""

import math
import random
import re
from contextlib import suppress
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from runrate.functions import dates, money, parsing, text
from runrate.operators.frames import create_dataframe


def evaluate(spark, column_fn, schema, rows):
    df = create_dataframe(spark, rows, schema)
    return [value for (value,) in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_maps(spark, column_fn, cases):
    results = evaluate(spark, column_fn, "value string", [(value,) for value in cases])
    assert dict(zip(cases, results)) == cases


def round_to_decimal(value: Fraction, scale: int) -> Decimal:
    magnitude = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(magnitude if value >= 0 else -magnitude).scaleb(-scale)


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29), "\xa02024-01-05\t": date(2024, 1, 5)},
            [
                "2023-02-29",
                "2024",
                "2024-1-5",
                "2024-01-05 10:00",
                "0000-01-01",
                "+2024-01-05",
            ],
        ),
        (
            parsing.parse_id,
            {"007": 7, " 5000000000 ": 5_000_000_000, "9" * 18: 10**18 - 1},
            ["-1", "1.0", "1e3", "1 2", "9" * 19, "\N{ARABIC-INDIC DIGIT ONE}"],
        ),
        (
            parsing.parse_duration,
            {"12": 12, "12.0": 12, "-1": -1, "9999.99": Decimal("9999.99")},
            ["12.", ".5", "1,5", "1.234", "10000", "yearly"],
        ),
        (
            parsing.parse_product_id,
            {"0": 0, "10": 10},
            ["010", " 10", "10\n", "-1", "draft-7"],
        ),
        (parsing.parse_integer, {"-12": -12, "007": 7}, [" 1", "+1", "1.0", "#REF"]),
        (
            parsing.parse_amount,
            {"-0.0001": Decimal("-0.0001")},
            ["12,50", "1.23456", "1" * 15],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, parser, readable, unreadable):
    assert_maps(
        spark, parser, {**readable, **dict.fromkeys([*unreadable, None, "", "NULL"])}
    )


@pytest.mark.parametrize(
    ("parser", "example", "pattern", "convert"),
    [
        (parsing.parse_date, "2024-02-09", r"\d{4}-\d\d-\d\d", date.fromisoformat),
        (parsing.parse_id, "50012", r"\d{1,18}", int),
        (parsing.parse_duration, "120", r"-?\d{1,4}(\.\d\d?)?", Decimal),
    ],
)
def test_parser_fast_paths_match_regex_reference(
    spark, parser, example, pattern, convert
):
    def parse_with_regex(value):
        trimmed = value.strip(" \t\xa0")
        with suppress(ValueError):
            return convert(trimmed) if re.fullmatch(pattern, trimmed) else None

    # Fuzz the parser by applying up to three random edits to the example.
    rng, variants = random.Random(2), set()
    while len(variants) < 20_000:
        variant = example
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(variant))
            inserted = rng.choice(["", *"00139-+.Te \t\xa0\x7f"])
            variant = (
                variant[:position] + inserted + variant[position + rng.randint(0, 1) :]
            )
        variants.add(variant)
    assert_maps(
        spark, parser, {variant: parse_with_regex(variant) for variant in variants}
    )


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(spark):
    non_whitespace = "\N{ZERO WIDTH SPACE}a\x1f"
    inner_whitespace = f"a{' ' * 200_000}b"
    cases = {"\t\xa0a b\N{IDEOGRAPHIC SPACE}\x85\n": "a b", "  ": "", None: None}
    assert_maps(
        spark,
        text.trim,
        {**cases, non_whitespace: non_whitespace, inner_whitespace: inner_whitespace},
    )


def test_is_missing_matches_blank_text_and_uppercase_null(spark):
    missing_cases = dict.fromkeys([None, "", " \xa0", "NULL", "\tNULL "], True)
    assert_maps(
        spark,
        text.is_missing,
        {**missing_cases, "null": False, "NULL NULL": False, "NA": False},
    )


def test_upper_uses_unicode_case_mapping(spark):
    assert_maps(
        spark, text.upper, {"coopérative": "COOPÉRATIVE", "groß": "GROSS", None: None}
    )


def test_monthly_amounts_avoid_double_rounding(spark):
    rng = random.Random(3)
    cases = [(Decimal("0.03"), Decimal(24)), (Decimal("-0.03"), Decimal(24))]
    for _ in range(2000):
        billed = rng.randrange(-(10**15), 10**15) // 10 ** rng.randrange(14)
        cases.append(
            (Decimal(billed).scaleb(-4), Decimal(rng.randrange(1, 10**6)).scaleb(-2))
        )
    results = evaluate(
        spark, money.per_month, "billed decimal(38,4), months decimal(6,2)", cases
    )
    assert results[:2] == [Decimal("0.0013"), Decimal("-0.0013")]
    assert results == [
        round_to_decimal(Fraction(billed) / Fraction(months), 4)
        for billed, months in cases
    ]


def test_ratios_avoid_double_rounding(spark):
    rng = random.Random(4)
    cases = [(Decimal("49999.9"), 10_000_000), (Decimal(-1), 8), (Decimal(1), 0)]
    for _ in range(2000):
        denominator = rng.randrange(1, 10**12)
        tie_numerator = denominator * Decimal(rng.randrange(-999, 999, 2)) / 200
        cases.append(
            (tie_numerator + Decimal(rng.randint(-1, 1)).scaleb(-4), denominator)
        )
    results = evaluate(spark, money.ratio, "part decimal(28,4), whole bigint", cases)
    exact_ratios = [
        Fraction(numerator) / denominator if denominator else None
        for numerator, denominator in cases
    ]
    assert results == [
        None if value is None else round_to_decimal(value, 2) for value in exact_ratios
    ]


def test_month_arithmetic_ignores_day_of_month(spark):
    date_pairs = [
        (date(2024, 1, 31), date(2024, 2, 1)),
        (date(2024, 1, 1), date(2023, 1, 31)),
    ]
    assert evaluate(
        spark, dates.months_from, "earlier date, later date", date_pairs
    ) == [1, -12]
    assert dates.last_closed_month(date(2026, 1, 31)) == date(2025, 12, 1)
