"""Tests that compare column functions with plain Python results. The malformed inputs are synthetic."""

import csv
import io
import itertools
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from cohortloom.functions import parsing
from cohortloom.functions.dates import age_in_years
from cohortloom.functions.labels import translate
from cohortloom.functions.numbers import rounded_ratio
from cohortloom.functions.text import split_csv
from cohortloom.operators.frames import create_small_df
from tests.support import spark_settings


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_small_df(spark, ([text] for text in texts), "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


PARSER_CASES = {
    "number": (
        parsing.parse_number,
        {"7": 7.0, " 7.2 ": 7.2, ".5": 0.5, "5.": 5.0, "+3": 3.0, "-1.2e1": -12.0},
        [
            "<5",
            "5d",
            "1.5f",
            "1,5",
            "NaN",
            "Infinity",
            "1e999",
            "1_000",
            "0x10",
            "٣",
            "5\n",
            "\t5",
            ".",
            "e5",
        ],
    ),
    "decimal": (
        partial(parsing.parse_decimal, precision=38, scale=10),
        {
            "5.0000e+00": Decimal(5),
            "0.00000000005": Decimal("1e-10"),
            "-0.00000000005": Decimal("-1e-10"),
            "9" * 28: Decimal("9" * 28),
            "1e-999999999": Decimal(0),
            "0e99": Decimal(0),
        },
        ["1e28", "1e40", "1e999999999", "9" * 28 + ".99999999999", "2,5"],
    ),
    "money": (
        parsing.parse_money,
        {"-12.5": Decimal("-12.50"), "9" * 16: Decimal("9" * 16)},
        ["1e3", " 1", "9" * 17, "12,50"],
    ),
    "integer": (
        parsing.parse_integer,
        {"-7": -7, str(2**63 - 1): 2**63 - 1},
        [str(2**63), "1.0", " 1", "x1"],
    ),
    "date": (
        parsing.parse_date,
        {"2020-02-29": date(2020, 2, 29)},
        [
            "2021-02-29",
            "2020-1-1",
            "2020",
            "0000-01-01",
            "2020-01-31T00:00:00Z",
            " 2020-01-31",
        ],
    ),
    "timestamp": (
        parsing.parse_timestamp,
        {"2020-03-08T02:30:00Z": datetime(2020, 3, 8, 2, 30)},
        [
            "2020-01-31",
            "2020-01-31 23:30:00",
            "2020-01-31T24:00:00Z",
            "2020-01-31T23:30:00+01:00",
        ],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_accept_valid_input_and_return_null_otherwise(spark, kind, ansi):
    parse, valid_cases, invalid_inputs = PARSER_CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", None])
    with spark_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        assert apply_to_texts(spark, parse, expected) == expected


def test_require_compact_date_accepts_valid_date_and_null(spark):
    expected = {"20991231": date(2099, 12, 31), None: None}
    assert apply_to_texts(spark, parsing.require_compact_date, expected) == expected


@pytest.mark.parametrize("text", ["20210229", "2021011", "2021-01-01"])
def test_require_compact_date_raises_on_invalid_date(spark, text):
    with pytest.raises(Exception, match=f"Not a valid yyyyMMdd date: {text}"):
        apply_to_texts(spark, parsing.require_compact_date, [text])


def test_split_csv_accepts_only_well_formed_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]

    def parse_if_well_formed(line):
        fields = next(csv.reader([line]))
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([] if set(field) & set(',"') else [field]),
            ]
            for field in fields
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    assert apply_to_texts(spark, split_csv, lines) == {
        line: parse_if_well_formed(line) for line in lines
    }


def test_split_csv_handles_long_fields_and_many_columns(spark):
    records = [['say "é", ' * 50_000, " 😀 "], ["a,b"] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply_to_texts(spark, split_csv, lines) == dict(zip(lines, records))


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [
        (part, whole)
        for whole in (1, 3, 32, 160, 800, 20_000)
        for part in range(min(whole, 200) + 1)
    ]
    df = create_small_df(spark, [*pairs, (1, 0)], "part bigint, whole bigint")
    actual = {
        (p, w): ratio
        for p, w, ratio in df.select("*", rounded_ratio(df.part, df.whole)).collect()
    }
    assert actual == {pair: float(round(Fraction(*pair), 4)) for pair in pairs} | {
        (1, 0): None
    }


def test_age_in_years_increments_on_birthday(spark):
    ages = {
        "1980-02-28": 45,
        "1980-02-29": 44,
        "1980-03-01": 44,
        "2025-03-01": -1,
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda _: age_in_years("text", date(2025, 2, 28)), ages)
        == ages
    )


def test_translate_preserves_special_characters_in_labels(spark):
    labels = {'it\'s "é"': "back\\slash\n", "": "empty"}
    assert apply_to_texts(
        spark, partial(translate, labels=labels), [*labels, "other"]
    ) == labels | {"other": None}
