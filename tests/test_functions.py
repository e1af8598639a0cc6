"""Test column expressions against Python built-ins and hand-computed expected values."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import product

import pytest

from faremill.functions.numbers import round_money, whole_cents
from faremill.functions.text import (
    or_unknown,
    parse_decimal,
    parse_integer,
    split_cells,
)
from faremill.functions.times import hour_start, parse_meter_time, parse_time_leniently
from tests.compare import evaluate_column_function
from tests.tables import INF, NAN

_NUMBER_PARTS = [
    "",
    " ",
    "+",
    "-",
    "7",
    "2147483648",
    ".",
    "e",
    "d",
    "f",
    "0x",
    "nan",
    "Inf",
]


def assert_evaluates_to(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("parse", "convert"), [(parse_integer, int), (parse_decimal, float)]
)
def test_number_parsing_matches_python(spark, parse, convert):
    def reference_parse(text):
        try:
            value = convert(text)
        except ValueError:
            return None
        return value if convert is float or -(2**31) <= value < 2**31 else None

    texts = sorted({"".join(parts) for parts in product(_NUMBER_PARTS, repeat=3)})
    texts += ["-1.5E-2", "INFINITY", "\x0b7\r"]
    actual = evaluate_column_function(spark, parse, texts, "string")
    assert dict(zip(texts, map(repr, actual))) == {
        text: repr(reference_parse(text)) for text in texts
    }


def test_split_cells_strips_only_quotes_enclosing_whole_line(spark):
    cases = {
        "a\tb": ["a", "b"],
        ' "a\tb"\r': ["a", "b"],
        '"a"\t"b"': ['a"', '"b'],
        '"a\tb': ['"a', "b"],
        "a\t": ["a"],
        '"a\t"': ["a", ""],
        '""': [""],
        '"': [""],
    }
    assert_evaluates_to(spark, split_cells, cases)


def test_only_null_and_empty_names_become_unknown(spark):
    assert_evaluates_to(
        spark, or_unknown, {None: "Unknown", "": "Unknown", " ": " ", "N/A": "N/A"}
    )


def test_meter_times_are_parsed_strictly(spark):
    valid_cases = {
        "2/13/2023 7:05": datetime(2023, 2, 13, 7, 5),
        "02/03/2023 23:59": datetime(2023, 2, 3, 23, 59),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        "2/29/2024 0:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        None,
        "",
        "2/29/2023 7:05",
        "13/2/2023 7:05",
        "2/13/2023 24:00",
        "2/13/2023 7:60",
        "2/13/2023 7:5",
        "2/13/23 7:05",
        "2/13/2023 7:05:00",
        " 2/13/2023 7:05",
        "2/13/2023 7:05\n",
        "2023-02-13 07:05:00",
    ]
    assert_evaluates_to(
        spark, parse_meter_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_alternate_time_formats_are_parsed_leniently(spark):
    valid_cases = {
        " 2/13/2023 7:05 ": datetime(2023, 2, 13, 7, 5),
        "2/13/2023 7:05:09": datetime(2023, 2, 13, 7, 5, 9),
        "2/13/2023 12:05 AM": datetime(2023, 2, 13, 0, 5),
        "2/13/2023 12:05 PM": datetime(2023, 2, 13, 12, 5),
        "2/13/2023 07:05 PM": datetime(2023, 2, 13, 19, 5),
        "2023-02-13T07:05:09": datetime(2023, 2, 13, 7, 5, 9),
    }
    invalid_inputs = [
        "2/13/2023 0:05 AM",
        "2/13/2023 13:05 PM",
        "2/13/2023 7:05 pm",
        "2/13/2023 7:05:09 PM",
        "2/13/2023 7:05:60",
        "2023-2-13 07:05:09",
        "2023-02-13",
    ]
    assert_evaluates_to(
        spark, parse_time_leniently, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    cases = {datetime(2023, 3, 12, 2, 30): datetime(2023, 3, 12, 2)}
    actual = evaluate_column_function(
        spark,
        lambda col: hour_start(col.cast("timestamp_ntz")),
        [*map(str, cases)],
        "string",
    )
    assert actual == [*cases.values()]


def test_round_money_matches_python_round(spark):
    rng = random.Random(1)
    amounts = [0.125, 0.375, -0.125, 2.675, 1234567.005, 1e20, NAN, INF, -INF]
    amounts += [rng.randrange(-(10**9), 10**9) / 200 for _ in range(1000)]
    actual = evaluate_column_function(spark, round_money, amounts, "double")
    assert list(map(repr, actual)) == [repr(round(amount, 2)) for amount in amounts]


def test_whole_cents_rounds_half_away_from_zero(spark):
    assert_evaluates_to(
        spark, whole_cents, {0.125: 13, -0.125: -13, 0.124: 12, 0.0: 0}, "double"
    )
