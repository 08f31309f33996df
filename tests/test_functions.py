"""Tests that compare column expressions with expected results in plain Python."""

import csv
import hashlib
import io
import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ridemill.functions import amounts, clock, codes, text
from ridemill.functions.rules import apply_scalar_udf
from ridemill.schemas import BIGINT, DOUBLE, TIME
from tests.support.tables import parse_timestamp, create_df


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over the ``value`` column and return the results in input order."""

    def evaluate_expression(expression, data_type, values):
        df = create_df(
            spark, f"position int, value {data_type}", enumerate(values)
        ).repartition(1)
        return [
            result for _, result in sorted(df.select("position", expression).collect())
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_results(expression, data_type, expected):
        assert (
            dict(zip(expected, evaluate(expression, data_type, expected))) == expected
        )

    return assert_results


def test_to_amount_rounds_decimal_representation_half_away_from_zero(check):
    rounded = {
        1.005: "1.01",
        2.675: "2.68",
        -0.125: "-0.13",
        0.1 + 0.2: "0.30",
        -0.0: "0.00",
    }
    rounded |= {12.3: "12.30", 0.004: "0.00", 9e15: "9000000000000000.00"}
    invalid = dict.fromkeys([None, math.nan, math.inf, -math.inf, 1e16, -1e300])
    expected = {value: Decimal(amount) for value, amount in rounded.items()} | invalid
    check(amounts.to_amount("value"), "double", expected)


@pytest.mark.parametrize(
    "amount_type", [amounts.CENTS, amounts.WHOLE_UNITS, DecimalType(7, 4)]
)
def test_to_amount_fast_path_matches_try_cast(evaluate, amount_type):
    rng = random.Random(1)
    values = [
        rng.choice([-1, 1])
        * rng.randrange(10 ** rng.randrange(1, 19))
        / 10 ** rng.randrange(6)
        for _ in range(20_000)
    ]
    values += [math.nextafter(value, 0) for value in values[:2_000]]
    result_pair = F.array(
        amounts.to_amount("value", amount_type), F.col("value").try_cast(amount_type)
    )
    assert all(
        actual == expected
        for actual, expected in evaluate(result_pair, "double", values)
    )


def test_round_to_bigint_rounds_instead_of_truncating(check):
    expected = {1.9: 2, 2.5: 3, -2.5: -3, 0.49: 0, 1e19: None, None: None}
    check(amounts.round_to_bigint("value"), "double", expected)


def test_safe_divide_by_zero_returns_null(check):
    check(amounts.safe_divide(F.lit(3), "value"), "int", {2: 1.5, 0: None, None: None})


def test_timestamp_truncation_ignores_dst_gap(check):
    in_gap = parse_timestamp("2019-03-10 02:30:15.5")
    before_epoch = parse_timestamp("1969-12-31 23:59:59.9")
    hours = {
        in_gap: parse_timestamp("2019-03-10 02:00"),
        before_epoch: parse_timestamp("1969-12-31 23:00"),
        None: None,
    }
    check(clock.truncate_to_hour("value"), "timestamp_ntz", hours)
    months = {in_gap: date(2019, 3, 1), before_epoch: date(1969, 12, 1), None: None}
    check(clock.truncate_to_month("value"), "timestamp_ntz", months)


def test_seconds_between_uses_wall_clock_and_truncates_toward_zero(check):
    start = F.expr("timestamp_ntz '2019-03-10 01:00:00'")
    expected = {
        parse_timestamp("2019-03-10 04:00:00.9"): 3 * 3600,
        parse_timestamp("2019-03-10 00:59:58.1"): -1,
        None: None,
    }
    check(clock.seconds_between(start, "value"), "timestamp_ntz", expected)


def test_surrogate_key_hashes_columns_as_strings(check):
    hash_inputs = {
        parse_timestamp("2021-01-01 00:15:56"): "1-2021-01-01 00:15:56",
        parse_timestamp("2021-01-01 00:15:56.250"): "1-2021-01-01 00:15:56.25",
        None: f"1-{codes.NULL_KEY_PLACEHOLDER}",
    }
    expected = {
        time: hashlib.md5(key.encode()).hexdigest() for time, key in hash_inputs.items()
    }
    check(codes.surrogate_key(F.lit(1), "value"), "timestamp_ntz", expected)


def test_unknown_payment_codes_map_to_default_label(check):
    unknown = dict.fromkeys([0, 9, 2**32 + 1, None], "EMPTY")
    expected = {1: "Credit card", 6: "Voided trip"} | unknown
    check(codes.payment_description("value"), "bigint", expected)


def test_ride_is_shared_when_flag_rounds_to_one(check):
    shared = dict.fromkeys(["1", " 1 ", "01", "0.5", "1.4", "+1"], "Shared")
    non_shared = dict.fromkeys(
        ["2", "1.5", "-1", "", "x", "1" * 60, None], "Non-Shared"
    )
    check(codes.shared_ride_label("value"), "string", shared | non_shared)


def test_short_base_ids(check):
    ids = {"B00014": "s/00e", "B02764": "e/acc", "B70000": "s/11170", "é 7 ": "s/007"}
    invalid = dict.fromkeys(["Bxx", "B-5", "B", "", "B" + "9" * 19, "B1\n", None])
    check(codes.short_base_id("value"), "string", ids | invalid)


@pytest.mark.parametrize(
    ("data_type", "fit", "unfit"),
    [
        (
            BIGINT,
            {"12": 12, "+4": 4, "-0": 0},
            ["1.0", " 1", "two", "１", "9" * 19, ""],
        ),
        (
            DOUBLE,
            {"5.76": 5.76, "-7": -7.0, ".5": 0.5},
            ["5d", "$3", "1,204.5", "-", "NaN"],
        ),
        (
            TIME,
            {"2019-03-10 02:30:00": parse_timestamp("2019-03-10 02:30")},
            ["2020-02-30 10:00:00", "2020-02-01 24:00:00", "2020"],
        ),
    ],
)
def test_strict_parsing_accepts_only_well_formed_values(check, data_type, fit, unfit):
    check(
        text.parse_strict("value", data_type),
        "string",
        fit | dict.fromkeys([*unfit, None]),
    )


def test_lenient_parsing_accepts_whitespace_and_decimals(check):
    expected = {
        " 2 ": 2,
        "1.0": 1,
        "2.5": 3,
        "-2.5": -3,
        "cash": None,
        "9" * 19: None,
        "": None,
    }
    check(text.parse_lenient_integer("value"), "string", expected)


def test_split_csv_line_round_trips_csv_writer_output(evaluate):
    rng = random.Random(2)
    tokens = ["a", " ", ",", '"', "\\", "é", ""]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 7))
        ]
        for _ in range(500)
    ]
    records.append(["x", 'long, "' * 20_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(text.split_csv_line("value"), "string", lines) == records


def test_scalar_udf_receives_nulls_and_returns_declared_type(evaluate):
    expression = apply_scalar_udf(
        "value", lambda word: -1 if word is None else len(word), "int"
    )
    assert evaluate(expression, "string", ["ab", None, "ab", ""]) == [2, -1, 2, 0]
