import math
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest

from larkspur.functions import arithmetic, strings, tails, temporal
from larkspur.functions.quoting import literal, named, quote
from larkspur.plans.bounded import inline_table
from larkspur.session import configured


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over a column `x` and collects the results."""

    def run(expression, values, x_type):
        return [
            row[0]
            for row in inline_table(spark, zip(values), f"x {x_type}")
            .select(expression)
            .collect()
        ]

    return run


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "tab\tline\n",
        "é😀",
        -1.5,
        1e300,
        7,
        True,
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quotes_column_names_with_special_characters(spark):
    df = spark.range(1).toDF("a.b`c *")
    assert df.selectExpr(quote("a.b`c *")).select(named("a.b`c *")).count() == 1


def test_exact_percentage_rounds_half_to_even(spark):
    pairs = [
        (161, 2000),
        (163, 2000),
        (1, 3),
        (2, 3),
        (0, 5),
        (5, 5),
        (1, 0),
        (10**13 + 1, 3 * 10**13),
    ]
    actual = (
        inline_table(spark, pairs, "a bigint, b bigint")
        .select(arithmetic.exact_percentage("a", "b", 1))
        .collect()
    )
    assert [row[0] for row in actual] == [
        float(round(Fraction(100 * a, b), 1)) if b else None for a, b in pairs
    ]


def test_non_numeric_strings_parse_to_null(evaluate):
    texts = ["12", "1.50", " 3", "-4", "5 g", "NaN", "1.", "6\n", "٣", "", None]
    assert evaluate(arithmetic.parse_unsigned_decimal("x"), texts, "string") == [
        12.0,
        1.5,
        *[None] * 9,
    ]
    assert evaluate(arithmetic.to_number("x"), texts[:6], "string") == [
        12.0,
        1.5,
        3.0,
        -4.0,
        None,
        None,
    ]


def test_rounding_and_modulo_match_python_semantics(evaluate):
    assert evaluate(arithmetic.round_half_even("x"), [0.5, 1.5, -2.5], "double") == [
        0.0,
        2.0,
        -2.0,
    ]
    assert evaluate(arithmetic.floor_modulo("x", -3), [7, -7, 6], "int") == [
        7 % -3,
        -7 % -3,
        0,
    ]


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    parts = [
        (2000, 2, 29),
        (1900, 2, 29),
        (2001, 4, 30),
        (2001, 4, 31),
        (2001, 1, 0),
        (2001, 1, 10**12),
        (None, 1, 1),
    ]
    df = inline_table(spark, parts, "y int, m int, d bigint").select(
        temporal.date_from_parts("y", "m", "d")
    )
    assert [row[0] for row in df.collect()] == [
        date(2000, 2, 29),
        None,
        date(2001, 4, 30),
        None,
        None,
        None,
        None,
    ]


def test_timestamp_functions_ignore_session_time_zone(spark, evaluate):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(
            temporal.truncate_to_hour("x"), [dst_gap_ts], "timestamp_ntz"
        ) == [datetime(2024, 3, 10, 2)]
        assert evaluate(
            temporal.from_micros(temporal.to_micros("x")), [dst_gap_ts], "timestamp_ntz"
        ) == [dst_gap_ts]
        parsed = evaluate(
            temporal.from_epoch_text("x"),
            ["9999999999", "0", "12345678901", "-1", "1 "],
            "string",
        )
    assert parsed == [
        datetime(2286, 11, 20, 17, 46, 39),
        datetime(1970, 1, 1),
        None,
        None,
        None,
    ]


def test_parses_paths_and_tags(evaluate):
    assert evaluate(
        strings.parent_folder("x"), ["a/Pâle 2/b.jpg", "b.jpg"], "string"
    ) == ["Pâle 2", None]
    assert evaluate(strings.file_stem("x"), ["a.b/c.d.jpg", "plain"], "string") == [
        "c.d",
        "plain",
    ]
    assert evaluate(strings.split_tags("x", "|"), [" a||b |", None], "string") == [
        ["a", "b"],
        None,
    ]


@pytest.mark.parametrize(
    ("tail", "arguments", "tabulated"),
    [
        (tails.chi_square_tail, (3.841459, 1), 0.05),
        (tails.chi_square_tail, (23.209251, 10), 0.01),
        (tails.chi_square_tail, (77.929465, 100), 0.95),
        (tails.chi_square_tail, (0, 3), 1.0),
        (tails.f_tail, (3.325835, 5, 10), 0.05),
        (tails.f_tail, (1.0, 1e9, 1e9), 0.5),
        (tails.correlation_p_value, (0.631897, 10), 0.05),
        (tails.correlation_p_value, (1.0, 10), 0.0),
        (tails.normal_cdf, (1.959964,), 0.975),
        (tails.binomial_cdf, (1, 10), 11 / 1024),
    ],
)
def test_tail_probabilities_match_published_tables(tail, arguments, tabulated):
    assert tail(*arguments) == pytest.approx(tabulated, abs=2e-6)


def test_tail_probabilities_match_closed_forms():
    for x in np.geomspace(1e-3, 500, 40):
        assert tails.chi_square_tail(x, 1) == pytest.approx(
            math.erfc(math.sqrt(x / 2)), rel=1e-10
        )
        assert tails.chi_square_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
        assert tails.f_tail(x, 2, 7) == pytest.approx(
            (1 + 2 * x / 7) ** -3.5, rel=1e-10
        )


def test_probability_propagates_nulls(evaluate):
    assert evaluate(
        tails.probability(tails.normal_cdf, "x"), [None, 0.0], "double"
    ) == [None, 0.5]
