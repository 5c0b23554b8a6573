"""Test column expressions on hand-picked input values."""

import json
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import lit, lower
from pyspark.sql.types import IntegerType, LongType

from firstbell.functions import dates, json_text, market, numbers, text
from tests.support import NO_BREAK_SPACE, evaluate_expression

MARCH_5 = date(2021, 3, 5)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, settings):
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(func, cases: dict) -> None:
        assert (
            dict(zip(cases, evaluate_expression(spark, func, cases), strict=True))
            == cases
        )

    return assert_cases


def expect_nulls_for(*values: str) -> dict:
    return dict.fromkeys((None, *values))


def test_only_exact_placeholders_become_null(check):
    unchanged = {value: value for value in ("-5", "Nil", "none", " - ", "Na", " ")}
    placeholders = expect_nulls_for(
        "", "-", "nan", "NaN", "NA", "N/A", "n/a", "null", "NULL", "None"
    )
    check(text.placeholder_to_null, placeholders | unchanged)


def test_strip_trims_ascii_and_unicode_whitespace(check):
    padding = f"\t\r\n {NO_BREAK_SPACE}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
    check(text.strip, {f"{padding}à b{padding}": "à b", padding: "", None: None})


def test_registrar_name_is_trimmed_then_truncated_at_first_comma(check):
    cases = {
        "\tAcme Ltd, Pune,\nFloor 2": "Acme Ltd",
        "Acme , Pune": "Acme ",
        " , x": "",
        None: None,
    }
    check(text.registrar_name, cases)


def test_company_key_ignores_case_punctuation_and_one_legal_suffix(check):
    cases = {
        "A.B. Café Ltd.": "abcaf",
        "AB CAFÉ LIMITED": "abcaf",
        "X Ltd Limited": "xltd",
        "Ltd Co": "ltdco",
    }
    check(text.company_key, cases | expect_nulls_for("Limited", "वस्त्र", ""))


def test_company_stem_strips_suffixes_but_keeps_name_words(check):
    cases = {
        "Acme Ltd.New": "acme",
        "Acme Pvt. Ltd ": "acme",
        "Unlimited Tea": "unlimitedtea",
        "Limited": "limited",
    }
    check(text.company_stem, cases)


def test_first_and_last_number(check):
    check(
        numbers.first_number,
        {"Rs.275": 275, "1,250.50": 1250.5, "-5": 5, "₹72/-": 72}
        | expect_nulls_for("TBA", "१२"),
    )
    check(
        numbers.last_number,
        {"Rs.95 to Rs.100": 100, "72": 72, "95 to 100, lot 12": 12, "1.2.3": 3}
        | expect_nulls_for(""),
    )


def test_first_integer_is_null_on_overflow(check):
    check(
        numbers.first_integer,
        {"1,600 Equity Shares": 1600, "12.9": 12, "007": 7}
        | expect_nulls_for("9" * 19, "One lot"),
    )


def test_first_digit_run_treats_abbreviation_dot_as_decimal_point(check):
    cases = {"1,200 crore": 1200, "40.": 40, "Rs.500": 0.5}
    check(
        numbers.first_digit_run,
        cases | expect_nulls_for("Rs. 750 million", "1.2.3", "none"),
    )


def test_decimal_number_requires_full_match(check):
    cases = {"1.5E7": 1.5e7, " 4200\t": 4200, "-.5": -0.5, "+3.": 3}
    check(
        numbers.decimal_number,
        cases
        | expect_nulls_for(
            "3.2x", "5d", "inf", "Infinity", "nan", "0x1p3", "", "1 2", "."
        ),
    )


def test_parse_integer_preserves_precision(check):
    year_cases = {"2021.0": 2021, "2e3": 2000} | expect_nulls_for("1.5", "3e9")
    check(lambda col: numbers.parse_integer(col, IntegerType()), year_cases)
    check(
        lambda col: numbers.parse_integer(col, LongType()),
        {"9007199254740993": 2**53 + 1} | expect_nulls_for("1e400"),
    )


def test_percent_number(check):
    cases = {f" +1,044.20{NO_BREAK_SPACE}%": 1044.2, "-5%": -5}
    check(numbers.percent_number, cases | expect_nulls_for("N/A", "-", "", "1e3"))


def test_parse_date_accepts_all_supported_formats(check):
    date_strings = (
        "5-MAR-2021",
        "05-march-2021",
        "2021-3-5 10:00:00",
        "2021-03-05",
        "3/5/2021",
        "5 Mar 2021",
        "Mar 5, 2021",
    )
    check(
        dates.parse_date,
        dict.fromkeys((*date_strings, f"{NO_BREAK_SPACE}5-Mar-2021\t"), MARCH_5),
    )


def test_parse_date_is_null_for_invalid_dates_and_unsupported_formats(check):
    date_strings = (
        "31-Feb-2021",
        "13/5/2021",
        "5-Mar-21",
        "5-Sept-2021",
        "2021-03-05 25:00:00",
        "2021-03-05x",
        "0000-01-01",
    )
    check(dates.parse_date, expect_nulls_for(*date_strings))


def test_investor_class_uses_first_matching_rule(check):
    cases = {
        None: "Other",
        "QIB Total": "Total",
        "Qualified Institutional Buyers": "QIB",
        "Non-Institutional (NII)": "NII",
        "Other than RIIs": "RII",
        "Employees": "Employee",
        "QIB Mutual Funds retail": None,
        "NII more than 10 lakh": None,
        "Non-Institutional": None,
    }
    check(lambda label: market.investor_class(lower(label)), cases)


def test_listing_gain_is_null_for_zero_price(check):
    check(
        lambda price: market.listing_gain_pct(lit(250.0), price.cast("double")),
        {"200": 25, "500": -50} | expect_nulls_for("0"),
    )


def is_strict_json(body: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_parser(check):
    # Synthetic response bodies, most of them deliberately malformed.
    valid_json = '{"a": [1, -2.5e3, {"b": "x\\"]"}], "c": null}'
    bodies = [valid_json[:end] for end in range(len(valid_json) + 1)]
    bodies += [valid_json + suffix for suffix in (" \n", "]", "}", ",1", "{}", " x")]
    bodies += ["null", "1", "1 2", "1,2", "1],[2", "NaN", "[1,]", "/**/1"]
    bodies += [
        "{'a':1}",
        '{"a":01}',
        '{"a":1,"a":2}',
        '"x\ty"',
        '["\\ud800"]',
        '"\\x"',
        '1],"stamp":1}',
    ]
    check(json_text.is_one_value, {body: is_strict_json(body) for body in bodies})


def test_json_validation_matches_strict_parser_on_all_short_token_sequences(check):
    tokens = ("[", "]", "{", "}", ",", ":", '"', '"stamp"', "1", "\\")
    bodies = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(tokens, repeat=length)
    ]
    check(json_text.is_one_value, {body: is_strict_json(body) for body in bodies})


def test_extract_objects_preserves_array_positions_and_number_literals(check):
    def parse_and_extract(body):
        document = json_text.parse_document(json_text.preserve_number_literals(body))
        return json_text.extract_objects(document, "$.k", ["a"])

    cases = {
        '{"k": [{"a": 1.50}, 7, "{}", null, [], {"A": 1}]}': [
            {"a": "1.50"},
            None,
            None,
            None,
            None,
            {"a": None},
        ],
        '{"k": [{"a": 12345678.5}, {"a": "say \\": 1.0"}]}': [
            {"a": "12345678.5"},
            {"a": 'say ": 1.0'},
        ],
        '{"k": [{"a": 1, "a": 2}, 7]}': [{"a": "2"}, None],
    }
    without_array = (
        '{"k": {"a": 1}}',
        '{"k": "[{}]"}',
        '{"K": [{}]}',
        "[]",
        '{"k": {"a": 1, "a": 2}}',
    )
    check(parse_and_extract, cases | expect_nulls_for(*without_array))
