"""Test field splitting, number parsing and name cleaning against Python's string handling."""

from __future__ import annotations

import csv
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from tests.support import make_df
from wardsight.functions import names, text

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


@few_examples
@given(
    st.lists(
        st.text('a,,"" \\\té', min_size=1, max_size=14), min_size=150, max_size=150
    )
)
def test_split_csv_matches_python_csv_reader(spark, lines):
    def parse_fields(line):
        fields = text.split_csv(line)
        return F.slice(
            array(*(text.csv_field(fields, i) for i in range(15))), 1, size(fields)
        )

    expected = [
        [field.strip(" \t") for field in next(csv.reader([line]))] for line in lines
    ]
    assert apply_column_function(spark, parse_fields, lines) == expected


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a"",' * 200_000 + '",last'
    first, last = (
        apply_column_function(
            spark, lambda line, i=i: text.csv_field(text.split_csv(line), i), [line]
        )[0]
        for i in (0, 1)
    )
    assert (first, last) == ('a",' * 200_000, "last")


def test_trim_field_strips_control_characters_but_not_unicode_spaces(spark):
    values = ["\x00\t a b\r\n", "\xa0a ", None]
    assert apply_column_function(spark, text.trim_field, values) == [
        "a b",
        "\xa0a ",
        "",
    ]


def test_parse_amount_accepts_only_finite_decimals(spark):
    valid = {
        "-5": -5,
        "+7": 7,
        "1e3": 1000,
        "2.5E-1": 0.25,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
    }
    invalid = ["", ".", "-", "1e", "1,000", "NaN", "inf", "Infinity", "1e999"]
    invalid += ["1d", "0x1p3", "1\n", "٣"]
    assert apply_column_function(spark, text.parse_amount, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_statistic_accepts_nan_and_infinity(spark):
    parsed = apply_column_function(
        spark, text.parse_statistic, ["NaN", "-Infinity", "1.5", "mean", "inf", ""]
    )
    assert math.isnan(parsed[0])
    assert parsed[1:] == [-math.inf, 1.5, None, None, None]


def test_parse_flag_matches_only_true_ignoring_case(spark):
    flags = ["true", "TRUE", "tRuE", "false", "yes", "1", "", "true\n", "untrue"]
    assert (
        apply_column_function(spark, text.parse_flag, flags) == [True] * 3 + [False] * 6
    )


def test_formats_numbers_with_six_decimals_rounded_half_up(spark):
    expected = {
        0.0078125: "0.007813",
        -0.0078125: "-0.007813",
        0.0: "0.000000",
        1e-6: "0.000001",
        1e12: "1000000000000.000000",
        1e40: "1" + "0" * 40 + ".000000",
        math.nan: "NaN",
        -math.inf: "-Infinity",
    }
    assert apply_column_function(spark, text.six_decimals, expected, "double") == list(
        expected.values()
    )


@few_examples
@given(st.lists(st.text("aZéÔßǆДж '-.2́中\t\xa0 \x1f"), min_size=150, max_size=150))
def test_strip_and_title_case_match_python(spark, values):
    cleaned = apply_column_function(
        spark, lambda value: names.title_case(names.strip_whitespace(value)), values
    )
    assert cleaned == [value.strip().title() for value in values]


def test_clean_name_applies_rules_in_order(spark):
    expected = {
        "  smith-jones LLC ": "Smith-Jones Llc",
        "o'vel-tarn 2ND": "O'Vel-Tarn 2Nd",
        "HÔPITAL central": "Hospital Central",
        "hôpital": "HôPital",
        "cliniques du nord": "Clinics Du Nord",
        "polyclinique": "Polyclinique",
        "central health center": "Central Health Centre",
        "st pierre hôpital": "St. Pierre Hospital",
        "st pierre hospital east": "St Pierre Hospital East",
        "ΟΔΟΣ 3": "Οδος 3",
        "a  b": "A  B",
        "\t\xa0": "",
        None: None,
    }
    assert apply_column_function(spark, names.clean_name, expected) == list(
        expected.values()
    )


def test_clean_name_accepts_custom_rules(spark):
    rules = names.NameRules(terms=(("Saint", "St."),), corrections=())
    cleaned = apply_column_function(
        spark, lambda name: names.clean_name(name, rules), ["saint oak clinique"]
    )
    assert cleaned == ["St. Oak Clinique"]
