"""Test column expressions on individual input values."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from kithstars.functions import lists, numbers, text
from tests.inputs import make_dataframe


def evaluate_expression(spark, expression, values, data_type="STRING"):
    """Apply a single-column expression to each value and return the results."""
    df = make_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_decimal_numbers_are_parsed(spark):
    cases = {
        "4": 4,
        " 4.5 ": 4.5,
        "+4.0": 4,
        "-1.0": -1,
        "4.0E0": 4,
        "45e-1": 4.5,
        ".5": 0.5,
    }
    assert_expression_results(spark, numbers.parse_number, cases)


def test_invalid_numbers_are_parsed_as_null(spark):
    texts = [
        "",
        ".",
        "five",
        "4,5",
        "NaN",
        "-Infinity",
        "1e999",
        "4d",
        "0x1p2",
        "4\t",
        "4\x85",
    ]
    assert_expression_results(
        spark, numbers.parse_number, dict.fromkeys([*texts, None])
    )


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.floats(), min_size=1))
def test_formatted_numbers_round_trip_exactly(spark, values):
    def round_trip(value):
        return numbers.parse_number(text.format_record("\t", value))

    expected = [value if math.isfinite(value) else None for value in values]
    assert evaluate_expression(spark, round_trip, values, "DOUBLE") == expected


@settings(max_examples=10, deadline=None, database=None)
@given(lines=st.lists(st.text('a:"|\t ')), separator=st.sampled_from(["::", "\t", "|"]))
def test_splitting_is_literal_and_keeps_empty_fields(spark, lines, separator):
    actual = evaluate_expression(
        spark, lambda line: text.split_fields(line, separator), lines
    )
    assert actual == [line.split(separator) for line in lines]


def test_trim_key_strips_only_spaces_and_control_characters(spark):
    cases = {
        " a b ": "a b",
        "\x00\ta\x1f": "a",
        "\xa0a": "\xa0a",
        "a\x7f": "a\x7f",
        " ": "",
    }
    assert_expression_results(spark, text.trim_key, cases)


def test_nulls_are_formatted_as_empty_fields(spark):
    assert_expression_results(
        spark, lambda value: text.format_record("|", value, lit(5.0)), {None: "|5.0"}
    )


def test_state_and_zip_must_end_the_address(spark):
    cases = {
        "1 Elm St, CA 94301": ["CA", "94301"],
        "A, MA 02110, CA 94301": ["CA", "94301"],
    }
    for invalid_address in (
        "A, CA 94301 ",
        "A, CA 94301\n",
        "A, Ca 94301",
        "A, CA 943011",
        "",
        None,
    ):
        cases[invalid_address] = [None, None]
    assert_expression_results(
        spark, lambda address: array(*text.extract_state_and_zip(address)), cases
    )


def test_category_lists_are_split_at_every_separator(spark):
    cases = {
        "List(Books, Music & Video, Books)": ["Books", "Music & Video"],
        "List(a,b, ,  c (d))": ["a,b", " c (d)"],
        "List()": [],
        "List(unclosed": [],
        "list(lower)": [],
    }
    assert_expression_results(spark, text.category_names, cases)


def test_pairs_are_ordered_lexicographically(spark):
    cases = {"10": ["10", "9"], "90": ["9", "90"]}
    assert_expression_results(
        spark, lambda value: array(*lists.canonical_pair(value, lit("9"))), cases
    )


def test_intersection_keeps_order_of_longer_list_or_first_on_tie(spark):
    def intersect_with_fixed_list(other):
        return lists.join_items(
            lists.intersect_items(lit(["3", "2"]), lists.split_items(other))
        )

    assert_expression_results(
        spark,
        intersect_with_fixed_list,
        {"1,2,3": "2,3", "2,,3,": "3,2", "7": "", "": ""},
    )


def test_pair_counts_stay_exact_beyond_double_precision(spark):
    sizes = [0, 1, 2, 3_000_000_003]
    assert evaluate_expression(spark, numbers.pairs_among, sizes, "BIGINT") == [
        math.comb(n, 2) for n in sizes
    ]
