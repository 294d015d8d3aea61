from datetime import date

from pyspark.sql.functions import array

from tests.support import evaluate_column_function
from trackmill.functions.numbers import floor_div, round_div
from trackmill.functions.text import clean, handles, strict_date, words


def test_clean_trims_only_spaces_and_converts_blanks_to_null(spark):
    cases = {
        " In Review ": "in review",
        "\tDone": "\tdone",
        "É\u00a0": "é\u00a0",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, clean, cases) == list(cases.values())


def test_words_extracts_unicode_alphanumeric_tokens(spark):
    cases = {
        "re-export v2.7": ["re", "export", "v2", "7"],
        "a_b 画面🙂Größe": ["a", "b", "画面", "Größe"],
        "": [],
    }
    assert evaluate_column_function(spark, words, cases) == list(cases.values())


def test_handles_ignores_email_addresses_and_deduplicates(spark):
    cases = {
        "@Ada, (@ada) @bo_2.": ["ada", "bo_2"],
        "me@host @a@b": ["a"],
        "é@cy @@dee @": ["cy", "dee"],
    }
    assert evaluate_column_function(spark, handles, cases) == list(cases.values())


def test_strict_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09T00",
        "2024-02-09\n",
        " 2024-02-09",
        "0000-01-01",
        "2024",
        None,
    ]
    assert evaluate_column_function(
        spark, strict_date, ["2024-02-29", *invalid_dates]
    ) == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_integer_division_is_exact_beyond_double_precision(spark):
    values = [-91, -90, -89, -1, 0, 29, 30, 2**60 + 14]
    quotients = evaluate_column_function(
        spark,
        lambda value: array(floor_div(value, 60), round_div(value, 60)),
        values,
        "BIGINT",
    )
    assert [floored for floored, _ in quotients] == [value // 60 for value in values]
    assert [rounded for _, rounded in quotients] == [
        -2,
        -2,
        -1,
        0,
        0,
        0,
        1,
        (2**60 + 14) // 60 + 1,
    ]
