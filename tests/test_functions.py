"""Check column expressions against Python's string, date and rounding semantics."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.functions import categories, dates, hashing, ratings, text
from tests import plain
from tests.helpers import evaluate

# Letters from several Unicode scripts and planes, plus digits, punctuation, whitespace and other non-letters.
ALPHABET = "aZéßİıΣσшＡ云𝐙ﬁʰ" + "1_'-,.(🙂" + " \t\n\r\x1c\x85\u00a0\u200b\u3000\u0301"
texts_strategy = st.lists(st.text(ALPHABET, max_size=12), min_size=40, max_size=80)
MEANS = sorted(
    {total / n for n in range(1, 61) for total in range(-n, 5 * n + 1)}
    | {1234.55, 1e20}
)


@given(texts_strategy)
def test_tokenization_matches_python_reference(spark, texts):
    assert evaluate(spark, text.split_words, texts) == [
        plain.tokenize(value) for value in texts
    ]
    assert evaluate(spark, text.count_words, texts) == [
        len(plain.tokenize(value)) for value in texts
    ]


@pytest.mark.parametrize(
    ("value", "standard", "literal"),
    [
        (
            "Don't  café_au-lait!",
            ["don", "t", "café", "au", "lait"],
            ["don", "t", "café", "au", "lait"],
        ),
        (
            "İSTANBUL ΟΔΟΣ.Α",
            ["i\u0307stanbul", "οδος", "α"],
            ["i\u0307stanbul", "οδος", "α"],
        ),
        ("e\u0301x", ["e", "x"], ["e", "x"]),
        ("\n (hi", ["hi"], ["", "hi"]),
        ("𝐀b", ["𝐀b"], ["", "b"]),
        ("𝐀", ["𝐀"], []),
        ("", [], [""]),
        ("123", [], []),
        (None, [], []),
    ],
)
def test_standard_and_literal_tokenization(spark, value, standard, literal):
    assert evaluate(spark, text.split_words, [value]) == [standard]
    assert evaluate(spark, text.split_words_literal, [value]) == [literal]


def test_tokenization_does_not_truncate_long_text(spark):
    long_text = "?" * 100_000 + "word, " * 100_000 + "x" * 100_000
    for tokenize, n_words in (
        (text.split_words, 100_001),
        (text.split_words_literal, 100_002),
    ):
        (words,) = evaluate(spark, tokenize, [long_text])
        assert (len(words), len(words[-1])) == (n_words, 100_000)


@given(texts_strategy)
def test_blank_check_and_category_parsing_match_python(spark, texts):
    assert evaluate(spark, text.is_blank, texts) == [
        not value.strip() for value in texts
    ]
    assert evaluate(spark, categories.split_categories, texts) == [
        plain.items(value) for value in texts
    ]
    assert evaluate(spark, categories.count_categories, texts) == [
        len(plain.items(value)) for value in texts
    ]


def test_split_categories_trimmed_drops_only_trailing_empty_items(spark):
    cases = {
        "a,,b,, ": ["a", "", "b"],
        "a, ,": ["a", ""],
        ",a": ["", "a"],
        " ,, ": [],
        "": [""],
        "\x01a\t,\u00a0b": ["a", "\u00a0b"],
        None: None,
    }
    assert evaluate(spark, categories.split_categories_trimmed, cases) == list(
        cases.values()
    )


def test_round_half_even_matches_python(spark):
    assert evaluate(spark, ratings.round_half_even, MEANS, "double") == [
        round(mean, 1) for mean in MEANS
    ]
    assert evaluate(spark, ratings.round_half_even, [None, math.inf], "double") == [
        None,
        math.inf,
    ]


def test_round_half_up_uses_decimal_representation(spark):
    expected = [
        float(Decimal(repr(mean)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for mean in MEANS
    ]
    assert evaluate(spark, ratings.round_half_up, MEANS, "double") == expected


def test_non_finite_stars_become_null(spark):
    stars = [4.5, -1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, ratings.finite_or_null, stars, "double") == [
        4.5,
        -1.0,
        None,
        None,
        None,
        None,
    ]


def test_custom_hash_uses_middle_code_point(spark):
    cases = {
        "xAx": 204,
        "yyBy": 207,
        "C": 210,
        "orphan": 326,
        "🏠🏠é🏠": 732,
        "a🏠b": 402_185,
        "": 0,
        None: 0,
    }
    assert evaluate(spark, hashing.middle_char_hash, cases) == list(cases.values())


def test_review_year_requires_four_ascii_digits(spark):
    values = ["2018-02-30", "2018", "18", "03/04/2018", "٢٠١٨", "", None]
    assert evaluate(spark, dates.year_prefix, values) == [
        "2018",
        "2018",
        "18",
        "03/0",
        "٢٠١٨",
        "",
        None,
    ]
    assert evaluate(spark, dates.review_year, values) == [
        "2018",
        "2018",
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, lambda col: dates.in_year(col, 20), ["2018", "20"]) == [
        False,
        True,
    ]
    assert evaluate(
        spark, lambda col: dates.in_year(col, 2018), [date(2018, 5, 1)], "date"
    ) == [True]


def test_written_at_parses_only_valid_timestamps(spark):
    valid = {
        "2016-02-29": datetime(2016, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        # This local time falls in a DST gap in the test time zone.
        "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
    }
    invalid = [
        "2018-02-29",
        "0000-01-01",
        "2018-3-4",
        "2018-03-04 24:00:00",
        "2018-03-04\n",
        "2018",
        None,
    ]
    assert evaluate(spark, dates.written_at, [*valid, *invalid]) == [
        *valid.values(),
        *(None for _ in invalid),
    ]
