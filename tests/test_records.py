"""Test that raw lines are parsed with strict JSON semantics."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.sources.records import parse_businesses, parse_reviews
from tests.helpers import make_lines_df, rows

# A synthetic review line that the tests deliberately corrupt.
LINE = '{"reply": {"user_id": "no", "text": [1, {}]}, "user_id": "u\\u00e9", "votes": 1.5e3, "text": "a \\"b\\" c"}'


def parse_review_rows(spark, lines, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            parse_reviews(make_lines_df(spark, lines)).select("line_id", *columns)
        )
    ]


def reference_status(line: str) -> str:
    try:
        return "parsed" if isinstance(json.loads(line), dict) else "malformed"
    except ValueError:
        return "malformed" if line.strip() else "blank"


def test_only_top_level_fields_are_read(spark):
    assert parse_review_rows(
        spark, [LINE, '{"reply": {"user_id": "no"}}'], "user_id", "text"
    ) == [("ué", 'a "b" c'), (None, None)]


def test_truncated_lines_are_malformed_with_null_fields(spark):
    truncated_lines = [LINE[:length] for length in range(1, len(LINE))]
    assert set(
        parse_review_rows(spark, truncated_lines, "status", "user_id", "text")
    ) == {("malformed", None, None)}


edit_strategy = st.tuples(
    st.integers(0, len(LINE)), st.integers(0, 2), st.text('{}[]",:\\ 0eq\t', max_size=2)
)


@given(st.lists(edit_strategy, min_size=100, max_size=200))
def test_mutated_line_status_matches_python_json_parser(spark, edits):
    lines = [
        LINE[:offset] + inserted + LINE[offset + n_removed :]
        for offset, n_removed, inserted in edits
    ]
    statuses = [status for (status,) in parse_review_rows(spark, lines, "status")]
    assert dict(zip(lines, statuses)) == {
        line: reference_status(line) for line in lines
    }


@pytest.mark.parametrize(
    ("status", "lines"),
    [
        ("parsed", ["{}", " \t{} \r", '{"text": null}', '{"_end_of_line": "x"}']),
        ("blank", ["", " \t", "\u00a0\u3000\x1f"]),
        (
            "malformed",
            [
                "null",
                "7",
                '"x"',
                "[]",
                "[{}]",
                "{} x",
                "{}{}",
                "{},{}",
                "{},",
                "{}]",
                "{},null]",
                "{},{}]",
            ],
        ),
        ("malformed", ['{"user_id": "a"},{"_end_of_line": 1}]} junk']),
        (
            "malformed",
            [
                "{'text': 'x'}",
                '{text: "x"}',
                '{"stars": NaN}',
                '{"stars": 04}',
                '{"text": "x",}',
                "\u200b",
            ],
        ),
    ],
)
def test_line_status(spark, status, lines):
    assert parse_review_rows(spark, lines, "status") == [(status,)] * len(lines)


def test_stars_accept_only_numbers_or_plain_decimal_strings(spark):
    valid = {
        "4": 4.0,
        "4.5": 4.5,
        '"4"': 4.0,
        '"-1.0"': -1.0,
        '"007"': 7.0,
        "4e0": 4.0,
        "1e20": 1e20,
        "1E-5": 1e-5,
    }
    invalid = [
        '"five"',
        '"4,5"',
        '""',
        '" 4"',
        '"4\\n"',
        '"+4"',
        '"4."',
        '".5"',
        '"1.0E20"',
        '"NaN"',
        '"٤"',
        "true",
        "[4]",
    ]
    invalid.append('"1.0E2", "reply": {"stars": 1}')
    actual = parse_review_rows(
        spark,
        [f'{{"stars": {value}}}' for value in (*valid, *invalid)],
        "status",
        "stars",
    )
    assert actual == [
        ("parsed", stars) for stars in (*valid.values(), *(None for _ in invalid))
    ]


def test_numbers_and_booleans_preserve_raw_json_text(spark):
    values = [
        "17",
        "-3",
        "0",
        "-0",
        "1e999",
        "-1e999",
        "1.50",
        "1e3",
        "2.5E-7",
        "12345678901234567890123",
        "true",
    ]
    lines = make_lines_df(
        spark, [f'{{"name": "2.50", "business_id" : {value}}}' for value in values]
    )
    actual = rows(parse_businesses(lines).select("line_id", "business_id", "name"))
    assert [row[1:] for row in actual] == [(value, "2.50") for value in values]
