"""Small test tables covering edge cases. All IDs, texts and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starsift.sources import tables

_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SCHEMAS = {
    "reviews": tables.DELIVERY_SCHEMA,
    "businesses": tables.BUSINESS_SCHEMA,
    "business_updates": tables.UPDATE_SCHEMA,
    "review_lines": tables.LINE_SCHEMA,
    "business_lines": tables.LINE_SCHEMA,
    "stopwords": tables.STOPWORD_SCHEMA,
}
TABLE_NAMES = list(_SCHEMAS)

EDGE_CASE_IDS = [None, "", " ", "same", "Same", "same ", "é-17", "x🏠𝐙-7", "￮", "7up"]
EDGE_CASE_STARS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 2.5, 4.5, 10.0]
EDGE_CASE_JSON_STARS = [None, "five", "4,5", "", "1e0", " 4", "-1.0", True, "NaN"]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "18",
        "2018",
        "03/04/2018",
        "٢٠١٨-01-01",
        "2018-02-30",
        "0000-00-00 00:00:00",
        "0000-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "2018-3-4",
        "2018-03-04 24:00:00",
        "2018-03-04T10:00:00",
    ),
    *(
        "2018-03-04 10:00:60",
        "2018-03-04\n",
        " 2018-03-04",
        "2018-03-11 02:30:00",
        "2016-02-29",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "123 !!",
    "𝐀b 𝐀",
    "e\u0301x café_au-lait",
    "İSTANBUL ΟΔΟΣ",
]
EDGE_CASE_TEXTS += ['say "hi"\r\n\u2028\\', "ab " * 9000]
EDGE_CASE_CATEGORY_LISTS = [
    None,
    "",
    ",",
    " ,, ",
    "a,,b,",
    "a,\ta",
    "\u00a0Bars\u3000,bars",
    "Pizza, ",
    "\x1cTea\x85,\x01Tea",
]
WORDS = "good Good GREAT bad the The and with don't pizza tea Café slow quick шуволка 云茶石 𝐙ovel ﬁne".split()
STOPWORDS = [
    "the",
    "the",
    "and ",
    "\u00a0with",
    "don't",
    "Great",
    "",
    " ",
    "t",
    "as well",
]
INVALID_LINES = [
    "",
    " \t",
    "\u00a0",
    "null",
    "404",
    '"text"',
    "[]",
    '[{"business_id": "b1"}]',
    "plain text",
]
INVALID_LINES += [
    '{"stars": 4',
    '{"business_id": "b1"} and more',
    '{"business_id": "b1"}{"business_id": "b2"}',
]
INVALID_LINES += ["{'business_id': 'b1'}", '{"business_id": "b1"},null]']


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables as Parquet. Tables without supplied rows are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write tables with ~1/7 edge-case values, skewed so one user and one business each have ~1/3 of the reviews."""
    rng = random.Random(seed)

    def maybe_edge_case(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 1 / 7 else value

    def make_skewed_id(prefix: str, n_ids: int):
        return maybe_edge_case(
            f"{prefix}0" if rng.random() < 1 / 3 else f"{prefix}{rng.randrange(n_ids)}",
            EDGE_CASE_IDS,
        )

    def make_review() -> tuple:
        day = datetime(
            rng.choice([2017, 2018, 2018, 2019]),
            rng.choice([3, 4, 11]),
            rng.choice([4, 5, 11]),
        )
        written_at = day + timedelta(minutes=10 * rng.randrange(30))
        received_at = written_at + timedelta(
            hours=rng.choice([0, 0, 0, 168]), microseconds=rng.choice([0, 0, 1])
        )
        text = rng.choice(["", "", "(", "🙂 "]) + rng.choice([" ", ", ", "\n"]).join(
            rng.choices(WORDS, k=6)
        )
        return (
            f"r{rng.randrange(700)}",
            make_skewed_id("u", 50),
            make_skewed_id("b", 24),
            maybe_edge_case(float(rng.randint(1, 5)), EDGE_CASE_STARS),
            maybe_edge_case(
                str(rng.choice([written_at, written_at, written_at.date()])),
                EDGE_CASE_DATES,
            ),
            maybe_edge_case(text, EDGE_CASE_TEXTS),
            received_at,
        )

    def make_business() -> tuple:
        categories = ", ".join(
            rng.sample(
                ["Bars", "Pizza", "Tea", "Cafés", "Gyms", "𝐙oo", "￮Art"],
                rng.randint(1, 3),
            )
        )
        city = maybe_edge_case(
            rng.choice(["Avon", "Brill"]), [None, "", " avon\u00a0", "İZMIT"]
        )
        business_id = maybe_edge_case(f"b{rng.randrange(30)}", EDGE_CASE_IDS)
        name = maybe_edge_case("Name", [None, ""])
        return (
            business_id,
            name,
            city,
            rng.choice([categories, categories, rng.choice(EDGE_CASE_CATEGORY_LISTS)]),
        )

    def make_json_line(record: dict) -> str:
        sampled_fields = {
            field: value for field, value in record.items() if rng.random() > 0.04
        }
        return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)

    def make_line_rows(records: list[dict]) -> list[tuple]:
        lines = [make_json_line(record) for record in records]
        lines += [
            *INVALID_LINES,
            "{}",
            ' {"business_id": 17, "user_id": true, "reply": {"text": "no"}}\t',
        ]
        rng.shuffle(lines)
        return [
            (3 * index, f"part-{index * 3 // len(lines)}.json", line)
            for index, line in enumerate(lines)
        ]

    def make_raw_review() -> dict:
        stars = maybe_edge_case(
            rng.choice([1, 2.0, 3, 4.5, "4", "5.0"]), EDGE_CASE_JSON_STARS
        )
        return dict(zip(tables.REVIEW_FIELDS, make_review()), stars=stars)

    def make_update(update_id: int) -> tuple:
        """Build a business update whose timestamp often ties with a review or another update."""
        received_at = rng.choice(reviews[:40])[-1]
        return (
            update_id,
            make_skewed_id("b", 20),
            *make_business()[1:],
            maybe_edge_case(False, [True, None]),
            received_at,
        )

    reviews = [make_review() for _ in range(900)]
    reviews += rng.choices(reviews, k=40)
    # Add a component that is disconnected from the rest of the review graph.
    for n in range(6):
        reviews.append(
            (
                f"i{n}",
                f"hermit{n // 2}",
                f"hut{(n + 1) // 2}",
                3.0,
                "2018",
                "far",
                datetime(2018, 1, 1),
            )
        )
    unchanged_reviews = [dict(zip(tables.REVIEW_FIELDS, row)) for row in reviews[-3:]]
    businesses = [make_business() for _ in range(40)]
    businesses += [
        (edge_case_id, "Name", "Avon", rng.choice(EDGE_CASE_CATEGORY_LISTS))
        for edge_case_id in EDGE_CASE_IDS
    ]
    return write_tables(
        output_dir,
        reviews=reviews,
        businesses=businesses,
        review_lines=make_line_rows(
            [make_raw_review() for _ in range(300)] + unchanged_reviews
        ),
        business_lines=make_line_rows(
            [dict(zip(tables.BUSINESS_FIELDS, make_business())) for _ in range(40)]
        ),
        stopwords=[(word,) for word in STOPWORDS],
        business_updates=[
            make_update(update_id) for update_id in rng.sample(range(1_000), 150)
        ],
    )
