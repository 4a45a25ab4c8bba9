"""A synthetic dump of nine reviews, small enough to compute expected results by hand."""

import json
from pathlib import Path
from types import SimpleNamespace

REVIEWS = [
    dict(
        zip(("user_id", "business_id", "stars", "date", "text"), values),
        review_id=f"r{index}",
    )
    for index, values in enumerate(
        [
            ("u1", "xAx", 5, "2018-01-05 10:00:00", "Great pizza, great PASTA!"),
            ("u2", "xAx", 4.0, "2018-12-31 23:59:59", "Don't skip the pizza."),
            ("u1", "xAx", "4", "2017-06-01 08:00:00", "(Café) open 24/7"),
            ("u10", "xAx", 4, "2019-01-01 00:00:00", ""),
            ("u2", "yyBy", 5, "2018-03-03", "pasta\nand café"),
            ("u10", "yyBy", 4, "2016-02-29 12:00:00", "123"),
            ("u3", "yyBy", 4, "2018-07-04 18:00:00", "The pizza"),
            ("u1", "C", 1, "2015-05-05 05:05:05", "the"),
            ("u4", "orphan", 2, "2018-09-09 09:09:09", "great"),
        ]
    )
]
BUSINESSES = [
    {"business_id": "xAx", "categories": "Bars, Pizza"},
    {"business_id": "yyBy", "categories": " Pizza ,Cafes,"},
    {"business_id": "C", "categories": None},
    {"business_id": "unused", "categories": "Gyms"},
]
STOPWORDS = ["the", "and ", "don't", "Great"]
TRUNCATED_LINE = '{"business_id": "xAx", "stars": 1, "te'


def write_dump(output_dir: Path) -> SimpleNamespace:
    """Write the three input files and return their paths. Each JSON dump ends with a blank and a truncated line."""
    contents = {
        "reviews": [*map(json.dumps, REVIEWS), " ", TRUNCATED_LINE],
        "businesses": [*map(json.dumps, BUSINESSES), "", TRUNCATED_LINE],
        "stopwords": STOPWORDS,
    }
    for name, lines in contents.items():
        (output_dir / name).write_text("\n".join(lines) + "\n")
    return SimpleNamespace(**{name: str(output_dir / name) for name in contents})
