"""Pure-Python reference implementations for verifying results that cannot be expressed in SQL."""

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from types import SimpleNamespace

import pyarrow.parquet as pq

Node = tuple[str, str]


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def tokenize(text: str | None) -> list[str]:
    return [
        "".join(chars).lower()
        for is_letter, chars in groupby(text or "", str.isalpha)
        if is_letter
    ]


def stopwords(data_dir: str) -> set[str]:
    return {row.word.strip() for row in table(data_dir, "stopwords")}


def items(categories: str | None) -> list[str]:
    return (
        [] if categories is None else [item.strip() for item in categories.split(",")]
    )


def category_sets(data_dir: str) -> dict[str, set[str]]:
    """Map each non-null business ID to its set of trimmed, non-blank categories. The set may be empty."""
    listings = group_by_key(
        (row.business_id, row.categories) for row in table(data_dir, "businesses")
    )
    listings.pop(None, None)
    return {
        business_id: {item for text in texts for item in items(text) if item}
        for business_id, texts in listings.items()
    }


def year(date: str | None) -> str | None:
    prefix = (date or "")[:4]
    return (
        prefix if len(prefix) == 4 and prefix.isascii() and prefix.isdigit() else None
    )


def is_finite(stars: float | None) -> bool:
    return stars is not None and math.isfinite(stars)


def is_in_rating_range(stars: float | None) -> bool:
    return stars is not None and 1 <= stars <= 5


def read_reviews_with_ids(data_dir: str) -> list[SimpleNamespace]:
    return [
        row
        for row in table(data_dir, "reviews")
        if None not in (row.user_id, row.business_id)
    ]


def build_adjacency(reviews: Iterable[SimpleNamespace]) -> dict[Node, set[Node]]:
    graph = defaultdict(set)
    for row in reviews:
        user = ("user", row.user_id)
        business = ("business", row.business_id)
        graph[user].add(business)
        graph[business].add(user)
    return dict(graph)


def components(graph: dict[Node, set[Node]]) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(graph):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in roots:
                roots[node] = root
                frontier.extend(graph[node])
    return roots


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    squared_errors = [(actual - predicted) ** 2 for actual, predicted in pairs]
    return math.sqrt(sum(squared_errors) / len(squared_errors))
