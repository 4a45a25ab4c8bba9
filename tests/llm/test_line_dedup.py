import random

import pytest

from starsift.llm.line_dedup import delete_repeated_lines
from starsift.llm.queries import deduplicated_lines
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_DOCS,
    random_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def brute_force(docs, min_lines=3, min_words=50):
    """Deduplicate lines without fingerprinting, by tracking every run of up to ``2 * min_lines`` non-blank lines."""
    seen = set()
    for doc_id, text in sorted(docs):
        lines = text.encode().split(b"\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        boundaries, deleted = [*non_blank_indices, len(lines)], set()
        for start in range(len(non_blank_indices)):
            for end in range(
                start + 1, min(len(non_blank_indices), start + 2 * min_lines) + 1
            ):
                run = tuple(lines[i].strip() for i in non_blank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                ):
                    deleted.update(range(boundaries[start], boundaries[end]))
                seen.add(run)
        yield doc_id, b"\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        ).decode()


def test_removes_duplicate_runs_and_reports_line_ranges(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\nb\n\nc\nd\n\ny\na\nb"),
        (3, "b\nc\nd"),
        (4, "p\nq\nr\ns\np\nq\nr"),
        (None, "a\nb\nc\nz"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in delete_repeated_lines(table(spark, DOC_SCHEMA, docs)).collect()
    }
    assert {
        doc_id: (row.text, list(map(tuple, row.deleted_runs)))
        for doc_id, row in rows_by_id.items()
    } == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny\na\nb", [(1, 7)]),
        3: ("", [(0, 3)]),
        4: ("p\nq\nr\ns", [(4, 7)]),
        None: ("z", [(0, 3)]),
    }


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 70), (1, 50)])
def test_removes_all_duplicate_runs(spark, as_if_large, min_lines, min_words):
    rng = random.Random(6)
    line_pool = [
        "",
        "  ",
        *(
            random_text(rng, n_words)
            for n_words in (1, 2, 3, 5, 8, 20, 24, 26, 30, 49, 50, 80)
        ),
    ]

    def generate_text(n_lines):
        return "\n".join(
            rng.choice(line_pool) if rng.random() < 0.8 else random_text(rng, 4)
            for _ in range(n_lines)
        )

    docs = [
        *((n, generate_text(rng.randrange(12))) for n in range(200)),
        (200, generate_text(5_000)),
    ]
    deduplicated = delete_repeated_lines(
        table(spark, DOC_SCHEMA, docs), min_lines, min_words
    )
    assert_same_rows(
        deduplicated.drop("deleted_runs"), brute_force(docs, min_lines, min_words)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    duplicate_rows = [(1, "a\nb\nc")] * 2
    docs = with_clashing_columns(
        table(spark, DOC_SCHEMA, EDGE_CASE_DOCS + duplicate_rows),
        "runs",
        "lines",
        "deleted_runs",
    )
    deduplicated = delete_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.drop("deleted_runs")) == rows(docs.drop("deleted_runs"))
    assert not rows(delete_repeated_lines(docs.limit(0)))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        deduplicated_lines(spark, sample_dir).select("doc_id", "text"),
        brute_force(docs),
    )
