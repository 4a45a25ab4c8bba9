"""Parse raw JSON lines into typed review and business records, and track blank and malformed lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import is_blank
from starsift.sources.scratch import materialize_and_measure
from starsift.sources.tables import (
    BLANK,
    BUSINESS_FIELDS,
    MALFORMED,
    PARSED,
    REVIEW_FIELDS,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_PLAIN_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"
_PRINTED_FLOAT = r"\A-?\d+\.\d+(?:E-?\d+)?\z"
_REPRINTED_NUMBER = rf'{_PRINTED_FLOAT}|\A(?:0|"-?Infinity")\z'
# Randomized to avoid collisions with the input data.
_END_SENTINEL = f"end_{uuid4().hex}"


class MalformedInputError(ValueError):
    """Raised in strict mode when a line is neither blank nor a single JSON object."""


@dataclass(frozen=True)
class LineCounts:
    """Input line counts by parse status."""

    parsed: int = 0
    blank: int = 0
    malformed: int = 0

    @property
    def skipped(self) -> int:
        """The number of blank or malformed lines."""
        return self.blank + self.malformed


def parse_reviews(
    lines_df: DataFrame, fields: Sequence[str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse a batch or stream of lines, adding ``status`` and the given review fields.

    ``stars`` is parsed from a JSON number or a plain decimal string, and is null otherwise.
    Request fewer fields to avoid decoding unused ones.
    """
    return _parse(lines_df, fields)


def parse_businesses(
    lines_df: DataFrame, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Parse a batch or stream of lines, adding ``status`` and the given business fields."""
    return _parse(lines_df, fields)


def is_parsed() -> Column:
    """Return a predicate that matches successfully parsed lines."""
    return F.col("status") == PARSED


def is_malformed() -> Column:
    """Return a predicate that matches malformed lines, which should be quarantined."""
    return F.col("status") == MALFORMED


def materialize_with_line_counts(
    agg_df: DataFrame, n_lines: Column, strict: bool
) -> tuple[DataFrame, LineCounts]:
    """Materialize a job's first aggregation and sum ``n_lines`` by ``status`` in a single pass over the input.

    In strict mode, raise :class:`MalformedInputError` if any line is malformed.
    """
    sums = {
        status: F.sum(F.when(F.col("status") == status, n_lines))
        for status in (PARSED, BLANK, MALFORMED)
    }
    materialized_df, metrics = materialize_and_measure(agg_df, **sums)
    counts = LineCounts(**{status: count or 0 for status, count in metrics.items()})
    if strict and counts.malformed:
        raise MalformedInputError(
            f"lines that are not one JSON object: {counts.malformed}"
        )
    return materialized_df, counts


def fail_on_malformed(records_df: DataFrame) -> None:
    """Raise :class:`MalformedInputError` for the first malformed line found, reporting its ID and file."""
    bad_row = records_df.filter(is_malformed()).select("file_name", "line_id").first()
    if bad_row:
        raise MalformedInputError(
            f"line {bad_row.line_id} in {bad_row.file_name} is not one JSON object"
        )


def _parse(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract top-level fields, which are all null unless the line is exactly one JSON object."""
    # from_json ignores trailing content, so wrap the line as the first of two array elements to make that a parse
    # failure. It also skips invalid strings, which can only be detected through the corrupt-record column.
    wrapped = F.concat(
        F.lit('{"items":['), "line", F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    item_schema = ", ".join(f"{field}: string" for field in (*fields, _END_SENTINEL))
    parsed = F.from_json(
        wrapped, f"items array<struct<{item_schema}>>, corrupt string", _JSON_OPTIONS
    )
    record = F.get("_json.items", 0)
    sentinel = F.get("_json.items", 1)
    is_object = (
        F.isnull("_json.corrupt")
        & record.isNotNull()
        & sentinel[_END_SENTINEL].isNotNull()
    )

    def parse_field(field: str) -> Column:
        return (
            _parse_numeric_field(field, record[field])
            if field == "stars"
            else _parse_string_field(field, record[field])
        )

    # Catalyst inlines projections, but not generators, into downstream filters, so explode avoids repeated parsing.
    return lines_df.withColumn("_json", F.explode(F.array(parsed))).select(
        *lines_df.columns,
        F.when(is_object, PARSED)
        .when(is_blank("line"), BLANK)
        .otherwise(MALFORMED)
        .alias("status"),
        *(F.when(is_object, parse_field(field)).alias(field) for field in fields),
    )


def _parse_string_field(field: str, value: Column) -> Column:
    """Parse a string field, quoting and re-parsing the rare numbers from_json reformats (1.50 to "1.5", -0 to "0")."""
    quoted_line = F.regexp_replace(
        "line", rf'("{field}"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
    )
    return F.when(
        value.rlike(_REPRINTED_NUMBER), F.get_json_object(quoted_line, f"$.{field}")
    ).otherwise(value)


def _parse_numeric_field(field: str, value: Column) -> Column:
    """Parse a numeric field, using the raw line to distinguish the valid number 1e20 from the invalid string "1e20"."""
    marked_line = F.regexp_replace(
        "line", rf'("{field}"\s*:\s*){_JSON_NUMBER}', "$1true"
    )
    is_number = value.rlike(_PRINTED_FLOAT) & (
        F.get_json_object(marked_line, f"$.{field}") == "true"
    )
    return F.when(value.rlike(_PLAIN_DECIMAL) | is_number, value.cast("double"))
