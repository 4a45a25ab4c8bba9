"""Delete runs of lines that repeat earlier ones, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

From every line on, take the shortest window of lines that is long enough to delete, and select its lowest line hash
as a fingerprint. Equal windows select the same line, so every repeated run holds a fingerprint that occurs twice.
Only the positions of such fingerprints are extended both ways and compared. They are compared by grouping, with the
earliest position as an aggregate, so a line that a third of all documents hold pairs nothing with anything.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.documents import KEY_TYPE, document_key, keyed_rows
from starsift.llm.words import as_bytes, chunks
from starsift.sources.scratch import keeps_only_result, materialize

# Of each line that is not blank: its hash, its number of words, and its number among all lines. One more number
# marks the end of the text. Anchors are the places of the fingerprints in these lists.
_LINES = pa.struct(
    {name: pa.list_(pa.int64()) for name in ("hashes", "n_words", "numbers")}
    | {"anchors": pa.list_(pa.int32())}
)
_LINES_TYPE = "struct<hashes: array<bigint>, n_words: array<bigint>, numbers: array<bigint>, anchors: array<int>>"


def delete_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """All rows and columns of ``docs``, with repeated runs cut out of ``text``, and ``deleted_runs``.

    A run of consecutive lines is deleted if it has ``min_lines`` lines or ``min_words`` words, and the same run
    starts earlier: in a document of smaller ``doc_id`` (null is last), or higher up in the same text. So the first
    occurrence of every line stays. Lines end at line feeds and are compared without the ASCII white space around
    them. Blank lines neither count nor interrupt a run, and they go with the line above them.

    ``deleted_runs`` lists the ``start`` and exclusive ``end`` of each longest deleted run, as line numbers from 0,
    and replaces any column of that name. A null text stays null, and one that loses all lines becomes empty. Rows
    of equal ``doc_id`` and text are one document, and all get its result.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError(
            f"a run needs at least one line and one word, got {min_lines} and {min_words}"
        )
    # The runs are far smaller than the texts, so a hash table of them saves sorting the corpus.
    joined = keyed_rows(docs).join(
        _repeated_runs(docs, min_lines, min_words).hint("shuffle_hash"), "key", "left"
    )
    split = joined.withColumn(
        "lines", F.when(F.isnotnull("runs"), F.split("row.text", "\n"))
    )
    text = F.when(F.isnull("lines"), F.col("row.text")).otherwise(
        _without(F.col("lines"), F.col("runs"))
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("deleted_runs", F.coalesce("runs", F.array()))
    )
    return split.select(F.inline(F.array(row)))


@keeps_only_result
def _repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The ``runs`` to delete, for each ``key`` that has any."""
    winnowed = materialize(
        docs.select(document_key(), "text")
        .mapInArrow(
            partial(_winnow_batches, min_lines, min_words),
            f"key {KEY_TYPE}, lines {_LINES_TYPE}",
        )
        .select("key", "lines.*")
    )
    positions = winnowed.withColumn("anchor", F.explode("anchors")).withColumn(
        "fingerprint", F.get("hashes", "anchor")
    )
    repeated = materialize(
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )

    # A position takes along only the lines that an extension can reach.
    first = F.greatest(F.col("anchor") - (min_lines - 1), F.lit(0))
    surroundings = (
        F.slice(name, first + 1, 2 * min_lines).alias(name)
        for name in ("hashes", "n_words", "numbers")
    )
    nearby = positions.select(
        "key", "fingerprint", (F.col("anchor") - first).alias("anchor"), *surroundings
    )
    spans = materialize(
        _extend(nearby.join(repeated, "fingerprint", "left_semi"), min_lines, min_words)
    )

    place = F.struct("key", "start")
    earliest = materialize(
        spans.groupBy("content")
        .agg(F.min(place).alias("earliest"), F.count("*").alias("n_places"))
        .filter(F.col("n_places") > 1)
    )
    later = spans.join(earliest, "content").filter(place > F.col("earliest"))
    edges = later.groupBy("key").agg(
        *(F.sort_array(F.collect_list(edge)).alias(edge) for edge in ("start", "end"))
    )
    return edges.select("key", _merged(F.col("start"), F.col("end")).alias("runs"))


def _winnow_batches(
    min_lines: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            lines = [
                _winnow(text, min_lines, min_words)
                for text in as_bytes(batch["text"][chunk])
            ]
            yield pa.record_batch(
                {"key": batch["key"][chunk], "lines": pa.array(lines, _LINES)}
            )


def _winnow(text: bytes, min_lines: int, min_words: int) -> dict[str, list[int]]:
    lines = [line.strip() for line in text.split(b"\n")]
    numbers = [number for number, line in enumerate(lines) if line]
    hashes = [
        int.from_bytes(xxhash.xxh3_64_digest(lines[number]), signed=True)
        for number in numbers
    ]
    n_words = [len(lines[number].split(maxsplit=min_words)) for number in numbers]
    anchors = set()
    for start in range(len(numbers)):
        for end in range(start + 1, min(start + min_lines, len(numbers)) + 1):
            if end - start == min_lines or sum(n_words[start:end]) >= min_words:
                anchors.add(min(range(start, end), key=hashes.__getitem__))
                break
    return {
        "hashes": hashes,
        "n_words": n_words,
        "numbers": [*numbers, len(lines)],
        "anchors": sorted(anchors),
    }


def _extend(matches: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Every span around a matched position that has up to ``min_lines`` lines and is long enough to delete.

    A longer run is the union of such spans, and each of them repeats wherever the run does.
    """
    reaches = (
        F.struct(F.lit(n_before).alias("n_before"), F.lit(length).alias("length"))
        for length in range(1, min_lines + 1)
        for n_before in range(length)
    )
    first = F.col("anchor") - F.col("n_before")
    length = F.col("length")
    n_words = F.aggregate(
        F.slice("n_words", first + 1, length),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    in_text = (first >= 0) & (first + length <= F.size("hashes"))
    return (
        matches.select("*", F.inline(F.array(*reaches)))
        .filter(F.when(in_text, (length == min_lines) | (n_words >= min_words)))
        .select(
            "key",
            F.xxhash64(length, F.slice("hashes", first + 1, length)).alias("content"),
            F.get("numbers", first).cast("int").alias("start"),
            F.get("numbers", first + length).cast("int").alias("end"),
        )
    )


def _merged(starts: Column, ends: Column) -> Column:
    """Join spans that touch or overlap. With starts and ends each sorted, a gap is a start beyond the end before it."""
    opening = F.filter(
        starts, lambda start, index: (index == 0) | (start > F.get(ends, index - 1))
    )
    closing = F.filter(
        ends,
        lambda end, index: (index == F.size(ends) - 1)
        | (end < F.get(starts, index + 1)),
    )
    return F.zip_with(
        opening,
        closing,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _without(lines: Column, runs: Column) -> Column:
    """The text of the lines before, between and after the runs."""

    def gap(index: Column) -> Column:
        start = F.zeroifnull(F.get(runs, index - 1)["end"])
        end = F.coalesce(F.get(runs, index)["start"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap)), "\n"
    )
