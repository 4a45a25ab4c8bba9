"""Small synthetic test corpora and pure-Python reference implementations of the operators' tokenization."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_SCHEMA = "doc_id bigint, text string"

# Synthetic data: null and duplicate ids, duplicate rows, texts without words, and non-ASCII uppercase letters.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "!!! ... ???"),
    (904, "Ünï İstanbul Kelvin no break 𝒜 \x00 emoji😀 " + "x" * 70),
    (905, "one"),
    (905, "ONE"),
    (906, "the same row twice, with enough words in it"),
    (906, "the same row twice, with enough words in it"),
    (None, "a document that has lost its id somewhere"),
    (None, "one"),
    (None, None),
]


def table(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema with arbitrary column types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        ),
        schema,
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("key", "row", "position", "size", "a.b", *names)
        }
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def ngrams(words: list, n: int) -> list[tuple]:
    return list(zip(*(words[start:] for start in range(n))))
