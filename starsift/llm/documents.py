"""Document keys and tokenization rules shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token delimited by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A run of a-z, 0-9 and non-ASCII characters. Assumes A-Z has already been lowercased.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

KEY_TYPE = "struct<id_is_null: boolean, doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key.

    Keys sort by ``doc_id``, nulls last. This ordering defines which of two documents is considered earlier.
    """
    # Match the stored key type exactly, so joins avoid a cast that would trigger a second shuffle.
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(F.isnull("text"), "text"))
        .cast(KEY_TYPE)
        .alias("key")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, avoiding name collisions with internal columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def plain_words(text: Column) -> Column:
    """Lowercase ASCII letters and tokenize the text into an array of :data:`PLAIN_WORD` matches."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(PLAIN_WORD), 0
    )
