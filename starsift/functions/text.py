"""Tokenize review text and strip whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions import ColumnOrName, as_column

# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))

_LETTER = r"\p{L}"
_BASIC_PLANE_LETTER = r"[\p{L}&&[\x{0}-\x{FFFF}]]"


def strip_white_space(text: ColumnOrName) -> Column:
    """Remove any Unicode whitespace from both ends; Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_controls(text: ColumnOrName) -> Column:
    """Remove characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(CONTROLS_AND_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(f"[^{WHITE_SPACE}]")


def replace_non_letters(text: ColumnOrName) -> Column:
    """Replace each non-letter character with a space, preserving the text's length."""
    return F.regexp_replace(text, f"[^{_LETTER} ]", " ")


def split_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters). Null text returns an empty array."""
    return _split_lowercase_words(text, _LETTER)


def split_words_literal(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, matching a plain split on non-letters in UTF-16 text.

    Letters above U+FFFF act as delimiters. The result starts with one empty token if the text is empty or if
    anything precedes its first word.
    """
    has_leading_empty_token = as_column(text).rlike(
        rf"(?s)\A(?:\z|(?!{_BASIC_PLANE_LETTER}).+?{_BASIC_PLANE_LETTER})"
    )
    leading_tokens = F.when(has_leading_empty_token, F.array(F.lit(""))).otherwise(
        F.array()
    )
    return F.concat(leading_tokens, _split_lowercase_words(text, _BASIC_PLANE_LETTER))


def count_words(text: ColumnOrName) -> Column:
    """Count words (maximal runs of letters), returning null for null text."""
    return F.regexp_count(text, F.lit(f"{_LETTER}+"))


def _split_lowercase_words(text: ColumnOrName, letter_pattern: str) -> Column:
    # The pattern skips plain spaces, so it matches once per punctuation mark rather than once per word.
    cleaned_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), f"[^{letter_pattern} ][^{letter_pattern}]*", " "
    )
    # Lowercase only after cleaning: U+0130 lowercases to "i" plus a combining dot, which is not a letter.
    return F.array_remove(F.split(F.lower(cleaned_text), " "), "")
