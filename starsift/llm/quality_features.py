"""Extract surface-level text features that apply to any language with space-delimited words."""

import string
from collections.abc import Sequence

import numpy as np

from starsift.llm.documents import SPACED_WORD
from starsift.llm.words import Words

# Byte classes. All other bytes, such as a-z and non-ASCII bytes, are treated as letters.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Smooth the ratios as if this much plain text were appended, since short texts give noisy estimates.
_ADDED_WORDS, _ADDED_BYTES = 20, 120
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

FEATURES = (
    *_BYTE_CLASSES,
    "words_not_starting_with_letter",
    "words_not_ending_in_letter",
    "words_not_short",
    "very_long_words",
    "stuttered_words",
    "commonest_word",
    "repeated_word_triples",
)


def text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text.

    Each feature is a smoothed fraction of the text's total bytes or words. An empty text yields all zeros.
    """
    n_texts = len(texts)
    words = Words.split(texts, SPACED_WORD)
    text_idx = words.owners()
    lengths = words.ends - words.starts
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    unigrams, _, trigrams = words.ngram_hashes(3)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, mask, n_texts)

    term_text_idx, term_freqs = _distinct_per_text(text_idx, unigrams)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, term_text_idx, term_freqs - 1)
    word_counts = [
        count_per_text(classes[words.starts] > 0),
        count_per_text(classes[words.ends - 1] > 0),
        count_per_text(lengths > _SHORT_WORD_BYTES),
        count_per_text(lengths > _LONG_WORD_BYTES),
        count_per_text((unigrams == np.roll(unigrams, 1)) & (words.positions() > 0)),
        max_repeats,
        words.counts
        - np.bincount(_distinct_per_text(text_idx, trigrams)[0], minlength=n_texts),
    ]
    return np.column_stack(
        [
            _byte_shares(texts),
            np.column_stack(word_counts) / (words.counts + _ADDED_WORDS)[:, None],
        ]
    )


def _byte_shares(texts: Sequence[bytes]) -> np.ndarray:
    sizes = np.array([len(text) for text in texts])
    classes = np.frombuffer(b"".join(texts).translate(_CLASS_OF_BYTE), np.uint8)
    offsets = np.flatnonzero(classes)
    bins = (
        np.searchsorted(np.cumsum(sizes), offsets, side="right") * len(_BYTE_CLASSES)
        + classes[offsets]
        - 1
    )
    counts = np.bincount(bins, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        len(texts), -1
    )
    return counts / (sizes + _ADDED_BYTES)[:, None]


def _distinct_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24),
        return_counts=True,
    )
    return (keys >> np.uint64(40)).astype(np.int64), counts
