import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.documents import PLAIN_WORD, SPACED_WORD
from starsift.llm.words import Words, iter_chunk_slices, sort_hashes
from tests.llm.corpora import reference_tokenize, spaced_words

TEXTS_STRATEGY = st.lists(
    st.text("aAb \n\t.\x00é😀", max_size=90) | st.text("ab", max_size=50), max_size=8
)


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_split_matches_reference_tokenizers(texts):
    encoded = [text.encode() for text in texts]
    spaced = Words.split(encoded, SPACED_WORD)
    plain = Words.split(encoded, PLAIN_WORD)
    assert spaced.strings().to_pylist() == [
        word for text in texts for word in spaced_words(text)
    ]
    assert plain.strings().to_pylist() == [
        word.encode() for text in texts for word in reference_tokenize(text)
    ]
    assert plain.counts.tolist() == [len(reference_tokenize(text)) for text in texts]


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_ngrams_are_equal(texts):
    hashes = (
        Words.split([text.encode() for text in texts], SPACED_WORD)
        .ngram_hashes(3)[-1]
        .tolist()
    )
    trigrams = [
        tuple(words[: end + 1][-3:])
        for words in map(spaced_words, texts)
        for end in range(len(words))
    ]
    assert len(set(zip(hashes, trigrams))) == len(set(hashes)) == len(set(trigrams))


def test_chunk_slices_cover_each_text_exactly_once():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh"])
    chunks = list(iter_chunk_slices(texts, 8))
    assert len(chunks) > 1
    assert np.concatenate([np.arange(6)[chunk] for chunk in chunks]).tolist() == list(
        range(6)
    )
    assert not list(iter_chunk_slices(texts[:0]))


def test_sorts_hashes_differing_only_in_low_bits():
    order, is_new = sort_hashes(np.array([2**63, 3, 1, 3, 2], np.uint64))
    assert (order.tolist(), is_new.tolist()) == (
        [2, 4, 1, 3, 0],
        [True, True, True, False, True],
    )
