import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclean.llm.batches import Words, hash_char_ngrams, iter_chunk_slices
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab \n\x00é😀", max_size=40), min_size=1, max_size=8)


def is_one_to_one(values, hashes) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_hash_one_to_one(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == sum(expected, [])
    assert is_one_to_one(sum(expected, []), words.hashes().tolist())


@settings(deadline=None)
@given(TEXTS, st.integers(2, 5))
def test_char_ngrams_do_not_cross_word_boundaries(texts, size):
    padded_words = [
        [f" {word} " for word in text.replace("\x00", " ").split()] for text in texts
    ]
    expected = [
        [word[i : i + size] for word in words for i in range(len(word) - size + 1)]
        for words in padded_words
    ]
    ((hashes, offsets),) = hash_char_ngrams(
        pa.array(texts), [size], 32, lambda code_points: code_points > 32
    )
    assert np.diff(offsets).tolist() == [len(ngrams) for ngrams in expected]
    assert is_one_to_one(sum(expected, []), hashes.tolist())


def test_chunks_cover_every_row_once():
    texts = pa.array(["a" * size for size in (5000, 0, 0, 300, 9000, 1, 2)])
    slices = list(iter_chunk_slices(texts, size=1000))
    assert len(slices) > 2
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
