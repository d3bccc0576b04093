"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civiclean.llm.batches import Words, sizes_to_offsets

ID_TYPE = np.dtype("<u4")
# Limits for the per-process token id cache: number of words and bytes per word. It typically uses about 100 MB.
REMEMBERED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 512


def _split_trailing_punctuation(words: Words) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split off a trailing full stop or comma after a letter (a-z), so the word is looked up without it."""
    _, offsets, data = words.strings().buffers()
    offsets = np.frombuffer(offsets, np.int64)
    byte_values = np.frombuffer(data, np.uint8)
    last_byte = byte_values.take(offsets[1:] - 1)
    split_idx = np.flatnonzero(
        ((last_byte == ord(".")) | (last_byte == ord(","))) & (np.diff(offsets) > 1)
    )
    prev_byte = byte_values.take(offsets[split_idx + 1] - 2)
    split_idx = split_idx[(prev_byte >= ord("a")) & (prev_byte <= ord("z"))]
    offsets = np.insert(offsets, split_idx + 1, offsets[split_idx + 1] - 1)
    split_words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return split_words, words.bounds + np.searchsorted(split_idx, words.bounds)


def end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        raise ValueError(
            "only a vocabulary that marks the ends of words can be applied word by word"
        )
    return np.array(
        [
            tokenizer.id_to_token(token).endswith(suffix)
            for token in range(tokenizer.get_vocab_size())
        ]
    )


def _encode_words(
    tokenizer: Tokenizer, ends: np.ndarray, words: list[str]
) -> list[bytes]:
    """Encode each word. For speed, an all-alphabetic batch is encoded as one text and split at end-of-word tokens."""
    offsets = ()
    if all(map(str.isalpha, words)):
        ids = np.array(
            tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )
        offsets = np.append(0, np.flatnonzero(ends[ids]) + 1)
    if len(offsets) != len(words) + 1:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids, offsets = np.array(encoding.ids, ID_TYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
    encoded = ids.tobytes()
    return [
        encoded[start:stop]
        for start, stop in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]


def encode_by_word(
    tokenizer: Tokenizer, ends: np.ndarray, known: dict[str, bytes], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word, returning the token ids and per-text offsets.

    The tokenizer must split on spaces and punctuation and use an end-of-word suffix (see ``end_of_word_mask``).
    Each distinct word is encoded once and cached in ``known``, which is several times faster on natural text.
    """
    words, text_offsets = _split_trailing_punctuation(Words(texts))
    dict_array = words.dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    encoded = np.fromiter(map(known.get, distinct), object, len(distinct))
    misses = np.flatnonzero(np.equal(encoded, None))
    is_alpha = np.fromiter(map(str.isalpha, distinct[misses]), bool, len(misses))
    for group in (misses[is_alpha], misses[~is_alpha]):
        for start in range(0, len(group), _WORDS_PER_CALL):
            batch = group[start : start + _WORDS_PER_CALL]
            encoded[batch] = np.fromiter(
                _encode_words(tokenizer, ends, distinct[batch].tolist()),
                object,
                len(batch),
            )
    # Frequent words appear early, so nothing is evicted once the cache is full.
    cacheable = misses[
        pc.binary_length(dict_array.dictionary).to_numpy()[misses]
        <= MAX_CACHED_WORD_LENGTH
    ]
    to_cache = cacheable[: REMEMBERED_WORDS - len(known)]
    known.update(zip(distinct[to_cache], encoded[to_cache]))

    _, byte_offsets, ids = (
        pa.array(encoded, pa.large_binary()).take(dict_array.indices).buffers()
    )
    text_offsets = (
        np.frombuffer(byte_offsets, np.int64)[text_offsets] // ID_TYPE.itemsize
    )
    return np.frombuffer(ids, ID_TYPE, text_offsets[-1]), text_offsets


def encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text in one call, returning the token ids and per-text offsets. Works with any tokenizer."""
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), sizes_to_offsets([len(text_ids) for text_ids in ids])
