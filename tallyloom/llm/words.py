"""Vectorised word splitting and a per-word cache of token ids."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import list_array, lengths_to_offsets, get_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text offsets. Null texts yield no words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    return (
        parts.flatten().filter(is_word),
        lengths_to_offsets(np.asarray(is_word))[get_offsets(parts)],
    )


class WordTokenCache:
    """Cache of token ids by word, so that a worker runs an expensive encoder about once per distinct word.

    When the cache exceeds ``capacity`` bytes, it evicts all words outside the current batch. Capacity affects only
    performance, never results.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], capacity: int):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given the flattened ``words`` and per-text ``offsets``."""
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(token_ids.flatten(), get_offsets(token_ids)[offsets])

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Keep the hash table small: build it from the requested words and probe it with the larger cache.
        request_indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = pc.indices_nonzero(request_indices.is_valid())
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices.take(hit_indices).to_numpy()] = (
            hit_indices.to_numpy()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_words = distinct_words.take(miss_indices)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._words, self._ids = distinct_words, token_ids
        return token_ids
