"""A memory-bounded cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trainyard.llm.texts import from_offsets_and_bytes, to_offsets_and_bytes

# Little-endian uint32, the token id format that training jobs memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

# (offsets, ids): the start of each sequence plus the final end offset, and the flattened token ids.
Sequences = tuple[np.ndarray, np.ndarray]


def sequences_to_binary(sequences: Sequences) -> pa.Array:
    """Serialize the token ids of each sequence as one binary value."""
    offsets, ids = sequences
    return from_offsets_and_bytes(
        pa.large_binary(),
        offsets * TOKEN_ID_DTYPE.itemsize,
        ids.astype(TOKEN_ID_DTYPE, copy=False),
    )


class WordTokenCache:
    """Caches token ids by word in Arrow arrays, which use a fifth of the memory of a dict.

    When a call would grow the cache beyond ``max_bytes``, only that call's cache hits are retained.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    @property
    def nbytes(self) -> int:
        """The size of the cache in bytes."""
        return self._known.nbytes

    def ids(
        self, words: pa.Array, encode: Callable[[list[str]], Sequences]
    ) -> Sequences:
        """Return the token ids of each word, passing only distinct cache misses to ``encode``."""
        dict_array = words.cast(pa.large_string()).dictionary_encode()
        hit_indices = pc.index_in(self._known["word"], value_set=dict_array.dictionary)
        hits = self._known.filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_words = dict_array.dictionary.take(miss_indices)
        new_entries = pa.table(
            {
                "word": new_words,
                "ids": sequences_to_binary(encode(new_words.to_pylist())),
            }
        )
        within_limit = self.nbytes + new_entries.nbytes <= self._max_bytes
        self._known = (
            pa.concat_tables([self._known, new_entries]) if within_limit else hits
        )

        row_indices = np.empty(len(dict_array.dictionary), np.int32)
        row_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(row_indices)
        )
        ids_by_word = pa.concat_tables([hits, new_entries])["ids"].combine_chunks()
        offsets, data = to_offsets_and_bytes(
            ids_by_word.take(row_indices[dict_array.indices.to_numpy()])
        )
        return offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)
