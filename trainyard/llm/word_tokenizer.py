"""Encode texts with a Hugging Face ``tokenizers`` file, caching the ids of each distinct word."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trainyard.llm.memo import TOKEN_ID_DTYPE, Sequences, WordTokenCache
from trainyard.llm.texts import ASCII_WHITESPACE, split_at_offsets, to_offsets_and_bytes

_PUNCTUATION = ".,!?;:"
_IS_WORD_DELIMITER = np.isin(
    np.arange(256), list((ASCII_WHITESPACE + _PUNCTUATION).encode())
)
_PROBE_TEXT = "One  word,\tand\nmore " + "".join(
    f"One{mark}two{mark}{mark} " for mark in _PUNCTUATION
)
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class WordTokenizer:
    """Word-by-word encoder for tokenizers that drop whitespace and split before punctuation.

    No special tokens are added, except that ``end_id``, if given, is appended to every text. The
    tokenizer is broadcast, so executors do not need access to the file. Each worker caches up to
    ``cache_bytes`` of words across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int | None = None,
        cache_bytes: int = 64 << 20,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        encoder = _LatinWordEncoder(definition)
        per_word_ids = encoder.encode(_words(pa.array([_PROBE_TEXT]))[1].to_pylist())[1]
        if per_word_ids.tolist() != encoder.whole(_PROBE_TEXT):
            raise ValueError(
                f"the tokenizer in {path} does not cut at white space and punctuation"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id
        self._cache_bytes = cache_bytes

    def __call__(self, texts: pa.Array) -> Sequences:
        """Encode a batch of non-null texts as token ids."""
        state = self._shared.value
        if "memo" not in state:
            state.update(
                memo=WordTokenCache(self._cache_bytes),
                model=_LatinWordEncoder(state["definition"]),
            )
        word_offsets, words = _words(texts)
        token_offsets, ids = state["memo"].ids(words, state["model"].encode)
        offsets = token_offsets[word_offsets]
        if self._end_id is None:
            return offsets, ids
        return offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], self._end_id
        )


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts before whitespace, and before punctuation that follows an ASCII letter."""
    offsets, data = to_offsets_and_bytes(texts)
    ends = np.flatnonzero(_IS_WORD_DELIMITER[data[1:]])
    follows_letter = (data[ends] | 0x20) - np.uint8(ord("a")) < 26
    word_offsets, words = split_at_offsets(
        offsets, data, ends[follows_letter | (data[ends + 1] <= ord(" "))] + 1
    )
    return word_offsets, pc.ascii_ltrim_whitespace(words)


class _LatinWordEncoder:
    """Encoder that passes Latin-letter words directly to the tokenizer's model, for a 3x speedup.

    Each letter's normalised form is precomputed with the tokenizer's normalizer and pre-tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._spelling = {}
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer
            and pre_tokenizer
            and not any(token.content.isalpha() for token in added_tokens)
        ):
            for letter in _LATIN_LETTERS:
                normalized_probe = normalizer.normalize_str(f"a{letter}a")
                (piece, _), *extra_pieces = pre_tokenizer.pre_tokenize_str(
                    normalized_probe
                )
                if not extra_pieces and piece[0] == piece[-1] == "a":
                    self._spelling[ord(letter)] = piece[1:-1]
        self._is_plain = frozenset(map(chr, self._spelling)).issuperset

    def whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, words: list[str]) -> Sequences:
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if self._is_plain(word):
                ids += [token.id for token in tokenize(word.translate(self._spelling))]
            else:
                ids += self.whole(word)
            offsets.append(len(ids))
        return np.array(offsets), np.array(ids, TOKEN_ID_DTYPE)
