"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A state is the sequence of pending bytes: those read but not yet emitted. Whatever input follows,
the final encoding has a token boundary at a position where the remaining pending bytes are a
prefix of some token, and the tokens up to a boundary are the encoding of the bytes before it.
Tokens shared by all such candidate boundaries are therefore final. The output delay depends only
on the merges.

A transition stores the last token of the bytes read so far and the number of bytes that become
final. The tokens to emit are recovered by backtracking through those last tokens.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from trainyard.llm.memo import TOKEN_ID_DTYPE, Sequences
from trainyard.llm.texts import HASH_MULTIPLIERS, counts_to_offsets, mix_hashes

# The cache key packs a state and the next byte into two uint64s; the last byte holds the length.
_TRANSITION_DTYPE = np.dtype(
    [("low", "u8"), ("high", "u8"), ("token", "u4"), ("settled", "u4")]
)
_KEY_BYTES = 15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_MAX_VECTORIZED_LENGTH = 256


def apply_bpe_merges(ranks: dict[bytes, int], data: bytes) -> list[bytes]:
    """Apply BPE merges to a short byte string, lowest rank first and leftmost on ties."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while merges := [
        (ranks[merged], i, merged)
        for i, merged in enumerate(map(bytes.__add__, parts, parts[1:]))
        if merged in ranks
    ]:
        _, i, merged = min(merges)
        parts[i : i + 2] = [merged]
    return parts


class Transducer:
    """BPE encoder that maps pieces of text, given as bytes, to token ids.

    Transitions are computed on first use and stored in a fixed-size, direct-mapped cache that
    evicts on collision, so the caches use at most ``max_bytes`` in total.
    """

    def __init__(self, ranks: dict[bytes, int], max_bytes: int):
        self._ranks = ranks
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._table = np.zeros(
            max(max_bytes * 7 // 8 // _TRANSITION_DTYPE.itemsize, 1), _TRANSITION_DTYPE
        )
        self._pairs = array("q", [-1]) * (max_bytes // 8 // 8 | 1)

    def stream(self, piece: Iterable[int]) -> Iterator[int]:
        """Yield the token ids of a piece of any length, as soon as no later byte can change them."""
        pending, lengths = b"", []
        for byte in piece:
            pending += bytes([byte])
            token_id, num_final_bytes = self._determinise(pending, lengths)
            lengths.append(int(self._lengths[token_id]))
            yield from self._tokens(pending, lengths, num_final_bytes)
            pending = pending[num_final_bytes:]
            lengths = lengths[num_final_bytes:]
        yield from self._tokens(pending, lengths, len(pending))

    def encode(self, pieces: Sequence[bytes]) -> Sequences:
        """Encode a batch of non-empty pieces. A piece in the vocabulary maps directly to its id."""
        offsets = counts_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        sizes = np.diff(offsets)
        buffer = _TokenBuffer(b"".join(pieces))
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int64)
        buffer.put(offsets[1:][vocab_ids >= 0], vocab_ids[vocab_ids >= 0])
        for long_index in np.flatnonzero(
            (vocab_ids < 0) & (sizes > _MAX_VECTORIZED_LENGTH)
        ):
            ids = np.fromiter(self.stream(pieces[long_index]), TOKEN_ID_DTYPE)
            buffer.put(offsets[long_index] + np.cumsum(self._lengths[ids]), ids)
        short_indices = np.flatnonzero(
            (vocab_ids < 0) & (sizes <= _MAX_VECTORIZED_LENGTH)
        )
        self._read_in_step(buffer, offsets[short_indices], offsets[short_indices + 1])
        ends = np.flatnonzero(buffer.is_written)
        return np.searchsorted(ends, offsets), buffer.tokens[ends]

    def _read_in_step(
        self, buffer: _TokenBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Advance all pieces in lockstep, one byte per vectorised iteration."""
        write_pos = read_pos = starts
        while len(ends):
            read_pos = read_pos + 1
            transitions = self._transitions(buffer, write_pos, read_pos)
            buffer.tokens[read_pos - 1] = transitions["token"]
            buffer.lengths[read_pos - 1] = self._lengths[transitions["token"]]
            is_active = read_pos < ends
            final_pos = np.where(is_active, write_pos + transitions["settled"], ends)
            buffer.write(write_pos, final_pos)
            write_pos = final_pos[is_active]
            read_pos = read_pos[is_active]
            ends = ends[is_active]

    def _transitions(
        self, buffer: _TokenBuffer, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each range's transition on its last byte, with the preceding bytes as the state."""
        sizes = stops - starts
        low = buffer.octets[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        high = buffer.octets[starts + 8] & _BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        high |= np.minimum(sizes, _KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
        slots = (
            mix_hashes(low * HASH_MULTIPLIERS[0] + high) % np.uint64(len(self._table))
        ).astype(int)
        transitions = self._table.take(slots)

        misses = np.flatnonzero(
            (transitions["low"] != low) | (transitions["high"] != high)
        )
        computed = {}
        results = []
        lengths = buffer.lengths.data
        for start, stop in zip(starts[misses].tolist(), stops[misses].tolist()):
            if (pending := buffer.data[start:stop]) not in computed:
                computed[pending] = self._determinise(pending, lengths[start:stop])
            results += computed[pending]
        transitions["low"], transitions["high"] = low, high
        transitions["token"][misses], transitions["settled"][misses] = (
            results[::2],
            results[1::2],
        )
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        self._table[slots[cacheable]] = transitions[cacheable]
        return transitions

    def _determinise(self, pending: bytes, lengths: Sequence[int]) -> tuple[int, int]:
        """Compute the transition into ``pending`` as (last token id, number of final bytes).

        ``lengths`` holds the length of the last token at each earlier byte.
        """
        token_id = None
        size = len(pending)
        boundaries = set()
        for start in range(size):
            suffix = pending[start:]
            if suffix in self._beginnings:
                boundaries.add(start)
            if token_id is None and suffix in self._ranks:
                prev_token = (
                    pending[start - lengths[start - 1] : start] if start else b""
                )
                if self._may_follow(prev_token, suffix):
                    token_id, token_start = self._ranks[suffix], start
        if not boundaries:
            return token_id, size
        boundaries.add(token_start)
        while len(boundaries) > 1:
            rightmost = max(boundaries)
            boundaries.remove(rightmost)
            boundaries.add(rightmost - lengths[rightmost - 1])
        return token_id, boundaries.pop()

    def _may_follow(self, prev_token: bytes, token: bytes) -> bool:
        """Return whether ``token`` can follow ``prev_token`` in a valid encoding.

        A token sequence is valid if and only if the merges reproduce every adjacent pair. Each
        cache slot holds a pair id, followed by one bit for the result.
        """
        pair_id = (self._ranks[prev_token] + 1 if prev_token else 0) * len(
            self._lengths
        ) + self._ranks[token]
        slot = pair_id % len(self._pairs)
        if self._pairs[slot] >> 1 != pair_id:
            self._pairs[slot] = pair_id << 1 | (
                apply_bpe_merges(self._ranks, prev_token + token)[-1] == token
            )
        return bool(self._pairs[slot] & 1)

    def _tokens(self, pending: bytes, lengths: Sequence[int], end: int) -> list[int]:
        ids = []
        while end:
            ids.append(self._ranks[pending[end - lengths[end - 1] : end]])
            end -= lengths[end - 1]
        return ids[::-1]


class _TokenBuffer:
    """Concatenated pieces, with the token ending at each byte and whether that token is final."""

    def __init__(self, data: bytes):
        self.data = data
        self.octets = np.ndarray(len(data) + 8, "<u8", data + bytes(16), strides=1)
        self.tokens = np.zeros(len(data), TOKEN_ID_DTYPE)
        self.lengths = np.zeros(len(data), np.int32)
        self.is_written = np.zeros(len(data), bool)

    def put(self, ends: np.ndarray, tokens: np.ndarray) -> None:
        self.tokens[ends - 1], self.is_written[ends - 1] = tokens, True

    def write(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Mark the tokens in each range as final by backtracking from its end."""
        while (is_active := starts < ends).any():
            starts, ends = starts[is_active], ends[is_active]
            self.is_written[ends - 1] = True
            ends = ends - self.lengths[ends - 1]
