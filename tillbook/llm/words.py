"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    unpack_string_array,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, with per-text offsets into the list of words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.lengths)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first ``stem_bytes`` bytes of each word."""
        return span_hashes(self.data, self.starts, np.minimum(self.lengths, stem_bytes))


def split_words(texts: pa.Array, separators: str) -> WordSpans:
    """Split texts into non-empty words on any of the ASCII ``separators``."""
    data, offsets = unpack_string_array(texts)
    word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table) + b"\0", bool)
    prev_in_word = np.concatenate([[False], in_word[:-1]])
    continues_word = in_word & prev_in_word
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(prev_in_word & ~continues_word)
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def gram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, shifts: Sequence[int]
) -> np.ndarray:
    """Hash the n-gram at relative positions ``shifts`` from each word, zero-padding past the end of each text."""
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(word_hashes)
    )
    padded = np.append(word_hashes, np.zeros(max(shifts), np.uint64))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in shifts:
        hashes += (padded[shift : shift + len(word_hashes)] + np.uint64(shift)) * (
            shift < remaining_words
        )
        hashes *= _HASH_MULTIPLIER
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte span in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64_mix(
            chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes
