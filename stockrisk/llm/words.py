"""Vectorised tokenisation of text batches into flat arrays of word hashes."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# Word arrays use about 30 times as much memory as the source text, so keep slices small.
WORD_SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

# Translation tables that map word bytes to 1 and separators to 0.
_NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data`` and identified by 64-bit ``hashes``.

    Text ``i`` contains the words in the slice ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    def vocabulary(self) -> "Vocabulary":
        """Dictionary-encode the words so that each distinct word is processed only once."""
        encoded = pa.array(self.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        word_indices = np.empty(len(encoded.dictionary), dtype=np.int64)
        word_indices[codes] = np.arange(len(codes))
        widths = self.lengths[word_indices] + 1
        vocab_bytes = np.frombuffer(self.data, np.uint8)[
            expand_ranges(self.starts[word_indices], widths)
        ]
        vocab_bytes[lengths_to_offsets(widths)[1:] - 1] = _SPACE
        return Vocabulary(
            codes, encoded.dictionary.to_numpy(), " " + vocab_bytes.tobytes().decode()
        )


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words. ``codes`` maps occurrences to entries; ``listing`` holds the space-delimited entries."""

    codes: np.ndarray
    hashes: np.ndarray
    listing: str

    def __len__(self) -> int:
        return len(self.hashes)

    def spellings(self) -> list[str]:
        return self.listing.split(" ")[1:-1]

    def character_ngrams(
        self, sizes: Sequence[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (entry indices, n-gram hashes) for each size. Only a hash's high bits are well mixed.

        The spaces around a word count as characters, so prefixes and suffixes get distinct n-grams.
        """
        code_points = np.frombuffer(self.listing.encode("utf-32-le"), "<u4")
        in_word = code_points != _SPACE
        entry_indices = np.cumsum(~in_word) - 1
        hashes = code_points * GOLDEN_RATIO_64
        is_valid = np.ones(len(code_points), dtype=bool)
        if 1 in sizes:
            yield entry_indices[in_word], hashes[in_word]
        for size in range(2, max(sizes) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO_64
            is_valid = (
                is_valid[:-1] if size == 2 else is_valid[:-1] & in_word[size - 2 : -1]
            )
            if size in sizes:
                yield entry_indices[: len(is_valid)][is_valid], hashes[is_valid]


def split_words(texts: pa.Array, word_byte_table: bytes = _NOT_WHITE_SPACE) -> Words:
    """Split texts into maximal runs of bytes flagged in ``word_byte_table``, by default on ASCII whitespace."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b""])
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return Words(
        data,
        starts,
        lengths,
        _hash_ranges(data, starts, lengths),
        starts.searchsorted(text_starts),
    )


def split_normalised_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    """Lowercase and split texts, also treating non-ASCII punctuation, symbols and spaces as separators."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalised, word_byte_table)


def hash_pattern(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at ``offsets`` from each start position where all offsets are in bounds."""
    n_starts = max(len(hashes) - max(offsets), 0)
    combined = np.zeros(n_starts, dtype=np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + n_starts]
        combined *= GOLDEN_RATIO_64
    return mix64(combined)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks. Most words fit in the first chunk."""
    windows = sliding_uint64(data)
    hashes = mix64(
        (windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        - lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_word_ids = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_ids] - 1) // 8
    word_ids = np.repeat(long_word_ids, n_tail_chunks)
    offsets = 8 * expand_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    chunks = (
        windows[starts[word_ids] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    tails = np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    hashes[long_word_ids] = mix64(hashes[long_word_ids] + tails)
    return hashes
