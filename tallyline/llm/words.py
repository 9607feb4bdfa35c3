"""Dictionary-encoded tokenization of text batches, so each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyline.llm.batches import (
    to_binary_array,
    unpack_strings,
    lengths_to_offsets,
    concat_ranges,
)
from tallyline.llm.hashing import GOLDEN_GAMMA, mix64

# Maps ASCII non-letters to spaces and ASCII uppercase letters to lowercase.
_ASCII_LETTER_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()
# Combining marks belong to a word only after a letter.
_NON_LETTER_PATTERN = r"(?:^\pM|[^\pL\pM])[^\pL]*"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``distinct[ids[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    return _dictionary_encode(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of consecutive letters in any script."""
    data, offsets = unpack_strings(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_ASCII_LETTER_TABLE), np.uint8)
    coarse_tokens = _dictionary_encode(
        pc.ascii_split_whitespace(to_binary_array(cleaned, offsets).cast(pa.string()))
    )
    # The Unicode regex split is slow, so run it only once per distinct coarse token.
    fine_tokens = _dictionary_encode(
        pc.split_pattern_regex(
            pc.utf8_lower(coarse_tokens.distinct), _NON_LETTER_PATTERN
        )
    )
    counts = np.diff(fine_tokens.offsets)[coarse_tokens.ids]
    ids = fine_tokens.ids[concat_ranges(fine_tokens.offsets[coarse_tokens.ids], counts)]
    return TokenizedTexts(
        fine_tokens.distinct, ids, lengths_to_offsets(counts)[coarse_tokens.offsets]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class WordCodePoints:
    """Words as code points, each padded with a space on both sides to mark its boundaries."""

    def __init__(self, words: pa.Array):
        padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
        self._points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self._lengths = pc.utf8_length(words).to_numpy() + 2
        self._starts = lengths_to_offsets(self._lengths)[:-1]

    def ngrams(
        self, order: int, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' hashed n-grams of ``order`` characters and per-word counts."""
        counts = np.maximum(self._lengths[selection] - order + 1, 0)
        starts = concat_ranges(self._starts[selection], counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(order):
            hashes *= np.uint64(GOLDEN_GAMMA)
            hashes += self._points[offset:][starts]
        return mix64(hashes, order), counts


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode lists of tokens, dropping empty strings."""
    tokens = token_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[offsets],
    )
