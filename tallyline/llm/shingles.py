"""Shingle sets, similarity sketches and exact intersection sizes for a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyline.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_boundaries,
)
from tallyline.llm.hashing import GOLDEN_GAMMA, mix64
from tallyline.llm.words import tokenize_whitespace, hash_words

_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# Number of low bits of a sketch value that store the hash. The high bits store the round index.
_HASH_BITS = 48
_CELLS_PER_PRODUCT = 2**22


class ShingleSets:
    """The distinct ``width``-word shingles of each text in a batch.

    A shorter text with at least one word yields a single shingle. Within the batch, shingle ids are
    derived from the words rather than a hash, so set sizes and intersections are exact.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = tokenize_whitespace(texts)
        self._distinct = words.distinct
        self._width = width
        pad_id = len(words.distinct)
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(
            np.where(lengths > 0, np.maximum(lengths, width), 0)
        )
        self._words = np.full(padded_offsets[-1], pad_id, np.int64)
        self._words[concat_ranges(padded_offsets[:-1], lengths)] = words.ids
        counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
        starts = concat_ranges(padded_offsets[:-1], counts)

        keys = np.zeros(len(starts), np.int64)
        key_bound = 1
        for i in range(width):
            if key_bound * (pad_id + 1) >= 2**63:
                keys, key_bound = pd.factorize(keys)[0], len(keys)
            keys = keys * (pad_id + 1) + self._words[i:][starts]
            key_bound = key_bound * (pad_id + 1)
        shingle_ids, unique_keys = pd.factorize(keys)
        self._example = np.empty(len(unique_keys), np.int64)
        self._example[shingle_ids] = starts

        pairs = np.sort(
            offsets_to_row_indices(lengths_to_offsets(counts)) << 32 | shingle_ids
        )
        pairs = pairs[find_run_boundaries(pairs)[:-1]]
        self._owners = pairs >> 32
        self._numbers = pairs & (2**32 - 1)
        self._offsets = np.searchsorted(self._owners, np.arange(len(texts) + 1))
        self.sizes = np.diff(self._offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of every shingle in every set. Hashes are stable across batches."""
        word_hashes = np.append(hash_words(self._distinct), np.uint64(0))[self._words]
        hashes = np.zeros(len(self._example), np.uint64)
        for i in range(self._width):
            hashes *= np.uint64(GOLDEN_GAMMA)
            hashes += word_hashes[i:][self._example]
        return mix64(hashes)[self._numbers]

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return one sketch of ``num_bins`` values per set.

        Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.
        Each round hashes every shingle to one bin, which keeps the minimum hash from the earliest
        round. After ``num_bins`` random rounds, each further round assigns all shingles to one
        fixed bin, so that no bin stays empty. A set is skipped once all its bins are filled
        (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
        """
        sketches = np.full((len(self.sizes), num_bins), _EMPTY_SENTINEL)
        hashes = self.hashes()
        rows = self._owners
        incomplete = self.sizes > 0
        for round_idx in range(2 * num_bins):
            if len(hashes) == 0:
                break
            rehashed = mix64(hashes, round_idx + 1)
            bin_ids = (
                (rehashed >> np.uint64(_HASH_BITS)).astype(np.int64) * num_bins
            ) >> (64 - _HASH_BITS)
            values = rehashed & np.uint64(2**_HASH_BITS - 1) | np.uint64(
                round_idx << _HASH_BITS
            )
            cells = rows * num_bins + (
                bin_ids if round_idx < num_bins else round_idx - num_bins
            )
            np.minimum.at(sketches.reshape(-1), cells, values)
            incomplete[incomplete] = (sketches[incomplete] == _EMPTY_SENTINEL).any(
                axis=1
            )
            active_mask = incomplete[rows]
            hashes = hashes[active_mask]
            rows = rows[active_mask]
        return sketches

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the ``left`` and ``right`` sets.

        Both arguments are ascending row indices within one short range of the batch. Comparing a
        set with itself counts only the shingles that also occur in another set in that range.
        """
        first_row = min(left[0], right[0])
        end_row = max(left[-1], right[-1]) + 1
        members = slice(self._offsets[first_row], self._offsets[end_row])
        pairs = np.sort(
            self._numbers[members] << 32 | (self._owners[members] - first_row)
        )
        boundaries = find_run_boundaries(pairs >> 32)
        doc_freqs = np.diff(boundaries)
        starts = boundaries[:-1][doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]

        overlaps = np.zeros((len(left), len(right)), np.int64)
        chunk_size = max(_CELLS_PER_PRODUCT // (end_row - first_row), 1)
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(starts), chunk_size)
        ):
            rows = pairs[concat_ranges(starts[chunk], doc_freqs[chunk])] & (2**32 - 1)
            incidence = np.zeros((end_row - first_row, len(starts[chunk])), np.float32)
            incidence[
                rows, offsets_to_row_indices(lengths_to_offsets(doc_freqs[chunk]))
            ] = 1
            overlaps += (
                incidence[left - first_row] @ incidence[right - first_row].T
            ).astype(np.int64)
        return overlaps


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal LSH bands and hash each band to a key."""
    bands = sketches.reshape(len(sketches), num_bands, sketches.shape[1] // num_bands)
    keys = mix64(np.arange(num_bands))
    for row in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
