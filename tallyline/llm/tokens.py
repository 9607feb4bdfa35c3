"""Token ids of whole texts, from a file of the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyline.llm.batches import (
    to_binary_array,
    unpack_strings,
    to_list_array,
    lengths_to_offsets,
    unpack_lists,
)

END_ID = 2
MAX_REMEMBERED_BYTES = 16 * 2**20
# Each call looks through all remembered chunks once, so it should not be given too little text.
BYTES_PER_CALL = 3 * 2**20
CHUNKS_PER_LINE = 64

# The first bytes of the UTF-8 characters that are never white space.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# A word of one token that is put between chunks, to encode many as one line.
_SEPARATOR = " ~"

# A text that tells tokenizers which look across chunk borders from those which do not.
_PROBE_TEXT = "It's  one,two. New York is a\n\nplace \u00a0 of the É,\tand e\u0301... 'll 12 x \nend.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, then ``end_id``.

    Byte-level tokenizers never merge across the start of a word, and most words of a corpus are
    repeats. So texts are cut into chunks at such borders, and the tokenizer sees each distinct
    chunk once. Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.chunked_array([], pa.large_binary())
        self._known_ids = pa.chunked_array([], pa.list_(pa.int32()))
        self._separator = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        # An added token is split off first, so the blanks ahead of it stay together.
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word = _STARTS_WORD.copy()
        self._starts_word[[token.content.encode()[0] for token in added]] = False
        is_byte_level = "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
        self._by_chunks = is_byte_level and len(self._separator) == 1
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_chunks &= (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == whole
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, one text after the other, and the offsets of each."""
        data, text_edges = unpack_strings(texts)
        edges = self._chunk_edges(data, text_edges)
        chunks = to_binary_array(data, edges).dictionary_encode()
        tokens, offsets = unpack_lists(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        ends = offsets[np.searchsorted(edges, text_edges)]
        return np.insert(tokens, ends[1:], self._end_id), ends + np.arange(len(ends))

    def _chunk_edges(self, data: np.ndarray, text_edges: np.ndarray) -> np.ndarray:
        """Cut between texts, ahead of the blank before a word, and between a word and a stop."""
        cuts = np.zeros(len(data) + 1, bool)
        if self._by_chunks:
            blanks = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            cuts[blanks] = self._starts_word[data[blanks + 1]]
            # The last blank of a text is not followed by the next text's first word.
            cuts[text_edges - 1] = False
            stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
            cuts[stops + 1] = _IS_LETTER[data[stops]]
        cuts[text_edges] = True
        return np.flatnonzero(cuts)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """The list of ids of each distinct chunk."""
        matches = pc.index_in(self._known, value_set=chunks)
        remembered = self._known_ids.filter(matches.is_valid())
        entries = np.full(len(chunks), -1)
        entries[matches.drop_null().to_numpy()] = np.arange(len(remembered))
        unseen = np.flatnonzero(entries < 0)
        entries[unseen] = np.arange(len(remembered), len(chunks))
        new = chunks.take(unseen)
        new_ids = self._tokenize(new.cast(pa.string()))
        if self._by_chunks and len(new) and self._known.nbytes < MAX_REMEMBERED_BYTES:
            self._known = _append_chunk(self._known, new)
            self._known_ids = _append_chunk(self._known_ids, new_ids)
        return pa.concat_arrays([*remembered.chunks, new_ids]).take(entries)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        """Most of a short input's cost is fixed, so chunks that start with a space go in lines."""
        suits = pc.and_not(
            pc.starts_with(chunks, " "), pc.match_substring(chunks, _SEPARATOR[1:])
        )
        suits = suits.to_numpy(zero_copy_only=False) & self._by_chunks
        if not suits.any():
            return self._one_by_one(chunks)
        separated = pc.binary_join_element_wise(chunks.filter(suits), _SEPARATOR, "")
        data, offsets = unpack_strings(separated)
        lines = to_binary_array(
            data, np.append(offsets[:-1:CHUNKS_PER_LINE], len(data))
        )
        ids = unpack_lists(self._one_by_one(lines.cast(pa.string())))[0]
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(separated):
            return self._one_by_one(chunks)
        in_lines = to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
        both = pa.concat_arrays([in_lines, self._one_by_one(chunks.filter(~suits))])
        return both.take(
            np.where(suits, np.cumsum(suits), len(ends) + np.cumsum(~suits)) - 1
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        # A task has one core. The tokenizer would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        lists = [
            encoding.ids
            for low in range(0, len(texts), CHUNKS_PER_LINE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(low, CHUNKS_PER_LINE).to_pylist(), add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return to_list_array(
            np.fromiter(chain.from_iterable(lists), np.int32, offsets[-1]), offsets
        )


def _append_chunk(values: pa.ChunkedArray, more: pa.Array) -> pa.ChunkedArray:
    """Append without copying more than a short last piece."""
    pieces = [*values.chunks, more]
    if len(pieces) > 1 and len(pieces[-2]) < 2**16:
        pieces[-2:] = [pa.concat_arrays(pieces[-2:])]
    return pa.chunked_array(pieces)
