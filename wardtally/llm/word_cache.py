"""Encode each distinct word once and assemble text encodings from the cached results with array operations.

Byte-level tokenizers never merge a word with the space or punctuation after it, so a text's token IDs are the
concatenation of its words' token IDs.
"""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    get_utf8_buffers,
)

WORD_ENDS = frozenset(".,;:!?)#$%&*")

_SLOT_MASK = np.uint64((1 << 32) - 1)

# The flattened token IDs of a batch of texts, and the token count per text.
Encoded = tuple[np.ndarray, np.ndarray]


def flatten_id_lists(id_lists: Sequence[Sequence[int]]) -> Encoded:
    """Flatten lists of IDs into an array of values and an array of list lengths."""
    return np.fromiter(chain.from_iterable(id_lists), np.int32), np.fromiter(
        map(len, id_lists), np.int64
    )


class WordCache:
    """An array-backed cache of `encode_words` results, limited to about `capacity` bytes of words and token IDs."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Encoded],
        word_ends: frozenset = WORD_ENDS,
        capacity: int = 32 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._ends_word = bytes(chr(code) in word_ends for code in range(256))
        # Words get slots in insertion order. The sorted index packs the upper 32 bits of each hash above the slot.
        self._words = _ListBuffer(np.uint8)
        self._ids = _ListBuffer(np.int32)
        self._index = np.zeros(1, np.uint64)

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the flattened token IDs and the token count per text."""
        words, text_offsets = self._cut_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids, lengths = self._ids.take(
            self._slots_of(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]
        )
        return ids, np.diff(lengths_to_offsets(lengths)[text_offsets])

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return words with their leading space, and each text's word offsets. Whitespace runs keep their context."""
        data, offsets = get_utf8_buffers(texts)
        is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_letter[2:])
        is_boundary[1:-1] |= is_letter[:-1] & np.frombuffer(
            data[1:].tobytes().translate(self._ends_word), bool
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the slots of distinct words, inserting cache misses. Hash lookups are verified by comparing words."""
        self._make_room()
        data, offsets = get_utf8_buffers(words)
        sizes = np.diff(offsets)
        hashes = hash_spans(np.pad(data, (0, 8)), offsets[:-1], sizes) & ~_SLOT_MASK
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.uint32)
        positions = np.searchsorted(self._index, hashes[order] | _SLOT_MASK)
        slots[order] = self._index[positions - 1] & _SLOT_MASK
        cached, cached_sizes = self._words.take(slots)
        is_miss = pc.not_equal(
            _to_string_array(cached, lengths_to_offsets(cached_sizes)), words
        ).to_numpy(zero_copy_only=False)[order]

        misses = order[is_miss]
        slots[misses] = self._words.count + np.arange(len(misses))
        self._ids.extend(
            *self._encode_words(
                words.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
        )
        self._words.extend(
            data[concat_ranges(offsets[misses], sizes[misses])], sizes[misses]
        )
        self._index = np.insert(
            self._index, positions[is_miss], hashes[misses] | slots[misses]
        )
        return slots

    def _make_room(self) -> None:
        """Evict the newest entries until within capacity, since frequent words tend to be cached early."""
        while (
            self._words.nbytes + self._ids.nbytes > self._capacity
            and self._words.count > 1
        ):
            self._words.count = self._ids.count = self._words.count * 3 // 4
            self._index = self._index[self._index & _SLOT_MASK < self._words.count]


class _ListBuffer:
    """A growable buffer of `count` lists, the first of which is empty. Decreasing `count` truncates the buffer."""

    def __init__(self, dtype: type):
        self.count = 1
        self._values = np.zeros(0, dtype)
        self._offsets = np.zeros(2, np.int32)

    @property
    def nbytes(self) -> int:
        return int(self._offsets[self.count]) * self._values.itemsize

    def take(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[slots]
        lengths = self._offsets[slots + 1] - starts
        return self._values[concat_ranges(starts, lengths)], lengths

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        end = int(self._offsets[self.count])
        self._values = _write_with_resize(self._values, end, values)
        self._offsets = _write_with_resize(
            self._offsets, self.count + 1, end + np.cumsum(lengths)
        )
        self.count += len(lengths)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    stop = start + len(values)
    if stop > len(array):
        array, old_array = np.empty(2 * stop, array.dtype), array
        array[:start] = old_array[:start]
    array[start:stop] = values
    return array


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
