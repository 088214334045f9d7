"""Array helpers for tasks. Many short lists are held as one flat array and the length of each list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of letters, combining marks and digits, compared in lower case.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for each list, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_lengths(values: np.ndarray) -> np.ndarray:
    """The lengths of the runs of equal values."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.diff(
        np.flatnonzero(values[1:] != values[:-1]), prepend=-1, append=len(values) - 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow column."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_ids(lists: pa.Array) -> pa.Array:
    """Lists of ids as little-endian unsigned 32-bit integers, the form in which trainers map and checksum them."""
    offsets = lists.offsets.to_numpy()
    buffers = [4 * (offsets - offsets[0]), lists.flatten().to_numpy().astype("<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, *map(pa.py_buffer, buffers)]
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without copying them, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every `WORD` in text order, and the number of words of each text."""
    data, edges, lengths = _find_word_boundaries(texts)
    return hash_spans(data, edges[::2], edges[1::2] - edges[::2]), lengths


def factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes`, but with numbers that are equal only for equal words. They hold within this one call."""
    data, edges, lengths = _find_word_boundaries(texts)
    bounds = pa.py_buffer(np.append(edges, len(data)))
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(edges), [None, bounds, pa.py_buffer(data)]
    )
    return (
        words_and_gaps.dictionary_encode().indices.to_numpy()[::2].astype(np.uint64),
        lengths,
    )


def _find_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the texts in lower case, the start and end of each word in turn, and each text's number of words."""
    folded = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATOR, " "
    )
    # The spaces end each text's last word and let eight bytes be read from anywhere in a word.
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(folded, " " * 8, ""))
    in_word = (
        (data >= 128)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return data, edges, np.diff(np.searchsorted(edges[::2], offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes. At least seven bytes must follow the last span."""
    eight_bytes = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def chunk_hashes(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            eight_bytes[at] << (64 - 8 * np.minimum(left, 8)).astype(np.uint64)
        )

    hashes = chunk_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    chunks = (lengths[long] - 1) // 8
    word = np.repeat(long, chunks)
    skipped = 8 * concat_ranges(1, chunks)
    further = mix64(
        chunk_hashes(starts[word] + skipped, lengths[word] - skipped)
        + skipped.astype(np.uint64)
    )
    hashes[long] = mix64(
        hashes[long] + np.add.reduceat(further, lengths_to_offsets(chunks)[:-1])
    )
    return hashes
