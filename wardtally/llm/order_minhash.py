"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019) over word shingles.

Standard MinHash treats a text as a set. Here each occurrence of a shingle is a distinct element, and a sketch holds
several minima in text order. Sharing a sketch therefore depends on having the same shingles with the same frequency
and in the same order, which corresponds to a small edit distance.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardtally.llm.arrays import mix64, concat_ranges, run_lengths, hash_words

_VALUES_PER_BATCH = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """Return an array of word hashes for each text."""
    hashes, lengths = hash_words(texts)
    return np.split(hashes, np.cumsum(lengths)[:-1])


def hash_shingles(words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of `shingle_size` consecutive words, in text order. A shorter text gives a single shingle."""
    shingles = words[: max(len(words) - shingle_size + 1, 1)]
    for offset in range(1, min(shingle_size, len(words))):
        shingles = shingles * _ODD_MULTIPLIER + words[offset : offset + len(shingles)]
    return shingles


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same value."""
    prior_counts = np.zeros_like(values)
    sorted_values = np.sort(values)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        prior_counts[np.argsort(values, kind="stable")] = concat_ranges(
            0, run_lengths(sorted_values)
        )
    return prior_counts


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` sketches per text, each holding `minima` shingles of `words` words.

    Scattered edits to a fraction e of the words leave s = (1 - e)^5 of the shingles intact, and a single sketch matches
    with probability (s / (2 - s))^2. With the defaults, at least one sketch matches with probability 0.92 at e = 0.2,
    0.995 at 0.15 and 0.99999 at 0.1. Edits that are close together leave more shingles intact.
    """

    words: int = 5
    minima: int = 2
    sketches: int = 64

    def sample(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles of a non-empty word sequence and the sorted positions of each sketch's minima."""
        shingles = hash_shingles(words, self.words)
        occurrence_hashes = mix64(shingles + count_prior_occurrences(shingles)).astype(
            np.uint32
        )
        positions = np.empty((self.sketches, self.minima), np.int64)
        batch_size = max(1, _VALUES_PER_BATCH // len(shingles))
        for start in range(0, self.sketches, batch_size):
            ranks = (
                self._permutations[start : start + batch_size, None] * occurrence_hashes
            )
            for i in range(self.minima):
                positions[start : start + batch_size, i] = min_positions = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_positions] = np.iinfo(np.uint32).max
        return shingles, np.sort(positions)

    def sketch(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return a hash matrix with one row per text and one column per sketch. Each text needs at least one word."""
        minima = np.array(
            [shingles[positions] for shingles, positions in map(self.sample, texts)],
            np.uint64,
        )
        hashes = self._permutations.astype(np.uint64)
        for shingle_hashes in np.moveaxis(
            minima.reshape(-1, self.sketches, self.minima), 2, 0
        ):
            hashes = mix64(hashes + shingle_hashes)
        return hashes.view(np.int64)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """One odd multiplier per sketch. Multiplying well-mixed values by an odd number permutes them."""
        return (
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
