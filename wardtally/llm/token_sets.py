"""Hashed token sets and a global token ordering by ascending frequency, for prefix filtering.

Two sets with sufficient overlap must share a prefix token under any fixed ordering. Sorting rare tokens
first keeps the posting lists of the prefix tokens short.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardtally.llm.arrays import hash_words, factorize_words
from wardtally.llm.tasks import Batches, map_slices

# A 64-bit sort key packs, from high to low bits: row index within the batch, frequency level, token.
TOKEN_BITS = 44
CELL_BITS = 22

_ROW_SHIFT = TOKEN_BITS + 8
_TOKEN_MASK = (1 << TOKEN_BITS) - 1
_LEVELS_PER_DOUBLING = 6
# Cell counts are aggregated in stripes, each shuffled as a single row.
_STRIPED_SHAPE = (256, (1 << CELL_BITS) // 256)

TokenSets = tuple[np.ndarray, np.ndarray]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so rounding never drops a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length each set needs to find matches containing at least `threshold` of its tokens."""
    return np.minimum(
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
        sizes,
    )


def distinct_tokens(hashes: np.ndarray, lengths: np.ndarray) -> TokenSets:
    """Deduplicate each list of hashes in a batch and return the tokens and set sizes.

    Distinct hashes that map to the same token count separately, so a collision can only overestimate similarity.
    """
    keys = _deduplicate_sorted(_pack_row_indices(hashes >> (64 - _ROW_SHIFT), lengths))
    return keys >> (_ROW_SHIFT - TOKEN_BITS) & _TOKEN_MASK, _count_per_row(
        keys, len(lengths)
    )


def word_overlaps(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each pair of texts, the intersection size of their word sets and the sum of both set sizes."""
    word_ids, lengths = factorize_words(pa.concat_arrays([left, right]))
    sides = zip(np.split(word_ids, [lengths[: len(left)].sum()]), np.split(lengths, 2))
    keys = np.sort(
        np.concatenate(
            [_deduplicate_sorted(_pack_row_indices(*side)) for side in sides]
        )
    )
    return _count_per_row(keys[1:][keys[1:] == keys[:-1]], len(left)), _count_per_row(
        keys, len(left)
    )


@dataclass(frozen=True)
class Rarity:
    """A sketch of token frequencies across a table, counted in hash cells. Takes 4 MB regardless of table size.

    Collisions overestimate a token's frequency, which can lengthen posting lists but does not affect results.
    """

    levels: Broadcast

    @classmethod
    def count(cls, df: DataFrame) -> "Rarity":
        """Build the frequency sketch from the words in the `text` column."""

        def count_cells(batches: Batches) -> Batches:
            counts = np.zeros(1 << CELL_BITS, np.int64)
            for batch in batches:
                np.add.at(
                    counts,
                    _cell_indices(hash_words(batch["text"])[0] >> (64 - TOKEN_BITS)),
                    1,
                )
            for stripe, freqs in enumerate(counts.reshape(_STRIPED_SHAPE)):
                if len(cells := np.flatnonzero(freqs)):
                    yield pa.record_batch(
                        {
                            "stripe": [stripe],
                            "pack": [np.stack([cells, freqs[cells]]).tobytes()],
                        }
                    )

        def merge_counts(batches: Batches) -> Batches:
            totals = defaultdict(lambda: np.zeros(_STRIPED_SHAPE[1], np.int64))
            for batch in batches:
                for stripe, payload in zip(*batch.to_pydict().values()):
                    cells, freqs = np.frombuffer(payload, np.int64).reshape(2, -1)
                    totals[stripe][cells] += freqs
            for stripe, freqs in totals.items():
                levels = (
                    (_LEVELS_PER_DOUBLING * np.log2(freqs.clip(min=1)))
                    .clip(max=255)
                    .astype(np.uint8)
                )
                yield pa.record_batch({"stripe": [stripe], "pack": [levels.tobytes()]})

        schema = "stripe long, pack binary"
        levels = np.zeros(_STRIPED_SHAPE, np.uint8)
        partial_counts = map_slices(df.select("text"), count_cells, schema).repartition(
            "stripe"
        )
        for stripe, payload in map_slices(
            partial_counts, merge_counts, schema, "pack"
        ).collect():
            levels[stripe] = np.frombuffer(payload, np.uint8)
        return cls(df.sparkSession.sparkContext.broadcast(levels.ravel()))

    def recurring_tokens(self) -> int:
        """Estimate the total occurrences of tokens for which `may_recur` is true."""
        cells_per_level = np.bincount(self.levels.value, minlength=256)[1:]
        return int(cells_per_level @ np.exp2(np.arange(1, 256) / _LEVELS_PER_DOUBLING))

    def rarest_first(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sort the tokens within each set by ascending frequency."""
        levels = self.levels.value[_cell_indices(tokens)].astype(np.uint64)
        return (
            np.sort(_pack_row_indices(levels << TOKEN_BITS | tokens, sizes))
            & _TOKEN_MASK
        )

    def may_recur(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask that is false for tokens guaranteed to occur in only one set."""
        return self.levels.value[_cell_indices(tokens)] > 0


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def _cell_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & ((1 << CELL_BITS) - 1)


def _pack_row_indices(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (
        np.repeat(np.arange(len(lengths), dtype=np.uint64) << _ROW_SHIFT, lengths)
        | values
    )


def _count_per_row(keys: np.ndarray, num_rows: int) -> np.ndarray:
    return np.diff(
        np.searchsorted(keys, np.arange(num_rows + 1, dtype=np.uint64) << _ROW_SHIFT)
    )
