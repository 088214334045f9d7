"""Text-level stages of near-duplicate detection: sketching, candidate filtering and edit distance verification."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardtally.llm.alignment import edit_distances, within_edit_distance
from wardtally.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
)
from wardtally.llm.order_minhash import (
    OrderMinHash,
    count_prior_occurrences,
    word_sequences,
)
from wardtally.llm.tasks import Batches, map_slices

# Each word in a text flips one bit of its bitmap. The bitmap is followed by a trace: one hash byte per word, in order.
# A truncated trace prunes fewer candidates, but never causes a false negative.
_BITMAP_WORDS, _TRACED_WORDS = 16, 1 << 13
_HEADER_DTYPE = np.dtype([("size", "i8"), ("bitmap", "u8", _BITMAP_WORDS)])
_PAIRS_AT_ONCE, _TRACES_AT_ONCE = 1 << 13, 32


@dataclass(frozen=True)
class TextMatcher:
    """Matches texts whose word-level edit similarity (1 - distance / max length) is at least `threshold`."""

    scheme: OrderMinHash
    threshold: Fraction

    def sketched(self, texts: DataFrame) -> DataFrame:
        """Add the word count (`size`) and `sketches` of each `text`. Texts with no words get no sketches."""

        def add_sketches(batches: Batches) -> Batches:
            for batch in batches:
                words = word_sequences(batch["text"])
                sizes = np.array(list(map(len, words)))
                sketches = self.scheme.sketch(list(filter(len, words)))
                with_size = batch.append_column("size", pa.array(sizes))
                yield with_size.append_column(
                    "sketches",
                    to_list_array(sketches.ravel(), (sizes > 0) * self.scheme.sketches),
                )

        return map_slices(
            texts,
            add_sketches,
            f"{texts.schema.toDDL()}, size long, sketches array<long>",
        )

    def outlined(self, texts: DataFrame) -> DataFrame:
        """Return `node`, `text` and `outline`, a signature of about one byte per word that `screened` filters on."""

        def add_signatures(batches: Batches) -> Batches:
            for batch in batches:
                signatures = [
                    self._outline(words) for words in word_sequences(batch["text"])
                ]
                yield batch.append_column("outline", pa.array(signatures))

        return map_slices(
            texts.select("node", "text"),
            add_signatures,
            "node long, text string, outline binary",
        )

    def screened(self, tiles: DataFrame, max_candidates: int) -> DataFrame:
        """Return the nearest `max_candidates` candidates `b` for each probe `a` in a tile, with a `has_more` flag.

        A tile's `entries` hold its candidates followed by its probes (flagged by `seeks`), each with `node`,
        `component` and `outline`. A pair that also shares one of its `earlier` buckets is reported only there.
        """

        def filter_candidates(batches: Batches) -> Batches:
            for batch in batches:
                entries, offsets = batch["entries"].flatten(), lengths_to_offsets(
                    batch["entries"].value_lengths().to_numpy()
                )
                is_probe, nodes, components = (
                    np.asarray(entries.field(name))
                    for name in ("seeks", "node", "component")
                )
                signatures = entries.field("outline").to_pylist()
                headers = np.frombuffer(
                    b"".join(
                        signature[: _HEADER_DTYPE.itemsize] for signature in signatures
                    ),
                    _HEADER_DTYPE,
                )
                sizes, bitmaps = (headers[name].copy() for name in _HEADER_DTYPE.names)
                probe_idx = np.flatnonzero(is_probe)
                shares_earlier_bucket = _make_key_matcher(
                    entries.field("earlier"), probe_idx
                )
                tile_idx = np.searchsorted(offsets, probe_idx, "right") - 1
                num_candidates = np.diff(lengths_to_offsets(~is_probe)[offsets])[
                    tile_idx
                ]
                for chunk in np.array_split(
                    np.arange(len(probe_idx)),
                    1 + num_candidates.sum() // _PAIRS_AT_ONCE,
                ):
                    a = np.repeat(probe_idx[chunk], num_candidates[chunk])
                    b = concat_ranges(offsets[tile_idx[chunk]], num_candidates[chunk])
                    is_cross_component = components[a] != components[b]
                    a, b, distance = self._closest_first(
                        sizes, bitmaps, a[is_cross_component], b[is_cross_component]
                    )
                    unseen = np.flatnonzero(~shares_earlier_bucket(a, b))
                    trace_hits = unseen[
                        self._in_order(
                            signatures, sizes, a[unseen], b[unseen], max_candidates + 1
                        )
                    ]
                    if not len(trace_hits):
                        continue
                    a = a[trace_hits]
                    b = b[trace_hits]
                    distance = distance[trace_hits]
                    counts = run_lengths(a)
                    columns = {"a": nodes[a], "b": nodes[b], "distance": distance}
                    columns["has_more"] = np.repeat(counts > max_candidates, counts)
                    yield pa.record_batch(columns).filter(
                        concat_ranges(0, counts) < max_candidates
                    )

        schema = "a long, b long, distance long, has_more boolean"
        return map_slices(tiles.select("entries"), filter_candidates, schema, "entries")

    def aligned(self, pairs: DataFrame, texts: DataFrame, busier: str) -> DataFrame:
        """Verify each pair (`a`, `b`) by edit distance and flag matches as `linked`.

        `busier` names the skewed join key. It is joined first, while rows are narrow and Spark can split the skewed
        partitions.
        """

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                sequence_pairs = zip(
                    word_sequences(batch["a_text"]), word_sequences(batch["b_text"])
                )
                is_match = [
                    within_edit_distance(a, b, self._edits(max(len(a), len(b))))
                    for a, b in sequence_pairs
                ]
                yield batch.select(["a", "b"]).append_column(
                    "linked", pa.array(is_match)
                )

        for join_key in sorted("ab", key=lambda column: column != busier):
            pairs = pairs.join(
                texts.select("node", "text").toDF(join_key, f"{join_key}_text"),
                join_key,
            )
        schema = "a long, b long, linked boolean"
        return map_slices(
            pairs.select("a", "b", "a_text", "b_text"), verify_pairs, schema, "a_text"
        )

    def _edits(self, size: np.ndarray | int) -> np.ndarray | int:
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def _outline(self, words: np.ndarray) -> bytes:
        num_bits = 64 * _BITMAP_WORDS
        flip_counts = np.bincount(
            mix64(words + count_prior_occurrences(words)).view(np.int64) % num_bits,
            minlength=num_bits,
        )
        header = np.array(
            (len(words), np.packbits(flip_counts & 1).view(np.uint64)), _HEADER_DTYPE
        )
        return header.tobytes() + words[:_TRACED_WORDS].astype(np.uint8).tobytes()

    def _closest_first(
        self, sizes: np.ndarray, bitmaps: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> list[np.ndarray]:
        """Return the pairs that pass the length and bitmap filters, sorted by bitmap distance within each `a`."""
        max_size, size_diff = np.maximum(sizes[a], sizes[b]), np.abs(
            sizes[a] - sizes[b]
        )
        length_hits = np.flatnonzero(size_diff <= self._edits(max_size))
        a, b, max_size, size_diff = (
            values[length_hits] for values in (a, b, max_size, size_diff)
        )
        # A substitution flips at most two bits, and each insertion required by the size difference flips one.
        distance = _count_set_bits(bitmaps.take(a, axis=0) ^ bitmaps.take(b, axis=0))
        bitmap_hits = np.flatnonzero(distance + size_diff <= 2 * self._edits(max_size))
        order = bitmap_hits[
            np.lexsort((b[bitmap_hits], distance[bitmap_hits], a[bitmap_hits]))
        ]
        return [a[order], b[order], 1000 * distance[order] // max_size[order]]

    def _in_order(
        self,
        signatures: list,
        sizes: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        target_hits: int,
    ) -> list[int]:
        """Return the indices of pairs that pass the trace filter, stopping for each `a` at `target_hits` or more.

        The edit distance between traces is at most that between their texts, or twice that if truncation leaves
        them misaligned.
        """
        offsets = lengths_to_offsets(run_lengths(a))
        indices = []
        for start, stop in zip(offsets, offsets[1:]):
            probe_trace = signatures[a[start]][_HEADER_DTYPE.itemsize :]
            hits = []
            while start < stop and len(hits) < target_hits:
                chunk = np.arange(
                    start, min(start + min(target_hits, _TRACES_AT_ONCE), stop)
                )
                distance = edit_distances(
                    probe_trace,
                    [
                        signatures[candidate][_HEADER_DTYPE.itemsize :]
                        for candidate in b[chunk]
                    ],
                )
                max_size = np.maximum(sizes[a[chunk]], sizes[b[chunk]])
                hits.extend(
                    chunk[
                        distance
                        <= self._edits(max_size) * (1 + (max_size > _TRACED_WORDS))
                    ]
                )
                start += len(chunk)
            indices += hits
        return indices


def _make_key_matcher(
    key_lists: pa.Array, probe_idx: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that checks whether the key lists at `a` and `b` intersect. Each `a` must be in `probe_idx`."""
    keys = key_lists.flatten().to_numpy().view(np.uint64)
    lengths = key_lists.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)

    def tag_keys(row_idx: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return keys[concat_ranges(starts[row_idx], lengths[row_idx])] + np.repeat(
            mix64(tags.astype(np.uint64)), lengths[row_idx]
        )

    probe_keys = np.sort(np.append(tag_keys(probe_idx, probe_idx), ~np.uint64(0)))

    def has_common_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        candidate_keys = tag_keys(b, a)
        pair_idx = np.repeat(np.arange(len(b)), lengths[b])
        return (
            np.bincount(
                pair_idx[
                    probe_keys[np.searchsorted(probe_keys, candidate_keys)]
                    == candidate_keys
                ],
                minlength=len(b),
            )
            > 0
        )

    return has_common_key


def _count_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps.view(np.uint64)).sum(axis=1, dtype=np.int64)
