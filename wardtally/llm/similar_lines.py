"""An exact set-similarity self-join that finds lines similar to an earlier line.

Implements PPJoin (Xiao, Wang, Lin and Yu, WWW 2008). Each line is indexed by its prefix (its rarest few words)
and compared only with lines of compatible length in those posting lists. A positional filter bounds the overlap
further, as does a bitmap filter over all words (Sandes, Teodoro and Melo, 2020). The filters operate on hashes,
so the remaining candidates are verified against the actual words.

Three optimisations keep the join linear when many lines are similar:

- A line needs only one earlier match. Each pass verifies a few candidates per line, and unresolved lines get a
  higher limit in the next pass, until no candidates remain.
- The posting list of a hot key is split into blocks. A line probes its own block first, and the rest only if needed.
- A long line is partitioned by word hash into parts that fit the bitmap. Similar lines always have a pair of parts
  that is at least as similar, so no matches are missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    hash_words,
)
from wardtally.llm.tasks import Batches, map_slices
from wardtally.llm.token_sets import (
    CELL_BITS,
    TOKEN_BITS,
    Rarity,
    TokenSets,
    distinct_tokens,
    prefix_lengths,
    word_overlaps,
)
from wardtally.sources.scratch import Materializer

# An entry for a line, or part of one, in the posting list of `key`. `rest` is the number of words from this one
# onwards; `low` and `high` are the two halves of its bitmap.
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["key", "line", "rank", "size", "rest", "low", "high", "role"],
        "formats": ["i8", "i8", "i8", "u2", "u2", "u8", "u8", "u1"],
    }
)
_LISTED, _SEARCHING = 1, 2
# A search outputs candidate pairs, plus the entries needed to resume it in the next pass.
_CANDIDATE_SCHEMA = (
    "line long, partner long, distance long, key long, role long, entry binary"
)

_PART_WORDS, _MOST_SPLITS = 128, 15
_FIRST_PARTNERS = 2
_PARTNER_GROWTH = 64
_LANE_PARTNERS = 16
_BITMAP_FILTER_WORDS = 1 << 17
_BUCKET_ENTRIES = 100_000
_BUFFERED_ENTRIES = 400_000
_PAIRS_AT_ONCE = 1 << 18
_MOST_CROWDED_LISTS = 100_000
_PROBES_PER_BLOCK = 16


def lines_with_earlier_match(
    lines: DataFrame, threshold: Fraction, block_size: int, materialize: Materializer
) -> DataFrame:
    """Return each `line` whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    `lines` is a materialized DataFrame with a unique `line`, its `text` and its `first` occurrence (`document`,
    `number`). Posting lists with more than about `block_size` entries are split.
    """
    prefix_join = _PrefixJoin.plan(lines, threshold, block_size)
    max_candidates, matched = _FIRST_PARTNERS, []
    candidates = materialize(
        prefix_join.first_search(lines, max_candidates), "line-candidates"
    )
    while True:
        pairs = materialize(
            _schedule_pairs(candidates, max_candidates - 1), "line-pairs"
        )
        matched.append(
            materialize(
                prefix_join.verify(pairs.filter("is_due"), lines, materialize),
                "matched-lines",
            )
        )
        deferred = pairs.filter(~F.col("is_due")).drop("is_due")
        pending = candidates.filter(F.col("role") == _SEARCHING).unionByName(
            deferred, allowMissingColumns=True
        )
        pending = materialize(
            pending.join(matched[-1], "line", "left_anti"), "unsettled-lines"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, matched)
        max_candidates *= _PARTNER_GROWTH
        probes = pending.filter(F.col("role") == _SEARCHING)
        postings = candidates.filter(F.col("role") == _LISTED).join(
            probes, "key", "left_semi"
        )
        new_candidates = prefix_join.search_again(
            postings.unionByName(probes.distinct()), max_candidates
        )
        candidates = materialize(
            new_candidates.unionByName(pending.filter(F.col("role").isNull())),
            "line-candidates",
        )


def word_sets(texts: pa.Array) -> TokenSets:
    """Return the distinct hashed words of each text."""
    return distinct_tokens(*hash_words(texts))


def _schedule_pairs(candidates: DataFrame, pairs_per_line: int) -> DataFrame:
    """Deduplicate pairs and flag about `pairs_per_line` per line as `is_due`, lowest bitmap distance first.

    The ranking is salted so that a line with many candidates does not send them all to one task.
    """
    pairs = (
        candidates.dropna(subset="partner")
        .groupBy("line", "partner")
        .agg(F.min("distance").alias("distance"))
    )
    salt = F.pmod(F.xxhash64("partner"), F.lit(-(-pairs_per_line // _LANE_PARTNERS)))
    queue = F.sort_array(F.collect_list(F.struct("distance", "partner"))).alias("queue")
    ranked = (
        pairs.groupBy("line", salt)
        .agg(queue)
        .select("line", F.posexplode("queue").alias("turn", "pair"))
    )
    return ranked.select(
        "line",
        "pair.*",
        (F.col("turn") < min(pairs_per_line, _LANE_PARTNERS)).alias("is_due"),
    )


def _semi_join_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Semi-join on `line`, using a fixed-size Bloom filter to keep most non-matching text out of the shuffle."""
    word_idx = F.pmod(F.xxhash64("line"), F.lit(_BITMAP_FILTER_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("line"), F.lit(64))
    )
    bloom_filter = line_ids.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    prefiltered = lines.join(
        F.broadcast(bloom_filter),
        (word_idx == F.col("word")) & (bit.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )
    return prefiltered.join(line_ids.distinct(), "line", "left_semi")


@dataclass(frozen=True)
class _PrefixJoin:
    """A join that hashes posting lists into `buckets` of bounded size. `blocks` maps hot keys to block counts."""

    threshold: Fraction
    rarity: Rarity
    buckets: int
    blocks: dict[int, int] = field(default_factory=dict)

    @classmethod
    def plan(
        cls, lines: DataFrame, threshold: Fraction, block_size: int
    ) -> "_PrefixJoin":
        rarity = Rarity.count(lines)
        num_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        estimated_entries = (
            int(rarity.recurring_tokens() * (1 - threshold)) + lines.count()
        )
        prefix_join = cls(
            threshold,
            rarity,
            max(4 * num_partitions, estimated_entries // _BUCKET_ENTRIES),
        )

        def extract_keys(batches: Batches) -> Batches:
            return (
                pa.record_batch({"key": entries["key"].copy()})
                for entries in prefix_join._entries(batches)
            )

        # The sample only determines how posting lists are split, which does not affect the result.
        fraction = min(1.0, _PROBES_PER_BLOCK / block_size)
        key_counts = (
            map_slices(
                _flatten_lines(lines.sample(fraction, seed=0)), extract_keys, "key long"
            )
            .groupBy("key")
            .count()
        )
        num_blocks = F.least(
            F.floor(F.col("count") / (fraction * block_size)),
            F.lit(prefix_join.buckets),
        )
        hot_keys = key_counts.select("key", num_blocks.alias("blocks")).filter(
            F.col("blocks") > 1
        )
        return replace(
            prefix_join,
            blocks=dict(
                hot_keys.orderBy(F.desc("blocks")).limit(_MOST_CROWDED_LISTS).collect()
            ),
        )

    def first_search(self, lines: DataFrame, max_candidates: int) -> DataFrame:
        """Run the first pass, in which each entry probes only its own block."""
        bucketed = map_slices(
            _flatten_lines(lines),
            lambda batches: self._deal(self._entries(batches)),
            "bucket long, pack binary",
        )
        return self._search(bucketed, max_candidates)

    def search_again(self, entries: DataFrame, max_candidates: int) -> DataFrame:
        """Resume the search for entries forwarded by an earlier pass, probing all blocks of their posting lists."""

        def deserialize_entries(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                decoded = np.frombuffer(
                    b"".join(batch["entry"].to_pylist()), _ENTRY_DTYPE
                ).copy()
                decoded["role"] = batch["role"]
                yield decoded

        serialized = entries.select("role", "entry")
        bucketed = map_slices(
            serialized,
            lambda batches: self._deal(deserialize_entries(batches)),
            "bucket long, pack binary",
            "entry",
        )
        return self._search(bucketed, max_candidates)

    def verify(
        self, pairs: DataFrame, lines: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the `line` of each pair whose `partner` is earlier and whose exact similarity meets the threshold."""

        def filter_similar(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.select(["line"]).filter(
                    self._suffices(*word_overlaps(batch["text"], batch["partner_text"]))
                )

        line_ids = pairs.select(F.explode(F.array("line", "partner")).alias("line"))
        texts = materialize(
            _semi_join_lines(lines, line_ids).select("line", "first", "text"),
            "paired-lines",
        )
        text_pairs = pairs.join(
            texts.toDF("partner", "partner_first", "partner_text"), "partner"
        ).join(texts, "line")
        text_pairs = text_pairs.filter(F.col("partner_first") < F.col("first")).select(
            "line", "text", "partner_text"
        )
        return map_slices(text_pairs, filter_similar, "line long")

    def _suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def _entries(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield each line's prefix entries at every split level from its own to that of its longest possible match."""
        for batch in batches:
            tokens, sizes = word_sets(batch["text"])
            tokens = self.rarity.rarest_first(tokens, sizes)
            starts = lengths_to_offsets(sizes)
            min_splits, max_splits = (
                np.minimum(
                    np.ceil(np.log2(np.maximum(size / _PART_WORDS, 1))), _MOST_SPLITS
                )
                for size in (
                    sizes,
                    sizes * self.threshold.denominator // self.threshold.numerator,
                )
            )
            for splits in range(int(max_splits.max()) + 1):
                selected = np.flatnonzero(
                    (min_splits <= splits) & (splits <= max_splits)
                )
                selected_tokens = tokens[
                    concat_ranges(starts[selected], sizes[selected])
                ]
                row_idx = np.repeat(selected, sizes[selected])
                yield self._prefixes(batch, selected_tokens, row_idx, splits)

    def _prefixes(
        self,
        batch: pa.RecordBatch,
        tokens: np.ndarray,
        part_ids: np.ndarray,
        splits: int,
    ) -> np.ndarray:
        if splits:
            part_ids = part_ids << splits | tokens.view(np.int64) >> CELL_BITS & (
                (1 << splits) - 1
            )
            order = np.argsort(part_ids, kind="stable")
            tokens, part_ids = tokens[order], part_ids[order]
        sizes = run_lengths(part_ids)
        starts = lengths_to_offsets(sizes)[:-1]
        prefix_sizes = prefix_lengths(sizes, self.threshold)
        token_idx = concat_ranges(starts, prefix_sizes)
        part_idx = np.repeat(np.arange(len(sizes)), prefix_sizes)
        may_recur = self.rarity.may_recur(tokens[token_idx])
        token_idx = token_idx[may_recur]
        part_idx = part_idx[may_recur]

        entries = np.empty(len(token_idx), _ENTRY_DTYPE)
        bits = np.uint64(1) << (tokens & 63)
        entries["key"] = tokens[token_idx] | (splits << TOKEN_BITS)
        for name in ("line", "rank"):
            entries[name] = batch[name].to_numpy()[part_ids[token_idx] >> splits]
        entries["size"], entries["rest"] = (
            sizes[part_idx],
            (starts + sizes)[part_idx] - token_idx,
        )
        entries["high"] = np.bitwise_xor.reduceat(bits * (tokens >> 6 & 1), starts)[
            part_idx
        ]
        entries["low"] = (
            np.bitwise_xor.reduceat(bits, starts)[part_idx] ^ entries["high"]
        )
        entries["role"] = _LISTED | _SEARCHING
        return entries

    def _blocks_of(self, keys: np.ndarray) -> np.ndarray:
        num_blocks = np.ones(len(keys), np.int64)
        is_hot = np.isin(keys, list(self.blocks))
        num_blocks[is_hot] = [self.blocks[key] for key in keys[is_hot].tolist()]
        return num_blocks

    def _deal(self, chunks: Iterable[np.ndarray]) -> Batches:
        """Assign entries to buckets and pack them, since one row per entry would cost more than the search itself."""
        buffer, num_buffered = [], 0
        for entries in chunks:
            num_blocks = self._blocks_of(entries["key"])
            fanout = np.where(entries["role"] == _SEARCHING, num_blocks, 1)
            block_offset = np.where(
                fanout > 1, 0, _hash_partition(entries["line"], num_blocks)
            )
            buckets = (
                concat_ranges(
                    _hash_partition(entries["key"], self.buckets) + block_offset, fanout
                )
                % self.buckets
            )
            buffer.append((buckets, _as_bytes(entries).repeat(fanout, axis=0)))
            num_buffered += len(buckets)
            if num_buffered >= _BUFFERED_ENTRIES:
                yield _pack_entries(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _pack_entries(buffer)

    def _search(self, bucketed: DataFrame, max_candidates: int) -> DataFrame:
        def search_bucket(bucket: pa.Table) -> pa.Table:
            entries = _unpack_entries(bucket["pack"].to_pylist())
            postings, probes = (
                entries[entries["role"] & role > 0] for role in (_LISTED, _SEARCHING)
            )
            starts, stops = self._fitting_lengths(probes, postings)
            (probe_idx, posting_idx, distance), starts = self._scan(
                probes, postings, starts, stops, max_candidates
            )
            # In the first pass, entries of a split posting list have not been compared with its other blocks.
            hot_entries = entries[
                (entries["role"] == _LISTED | _SEARCHING)
                & (self._blocks_of(entries["key"]) > 1)
            ]
            is_pending = (starts < stops) & ~np.isin(
                probes["key"], np.unique(hot_entries["key"])
            )
            start_counts, stop_counts = (
                np.bincount(bounds[is_pending], minlength=len(postings) + 1)
                for bounds in (starts, stops)
            )
            is_unscanned = np.cumsum(start_counts - stop_counts)[:-1] > 0
            return pa.concat_tables(
                [
                    _build_candidate_table(
                        line=probes["line"][probe_idx],
                        partner=postings["line"][posting_idx],
                        distance=distance,
                    ),
                    _forward_entries(
                        np.concatenate([probes[is_pending], hot_entries]), _SEARCHING
                    ),
                    _forward_entries(
                        np.concatenate([postings[is_unscanned], hot_entries]), _LISTED
                    ),
                ]
            )

        return bucketed.groupBy("bucket").applyInArrow(search_bucket, _CANDIDATE_SCHEMA)

    def _fitting_lengths(
        self, probes: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of postings each probe can match, given their sizes and the probe's prefix position."""
        size = probes["size"].astype(np.int64)
        remaining = probes["rest"].astype(np.int64)
        num, denom = self.threshold.as_integer_ratio()
        min_size = -(-size * num // denom)
        max_size = np.minimum(remaining * (denom + num) // num - size, 0xFFFF)
        sort_keys = _entry_sort_key(postings)
        key = probes["key"] << 16
        return np.searchsorted(sort_keys, key | min_size), np.searchsorted(
            sort_keys, key | max_size, "right"
        )

    def _scan(
        self,
        probes: np.ndarray,
        postings: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        max_candidates: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each range in growing steps until `max_candidates` pass the filters. Return pairs and resume offsets."""
        probe_cols, posting_cols = (
            {name: _upcast_to_64_bit(entries[name]) for name in _ENTRY_DTYPE.names}
            for entries in (probes, postings)
        )
        starts = starts.copy()
        quota = np.full(len(probes), max_candidates)
        pairs = [np.zeros((3, 0), np.int64)]
        step = 4
        while len(active := np.flatnonzero((starts < stops) & (quota > 0))):
            step = max(1, min(2 * step, _PAIRS_AT_ONCE // len(active)))
            scan_lengths = np.minimum(stops[active] - starts[active], step)
            a, b = np.repeat(active, scan_lengths), concat_ranges(
                starts[active], scan_lengths
            )
            starts[active] += scan_lengths

            distance = sum(
                np.bitwise_count(probe_cols[half][a] ^ posting_cols[half][b])
                for half in ("low", "high")
            )
            total_size = probe_cols["size"][a] + posting_cols["size"][b]
            bitmap_hits = np.flatnonzero(
                self._suffices((total_size - distance) >> 1, total_size)
            )
            a, b, distance, total_size = (
                a[bitmap_hits],
                b[bitmap_hits],
                distance[bitmap_hits],
                total_size[bitmap_hits],
            )
            # The order of lines that share a document ID is checked during verification.
            is_earlier = (posting_cols["rank"][b] <= probe_cols["rank"][a]) & (
                posting_cols["line"][b] != probe_cols["line"][a]
            )
            is_candidate = is_earlier & self._suffices(
                np.minimum(probe_cols["rest"][a], posting_cols["rest"][b]), total_size
            )
            a, b, distance = a[is_candidate], b[is_candidate], distance[is_candidate]

            over_quota = concat_ranges(0, run_lengths(a)) >= quota[a]
            np.minimum.at(starts, a[over_quota], b[over_quota])
            np.subtract.at(quota, a, 1)
            pairs.append(np.stack([a, b, distance])[:, ~over_quota])
        return np.concatenate(pairs, axis=1), starts


def _flatten_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line", "first.document.rank", "text")


def _hash_partition(values: np.ndarray, num_partitions: np.ndarray | int) -> np.ndarray:
    return mix64(values.astype(np.uint64)).view(np.int64) % num_partitions


def _upcast_to_64_bit(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64 if values.dtype == np.uint64 else np.int64)


def _entry_sort_key(entries: np.ndarray) -> np.ndarray:
    return entries["key"] << 16 | entries["size"]


def _as_bytes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)


def _pack_entries(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Pack each bucket's entries byte-transposed (all first bytes, then all second bytes, etc.) to compress well."""
    buckets, entries = map(np.concatenate, zip(*buffer))
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    starts = lengths_to_offsets(run_lengths(buckets[order]))[:-1]
    packs = [
        entries.take(indices, axis=0).T.copy().tobytes()
        for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch({"bucket": buckets[order[starts]], "pack": packs})


def _unpack_entries(packs: list[bytes]) -> np.ndarray:
    """Deserialize packed entries and sort them by key and size."""
    byte_planes = np.concatenate(
        [
            np.frombuffer(pack, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
            for pack in packs
        ],
        axis=1,
    )
    entries = byte_planes.T.copy().view(_ENTRY_DTYPE).ravel()
    return entries.take(np.argsort(_entry_sort_key(entries)))


def _build_candidate_table(
    line: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    null_columns = dict.fromkeys(
        ("partner", "distance", "key", "role"), pa.nulls(len(line), pa.int64())
    )
    return pa.table(
        {
            "line": line,
            **null_columns,
            "entry": pa.nulls(len(line), pa.binary()),
            **columns,
        }
    )


def _forward_entries(entries: np.ndarray, role: int) -> pa.Table:
    packed = pa.Array.from_buffers(
        pa.binary(_ENTRY_DTYPE.itemsize),
        len(entries),
        [None, pa.py_buffer(entries.tobytes())],
    )
    roles = np.full(len(entries), role)
    return _build_candidate_table(
        entries["line"].copy(),
        key=entries["key"].copy(),
        role=roles,
        entry=packed.cast(pa.binary()),
    )
