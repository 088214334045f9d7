"""Detect benchmark contamination in a corpus, tolerating word substitutions.

A document overlaps a benchmark item when a 13-word window of each matches in at least 11 positions, ignoring
case and punctuation. Hashing contiguous n-grams would miss such matches, so each position is hashed with spaced
seeds: masks whose zeros skip a word. For any two substitutions in a 13-word window, some placement of a mask
avoids both, so there are no false negatives. Each hit is then verified against its context. All masks share a
three-word prefix (`opening`), so positions whose prefix occurs in no item need no seeds.

Thousands of items can share an instruction. Each hit is therefore first compared with the context common to all items
with its seed, which confirms or rejects them all at once. A hit is joined to individual items only when the outcome
depends on the words in which they differ.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import WORD_PATTERN
from wardtally.llm.corpus import (
    text_digest,
    document_key,
    sanitize_text,
    exclude_documents,
)
from wardtally.sources.scratch import materialize, workspace

WINDOW, SUBSTITUTIONS = 13, 2
SEED_MASKS = ("1111011", "111010011")

# A window containing a seed starts at most this many words before it.
_LEFT_CONTEXT_LENGTH = WINDOW - min(map(len, SEED_MASKS))
_CONTEXT_LENGTH = _LEFT_CONTEXT_LENGTH + WINDOW
_PREFIX_LENGTH = min(mask.index("0") for mask in SEED_MASKS)
_BLOCK_SIZE = 512


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, broadcast_threshold: int = 4_000_000
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matching `item_ids` and first hit position (`first_word`).

    `benchmark` must have `item_id` and `text` columns. Items of 7 to 10 words must match in full. Shorter items are
    not evidence of leakage and never match, nor does null or empty text on either side. Long texts are searched in
    full. An item with a null id flags the document but is omitted from `item_ids`. Duplicate documents are preserved,
    duplicate items count once, other columns are ignored, and either table may be empty.

    Up to `broadcast_threshold` benchmark hashes are broadcast, so that only hits are shuffled. Larger
    benchmarks fall back to a shuffle join, with the same result.
    """
    contaminated_df = _find_contaminated(docs, benchmark, broadcast_threshold)
    joined_df = docs.select("doc_id", document_key(docs).alias("document")).join(
        contaminated_df, "document", "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("first_word").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "first_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, broadcast_threshold: int = 4_000_000
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs, _find_contaminated(docs, benchmark, broadcast_threshold)
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, broadcast_threshold: int
) -> DataFrame:
    item_seeds_df = _seeds(benchmark, benchmark["item_id"], filler=1).select(
        "seed",
        F.col("owner").alias("item_id"),
        F.col("context").alias("item_context"),
        F.least("n_words", F.lit(WINDOW - SUBSTITUTIONS)).alias("needed"),
    )
    with workspace() as materializer:
        item_seeds_df = materializer(item_seeds_df.distinct(), "benchmark-seeds")
        common_df = materializer(
            _aggregate_common_contexts(item_seeds_df), "common-contexts"
        )
        n_seeds = common_df.count()
        # Each prefix has a seed for every mask, which bounds the prefix count. Both count toward the threshold.
        prefixes_df = (
            _distinct_prefix_hashes(item_seeds_df)
            if n_seeds + n_seeds // len(SEED_MASKS) <= broadcast_threshold
            else None
        )
        doc_seeds_df = _seeds(docs, document_key(docs), filler=0, openings=prefixes_df)
        if n_seeds <= broadcast_threshold:
            doc_seeds_df = doc_seeds_df.join(
                F.broadcast(common_df.select("seed")), "seed", "left_semi"
            )
        hits_df = materializer(
            _possible_hits(doc_seeds_df, common_df), "benchmark-hits"
        )

        groups_df = common_df.select("group", "item_ids").dropDuplicates(["group"])
        group_hits_df = (
            hits_df.filter("is_certain")
            .groupBy("owner", "group")
            .agg(F.min("word").alias("word"))
        )
        group_hits_df = group_hits_df.join(groups_df, "group").select(
            "owner", "word", F.explode_outer("item_ids").alias("item_id")
        )
        match_count = _max_window_matches(
            _match_bitmask(F.col("context"), F.col("item_context"))
        )
        item_hits_df = (
            hits_df.filter("NOT is_certain")
            .join(item_seeds_df, "seed")
            .filter(match_count >= F.col("needed"))
        )
        verified_df = group_hits_df.union(item_hits_df.select(*group_hits_df.columns))
        contaminated_df = verified_df.groupBy(F.col("owner").alias("document")).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("word").alias("first_word"),
        )
        return materialize(contaminated_df, "contaminated")


def _aggregate_common_contexts(item_seeds_df: DataFrame) -> DataFrame:
    """Aggregate each seed's `item_ids`, their digest (`group`), their `common` context and its `varying` positions."""
    words = (F.col("item_context")[position] for position in range(_CONTEXT_LENGTH))
    summary_df = item_seeds_df.groupBy("seed").agg(
        F.array(
            *(F.when(F.min(word) == F.max(word), F.min(word)) for word in words)
        ).alias("common"),
        F.min("needed").alias("least_needed"),
        F.max("needed").alias("most_needed"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    varying_mask = _to_bitmask(
        F.col("common")[position].isNull() for position in range(_CONTEXT_LENGTH)
    )
    return summary_df.withColumns(
        {"varying": varying_mask, "group": text_digest(F.to_json("item_ids"))}
    )


def _possible_hits(seeds: DataFrame, common: DataFrame) -> DataFrame:
    """Return candidate hits that may match an item with the same seed. `is_certain` hits match all such items."""
    match_mask = _match_bitmask(F.col("context"), F.col("common"))
    return (
        seeds.join(common, "seed")
        .filter(
            _max_window_matches(match_mask.bitwiseOR(F.col("varying")))
            >= F.col("least_needed")
        )
        .withColumn(
            "is_certain", _max_window_matches(match_mask) >= F.col("most_needed")
        )
        .withColumn("context", F.when(~F.col("is_certain"), F.col("context")))
        .select("owner", "word", "seed", "group", "is_certain", "context")
    )


def _prefix_hash(words: Column, start: Column) -> Column:
    """Hash the prefix shared by all masks, for the context that begins at index `start` of `words`."""
    return F.xxhash64(
        *(
            F.get(words, start + (_LEFT_CONTEXT_LENGTH + i))
            for i in range(_PREFIX_LENGTH)
        )
    )


def _distinct_prefix_hashes(item_seeds_df: DataFrame) -> DataFrame:
    return item_seeds_df.select(
        _prefix_hash(F.col("item_context"), F.lit(0)).alias("opening")
    ).distinct()


def _seeds(
    rows: DataFrame, owner: Column, filler: int, openings: DataFrame | None = None
) -> DataFrame:
    """Generate one seed row per word and mask, with the hashes of the surrounding words as `context`.

    `filler` pads both ends of each text. Documents and benchmark items use different values so padding never matches.
    Texts are first split into overlapping blocks, so that exploded rows do not each carry a whole long text.
    If `openings` is given, it is broadcast and only the positions that start one of its prefixes are kept.
    """
    hashes = F.transform(
        F.regexp_extract_all(F.lower(sanitize_text(rows)), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    left_pad, right_pad = (
        F.array_repeat(F.lit(filler).cast("long"), length)
        for length in (_LEFT_CONTEXT_LENGTH, WINDOW)
    )
    block, position = F.col("block"), F.col("at")
    seeds = (
        F.xxhash64(
            F.lit(mask_index),
            *(
                F.get(block, position + (_LEFT_CONTEXT_LENGTH + i))
                for i, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(SEED_MASKS)
    )
    positions_df = (
        rows.select(
            owner.alias("owner"), F.concat(left_pad, hashes, right_pad).alias("padded")
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(
                    F.lit(0), F.size("padded") - _CONTEXT_LENGTH, F.lit(_BLOCK_SIZE)
                )
            ),
        )
        .select(
            "owner",
            "offset",
            (F.size("padded") - _CONTEXT_LENGTH).alias("n_words"),
            F.slice(
                "padded", F.col("offset") + 1, _BLOCK_SIZE + _CONTEXT_LENGTH - 1
            ).alias("block"),
        )
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.size(block) - _CONTEXT_LENGTH))
        )
    )
    if openings is not None:
        positions_df = positions_df.join(
            F.broadcast(openings),
            _prefix_hash(block, position) == F.col("opening"),
            "left_semi",
        )
    return positions_df.withColumn("seed", F.explode(F.array(*seeds))).select(
        "owner",
        "n_words",
        "seed",
        (F.col("offset") + position).alias("word"),
        F.slice(block, position + 1, _CONTEXT_LENGTH).alias("context"),
    )


def _to_bitmask(conditions: Iterable[Column]) -> Column:
    return sum(
        F.when(condition, 1 << position).otherwise(0)
        for position, condition in enumerate(conditions)
    )


def _match_bitmask(left: Column, right: Column) -> Column:
    """Return a bitmask of the positions at which two contexts match."""
    return _to_bitmask(
        left[position] == right[position] for position in range(_CONTEXT_LENGTH)
    )


def _max_window_matches(match_mask: Column) -> Column:
    """Return the maximum number of matching positions in any window of a context."""
    window_masks = (
        ((1 << WINDOW) - 1) << start for start in range(_LEFT_CONTEXT_LENGTH + 1)
    )
    return F.greatest(
        *(
            F.bit_count(match_mask.bitwiseAND(window_mask))
            for window_mask in window_masks
        )
    )
