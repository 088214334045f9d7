"""Detect hot keys and join on them without sending all their rows to one task.

The placeholder record for unidentified patients, or a holding account for charges, can make up a third of a table.
A bounded sample identifies such keys. The sample only affects partitioning:
every row is still processed, and any partitioning gives the same result.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.ranking import top_k

# Session config: a key with fewer rows than this is never treated as hot.
MIN_PIECE_ROWS_SETTING = "spark.wardtally.minPieceRows"

_MIN_PIECE_ROWS = 5_000
_PIECES_PER_PARTITION = 8
_MAX_PIECES = 20_000
_SAMPLES_PER_PIECE = 16
# Rows take several times more space in a sort or a hash table than on disk.
_MEMORY_EXPANSION_FACTOR = 8

Transform = Callable[[DataFrame], DataFrame]


def without_repeats(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows."""
    return rows.distinct()


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key columns. Colliding keys are treated alike, which is harmless."""
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task, with the range boundaries that split them into even slices.

    `cuts` holds at most `_MAX_PIECES` sorted boundaries of (key hash, *order), regardless of table size.
    """

    keys: Sequence[str]
    cuts: list[Row]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
    ) -> "HotKeys":
        """Detect hot keys by sampling `rows` in one narrow scan. The `order` columns must not be null."""
        conf = rows.sparkSession.conf
        min_slice_rows = int(conf.get(MIN_PIECE_ROWS_SETTING, str(_MIN_PIECE_ROWS)))
        num_slices = min(
            int(conf.get("spark.sql.shuffle.partitions")) * _PIECES_PER_PARTITION,
            _MAX_PIECES,
        )
        samples_per_slice = min(_SAMPLES_PER_PIECE, min_slice_rows)

        # The sampling rate targets the smallest slices. Capping each random bucket bounds the total sample size.
        sampled_df = (
            rows.select(key_hash(keys).alias("_key"), *order)
            .sample(samples_per_slice / min_slice_rows, seed=0)
            .withColumn("_draw", F.rand(seed=1 << 32))
            .withColumn("_lot", F.floor(F.col("_draw") * num_slices))
        )
        capped_df = top_k(
            sampled_df, ["_lot"], [F.col("_draw")], _SAMPLES_PER_PIECE, "_place"
        )
        samples = sorted(capped_df.drop("_draw", "_lot", "_place").collect())
        boundaries = samples[
            :: max(samples_per_slice, math.ceil(len(samples) / num_slices))
        ]
        boundaries_per_key = Counter(boundary[0] for boundary in boundaries)
        return cls(
            keys,
            [
                boundary
                for boundary in boundaries
                if boundaries_per_key[boundary[0]] > 1
            ],
        )

    def __bool__(self) -> bool:
        return bool(self.cuts)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return key_hash(self.keys).isin(sorted({boundary[0] for boundary in self.cuts}))

    @property
    def has_hot_copies(self) -> bool:
        """Whether a row has so many duplicates that range partitioning cannot balance the slices."""
        return len(set(self.cuts)) < len(self.cuts)


@dataclass(frozen=True)
class Spread:
    """A repartitioning strategy that scales the partition count with table size to bound the data per task.

    `tasks` is the partition count; None defers to Spark. The `apart` columns can split one key across partitions.
    """

    tasks: int | None = None
    apart: Sequence[str] = ()

    @classmethod
    def of(cls, *tables: DataFrame, apart: Sequence[str]) -> "Spread":
        """Derive the partition count from the source size of `tables` and the session's advisory partition size."""
        spark = tables[0].sparkSession
        target_bytes = _get_conf_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        num_partitions = math.ceil(
            _MEMORY_EXPANSION_FACTOR
            * sum(map(_estimate_source_bytes, tables))
            / target_bytes
        )
        return cls(
            (
                max(num_partitions, spark.sparkContext.defaultParallelism)
                if num_partitions > 1
                else None
            ),
            apart,
        )

    def by_key(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys`. A join preserves this partitioning only if both sides are co-partitioned."""
        return rows.repartition(self.tasks, *keys) if self.tasks else rows

    def evenly(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by `keys` and the `apart` columns, splitting each key across partitions."""
        return self.by_key(rows, [*keys, *self.apart])


def deduplicate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate hot-key rows, since a hash shuffle cannot split identical rows. Other duplicates may remain."""
    hot_keys = HotKeys.find(rows, keys)
    return (
        rows.filter(~hot_keys.is_hot).union(rows.filter(hot_keys.is_hot).distinct())
        if hot_keys
        else rows
    )


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    then: Transform = lambda df: df,
    like: DataFrame | None = None,
    spread: Spread = Spread(),
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join to a dimension of any size with one row per key.

    Hot-key facts use a broadcast join to their few dimension rows, which avoids shuffling them by key. All other
    facts use a regular shuffle join. `then` must be a per-key transform, such as deduplicating or grouping by
    the join key. It runs on both branches before the union, so it reuses the join's shuffle.
    If that transform holds its rows in memory, pass a `spread` to repartition both branches for it.
    If `facts` is expensive to compute, pass its source as `like` to sample that for hot keys instead.
    """
    if any(facts.schema[key].dataType != dimension.schema[key].dataType for key in on):
        raise TypeError(
            f"The keys {list(on)} must have the same types on both sides, or they hash differently"
        )
    hot = HotKeys.find(facts if like is None else like, on)
    if not hot:
        return then(
            spread.by_key(facts, on).join(spread.by_key(dimension, on), list(on), how)
        )
    non_skewed_df = spread.by_key(facts.filter(~hot.is_hot), on).join(
        spread.by_key(dimension, on), list(on), how
    )
    # Safe to broadcast: one row per hot key, and HotKeys bounds the number of keys.
    skewed_df = spread.evenly(facts.filter(hot.is_hot), on).join(
        F.broadcast(dimension.filter(hot.is_hot)), list(on), how
    )
    return then(non_skewed_df).unionByName(then(skewed_df))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    then: Transform = lambda df: df,
    like: DataFrame | None = None,
    spread: Spread = Spread(),
) -> DataFrame:
    """Join to a stored dimension after deduplicating it.

    The dimension is broadcast if its file-based size estimate is within the session's broadcast threshold, and
    goes through `skew_join` otherwise. The size check does not compute the dimension.
    """
    if _is_broadcastable(dimension):
        return then(
            spread.evenly(facts, on).join(
                F.broadcast(dimension.distinct()), list(on), how
            )
        )
    deduplicated_dimension = spread.by_key(dimension, on).dropDuplicates(list(on))
    return skew_join(
        facts, deduplicated_dimension, on, how, then=then, like=like, spread=spread
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size)) <= _get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`, skipping those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    default_size = _get_conf_bytes(rows.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes if size != default_size)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.match(
        r"(-?\d+)([kmgt]?)", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
