"""Store token IDs as Parquet list columns that a training job can read selectively.

`tokens/` holds shards sorted by ascending `doc_id`, with one row per document. Row groups and pages are kept
small, and Parquet's page index records each page's range of IDs and offsets. Reading a few documents, a range of
the token stream or only the lengths therefore decodes little extra data. `shards/` holds each shard's start
offset in the stream. It is written last, so incomplete output cannot be read by mistake.
"""

import zlib
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.llm.arrays import to_list_array, lengths_to_offsets, pack_ids
from wardtally.llm.corpus import select_texts
from wardtally.llm.tasks import Batches, map_slices
from wardtally.llm.vocabulary import Vocabulary
from wardtally.sources.files import join

# Limits the size of the shard table, which is summed in a single task and broadcast.
MAX_SHARDS = 1_000_000

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, shard_end long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, tokens_before long, shard_tokens long"


@dataclass(frozen=True)
class Layout:
    """Parquet layout for token IDs. Dictionary encoding suits natural text; delta suits steadily increasing IDs."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "compression": "zstd",
            # The v2 writer uses packed delta encoding for integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each text, append `end_id` and write the token IDs to the new directory `path` by ascending `doc_id`.

    Null or empty texts produce only `end_id`, and long texts are never truncated. Duplicate rows are preserved.
    Ties on `doc_id` are broken by text hash, and null IDs sort last. Other columns are ignored. Empty input
    produces files with no rows. `shards` defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    shards = min(
        shards or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS
    )

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in batches:
            token_ids, lengths = vocabulary.encode(batch["text"])
            offsets = tokens_written + lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_start": offsets[:-1],
                    "shard_end": offsets[1:],
                    "token_ids": to_list_array(
                        np.insert(token_ids, np.cumsum(lengths), end_id), lengths + 1
                    ),
                }
            )

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = map_slices(
        sorted_docs.withColumn("shard", F.spark_partition_id()),
        encode_shard,
        _TOKENS_SCHEMA,
    )
    encoded.write.options(**layout.writer_options()).parquet(join(path, "tokens"))

    shard_sizes = (
        _read(spark, path, "tokens", _TOKENS_SCHEMA)
        .groupBy("shard")
        .agg(F.max("shard_end").alias("shard_tokens"))
    )
    shard_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.select(
        "shard", shard_offset.alias("tokens_before"), "shard_tokens"
    ).write.parquet(join(path, "shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the token stream, `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the page index, and `token_ids` is read only if selected.
    """
    return _with_global_offsets(
        _read(spark, path, "tokens", _TOKENS_SCHEMA),
        _read(spark, path, "shards", _SHARDS_SCHEMA),
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like `read_token_files`, but return only tokens in [`start`, `stop`), reading just the pages that hold them."""
    shards = _read(spark, path, "shards", _SHARDS_SCHEMA)
    shard_offset = F.col("tokens_before")
    overlapping_shards = shards.filter(
        (shard_offset < stop)
        & (shard_offset + F.col("shard_tokens") > start)
        & F.lit(start < stop)
    )
    first, last = overlapping_shards.agg(
        *(agg_func(F.struct("shard", shard_offset)) for agg_func in (F.min, F.max))
    ).first()
    shard, in_range = F.col("shard"), F.lit(False)
    if first:
        in_range = (
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (F.col("shard_end") > start - first.tokens_before)
            )
            & (
                (shard < last.shard)
                | (F.col("shard_start") < stop - last.tokens_before)
            )
        )
    clipped_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - clipped_start
    return _with_global_offsets(
        _read(spark, path, "tokens", _TOKENS_SCHEMA).filter(in_range), shards
    ).select(
        "doc_id",
        clipped_start.alias("start"),
        length.alias("n_tokens"),
        F.slice(
            "token_ids",
            (clipped_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        ).alias("token_ids"),
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `token_ids` in rows read from token files with `ids_crc32`, the CRC-32 of the packed IDs."""

    def checksum_batches(batches: Batches) -> Batches:
        for batch in batches:
            checksums = pa.array(
                map(zlib.crc32, pack_ids(batch["token_ids"]).to_pylist()), pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    return map_slices(
        tokens,
        checksum_batches,
        f"{tokens.drop('token_ids').schema.toDDL()}, ids_crc32 long",
        "token_ids",
    )


def _read(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(join(path, name))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(F.broadcast(shards), "shard").select(
        "doc_id",
        (F.col("tokens_before") + F.col("shard_start")).alias("start"),
        (F.col("shard_end") - F.col("shard_start")).alias("n_tokens"),
        "token_ids",
    )
