"""Count tokens with a cache keyed by text digest, so that each distinct text is encoded only once."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.corpus import text_digest, select_texts
from wardtally.llm.tasks import Batches, map_slices
from wardtally.llm.vocabulary import Vocabulary
from wardtally.sources.files import Folder, join
from wardtally.sources.scratch import materialize, materialized, new_scratch_path

_COUNTS_SCHEMA = "digest binary, n_tokens long"
_IRREGULAR_WHITESPACE = r"[\t-\r]\s*| \s+"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` and `n_tokens`, without adding special tokens or truncating.

    `tokenizer_path` is a `.json` file for tokenizers or a `.model` file for sentencepiece. `cache_dir` is a shared
    cache of counts, keyed by digests of the tokenizer version and the normalised text. Only distinct cache misses
    are encoded, and their counts are appended to the cache. Repeated or concurrent runs are safe because counts
    are deduplicated on read. If `cache_dir` is omitted, a new cache is created for the call.

    Whitespace is collapsed only if the tokenizer does the same, so normalisation never changes a count. Null or
    empty texts have zero bytes and tokens, and long texts are counted in full. IDs pass through unchanged,
    duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    cache_dir, partition_dir = (
        cache_dir or new_scratch_path(spark, "token-counts"),
        f"tokenizer={vocabulary.version}",
    )

    def read_cache() -> DataFrame:
        if not Folder(spark, cache_dir).exists(partition_dir):
            return spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        return spark.read.schema(_COUNTS_SCHEMA).parquet(join(cache_dir, partition_dir))

    def compute_counts(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "n_tokens": vocabulary.encode(batch["text"])[1],
                }
            )

    normalised = (
        F.regexp_replace("text", _IRREGULAR_WHITESPACE, " ")
        if vocabulary.collapses_white_space
        else F.col("text")
    )
    texts = select_texts(docs).withColumn("digest", text_digest(normalised))
    sizes = texts.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"
    )
    sizes = materialize(sizes, "text-digests")
    digests = sizes.select("digest").distinct()
    with materialized(
        digests.join(read_cache(), "digest", "left_anti"), "misses"
    ) as cache_misses:
        if not cache_misses.isEmpty():
            # Duplicates are merged before the shuffle. With few misses, Spark pushes the join below the aggregation.
            uncached = (
                texts.groupBy("digest")
                .agg(F.first("text").alias("text"))
                .join(cache_misses, "digest", "left_semi")
            )
            map_slices(uncached, compute_counts, _COUNTS_SCHEMA).write.mode(
                "append"
            ).parquet(join(cache_dir, partition_dir))
    # Spark can split a skewed digest across tasks only if the join does not reuse an aggregation's shuffle.
    counts = materialize(
        read_cache().join(digests, "digest", "left_semi").dropDuplicates(["digest"]),
        "wanted-counts",
    )
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
