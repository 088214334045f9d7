"""Queries that run each corpus operator on a directory of tables with production settings.

The directory holds `documents`, `pages`, `conversations` and `benchmark` as `NAME.parquet`. Large outputs, such as
token ids, are reported as counts and checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.byte_bpe import round_trip
from wardtally.llm.conversations import repair_conversations
from wardtally.llm.corpus import read_corpus
from wardtally.llm.decontamination import find_benchmark_overlaps
from wardtally.llm.language_id import identify_languages, train_language_model
from wardtally.llm.line_dedup import duplicate_line_report
from wardtally.llm.main_text import extract_main_text
from wardtally.llm.manifest import build_manifest
from wardtally.llm.near_duplicates import cluster_near_duplicates
from wardtally.llm.quality import evaluate_quality
from wardtally.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wardtally.llm.token_counts import count_tokens
from wardtally.llm.token_files import (
    compute_checksums,
    read_token_files,
    write_token_files,
)
from wardtally.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from wardtally.sources.scratch import new_scratch_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def token_file_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's location, length and checksum."""
    output = output or new_scratch_path(spark, "token-files")
    write_token_files(read_corpus(spark, source), output, tokenizer, end_id)
    return compute_checksums(read_token_files(spark, output))


def token_counts(
    spark: SparkSession,
    source: str,
    cache: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a context window of `limit` tokens."""
    counts = count_tokens(read_corpus(spark, source), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return whether the crawl rules allow each page. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array)).toDF("host", "path", "verdict")
    return apply_url_rules(read_corpus(spark, source, "pages"), rules)


def deduplicated_lines(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Report each document after removing exact and near duplicates of earlier lines in the corpus."""
    return duplicate_line_report(read_corpus(spark, source), threshold)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and how many benchmark items it overlaps."""
    overlaps = find_benchmark_overlaps(
        read_corpus(spark, source), read_corpus(spark, source, "benchmark")
    )
    return overlaps.select(
        "doc_id", "contaminated", F.size("item_ids").cast("long").alias("n_items")
    )


def bpe_round_trip(
    spark: SparkSession, source: str, ranks: str = BPE_RANKS_FILE
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    return round_trip(read_corpus(spark, source), ranks, packed=True).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(
    spark: SparkSession, source: str, max_documents: int = 8_000
) -> DataFrame:
    """Predict each document's language. A 20% split and all documents with a null id are `held_out` from training."""
    docs = read_corpus(spark, source)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = train_language_model(docs.filter(~held_out), max_documents)
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality filters."""
    return evaluate_quality(read_corpus(spark, source))


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether another document represents it."""
    return cluster_near_duplicates(read_corpus(spark, source), threshold)


def membership_proofs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each document's corpus membership proof, and save the manifest to `output` if given."""
    manifest = build_manifest(read_corpus(spark, source))
    if output:
        manifest.save(output)
    return manifest.proofs()


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Repair the conversations so that they are valid input for a chat template."""
    return repair_conversations(read_corpus(spark, source, "conversations")).repaired()


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus(spark, source, "pages"))
