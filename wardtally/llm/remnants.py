"""Near-duplicate removal for documents that have already been through line deduplication.

Line deduplication reduces a near duplicate to its edited lines, leaving a fragment that no longer matches anything. It
can also remove everything that distinguished two documents. A trimmed document is therefore compared in both its
original and current versions, however little was removed, and is dropped if either has an earlier near duplicate.
Versions are matched by their line hashes, so this adds no extra shuffles of the texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.corpus import text_digest, document_key, sanitize_text, select_texts
from wardtally.llm.near_duplicates import (
    find_cluster_representatives,
    select_one_row_per_key,
)
from wardtally.operators.skew import skew_join
from wardtally.sources.scratch import materialize, workspace

# Columns identifying a version's document, in the sort order used to choose the cluster representative.
_FINGERPRINT_COLUMNS = ["is_short", "document"]


def drop_duplicates_and_fragments(
    docs: DataFrame, original_docs: DataFrame, min_words: int = 20
) -> DataFrame:
    """Keep one row, with all columns, per near-duplicate cluster, dropping documents trimmed to under `min_words`.

    `original_docs` holds the documents before line deduplication. A text there is a document's original version if it
    has the same id and contains all its lines and more. Each cluster keeps the smallest id among members that are long
    enough. Rows whose id is null or shared by different texts have no known original, so they are treated as fragments
    whenever they are too short. Otherwise this behaves like `cluster_near_duplicates`.
    """
    is_short = (~sanitize_text(docs).rlike(rf"\A(?:\s*+\S++){{{min_words}}}")).alias(
        "is_short"
    )
    with workspace() as store:
        current = store(
            docs.select(
                "doc_id",
                document_key(docs).alias("document"),
                is_short,
                _text_fingerprint(docs),
            ),
            "present",
        )
        current_by_id = current.groupBy("doc_id").agg(
            (F.min("document") != F.max("document")).alias("is_shared"),
            *(F.first(name).alias(name) for name in ("document", "is_short", "form")),
        )
        original_fingerprints = store(
            original_docs.select(
                original_docs["doc_id"].cast(docs.schema["doc_id"].dataType),
                _text_fingerprint(original_docs),
            ),
            "uncut",
        )
        original_versions = skew_join(
            original_fingerprints.toDF("doc_id", "whole"),
            current_by_id.filter("NOT is_shared"),
            ["doc_id"],
        )
        original_versions = original_versions.filter(
            "whole.digest != form.digest AND size(array_except(form.lines, whole.lines)) = 0"
        )
        original_versions = store(
            original_versions.select(*_FINGERPRINT_COLUMNS, "whole.digest"), "earlier"
        )
        fragments = original_versions.filter("is_short")
        versions = (
            current.join(fragments, "document", "left_anti")
            .select(*_FINGERPRINT_COLUMNS, "form.digest")
            .union(original_versions)
        )

        first_per_digest = versions.groupBy("digest").agg(
            F.min(F.struct(*_FINGERPRINT_COLUMNS)).alias("first")
        )
        by_digest = (
            select_texts(docs)
            .union(select_texts(original_docs))
            .groupBy(text_digest(F.col("text")).alias("digest"))
        )
        representatives = find_cluster_representatives(
            by_digest.agg(F.first("text").alias("text")).join(
                first_per_digest, "digest"
            )
        )
        rejected_dfs = [
            versions.join(representatives, "digest").filter(
                "document != leader.document"
            ),
            fragments,
            current.filter("is_short").join(
                current_by_id.filter("is_shared").select("doc_id"),
                "doc_id",
                "left_semi",
            ),
            current.filter("is_short AND doc_id IS NULL"),
        ]
        keep_flags = reduce(
            DataFrame.union,
            (
                df.select("document", F.lit(df is current))
                for df in [current, *rejected_dfs]
            ),
        )
        keep_decisions = (
            keep_flags.toDF("document", "stays")
            .groupBy("document")
            .agg(F.bool_and("stays").alias("stays"))
        )
        retained_keys = materialize(
            keep_decisions.filter("stays").select("document"), "staying"
        )
    return select_one_row_per_key(docs, retained_keys)


def _text_fingerprint(docs: DataFrame) -> Column:
    """Return the text digest and line hashes, used to detect whether one text is a trimmed version of another."""
    text = sanitize_text(docs)
    line_hashes = F.transform(
        F.array_remove(F.split(text, "\n"), ""), lambda line: F.xxhash64(line)
    ).alias("lines")
    return F.struct(text_digest(text).alias("digest"), line_hashes).alias("form")
