"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

Menus, footers and licence notices recur with small changes, such as a date. Lines are compared as sets of
lower-case words. Exact duplicates are first aggregated map-side, so a footer on a third of all pages is one row in
the similarity join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import WORD_PATTERN
from wardtally.llm.corpus import (
    document_key,
    unique_column_name,
    evaluate_once,
    sanitize_text,
)
from wardtally.llm.similar_lines import lines_with_earlier_match
from wardtally.llm.token_sets import exact_threshold
from wardtally.sources.scratch import materialize, workspace


def duplicate_line_report(
    docs: DataFrame, threshold: float = 0.8, block_entries: int = 10_000
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_removed` and deduplicated `text`.

    Lines are split on `\\n` and ordered by document id, then by position. A line is removed if its word-level Jaccard
    similarity to any earlier line, removed or not, is greater than or equal to `threshold`. Lines with no words are
    always retained. `block_entries` only controls how finely the work on common words is partitioned.

    Null texts stay null and, like empty texts, have zero lines. Long texts and lines are not truncated. Rows with the
    same id and text count as one document and get the same result. Different texts with the same id are ordered by
    hash, and null ids sort last. Other columns are ignored, and empty input returns an empty result.
    """
    result_df, result_col = _with_dedup_result(
        docs.select("doc_id", "text"), threshold, block_entries
    )
    return result_df.select("doc_id", f"{result_col}.*")


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, block_entries: int = 10_000
) -> DataFrame:
    """Deduplicate the lines of `text` as in `duplicate_line_report`, preserving all rows and columns.

    If there is an `n_chars` column, it is recomputed for rows whose text changed.
    """
    result_df, result_col = _with_dedup_result(docs, threshold, block_entries)
    updates = {"text": F.col(result_col)["text"]}
    if "n_chars" in docs.columns:
        length = F.length(updates["text"]).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col(result_col)["n_removed"] > 0, length
        ).otherwise(F.col("n_chars"))
    return result_df.withColumns(updates).drop(result_col)


def _with_dedup_result(
    docs: DataFrame, threshold: float, block_entries: int
) -> tuple[DataFrame, str]:
    """Add the deduplication result to `docs` as a struct column. Return the DataFrame and the column name."""
    retained_df = _find_retained_lines(docs, threshold, block_entries)
    result_col = unique_column_name(docs, "outcome")

    def deduplicate(lines: Column) -> Column:
        retained_indices = F.coalesce(retained_df["numbers"], F.array())
        wordless_indices = F.array_compact(
            F.transform(lines, lambda line, idx: F.when(~_has_word(line), idx))
        )
        retained_lines = F.transform(
            F.sort_array(F.concat(retained_indices, wordless_indices)),
            lambda idx: lines[idx],
        )
        deduplicated = evaluate_once(
            retained_lines,
            lambda retained: build_result(
                lines, retained, F.array_join(retained, "\n")
            ),
        )
        is_unchanged = F.size(retained_indices) == F.size(F.array_remove(lines, ""))
        return F.when(
            is_unchanged, build_result(lines, lines, sanitize_text(docs))
        ).otherwise(deduplicated)

    def build_result(lines: Column, retained_lines: Column, text: Column) -> Column:
        return F.struct(
            F.when(docs["text"] != "", F.size(lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            (F.size(lines) - F.size(retained_lines)).cast("long").alias("n_removed"),
            F.when(docs["text"].isNotNull(), text).alias("text"),
        )

    # Precompute the join key. Inlined in the join condition, it would be rehashed for every sort comparison.
    join_key_col = unique_column_name(docs, "key")
    joined_df = docs.withColumn(join_key_col, document_key(docs)).join(
        retained_df, F.col(join_key_col) == retained_df["document"], "left"
    )
    results = F.transform(F.array(F.split(sanitize_text(docs), "\n")), deduplicate)
    return joined_df.select(docs["*"], F.explode(results).alias(result_col)), result_col


def _has_word(line: Column) -> Column:
    """Check whether a line contains a word, skipping decoding and the regex if its first byte is an ASCII letter."""
    return (
        ((line >= "A") & (line < "["))
        | ((line >= "a") & (line < "{"))
        | line.rlike(WORD_PATTERN)
    )


def _find_retained_lines(
    docs: DataFrame, threshold: float, block_entries: int
) -> DataFrame:
    """Return each `document` with the `numbers` of its lines that contain a word and have no earlier match."""
    # Compute the key before exploding to avoid hashing the full text once per line.
    keyed_df = docs.select(
        document_key(docs).alias("document"), sanitize_text(docs).alias("whole")
    )
    occurrences_df = keyed_df.select(
        "document", F.posexplode(F.split("whole", "\n")).alias("number", "text")
    )
    occurrences_df = occurrences_df.filter(_has_word(F.col("text")))
    distinct_df = occurrences_df.groupBy("text").agg(
        F.min(F.struct("document", "number")).alias("first")
    )
    with workspace() as store:
        lines_df = store(
            distinct_df.withColumn("line", F.monotonically_increasing_id()), "lines"
        )
        duplicates_df = lines_with_earlier_match(
            lines_df, exact_threshold(threshold), block_entries, store
        )
        retained_df = lines_df.join(duplicates_df, "line", "left_anti").select(
            "first.*"
        )
        return materialize(
            retained_df.groupBy("document").agg(
                F.collect_list("number").alias("numbers")
            ),
            "kept-lines",
        )
