"""Input conventions shared by all corpus operators, and helpers for joining results back to input rows.

Null text is treated as empty. Ids may be null or duplicated, so a document is keyed by both its id and its
text, and rows with the same key get the same result. Operators that report on documents return one row per
input row and ignore other columns. Operators that filter or edit documents pass all other columns through
unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.sources.files import join

# Replaces null ids so that those documents sort last.
NULL_ID_SENTINEL = (1 << 63) - 1


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<table>.parquet` from the source directory."""
    return spark.read.parquet(join(source_dir, f"{table}.parquet"))


def sanitize_text(docs: DataFrame, column: str = "text") -> Column:
    """Return a column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(docs[column].cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), sanitize_text(docs).alias("text")
    )


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of a text. It is non-nullable so that joins do not recompute it for a null check."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def document_key(docs: DataFrame, *extra_columns: str) -> Column:
    """Build the key that identifies and sorts documents: the id, then a hash of the text and `extra_columns`."""
    return F.struct(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID_SENTINEL)).alias("rank"),
        F.xxhash64(
            *(sanitize_text(docs, column) for column in ("text", *extra_columns))
        ).alias("version"),
    )


def exclude_documents(
    docs: DataFrame, excluded_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Drop rows whose `document_key` is in the `document` column of `excluded_df`, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    match_col = unique_column_name(docs, "match")
    # Avoid an anti-join: Spark would inline the key into the join condition and hash two texts per sort comparison.
    keyed_df = docs.withColumn(key_col, document_key(docs, *extra_columns))
    excluded_keys_df = excluded_df.select(F.col("document").alias(match_col))
    return (
        keyed_df.join(excluded_keys_df, F.col(key_col) == F.col(match_col), "left")
        .filter(F.isnull(match_col))
        .drop(key_col, match_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), func)[0]
