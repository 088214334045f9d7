"""From raw documents to the token ids of a training set.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of input tables. Every stage except the
last preserves its input columns. See the operators' docstrings for how nulls, empty and long texts, ties and
duplicate rows are handled. Every stage returns an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.byte_bpe import round_trip
from wardtally.llm.corpus import read_corpus
from wardtally.llm.decontamination import drop_contaminated
from wardtally.llm.line_dedup import drop_duplicate_lines
from wardtally.llm.quality import drop_low_quality
from wardtally.llm.queries import BPE_RANKS_FILE
from wardtally.llm.remnants import drop_duplicates_and_fragments
from wardtally.sources.scratch import materialize, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines. All rows are kept; the next stage drops leftover fragments."""
    return drop_duplicate_lines(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact copies, near-duplicates and repeated rows, keeping one row with the smallest id per group.

    A document that had lines removed is also compared using its original text in `documents`, and is dropped if
    fewer than 20 words remain.
    """
    return drop_duplicates_and_fragments(docs, read_corpus(spark, sf_dir))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `n_tokens`, `token_ids` and decoded `text`."""
    return round_trip(docs, BPE_RANKS_FILE).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each reads the previous stage's output from the shared directory."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace() as write_intermediate:
        for stage_number, (name, stage) in enumerate(cleaning_stages, start=1):
            # The last table must outlive the workspace because the returned DataFrame still reads from it.
            write = (
                materialize
                if stage_number == len(cleaning_stages)
                else write_intermediate
            )
            docs = write(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    paths = parser.parse_args()
    run_pipeline(
        SparkSession.builder.appName("corpus_pipeline").getOrCreate(), paths.source
    ).write.parquet(paths.output)
