"""Quality filters with limits that adapt to each language and source.

Typical values vary: German words are long, and a programming forum is full of symbols. Each signal is
summarised per language and source in a quantile sketch with logarithmic buckets (DDSketch; Masson, Rim and Lee,
VLDB 2019). These sketches merge exactly by summing their counts, so they cover every document and give the same
limits regardless of partitioning. A document fails when it lies far outside the quartiles of its peer group. This
rejects nothing in a clean corpus, whereas a percentile cutoff always would.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.corpus import (
    document_key,
    evaluate_once,
    sanitize_text,
    exclude_documents,
)
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import Materializer, materialize, workspace

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
_PEER_GROUP_KEYS = ["lang", "source"]
# Buckets have a relative width of 2%, and are never narrower than 2% of the smallest value of interest.
_BUCKET_WIDTH, _SMALLEST_VALUE = 0.02, 0.001


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. `least_spread` is a floor on the interquartile range for groups with little variation."""

    name: str
    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, low_is_bad=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("non_letters", "n_non_letters", "word_chars", 0.1),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, prior_documents: int = 100
) -> DataFrame:
    """Return each row's `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept` and the signals that are `outliers`.

    `docs` must have `lang` and `source`. See `compute_quality_counts` for the counts and `compute_adaptive_limits`
    for the parameters. A null or empty text has no words and fails the base rules. Long texts are not truncated. A
    null language or source is grouped with the empty string and treated like any other group. Limits are inclusive.
    Duplicate rows are each counted and returned, ids pass through unchanged, other columns are ignored, and empty
    input gives an empty result.
    """
    evaluated = _apply_quality_rules(docs, iqr_multiplier, prior_documents, materialize)
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers")


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, prior_documents: int = 100
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    with workspace() as store:
        rejected = _apply_quality_rules(
            docs, iqr_multiplier, prior_documents, store
        ).filter(~F.col("kept"))
        rejected = materialize(rejected.select("document").distinct(), "low-quality")
    return exclude_documents(docs, rejected, *_PEER_GROUP_KEYS)


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules. Words are split on ASCII whitespace, and blank lines are ignored.

    `n_dup_lines` counts lines identical to an earlier one. `n_repeat_words` counts words covered by an 8-gram that
    occurs more than once. A text fails the base rules if it has under 20 words, or over 30% of them in such 8-grams.
    """
    text = sanitize_text(docs)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    n_words = F.col("n_words")
    return docs.select(
        "doc_id",
        document_key(docs, *_PEER_GROUP_KEYS).alias("document"),
        *(
            sanitize_text(docs, group_key).alias(group_key)
            for group_key in _PEER_GROUP_KEYS
        ),
        F.inline(F.zip_with(F.array(words), F.array(lines), build_counts)),
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    )


def sketch_signals(quality_counts: DataFrame) -> DataFrame:
    """Build sketch rows (`lang`, `source`, `signal`, `bucket`, `documents`) from documents that pass the base rules.

    Sketches are mergeable: the union of the sketches of several batches is the sketch of the combined data.
    """
    buckets = (
        F.struct(
            F.lit(signal.name).alias("signal"),
            F.floor(
                F.log1p(signal.value / _SMALLEST_VALUE) / _BUCKET_WIDTH + 0.5
            ).alias("bucket"),
        )
        for signal in SIGNALS
    )
    entries = quality_counts.filter(~F.col("base_failed")).select(
        *_PEER_GROUP_KEYS, F.inline(F.array(*buckets))
    )
    return entries.groupBy(*_PEER_GROUP_KEYS, "signal", "bucket").agg(
        F.count("*").alias("documents")
    )


def compute_adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, prior_documents: int = 100
) -> DataFrame:
    """Compute `low` and `high` limits for each `lang` and `source`, with one column per signal.

    The limits lie `iqr_multiplier` interquartile ranges beyond the quartiles. A source's quartiles are shrunk toward
    those of its language, and these toward those of the corpus, with a prior weight of `prior_documents`. This
    prevents a small group of bad documents from determining its own limits.
    """
    quartiles = _compute_quartiles(sketches, ["signal"]).drop("documents")
    keys = ["signal"]
    group_weight = F.col("documents") / (F.col("documents") + prior_documents)
    for group_key in _PEER_GROUP_KEYS:
        parent_quartiles = quartiles.withColumnsRenamed(
            {"q1": "wider_q1", "q3": "wider_q3"}
        )
        joined = lookup_join(
            _compute_quartiles(sketches, [*keys, group_key]), parent_quartiles, keys
        )
        keys = [*keys, group_key]
        smoothed = (
            (group_weight * F.col(q) + (1 - group_weight) * F.col(f"wider_{q}")).alias(
                q
            )
            for q in ("q1", "q3")
        )
        quartiles = joined.select(*keys, *smoothed)

    def build_limits(signal: Signal) -> Column:
        margin = iqr_multiplier * F.greatest(
            F.col("q3") - F.col("q1"), F.lit(signal.least_spread)
        )
        low = F.col("q1") - margin if signal.low_is_bad else F.lit(0.0)
        bounds = F.struct(low.alias("low"), (F.col("q3") + margin).alias("high"))
        return F.max(F.when(F.col("signal") == signal.name, bounds)).alias(signal.name)

    return quartiles.groupBy(*_PEER_GROUP_KEYS).agg(*map(build_limits, SIGNALS))


def _apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float, prior_documents: int, store: Materializer
) -> DataFrame:
    quality_counts = store(compute_quality_counts(docs), "quality-counts")
    sketches = store(sketch_signals(quality_counts), "quality-sketches")
    limits = store(
        compute_adaptive_limits(sketches, iqr_multiplier, prior_documents),
        "quality-limits",
    )
    outlier_names = (
        F.when(
            ~signal.value.between(
                F.col(signal.name)["low"], F.col(signal.name)["high"]
            ),
            signal.name,
        )
        for signal in SIGNALS
    )
    return (
        lookup_join(quality_counts, limits, _PEER_GROUP_KEYS, "left")
        .withColumn("outliers", F.concat_ws(",", *outlier_names))
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
    )


def _compute_quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge sketches by `keys` and compute quartiles. A merged sketch has a few hundred buckets at any group size."""
    merged = sketches.groupBy(*keys, "bucket").agg(
        F.sum("documents").alias("documents")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("documents").over(
        group_window.orderBy("bucket")
    ) / F.sum("documents").over(group_window)
    bucket_value = F.expm1(F.col("bucket") * _BUCKET_WIDTH) * _SMALLEST_VALUE
    q1, q3 = (
        F.min(F.when(F.col("share") >= quantile, bucket_value))
        for quantile in (0.25, 0.75)
    )
    aggs = [q1.alias("q1"), q3.alias("q3"), F.sum("documents").alias("documents")]
    return merged.withColumn("share", cumulative_fraction).groupBy(*keys).agg(*aggs)


def _count_repeated_words(words: Column) -> Column:
    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, start: F.struct(ngram.alias("run"), start.alias("at")),
            )
        )
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_repeats,
            evaluate_once(
                evaluate_once(sorted_ngrams, find_repeat_starts), count_covered_words
            ),
        ).otherwise(0)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["run"].isin(
                F.get(sorted_ngrams, i - 1)["run"], F.get(sorted_ngrams, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)
