"""Group variants of visit descriptions under a canonical reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.near_match import one_edit_candidates
from wardtally.operators.remarks import extract_stated_reasons
from wardtally.operators.skew import lookup_join
from wardtally.operators.tally import revenue_split, tally
from wardtally.sources.scratch import materialize

NO_REASON = "(not stated)"

# A variant is treated as a typo only if its fuzzy match is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 10


def visit_reason_groups(encounters: DataFrame) -> DataFrame:
    """Map each description to its canonical `reason`, with encounter row counts per description and per reason.

    Descriptions share a reason if they differ only in case, whitespace, punctuation, accents, stop words, a
    single-character typo, insignificant word order, or a remark, such as a ward, that has no effect on the visits
    (see `wardtally.operators.remarks`). Each reason is labeled with its most frequent variant. Join on `description`
    to regroup any report by reason.
    """
    return _with_reasons(encounters).select(
        "description",
        "reason",
        "num_encounter",
        "reason_descriptions",
        "reason_encounters",
    )


def revenue_by_reason(encounters: DataFrame) -> DataFrame:
    """Aggregate revenue over all encounter rows by reason (see `visit_reason_groups`), highest cost first."""
    return (
        tally(
            _with_reasons(encounters),
            "reason",
            also=[F.count("*").alias("num_description")],
        )
        .select("reason", "num_description", "num_encounter", *revenue_split())
        .orderBy(F.desc("cost"), "reason")
    )


def _with_reasons(encounters: DataFrame) -> DataFrame:
    """Aggregate by description and add the canonical reason. Text is processed once per description, not per visit."""
    normalized = tally(encounters, "description").join(
        extract_stated_reasons(encounters), "description", "left"
    )
    descriptions = materialize(normalized.fillna({"words": ""}), "descriptions")
    frequency_sort_key = F.struct((-F.col("num_encounter")).alias("rarity"), "stated")
    variants = descriptions.groupBy("words").agg(
        F.sum("num_encounter").alias("visits"),
        F.count("*").alias("descriptions"),
        F.min(frequency_sort_key).alias("commonest"),
    )
    canonical_words = F.coalesce("meant", "words")
    corrected = variants.join(_find_typos(variants), "words", "left").withColumn(
        "meant", canonical_words
    )
    reason_label = F.when(F.col("meant") == "", NO_REASON).otherwise(
        F.min("commonest")["stated"]
    )
    reasons = corrected.groupBy("meant").agg(
        reason_label.alias("reason"),
        F.sum("descriptions").alias("reason_descriptions"),
        F.sum("visits").alias("reason_encounters"),
    )
    reason_lookup = corrected.select("words", "meant").join(reasons, "meant")
    return lookup_join(descriptions, materialize(reason_lookup, "reasons"), ["words"])


def _find_typos(variants: DataFrame) -> DataFrame:
    """Map likely typos to a much more frequent variant (`meant`) that is not itself a typo."""
    words = F.col("words")
    # Numbers and short words must match exactly: "type 1" and "type 2", or "ear" and "eye", are different reasons.
    blocking_key = F.regexp_extract_all(words, F.lit(r"\d+|(?<!\S)\S{1,3}(?!\S)"), 0)
    candidate_pairs = one_edit_candidates(
        variants, F.struct("visits", "words"), words, blocking_key
    )
    typos = (
        candidate_pairs.filter(
            F.col("a.visits") * _TYPO_FREQUENCY_RATIO <= F.col("b.visits")
        )
        .filter(F.levenshtein("a.words", "b.words", threshold=1) == 1)
        .groupBy(F.col("a.words").alias("words"))
        .agg(F.max("b")["words"].alias("meant"))
    )
    return typos.join(typos.select(words.alias("meant")), "meant", "left_anti")
