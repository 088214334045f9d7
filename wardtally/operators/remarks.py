"""Separate the reason for a visit from clerical remarks in its description.

The text alone is ambiguous: "Emergency - sprained ankle" looks like "Check-up - north wing", and a diagnosis follows
as many leading segments as a ward does. Visit data is used instead. The visits with each segment are compared with
those that have the same description without it. Comparisons are pooled for the whole segment and for each of its words,
which also covers notes that occur only once. A segment or word is classified as a remark only if all of these hold:

- visits with it do not differ significantly from those without it (see `likeness`);
- it follows several distinct leading segments and rarely appears in one;
- it is removable: most visits have no added segment, enough visits omit this one to establish similarity,
  or it names a location in the hospital.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.wording import (
    segment_keys,
    split_segments,
    extract_keywords,
    word_key,
)
from wardtally.operators.likeness import (
    compare_profiles,
    has_significant_difference,
    build_visit_profiles,
)
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import Materializer, materialize, workspace

# A remark must follow at least this many distinct leading segments, and this many times the number that contain it.
_MIN_LEADING_SEGMENTS = 3

# Minimum number of claims, compared against visits without a segment, to conclude that it makes no difference.
_MIN_CLAIMS = 20

# Hospital location words that never appear in a diagnosis.
_LOCATION_WORDS = ["annex", "building", "campus", "pavilion", "wing"]


def extract_stated_reasons(encounters: DataFrame) -> DataFrame:
    """Materialize each non-null `description` with its text without remarks (`stated`) and its keywords (`words`).

    The leading segment (`opening`), the first that contains a word, is always kept. Any other segment is dropped if
    it is a remark as a whole, or if most of its words are remarks and none shows a significant difference in visits.
    """
    with workspace() as checkpoint:
        profiles = checkpoint(
            build_visit_profiles(
                encounters.dropna(subset="description"), "description"
            ),
            "description-profile",
        )
        descriptions = checkpoint(_parse_descriptions(profiles), "described")
        keyed_profiles = profiles.join(
            descriptions.select("description", "wording"), "description"
        )
        wording_profiles = checkpoint(
            _sum_visits(keyed_profiles, "wording", "signal", "band"), "wording-profile"
        )
        contexts = checkpoint(_get_segment_contexts(descriptions), "segment-uses")
        terms = checkpoint(
            _classify_terms(
                descriptions,
                contexts,
                _compare_with_contexts(contexts, wording_profiles, checkpoint),
            ),
            "judged-terms",
        )

        is_remark = F.col("is_remark")
        is_whole = F.col("is_whole")
        is_remark_by_words = ~F.bool_or("tells") & (
            2 * F.count_if(is_remark & ~is_whole) > F.count_if(~is_whole)
        )
        segment_terms = lookup_join(
            contexts.select("key").distinct().select("key", _explode_terms("key")),
            terms,
            ["is_whole", "term"],
        )
        remarks = (
            segment_terms.groupBy("key")
            .agg((F.bool_or(is_remark & is_whole) | is_remark_by_words).alias("goes"))
            .filter("goes")
        )

        exploded = F.posexplode(
            F.arrays_zip(split_segments().alias("segment"), "keys")
        ).alias("place", "part")
        segments = descriptions.select("description", exploded).withColumn(
            "key", F.col("part.keys")
        )
        segments = lookup_join(
            segments, checkpoint(remarks, "remarks"), ["key"], "left"
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("place", "part.segment", "key", "goes"))
        ).alias("parts")
        leading_position = F.array_position(
            F.transform("parts", lambda part: part["key"] != ""), True
        ).alias("opening")
        reason_segments = F.filter(
            "parts",
            lambda part: part["goes"].isNull() | (part["place"] < F.col("opening")),
        )
        reasons = (
            segments.groupBy("description")
            .agg(sorted_segments)
            .select("*", leading_position)
        )
        reasons = reasons.select(
            "description",
            F.btrim(F.array_join(reason_segments["segment"], ""), F.lit("; ")).alias(
                "stated"
            ),
        )
        return materialize(
            reasons.withColumn("words", word_key(extract_keywords("stated"))),
            "stated-reasons",
        )


def _sum_visits(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("visits").alias("visits"))


def _explode_terms(key_col: str) -> Column:
    """Explode a segment into one row for the whole segment and one for each distinct word."""
    terms = F.array_prepend(F.array_distinct(F.split(key_col, " ")), F.col(key_col))
    return F.inline(
        F.transform(
            terms,
            lambda term, i: F.struct((i == 0).alias("is_whole"), term.alias("term")),
        )
    )


def _parse_descriptions(profiles: DataFrame) -> DataFrame:
    """Split descriptions into segments. `wording` is the XOR of their hashes, so another XOR removes a segment."""
    wording_hash = F.aggregate(
        "said", F.lit(0).cast("long"), lambda acc, key: acc.bitwiseXOR(F.xxhash64(key))
    )
    return (
        _sum_visits(profiles.filter("signal = 'class'"), "description")
        .withColumn("keys", segment_keys())
        .withColumn("said", F.array_distinct(F.array_remove("keys", "")))
        .withColumns({"opening": F.get("said", 0), "wording": wording_hash})
    )


def _get_segment_contexts(descriptions: DataFrame) -> DataFrame:
    """Return each wording's non-leading segments (`key`) with their `context` and context-only visit count (`alone`).

    The context is the wording without the segment, falling back to the leading segment if only that occurs on its own.
    """
    trailing = descriptions.withColumn("key", F.explode("said")).filter(
        "key != opening"
    )
    segments = trailing.groupBy("wording", "key").agg(
        F.min("opening").alias("opening"), F.sum("visits").alias("visits")
    )
    candidate_contexts = {
        "without": F.col("wording").bitwiseXOR(F.xxhash64("key")),
        "bare": F.xxhash64("opening"),
    }
    segments = pre_join_df = segments.withColumns(candidate_contexts)
    for name in candidate_contexts:
        segments = lookup_join(
            segments,
            _sum_visits(descriptions, "wording").toDF(name, f"{name}_visits"),
            [name],
            "left",
            like=pre_join_df,
        )
    context = F.when(
        F.isnull("without_visits") & F.isnotnull("bare_visits"), F.col("bare")
    ).otherwise(F.col("without"))
    context_visits = F.coalesce("without_visits", "bare_visits", F.lit(0.0))
    return segments.select(
        "wording",
        "key",
        "opening",
        "visits",
        context.alias("context"),
        context_visits.alias("alone"),
    )


def _compare_with_contexts(
    contexts: DataFrame, wording_profiles: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Compare each segment's visit profile with that of its context.

    If a context never occurs on its own, its visits with other segments serve as the baseline.
    """
    profiles = contexts.select(
        "wording", "context", "key", (F.col("alone") == 0).alias("is_included")
    )
    profiles = _sum_visits(
        profiles.join(wording_profiles, "wording"),
        "context",
        "key",
        "is_included",
        "signal",
        "band",
    )
    profiles = checkpoint(profiles, "segment-profile")
    baselines = _sum_visits(
        profiles.filter("is_included"), "context", "signal", "band"
    ).union(wording_profiles)
    return checkpoint(
        compare_profiles(profiles, baselines, "context", ["key"]), "comparisons"
    )


def _classify_terms(
    descriptions: DataFrame, contexts: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Flag whether each non-leading segment, and each word in one, distinguishes visits (`tells`) or `is_remark`."""
    term_keys = ["is_whole", "term"]
    context_totals = _sum_visits(contexts, "context").toDF("context", "added")
    is_optional = (
        F.sum(
            F.when(F.col("alone") >= F.col("added"), F.col("visits")).otherwise(
                -F.col("visits")
            )
        )
        > 0
    )
    usage = (
        lookup_join(contexts, context_totals, ["context"])
        .select("*", _explode_terms("key"))
        .groupBy(*term_keys)
        .agg(
            F.count_distinct("opening").alias("follows"),
            is_optional.alias("is_optional"),
        )
    )
    leading_counts = (
        descriptions.select("opening")
        .dropna()
        .distinct()
        .select(_explode_terms("opening"))
        .groupBy(*term_keys)
        .count()
    )
    claim_weight = F.sum(
        F.when((F.col("signal") == "claim") & ~F.col("is_included"), F.col("weight"))
    )
    evidence = (
        comparisons.select("*", _explode_terms("key"))
        .groupBy(*term_keys, "signal")
        .agg(has_significant_difference().alias("tells"), claim_weight.alias("claims"))
        .groupBy(*term_keys)
        .agg(F.bool_or("tells").alias("tells"), F.sum("claims").alias("claims"))
    )
    term_stats = (
        usage.join(leading_counts, term_keys, "left")
        .join(evidence, term_keys, "left")
        .fillna({"tells": False, "claims": 0})
    )
    is_recurring = F.col("follows") >= _MIN_LEADING_SEGMENTS * F.greatest(
        "count", F.lit(1)
    )
    is_location = F.arrays_overlap(F.split("term", " "), F.lit(_LOCATION_WORDS))
    is_removable = F.col("is_optional") | (F.col("claims") >= _MIN_CLAIMS) | is_location
    return term_stats.select(
        *term_keys,
        "tells",
        (~F.col("tells") & is_recurring & is_removable).alias("is_remark"),
    )
