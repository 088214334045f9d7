"""Find strings at edit distance 1 without comparing all pairs.

Two distinct strings are one edit apart if and only if deleting the same position from both makes them equal,
or deleting one character from the longer gives the shorter. Strings are therefore joined on these deletion
variants. The alphabet size bounds how many strings can share a variant, regardless of block size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_edit_candidates(
    df: DataFrame, record_id: Column, text: Column, blocking_key: Column
) -> DataFrame:
    """Return distinct ID pairs (`a`, `b`), with a < b, that share a blocking key and whose texts are one edit apart.

    `df` must have one row per blocking key and text. Deletion variants are joined by hash to keep the shuffle small
    for long texts. No pair is missed, but collisions can add false positives, so callers must verify the distance.
    """
    original = F.col("text")
    position = F.col("position")
    variant = F.when(position == 0, original).otherwise(
        F.overlay(original, F.lit(""), position, 1)
    )
    variants = (
        df.select(
            record_id.alias("identity"), text.alias("text"), blocking_key.alias("block")
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(original))))
        .select(F.xxhash64("block", variant).alias("form"), "identity", "position")
    )
    left = variants.toDF("form", "a", "position_a")
    right = variants.toDF("form", "b", "position_b")
    is_substitution = F.col("position_a") == F.col("position_b")
    is_insertion = F.least("position_a", "position_b") == 0
    return (
        left.join(right, "form")
        .filter((F.col("a") < F.col("b")) & (is_substitution | is_insertion))
        .select("a", "b")
        .distinct()
    )
