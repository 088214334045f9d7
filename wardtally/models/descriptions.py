"""Fit models with features extracted from the full visit description.

Each segment (such as a setting, diagnosis, ward or note) is a feature with a learned weight. The combination of
segments is an additional interaction feature, capturing cases like a diagnosis that costs more in one setting. It is
regularised more strongly, so it only dominates when enough visits show an effect the segments cannot explain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.wording import segment_keys
from wardtally.models.linear import Family, fit
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import materialize

_SHRINKAGE = {"segments": 1, "wording": 20}


def fit_and_score(
    df: DataFrame,
    label: Column,
    family: Family,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Add `description` features, fit on the train `split` and return all rows with a `prediction` column."""
    df = materialize(df, "features")
    hashes = F.transform(
        F.array_remove(segment_keys(), ""), lambda key: F.xxhash64(key)
    )
    features = (
        df.select("description")
        .distinct()
        .withColumn("segments", F.sort_array(F.array_distinct(hashes)))
    )
    features = materialize(
        features.withColumn("wording", F.xxhash64("segments")), "description-features"
    )
    df = lookup_join(df, features, ["description"], "left").drop("description")
    model = fit(
        df.filter("split = 'train'"),
        label,
        family,
        [*_SHRINKAGE, *categorical_cols],
        numeric_cols,
        _SHRINKAGE,
    )
    return model.transform(df)
