"""Ridge-penalised generalised linear models on categorical features and a few low-cardinality numeric features.

Rows with identical features are aggregated into weighted cells in one pass, which is lossless for these models. Each
categorical level has its own effect, and an array column gives a row multiple levels. Effects are fitted jointly with
the slopes (see `solver`), stored in a DataFrame and applied with joins, so categorical cardinality is unlimited.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardtally.models.solver import CATEGORY_MASK, solve
from wardtally.operators.skew import lookup_join
from wardtally.sources.files import Folder, join
from wardtally.sources.scratch import materialize, workspace

Family = Literal["gaussian", "binomial"]

# Ridge penalty per family. It applies to the total loss rather than per row, so its influence decreases with more data.
PENALTY = {"gaussian": 0.2, "binomial": 20.0}


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: intercept, numeric slopes, a table of `effect` by hashed `level`, and the solver's `steps`."""

    family: Family
    intercept: float
    slopes: dict[str, float]
    categories: list[str]
    effects: DataFrame
    steps: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the expected label as `prediction`. Levels not seen in training have zero effect."""
        numeric_terms = (F.col(name) * slope for name, slope in self.slopes.items())
        scored = df.withColumn("prediction", sum(numeric_terms, F.lit(self.intercept)))
        for feature_index, name in enumerate(self.categories):
            key, effects = self._effects_of(df, feature_index, name)
            joined = lookup_join(
                scored.withColumn("_key", key),
                effects,
                ["_key"],
                "left",
                like=df.select(key),
            )
            scored = joined.withColumn(
                "prediction", F.col("prediction") + F.zeroifnull("_effect")
            ).drop("_effect")
        prediction = (
            1 / (1 + F.exp(-F.col("prediction")))
            if self.family == "binomial"
            else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias("prediction"))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.effects.write.parquet(join(path, "effects"))
        metadata = {
            name: value for name, value in vars(self).items() if name != "effects"
        }
        Folder(self.effects.sparkSession, path).create_text(
            "model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        effects = spark.read.schema("level long, effect double").parquet(
            join(path, "effects")
        )
        return cls(
            effects=effects, **json.loads(Folder(spark, path).read_text("model.json"))
        )

    def _effects_of(
        self, df: DataFrame, feature_index: int, name: str
    ) -> tuple[Column, DataFrame]:
        """Return a categorical feature's join key and effect lookup table. Each distinct array is summed once."""
        effects = self.effects.filter(
            F.col("level").bitwiseAND(CATEGORY_MASK) == feature_index
        )
        if not _is_array(df, name):
            return _hash_level(F.col(name), feature_index).alias("_key"), effects.toDF(
                "_key", "_effect"
            )
        key = F.xxhash64(name).alias("_key")
        exploded = df.select(
            key, F.explode(_hash_levels(df, feature_index, name)).alias("level")
        )
        summed = (
            lookup_join(exploded.distinct(), effects, ["level"], like=exploded)
            .groupBy("_key")
            .sum("effect")
        )
        return key, materialize(summed.toDF("_key", "_effect"), "summed-effects")


def fit(
    train_df: DataFrame,
    label: Column,
    family: Family,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    shrinkage: Mapping[str, float] | None = None,
    dense_levels: int = 1536,
) -> LinearModel:
    """Fit a model of `label`, or return a constant model if there is no data or all cells have the same mean label.

    Null categorical values are treated as a level. Numeric features must not be null. `shrinkage` maps categorical
    columns to penalty multipliers. `dense_levels` trades memory, which grows quadratically with it, against solver
    iterations; it does not affect the fitted model.
    """
    levels = F.concat(
        *(_hash_levels(train_df, i, name) for i, name in enumerate(categorical_cols))
    ).alias("levels")
    aggregated = train_df.groupBy(
        levels, F.array(*numeric_cols).cast("array<double>").alias("numbers")
    ).agg(
        F.count("*").cast("double").alias("weight"),
        F.avg(label.cast("double")).alias("label"),
    )
    with workspace() as store:
        cells = store(aggregated, "model-cells")
        min_label, max_label = cells.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            empty_effects = train_df.sparkSession.range(0).selectExpr(
                "id AS level", "0D AS effect"
            )
            return LinearModel("gaussian", min_label or 0.0, {}, [], empty_effects)
        penalty_factors = [(shrinkage or {}).get(name, 1) for name in categorical_cols]
        solution = solve(
            cells,
            family == "binomial",
            PENALTY[family],
            penalty_factors,
            dense_levels,
            store,
        )
        (intercept, *slopes), effects = solution.coefficients, materialize(
            solution.effects, "model-effects"
        )
    return LinearModel(
        family,
        intercept,
        dict(zip(numeric_cols, slopes)),
        list(categorical_cols),
        effects,
        solution.steps,
    )


def _is_array(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, ArrayType)


def _hash_level(value: Column, feature_index: int) -> Column:
    return F.xxhash64(value).bitwiseAND(~CATEGORY_MASK).bitwiseOR(feature_index)


def _hash_levels(df: DataFrame, feature_index: int, name: str) -> Column:
    values = (
        F.coalesce(name, F.array(F.lit(None))) if _is_array(df, name) else F.array(name)
    )
    return F.array_distinct(
        F.transform(values, lambda value: _hash_level(value, feature_index))
    )
