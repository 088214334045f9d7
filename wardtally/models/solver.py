"""Jointly minimize a ridge-penalized loss over an intercept, slopes and any number of categorical levels.

The most frequent (dense) levels co-occur most, so they share one exact Newton step with the intercept and slopes. The
size of its Hessian is bounded regardless of the data. The remaining (rare) levels are kept in a DataFrame and each gets
an independent Newton step. Their combined direction and their previous update each enter the exact step as one extra
feature. This is the conjugate gradient method with the dense block solved exactly. The number of dense levels affects
only the iteration count, not the optimum.

Each iteration costs one aggregation if all levels are dense. Otherwise it also needs two joins on the rare levels,
which are too infrequent to be hot keys.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.sources.scratch import Materializer
from wardtally.sources.shipping import ship_package

log = logging.getLogger(__name__)

# The low bits of a level hold the index of its categorical feature.
CATEGORY_MASK = 0xFF

# The fit has converged when an iteration reduces the loss by less than this per row.
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 60
_PAIRS_PER_BATCH = 1 << 21

_SEARCH_DIRECTION_COLUMNS = ["step", "direction"]


@dataclass(frozen=True)
class Solution:
    """The fitted coefficients (intercept, then slopes), the `effect` of each `level`, and the iteration count."""

    coefficients: list[float]
    effects: DataFrame
    steps: int


def solve(
    cells: DataFrame,
    logistic: bool,
    ridge: float,
    shrinkage: Sequence[float],
    max_dense: int,
    checkpoint: Materializer,
) -> Solution:
    """Fit a model to materialized cells (aggregated rows) with `weight`, mean `label`, `numbers` and distinct `levels`.

    Slopes are penalized by `ridge`, and the levels of each categorical feature by `ridge` times its `shrinkage`.
    """
    ship_package(cells.sparkSession)
    total_weight, num_numeric = cells.agg(
        F.sum("weight"), F.max(F.size("numbers"))
    ).first()
    level_counts = (
        cells.select(F.explode("levels").alias("level")).groupBy("level").count()
    )
    top_levels = [
        row.level
        for row in level_counts.orderBy(F.desc("count"), "level")
        .limit(max_dense + 1)
        .collect()
    ]
    dense = np.sort(np.array(top_levels[:max_dense], np.int64))
    penalties = ridge * np.array(shrinkage, float)
    penalty = np.concatenate(
        [
            np.zeros(len(_SEARCH_DIRECTION_COLUMNS) + 1),
            np.full(num_numeric, ridge),
            penalties[dense & CATEGORY_MASK],
        ]
    )
    state = _SolverState(logistic, dense, np.zeros(len(penalty)))
    cells = cells.withColumns(
        dict.fromkeys(["effect", *_SEARCH_DIRECTION_COLUMNS], F.lit(0.0))
    )
    rare = (
        _RareLevels.among(cells, dense, penalties, checkpoint)
        if len(top_levels) > max_dense
        else None
    )

    for iteration in range(1, _MAX_ITERATIONS + 1):
        hessian, neg_gradient = state.totals(rare.cells if rare else cells)
        hessian = hessian + np.diag(penalty)
        neg_gradient = neg_gradient - penalty * state.coefficients
        if rare:
            rare.add_penalties(hessian, neg_gradient)
        # Add diagonal jitter: the Hessian is singular before the first search direction is known and once it is zero.
        delta = np.linalg.solve(
            hessian + np.diag(1e-12 * np.diag(hessian) + 1e-30), neg_gradient
        )
        state = replace(state, coefficients=state.coefficients + delta)
        is_exact = not rare and not logistic
        loss_reduction = neg_gradient @ delta / 2 / total_weight
        if is_exact or (iteration > 1 and loss_reduction <= _TOLERANCE):
            break
        if rare:
            rare = rare.advanced(state, checkpoint)
            state = replace(
                state,
                coefficients=np.append(
                    [0.0] * len(_SEARCH_DIRECTION_COLUMNS),
                    state.coefficients[len(_SEARCH_DIRECTION_COLUMNS) :],
                ),
            )
    else:
        log.warning(
            "The fit was stopped after %d steps, the last of which still gained %.2g a row",
            iteration,
            loss_reduction,
        )

    _, coefficients, effects = np.split(
        state.coefficients,
        [
            len(_SEARCH_DIRECTION_COLUMNS),
            len(_SEARCH_DIRECTION_COLUMNS) + 1 + num_numeric,
        ],
    )
    effects_json = json.dumps(
        [
            {"level": level, "effect": effect}
            for level, effect in zip(dense.tolist(), effects.tolist())
        ]
    )
    effects_table = F.inline(
        F.from_json(F.lit(effects_json), "array<struct<level: long, effect: double>>")
    )
    effects_table = cells.sparkSession.range(1, numPartitions=1).select(effects_table)
    if rare:
        effects_table = effects_table.union(rare.moved(state).select("level", "effect"))
    return Solution(coefficients.tolist(), effects_table, iteration)


@dataclass(frozen=True)
class _SolverState:
    """Current `coefficients` for the two search directions, intercept, numeric features and sorted `dense` levels."""

    logistic: bool
    dense: np.ndarray
    coefficients: np.ndarray

    def totals(self, cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Compute the Hessian and negative gradient of the loss with respect to all coefficients."""
        dim = len(self.coefficients)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((dim + 1) * dim)
            for batch in batches:
                row_idx, col_idx, data, residual, curvature = self._evaluate(batch)
                np.add.at(sums, dim * dim + col_idx, residual[row_idx] * data)
                n_pairs = np.searchsorted(row_idx, row_idx, "right") - np.arange(
                    len(row_idx)
                )
                for chunk in np.array_split(
                    np.arange(len(row_idx)), 1 + n_pairs.sum() // _PAIRS_PER_BATCH
                ):
                    a = np.repeat(chunk, n_pairs[chunk])
                    b = (
                        a
                        + np.arange(len(a))
                        - np.repeat(
                            np.cumsum(n_pairs[chunk]) - n_pairs[chunk], n_pairs[chunk]
                        )
                    )
                    np.add.at(
                        sums,
                        col_idx[a] * dim + col_idx[b],
                        curvature[row_idx[a]] * data[a] * data[b],
                    )
            yield pa.record_batch(
                {"place": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        totals_df = (
            cells.mapInArrow(aggregate_partition, "place long, total double")
            .groupBy("place")
            .sum("total")
        )
        indices, values = map(np.asarray, totals_df.toArrow().columns)
        sums = np.bincount(indices, values, (dim + 1) * dim).reshape(-1, dim)
        return sums[:-1] + sums[:-1].T - np.diag(np.diag(sums)), sums[-1]

    def rare_totals(self, cells: DataFrame) -> DataFrame:
        """Compute each rare level's negative gradient (`missed`) and a curvature bound for simultaneous updates."""

        def explode_rare_levels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *_, residual, curvature = self._evaluate(batch)
                counts = batch["rare"].value_lengths().to_numpy()
                partials = {
                    "missed": np.repeat(residual, counts),
                    "curving": np.repeat(curvature * counts, counts),
                }
                yield pa.record_batch({"level": batch["rare"].flatten(), **partials})

        partials = cells.mapInArrow(
            explode_rare_levels, "level long, missed double, curving double"
        )
        return partials.groupBy("level").agg(
            F.sum("missed").alias("missed"), F.sum("curving").alias("curving")
        )

    def _evaluate(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the design matrix in COO format, sorted by row, plus each row's weighted residual and curvature."""
        num_rows = len(batch)
        levels = batch["levels"].flatten().to_numpy()
        features = batch["numbers"].flatten().to_numpy().reshape(num_rows, -1)
        features = np.column_stack(
            [
                *(batch[name] for name in _SEARCH_DIRECTION_COLUMNS),
                np.ones(num_rows),
                features,
            ]
        )
        is_dense, (row_idx, col_idx) = np.isin(levels, self.dense), np.indices(
            features.shape
        )
        row_idx = np.append(
            row_idx,
            np.repeat(np.arange(num_rows), batch["levels"].value_lengths())[is_dense],
        )
        col_idx = np.append(
            col_idx, features.shape[1] + np.searchsorted(self.dense, levels[is_dense])
        )
        data = np.append(features, np.ones(is_dense.sum()))
        order = np.argsort(row_idx, kind="stable")

        weight, label, effect = (
            batch[name].to_numpy() for name in ("weight", "label", "effect")
        )
        prediction = effect + np.bincount(row_idx, data * self.coefficients[col_idx])
        if self.logistic:
            prediction = (1 + np.tanh(prediction / 2)) / 2
        curvature = weight * prediction * (1 - prediction) if self.logistic else weight
        return (
            row_idx[order],
            col_idx[order],
            data[order],
            weight * (label - prediction),
            curvature,
        )


@dataclass(frozen=True)
class _RareLevels:
    """Each rare level's `effect`, previous `step` and next `direction`. `mixed` holds their sums per cell."""

    table: DataFrame
    penalty: Column
    plain: DataFrame
    mixed: DataFrame

    @classmethod
    def among(
        cls,
        cells: DataFrame,
        dense: np.ndarray,
        penalties: np.ndarray,
        checkpoint: Materializer,
    ) -> "_RareLevels":
        is_rare = (
            f"level NOT IN ({', '.join(f'{level}L' for level in dense)})"
            if len(dense)
            else "true"
        )
        cells = cells.withColumn("rare", F.expr(f"filter(levels, level -> {is_rare})"))
        cells = checkpoint(
            cells.withColumn(
                "cell", F.when(F.size("rare") > 0, F.monotonically_increasing_id())
            ),
            "cells",
        )
        table = cells.select(
            F.explode("rare").alias("level"), "effect", *_SEARCH_DIRECTION_COLUMNS
        ).distinct()
        penalty = F.lit(penalties.tolist())[
            F.col("level").bitwiseAND(CATEGORY_MASK).cast("int")
        ]
        return cls(
            table,
            penalty,
            cells.filter("cell IS NULL"),
            cells.filter("cell IS NOT NULL"),
        )

    @property
    def cells(self) -> DataFrame:
        return self.plain.unionByName(self.mixed).drop("cell", "rare")

    def add_penalties(self, hessian: np.ndarray, neg_gradient: np.ndarray) -> None:
        products = (
            F.sum(self.penalty * F.col(a) * F.col(b))
            for a in ["effect", *_SEARCH_DIRECTION_COLUMNS]
            for b in _SEARCH_DIRECTION_COLUMNS
        )
        penalty_gradient, *penalty_hessian = np.reshape(
            self.table.agg(*products).first(), (-1, len(_SEARCH_DIRECTION_COLUMNS))
        )
        neg_gradient[: len(_SEARCH_DIRECTION_COLUMNS)] -= penalty_gradient
        hessian[
            : len(_SEARCH_DIRECTION_COLUMNS), : len(_SEARCH_DIRECTION_COLUMNS)
        ] += penalty_hessian

    def moved(self, state: _SolverState) -> DataFrame:
        step = sum(
            F.col(name) * coef
            for name, coef in zip(
                _SEARCH_DIRECTION_COLUMNS, state.coefficients.tolist()
            )
        )
        return self.table.select(
            "level", (F.col("effect") + step).alias("effect"), step.alias("step")
        )

    def advanced(self, state: _SolverState, checkpoint: Materializer) -> "_RareLevels":
        """Apply the update from `state` and compute the next search direction."""
        direction = (F.col("missed") - self.penalty * F.col("effect")) / (
            F.col("curving") + self.penalty
        )
        table = self.moved(state).join(state.rare_totals(self.mixed), "level")
        table = checkpoint(
            table.select("level", "effect", "step", direction.alias("direction")),
            "rare-levels",
        )
        sum_cols = ["effect", *_SEARCH_DIRECTION_COLUMNS]
        cell_levels = self.mixed.select("cell", F.explode("rare").alias("level")).join(
            table, "level"
        )
        sums = cell_levels.groupBy("cell").agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return replace(
            self,
            table=table,
            mixed=checkpoint(
                self.mixed.drop(*sum_cols).join(sums, "cell"), "mixed-cells"
            ),
        )
