"""Parallel Viterbi over chunks using rank convergence (Maleki, Musuvathi and Mytkowicz, PPoPP 2014).

Each chunk depends on the backward costs of the next chunk. Its initial guess is the end-of-conversation costs, which
are exact for the last chunk. After a few turns the best paths from all states have usually merged, so the guess shifts
the costs at the chunk's head only by a constant, which does not affect the chosen path. Each fix-up pass therefore
recomputes only the chunks whose successor's costs differ from the assumed ones by more than a constant. One pass is
usually enough.

Some chunks never converge, such as single-role chunks, where the parity of the remaining turn count matters. Updates
would propagate through them at one chunk per pass. After `_MAX_FIX_UP_ROUNDS` passes, their transfer matrices are
therefore multiplied to give exact costs for a final recomputation. The same prefix product gives each chunk's entry
state for the traceback.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import to_list_array
from wardtally.llm.tasks import Batches, map_slices
from wardtally.llm.turn_lattice import INFINITE_COST, START, STATES, EditCosts, Lattice
from wardtally.sources.scratch import Materializer

_MAX_FIX_UP_ROUNDS = 3
_BLOCK_BITS = 8

_CHUNK_KEYS = ["conversation", "chunk"]
_IDENTITY_MATRIX = np.where(np.eye(len(STATES), dtype=bool), 0, INFINITE_COST)


def find_min_cost_moves(
    chunks: DataFrame, costs: EditCosts, store: Materializer
) -> DataFrame:
    """Return each chunk's minimum-cost `moves`, the resulting `states` and an `is_last` flag.

    `chunks` holds the `codes` of each `chunk` of a `conversation`, numbered consecutively from 0.
    """
    initial_solution = store(
        _solve_chunks(
            chunks.withColumn("tail", _vector_literal(costs.at_the_end)), costs
        ),
        "chunks",
    )
    inner_keys = initial_solution.filter("chunk > 0").select(
        "conversation", (F.col("chunk") - 1).alias("chunk")
    )
    max_chunk_index = initial_solution.agg(F.max("chunk")).first()[0]
    if not max_chunk_index:
        return _trace_paths(
            initial_solution.withColumns(
                {"entry": F.lit(START), "is_last": F.lit(True)}
            ),
            costs,
        )

    last_chunks = initial_solution.join(inner_keys, _CHUNK_KEYS, "left_anti")
    inner_chunks = _fix_up_chunks(
        initial_solution.join(inner_keys, _CHUNK_KEYS, "left_semi"),
        last_chunks.filter("chunk > 0"),
        costs,
        max_chunk_index,
        store,
    )
    transitions = F.flatten(
        F.transform(
            F.lit(list(STATES)),
            lambda target_state: F.transform(
                "exits", lambda exit_state: _transition_cost(exit_state, target_state)
            ),
        )
    )
    exit_vectors = _compute_prefix_products(
        inner_chunks.select(*_CHUNK_KEYS, transitions.alias("matrix")),
        _IDENTITY_MATRIX[START],
        max_chunk_index,
        False,
        store,
    )
    entry_state = (F.array_position("vector", 0) - 1).alias("entry")
    entry_states = exit_vectors.select(
        "conversation", (F.col("chunk") + 1).alias("chunk"), entry_state
    )
    all_chunks = last_chunks.withColumn("is_last", F.lit(True)).unionByName(
        inner_chunks.withColumn("is_last", F.lit(False))
    )
    return _trace_paths(
        all_chunks.join(entry_states, _CHUNK_KEYS, "left").fillna({"entry": START}),
        costs,
    )


def _fix_up_chunks(
    inner: DataFrame,
    last: DataFrame,
    costs: EditCosts,
    highest: int,
    store: Materializer,
) -> DataFrame:
    """Recompute the `inner` chunks until each uses the exact costs of the next chunk."""

    def shift_to_previous_chunk(chunks: DataFrame, cost_column: str) -> DataFrame:
        return chunks.select("conversation", F.col("chunk") - 1, cost_column).toDF(
            *_CHUNK_KEYS, "handed"
        )

    def recompute_stale(checked: DataFrame) -> DataFrame:
        stale = checked.filter("tail != handed").withColumn("tail", F.col("handed"))
        return store(
            checked.filter("tail = handed")
            .drop("handed")
            .unionByName(_solve_chunks(stale, costs)),
            "chunks",
        )

    inner = store(inner, "chunks")
    last = store(last, "last-chunks")
    for _ in range(_MAX_FIX_UP_ROUNDS):
        checked = store(
            inner.join(
                shift_to_previous_chunk(inner.unionByName(last), "head"), _CHUNK_KEYS
            ),
            "checked-chunks",
        )
        if checked.filter("tail != handed").isEmpty():
            return inner
        inner = recompute_stale(checked)
    head_costs = _compute_prefix_products(
        _compute_transfer_matrices(inner.unionByName(last), costs),
        costs.at_the_end,
        highest,
        True,
        store,
    )
    return recompute_stale(
        store(
            inner.join(shift_to_previous_chunk(head_costs, "vector"), _CHUNK_KEYS),
            "checked-chunks",
        )
    )


def _solve_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's `head` costs, minus their minimum, and the exit state for each entry state (`exits`)."""

    def solve_batches(batches: Batches) -> Batches:
        for batch in batches:
            lattice = _build_lattice(batch, costs, _to_numpy_matrix(batch["tail"]))
            head_costs = lattice.heads - lattice.heads.min(axis=1, keepdims=True)
            exit_states = np.column_stack([lattice.trace(state)[2] for state in STATES])
            yield batch.append_column("head", _to_list_array(head_costs)).append_column(
                "exits", _to_list_array(exit_states)
            )

    chunks = chunks.select(*_CHUNK_KEYS, "codes", "tail")
    return map_slices(
        chunks,
        solve_batches,
        f"{chunks.schema.toDDL()}, head array<long>, exits array<long>",
        "codes",
    )


def _trace_paths(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    passthrough_columns = [*_CHUNK_KEYS, "is_last"]

    def trace_batches(batches: Batches) -> Batches:
        for batch in batches:
            moves, states, _ = _build_lattice(
                batch, costs, _to_numpy_matrix(batch["tail"])
            ).trace(batch["entry"].to_numpy())
            lengths = batch["codes"].value_lengths().to_numpy()
            traced = batch.select(passthrough_columns).append_column(
                "moves", to_list_array(moves, lengths)
            )
            yield traced.append_column("states", to_list_array(states, lengths))

    schema = f"{chunks.select(*passthrough_columns).schema.toDDL()}, moves array<int>, states array<int>"
    return map_slices(
        chunks.select(*passthrough_columns, "codes", "tail", "entry"),
        trace_batches,
        schema,
        "codes",
    )


def _compute_transfer_matrices(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each chunk's `matrix` of minimum costs from every entry state to every exit state."""

    def compute_matrices(batches: Batches) -> Batches:
        for batch in batches:
            matrices = np.stack(
                [
                    _build_lattice(batch, costs, unit_vector).heads
                    for unit_vector in _IDENTITY_MATRIX
                ],
                axis=2,
            )
            yield batch.select(_CHUNK_KEYS).append_column(
                "matrix", _to_list_array(matrices)
            )

    chunks = chunks.select(*_CHUNK_KEYS, "codes")
    return map_slices(
        chunks,
        compute_matrices,
        f"{chunks.drop('codes').schema.toDDL()}, matrix array<long>",
        "codes",
    )


def _compute_prefix_products(
    chunks: DataFrame, first: Iterable, highest: int, reverse: bool, store: Materializer
) -> DataFrame:
    """Apply the chunk matrices in order to the vector `first`, and return the `vector` after each, minus its minimum.

    Products use the (min, +) semiring. Each task scans a block of chunks, and the products of whole blocks are
    scanned recursively in the same way.
    """

    def stack_matrices(block: list[dict]) -> np.ndarray:
        return np.array([chunk["matrix"] for chunk in block]).reshape(
            -1, len(STATES), len(STATES)
        )

    def reduce_blocks(batches: Batches) -> Batches:
        for batch in batches:
            products = [
                reduce(_min_plus_product, stack_matrices(block))
                for block in batch["block"].to_pylist()
            ]
            yield batch.select(_CHUNK_KEYS).append_column(
                "matrix", _to_list_array(np.array(products))
            )

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            chunk_vectors = []
            for block, vector in zip(
                batch["block"].to_pylist(), _to_numpy_matrix(batch["vector"])
            ):
                _, *prefixes = accumulate(
                    stack_matrices(block), _min_plus_product, initial=vector[:, None]
                )
                chunk_vectors.append(
                    [
                        (chunk["chunk"], (prefix - prefix.min()).ravel())
                        for chunk, prefix in zip(block, prefixes)
                    ]
                )
            arrow_type = pa.list_(
                pa.struct({"chunk": pa.int64(), "vector": pa.list_(pa.int64())})
            )
            yield batch.select(["conversation"]).append_column(
                "links", pa.array(chunk_vectors, arrow_type)
            )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk", "matrix")), asc=not reverse
    ).alias("block")
    blocks = chunks.groupBy(
        "conversation", F.shiftright("chunk", _BLOCK_BITS).alias("chunk")
    ).agg(sorted_chunks)
    seeded_blocks = blocks.withColumn("vector", _vector_literal(first))
    if highest >> _BLOCK_BITS:
        blocks = store(blocks, "chunk-blocks")
        products = map_slices(
            blocks,
            reduce_blocks,
            f"{blocks.drop('block').schema.toDDL()}, matrix array<long>",
            "block",
        )
        block_prefixes = _compute_prefix_products(
            products, first, highest >> _BLOCK_BITS, reverse, store
        )
        seeded_blocks = blocks.join(
            block_prefixes.withColumn("chunk", F.col("chunk") + (-1 if reverse else 1)),
            _CHUNK_KEYS,
            "left",
        )
        seeded_blocks = seeded_blocks.withColumn(
            "vector", F.coalesce("vector", _vector_literal(first))
        )
    schema = f"{blocks.select('conversation').schema.toDDL()}, links array<struct<chunk: long, vector: array<long>>>"
    return map_slices(seeded_blocks, scan_blocks, schema, "block").select(
        "conversation", F.inline("links")
    )


def _min_plus_product(earlier: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (matrix[:, :, None] + earlier).min(axis=1).clip(max=INFINITE_COST)


def _transition_cost(exit_state: Column, target_state: Column) -> Column:
    return F.when(exit_state == target_state, 0).otherwise(INFINITE_COST)


def _vector_literal(values: Iterable[int]) -> Column:
    return F.lit(list(map(int, values))).cast("array<long>")


def _build_lattice(
    batch: pa.RecordBatch, costs: EditCosts, tail_costs: np.ndarray
) -> Lattice:
    return Lattice(
        costs,
        batch["codes"].flatten().to_numpy(),
        batch["codes"].value_lengths().to_numpy(),
        tail_costs,
    )


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_list_array(values: np.ndarray) -> pa.Array:
    return to_list_array(values.ravel(), np.full(len(values), values[0].size))
