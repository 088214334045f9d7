"""Detect faults in chat transcripts and repair them with minimum-cost edits.

Chat templates require an optional system turn followed by alternating user and assistant turns. Real logs contain
blank, duplicate and truncated turns and incorrect roles. Edits are computed by a parallel Viterbi algorithm (see
`parallel_viterbi`) over chunks of a few dozen turns, which avoids skew even if one conversation is a third of the
table. The search does not use the texts: they are hashed in the first scan and joined back only for outputs that
need them.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wardtally.llm.corpus import sanitize_text
from wardtally.llm.parallel_viterbi import find_min_cost_moves
from wardtally.llm.tasks import SLICE_ROWS, Batches, map_slices
from wardtally.llm.turn_lattice import (
    ASSISTANT,
    CLOSING_TURNS,
    ROLE_INITIALS,
    MOVES,
    USER,
    EditCosts,
)
from wardtally.operators.timeline import Timeline
from wardtally.sources.scratch import Materializer, materialize, workspace

FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Sort and key columns of a turn. The text prefix `opening` is only a tiebreaker, to avoid sorting on the full text.
_SORT_COLUMNS = ["has_turn", "turn", "role", "opening", "digest"]
_TURN_KEY_COLUMNS = ["conversation", "has_turn", "turn", "role", "digest"]
_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class RepairResult:
    """The `source` table, its distinct `turns` labeled with their faults, and the `edits` that repair them.

    Both `turns` and `edits` are materialized.
    """

    source: DataFrame
    turns: DataFrame
    edits: DataFrame

    def report(self) -> DataFrame:
        """Summarize each `conv_id`: missing turn numbers (`gaps`), rows by first fault, invalid role transitions
        (`illegal`) and repair `cost`.
        """
        fault = F.col("fault")
        copies = F.col("copies")
        turn_number = F.when(F.col("has_turn"), F.col("turn"))
        expected_turns = (
            F.max(turn_number).cast("decimal(20,0)") - F.min(turn_number) + 1
        )
        extra_copies = F.when(fault.eqNullSafe("blank"), 0).otherwise(copies - 1)
        fault_counts_df = self.turns.groupBy("conversation").agg(
            F.zeroifnull(expected_turns - F.count_if("opens_turn"))
            .try_cast("long")
            .alias("gaps"),
            F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
            (F.count_if(fault == "duplicate") + F.sum(extra_copies)).alias("duplicate"),
            F.count_if(fault == "truncated").alias("truncated"),
            (F.count_if("is_illegal") + F.sum(copies - 1)).alias("illegal"),
        )
        costs_df = self.edits.groupBy("conversation").agg(F.sum("cost").alias("cost"))
        return fault_counts_df.join(costs_df, "conversation").select(
            "conversation.conv_id", "gaps", *FAULTS, "illegal", "cost"
        )

    def audit_log(self) -> DataFrame:
        """Return each `edit` per `conv_id`, with its sequence number (`step`), the affected `turn` and its `cost`.

        Edits are K (keep), R (reassign role), D (delete) or I (insert). Deletions of identical rows share one entry,
        with the count in `times`.
        """
        turn = F.when(F.col("has_turn"), F.col("turn")).alias("turn")
        return self.edits.select(
            "conversation.conv_id", "step", "edit", "times", turn, "new_role", "cost"
        )

    def repaired(self) -> DataFrame:
        """Return the repaired table with all source columns and `turn` renumbered from 0.

        Inserted turns have empty text and nulls in any extra columns.
        """
        retained = Timeline.of(
            self.edits.where("edit != 'D'"), ["conversation"], ["step"]
        ).running_total(nth=F.lit(1))
        overrides = {
            "conv_id": F.col("conversation.conv_id"),
            "turn": F.col("nth") - 1,
            "role": F.col("new_role"),
            "text": F.coalesce("source.text", F.lit("")),
        }
        columns = (
            overrides.get(name, F.col("source")[name]).alias(name)
            for name in self.source.columns
        )
        return self._with_source(retained.rows(), F.struct(self.source["*"])).select(
            *columns
        )

    def transcripts(self) -> DataFrame:
        """Return the edit codes (`audit`) and the SHA-256 of the repaired `role:text` lines for each `conv_id`.

        The digest must be computed sequentially, so this is the only step that streams a whole conversation through
        a single task, one batch at a time.
        """
        id_type = self.source.schema["conv_id"].dataType
        row_type = pa.struct(
            {
                "conv_id": to_arrow_type(id_type),
                "audit": pa.string(),
                "repaired_sha256": pa.string(),
            }
        )

        def summarize_conversation(conv_id: object, edits: Iterable[tuple]) -> tuple:
            audit = bytearray()
            digest = hashlib.sha256()
            separator = b""
            for _, edit, count, line in edits:
                audit += edit * count
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            return conv_id, audit.decode(), digest.hexdigest()

        def summarize_partition(batches: Batches) -> Batches:
            rows = chain.from_iterable(
                zip(*batch.to_pydict().values()) for batch in batches
            )
            summaries = (
                summarize_conversation(*conversation)
                for conversation in groupby(rows, itemgetter(0))
            )
            while summary_batch := list(islice(summaries, SLICE_ROWS)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(summary_batch, row_type)
                )

        line = (
            F.concat("new_role", F.lit(":"), F.coalesce("source", F.lit("")))
            .cast("binary")
            .alias("line")
        )
        lines_df = self._with_source(self.edits, sanitize_text(self.source)).select(
            "conversation.conv_id", F.col("edit").cast("binary"), "times", line, "step"
        )
        sorted_df = (
            lines_df.repartition("conv_id")
            .sortWithinPartitions("conv_id", "step")
            .drop("step")
        )
        schema = (
            f"conv_id {id_type.simpleString()}, audit string, repaired_sha256 string"
        )
        return map_slices(sorted_df, summarize_partition, schema, "line")

    def _with_source(self, edits: DataFrame, value: Column) -> DataFrame:
        source_df = self.source.select(
            *_build_turn_keys(self.source), value.alias("source")
        ).dropDuplicates(_TURN_KEY_COLUMNS)
        retained_df = edits.where("edit IN ('K', 'R')")
        other_edits_df = edits.where("edit IN ('D', 'I')")
        return retained_df.join(source_df, _TURN_KEY_COLUMNS).unionByName(
            other_edits_df, allowMissingColumns=True
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 64
) -> RepairResult:
    """Diagnose and repair conversations given as (`conv_id`, `turn`, `role`, `text`) rows.

    Each row is labeled with the first fault that applies: blank, duplicate (same role and text as an earlier row) or
    truncated (no sentence terminator at the end). Blank and duplicate rows are always deleted. Roles are matched by
    their first letter. Among repairs of equal cost, the one whose edit codes sort first is chosen. `chunk_turns` only
    affects how the work is partitioned.

    A null role or text is treated as empty, and null ids form a single conversation. Rows are ordered by turn (nulls
    first), then by role, text prefix and digest. Identical rows are adjacent, so all but one count as duplicates. Long
    texts are compared in full. Other columns pass through `repaired`, and empty input gives empty results.
    """
    with workspace() as materializer:
        diagnosed_df = materialize(_diagnose_turns(turns, materializer), "turns")
        position = F.col("live") - 1
        chunked_turns_df = diagnosed_df.withColumns(
            {
                "chunk": F.expr(f"(live - 1) div {chunk_turns}"),
                "slot": (position % chunk_turns).cast("int"),
            }
        )
        ordered_codes = F.sort_array(F.collect_list(F.struct("slot", "code")))[
            "code"
        ].alias("codes")
        chunks_df = (
            chunked_turns_df.where("code IS NOT NULL")
            .groupBy("conversation", "chunk")
            .agg(ordered_codes)
        )
        edits_df = _edits(
            chunked_turns_df, find_min_cost_moves(chunks_df, costs, materializer), costs
        )
        return RepairResult(turns, diagnosed_df, materialize(edits_df, "edits"))


def _build_turn_keys(turns: DataFrame) -> list[Column]:
    turn_number = turns["turn"].cast("long")
    # Make the digest non-nullable, or a join would compute it again for its null check.
    digest = F.coalesce(F.sha2(sanitize_text(turns), 256), F.lit(""))
    keys = (
        F.struct(turns["conv_id"]),
        turn_number.isNotNull(),
        F.zeroifnull(turn_number),
        sanitize_text(turns, "role"),
        digest,
    )
    return [key.alias(name) for key, name in zip(keys, _TURN_KEY_COLUMNS)]


def _diagnose_turns(turns: DataFrame, materializer: Materializer) -> DataFrame:
    """Deduplicate turns and add each row's count (`copies`), `fault` and position (`nth`).

    Rows that are eligible to be kept have a `code` and are numbered by `live`.
    """
    text = sanitize_text(turns)
    last_char = F.right(F.rtrim(text, F.lit(_WHITESPACE)), F.lit(1)).alias("ending")
    keyed_df = turns.select(
        *_build_turn_keys(turns),
        F.left(text, F.lit(_PREFIX_LENGTH)).alias("opening"),
        last_char,
    )
    keyed_df = materializer(
        keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias("copies")),
        "distinct-turns",
    )
    first_seen_df = keyed_df.groupBy("conversation", "role", "digest").agg(
        F.min(F.struct("has_turn", "turn")).alias("first")
    )
    first_seen_df = first_seen_df.select(
        "conversation", "role", "digest", "first.*", F.lit(True).alias("is_first")
    )

    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.isnull("is_first"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_initial = F.left("role", F.lit(1))
    role_index = F.array_position(F.lit(list(ROLE_INITIALS)), role_initial).cast("int")
    code = 2 * role_index + F.when(fault.isNull(), 0).when(fault == "truncated", 1)
    labeled_df = (
        keyed_df.join(first_seen_df, _TURN_KEY_COLUMNS, "left")
        .withColumns({"fault": fault, "code": code})
        .drop("ending", "is_first")
    )
    return (
        Timeline.of(
            materializer(labeled_df, "judged-turns"), ["conversation"], _SORT_COLUMNS
        )
        .running_total(nth=F.lit(1), live=F.col("code").isNotNull().cast("int"))
        .previous(
            last_initial=role_initial,
            last_turn=F.when(F.col("has_turn"), F.col("turn")),
        )
        .rows()
        .withColumn(
            "is_illegal",
            ~F.concat("last_initial", role_initial).isin(*_VALID_ROLE_TRANSITIONS),
        )
        .withColumn(
            "opens_turn",
            F.col("has_turn") & ~F.col("turn").eqNullSafe(F.col("last_turn")),
        )
        .drop("opening", "last_initial", "last_turn")
    )


def _edits(turns: DataFrame, moves_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Expand moves into up to three edits per turn: a preceding insertion, its own edit, and deletion of its copies."""

    def build_edit(
        step: Column, edit: Column, count: Column, new_role: Column, cost: Column
    ) -> Column:
        values = (
            step.cast("long"),
            edit,
            count.cast("long"),
            new_role.cast("string"),
            cost.cast("long"),
        )
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, "step edit times new_role cost".split())
            )
        )

    def state_to_role(state: Column) -> Column:
        return F.when(state == USER, "user").when(state == ASSISTANT, "assistant")

    def build_insertion(step: Column, state: Column) -> Column:
        return build_edit(
            step, F.lit("I"), F.lit(1), state_to_role(state), F.lit(costs.insert)
        )

    def build_deletion(count: Column) -> Column:
        return F.when(
            count > 0,
            build_edit(
                turn_step + 1, F.lit("D"), count, F.lit(None), count * costs.delete
            ),
        )

    turn_step, slot = 3 * F.col("nth"), F.col("slot")
    move = F.lit(list(MOVES))[F.col("moves")[slot]]
    state = F.col("states")[slot]
    is_role_change = move.endswith("R")
    is_retained = move != "D"
    turn_cost = (
        F.when(is_role_change, costs.rerole).otherwise(0)
        + F.col("code") % 2 * costs.truncated
    )
    new_role = F.when(is_role_change, state_to_role(state)).otherwise(F.col("role"))
    closing_states = F.array(
        *(F.lit(list(states)).cast("array<int>") for states in CLOSING_TURNS)
    )[state]
    is_last_turn = F.col("is_last") & (slot == F.size("moves") - 1)
    # Closing insertions must sort after any trailing deleted rows, so they get the highest step numbers.
    closing_edits = F.transform(
        F.filter(closing_states, lambda _: is_last_turn),
        lambda s: build_insertion((1 << 62) + s, s),
    )
    turn_edits = F.array(
        F.when(
            move.startswith("I"),
            build_insertion(turn_step - 1, USER + ASSISTANT - state),
        ),
        F.when(
            is_retained,
            build_edit(
                turn_step, F.right(move, F.lit(1)), F.lit(1), new_role, turn_cost
            ),
        ),
        build_deletion(F.col("copies") - is_retained.cast("int")),
    )
    turn_moves_df = turns.where("code IS NOT NULL").join(
        moves_df, ["conversation", "chunk"]
    )
    forced_deletions_df = turns.where("code IS NULL").select(
        *_TURN_KEY_COLUMNS, F.inline(F.array(build_deletion(F.col("copies"))))
    )
    return turn_moves_df.select(
        *_TURN_KEY_COLUMNS,
        F.inline(F.concat(F.array_compact(turn_edits), closing_edits)),
    ).union(forced_deletions_df)
