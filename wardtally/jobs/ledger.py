"""Build a ledger of month-end billing postings that reconcile with the current visits.

Each visit's month-end state is compared with its previous one, so changes reverted within a month produce no postings.
Map-side aggregation keeps only the latest version per visit and month before the shuffle. Rows per visit are therefore
bounded by the number of months, regardless of how often the visit changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.fingerprints import fingerprint
from wardtally.functions.times import month_of
from wardtally.jobs.changes import get_latest_changes
from wardtally.operators.versions import version_order, visit_versions
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    RECORDED_ENCOUNTERS_SCHEMA,
)
from wardtally.sources.scratch import materialized
from wardtally.sources.stored_table import VersionedTable

_SCHEMA = "id string, month date, payer string, kind string, cost decimal(19,2), coverage decimal(19,2)"
_AMOUNT_COLUMNS = {"cost": "total_claim_cost", "coverage": "payer_coverage"}


class BillingLedger:
    """Table of postings with visit `id`, `payer`, `kind` and exact decimal amounts, partitioned by `month`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, split_by="month")

    def post(self, encounters: DataFrame, changes: DataFrame) -> None:
        """Update the ledger atomically if it balances, overwriting only partitions whose postings changed."""
        with materialized(
            postings(encounters, changes), "postings"
        ) as computed_postings:
            check_balance(computed_postings, encounters, changes)
            new_fingerprints, old_fingerprints = (
                set(
                    df.groupBy("month")
                    .agg(fingerprint(*computed_postings.columns))
                    .collect()
                )
                for df in (computed_postings, self.table.read())
            )
            if changed_months := {
                month for month, _ in new_fingerprints ^ old_fingerprints
            }:
                self.table.replace(
                    computed_postings.filter(
                        F.col("month").cast("string").isin(*map(str, changed_months))
                    ),
                    changed_months,
                )

    def summary(self) -> DataFrame:
        """Return the count and total amounts of stored postings per month, payer and kind."""
        sums = (F.sum(name).cast("double").alias(name) for name in _AMOUNT_COLUMNS)
        return (
            self.table.read()
            .groupBy("month", "payer", "kind")
            .agg(F.count("*").alias("num_posting"), *sums)
        )


def post_billing_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Post each month's new charges, corrections, payer transfers and cancellations, and return their totals.

    Reruns are idempotent. Only months affected by late-arriving rows are restated.
    """
    ledger = BillingLedger(spark, register_output(spark, output, "billing-ledger"))
    ledger.post(
        *read_tables(
            spark, source, RECORDED_ENCOUNTERS_SCHEMA, ENCOUNTER_CHANGES_SCHEMA
        )
    )
    return ledger.summary()


def postings(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each visit's month-end postings: new, cancelled, a moved_out/moved_in pair, or corrected (the delta).

    Null amounts are treated as 0, a null payer is treated as its own payer, and duplicate rows have no effect.
    """
    amounts = (
        F.zeroifnull(column).alias(name) for name, column in _AMOUNT_COLUMNS.items()
    )
    state = F.struct(
        version_order().alias("order"),
        (~F.col("deleted")).alias("exists"),
        "payer",
        *amounts,
    )
    monthly_versions = visit_versions(encounters, changes).groupBy(
        "id", month_of("dated").alias("month")
    )
    visit_window = Window.partitionBy("id").orderBy("month")
    latest_state = F.max("last")
    states = {
        "old": latest_state.over(
            visit_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "new": latest_state.over(visit_window),
    }
    old, new = map(F.col, states)

    def build_posting(
        kind: str, payer: Column, old_multiplier: int, new_multiplier: int
    ) -> Column:
        deltas = (
            old_multiplier * F.zeroifnull(old[name]) + new_multiplier * new[name]
            for name in _AMOUNT_COLUMNS
        )
        decimal_deltas = (
            delta.cast("decimal(19,2)").alias(name)
            for name, delta in zip(_AMOUNT_COLUMNS, deltas)
        )
        return F.struct(
            payer.alias("payer"), F.lit(kind).alias("kind"), *decimal_deltas
        )

    existed = F.coalesce(old["exists"], F.lit(False))
    exists = new["exists"]
    transfer_postings = F.array(
        build_posting("moved_out", old["payer"], -1, 0),
        build_posting("moved_in", new["payer"], 0, 1),
    )
    amounts_changed = (old["cost"] != new["cost"]) | (
        old["coverage"] != new["coverage"]
    )
    visit_postings = (
        F.when(exists & ~existed, F.array(build_posting("new", new["payer"], 0, 1)))
        .when(
            existed & ~exists, F.array(build_posting("cancelled", old["payer"], -1, 0))
        )
        .when(exists & ~old["payer"].eqNullSafe(new["payer"]), transfer_postings)
        .when(
            exists & amounts_changed,
            F.array(build_posting("corrected", new["payer"], -1, 1)),
        )
    )
    return (
        monthly_versions.agg(F.max(state).alias("last"))
        .withColumns(states)
        .select("id", "month", F.inline(visit_postings))
    )


def check_balance(
    ledger_postings: DataFrame, encounters: DataFrame, changes: DataFrame
) -> None:
    """Raise `RuntimeError` unless each payer's postings reconcile with its visits after all changes are applied."""
    value_cols = ["payer", *_AMOUNT_COLUMNS.values()]
    latest_changes = get_latest_changes(changes, *value_cols)
    unchanged_visits = (
        encounters.select("id", *value_cols)
        .dropDuplicates(["id"])
        .join(latest_changes, "id", "left_anti")
    )
    current_visits = unchanged_visits.union(
        latest_changes.filter(~F.col("deleted")).select("id", *value_cols)
    )
    entries = ledger_postings.select("payer", *_AMOUNT_COLUMNS).union(
        current_visits.select("payer", *(-F.col(name) for name in value_cols[1:]))
    )
    net_balances = entries.groupBy("payer").agg(
        *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    if unbalanced := net_balances.filter("cost != 0 OR coverage != 0").head(5):
        raise RuntimeError(f"The postings miss the current visits by {unbalanced}")
