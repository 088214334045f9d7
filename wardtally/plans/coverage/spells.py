"""Each patient's insurance history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.operators.timeline import Timeline


def payer_spells(encounters: DataFrame) -> DataFrame:
    """Group each patient's consecutive visits with the same payer into numbered spells, each with its previous payer.

    Returning to an earlier payer starts a new spell. Visits with a null payer or start are ignored and do not
    break a spell. Duplicate rows count once.
    """
    visits = encounters.filter(all_not_null("patient", "payer", "start")).select(
        "id", "patient", "payer", "start"
    )
    payer_changed = ~F.col("payer").eqNullSafe(F.col("payer_before"))
    return (
        Timeline.of(visits, ["patient"], ["start", "id"])
        .previous(payer_before=F.col("payer"))
        .running_total(spell_no=payer_changed.cast("long"))
        .rows()
        .groupBy("patient", "spell_no", "payer")
        .agg(
            F.max(F.when(payer_changed, F.col("payer_before"))).alias("previous_payer"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.count("*").alias("num_encounter"),
        )
    )
