"""Identity resolution for linked patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.components import connected_components
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.skew import lookup_join, skew_join
from wardtally.sources.scratch import materialize


def resolve_patient_identities(
    links: DataFrame, patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return every patient record with its `person_id` and that person's record and visit counts.

    Each connected component of linked records is one person, identified by its smallest id. A link is used
    only if both endpoints exist in `patients`.
    """
    visit_counts = encounters.groupBy(F.col("patient").alias("node")).agg(
        F.count_distinct("id").alias("visits")
    )
    patient_ids = select_dimension(patients, "node").distinct()
    records = materialize(
        patient_ids.join(visit_counts, "node", "left").fillna({"visits": 0}),
        "visits-per-record",
    )
    components = connected_components(_registered_links(links, patients))
    person_totals = (
        components.join(records, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("person"),
            F.count("*").alias("records"),
            F.sum("visits").alias("all_visits"),
        )
    )
    linked_records = skew_join(components, person_totals, ["component"])
    return records.join(linked_records, "node", "left").select(
        F.col("node").alias("id"),
        F.coalesce("person", "node").alias("person_id"),
        F.coalesce("records", F.lit(1)).alias("num_record"),
        F.coalesce("all_visits", "visits").alias("num_encounter"),
    )


def linked_people(links: DataFrame, patients: DataFrame) -> DataFrame:
    """Return a materialized mapping from each linked `patient` record to its `person_id` and `num_record`."""
    components = connected_components(_registered_links(links, patients))
    person_totals = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("num_record")
    )
    linked_records = lookup_join(components, person_totals, ["component"]).select(
        F.col("node").alias("patient"), "person_id", "num_record"
    )
    return materialize(linked_records, "people")


def _registered_links(links: DataFrame, patients: DataFrame) -> DataFrame:
    candidate_edges = links.select(
        F.col("patient").alias("a"), F.col("same_as").alias("b")
    ).filter(F.col("a") != F.col("b"))
    edges = candidate_edges
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            select_dimension(patients, endpoint),
            [endpoint],
            "left_semi",
            like=candidate_edges,
        )
    return edges
