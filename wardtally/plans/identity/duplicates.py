"""Fuzzy matching to detect duplicate patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import normalize_name
from wardtally.operators.near_match import one_edit_candidates
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import materialize

_RECORDS_PER_TILE = 256


def duplicate_patient_candidates(patients: DataFrame) -> DataFrame:
    """Return all record pairs with the same birthdate and normalized names within an edit distance of 1.

    Distinct spellings are matched before being expanded to records, so the work scales with the number of
    pairs found and a placeholder birthdate costs no more than any other.
    """
    first_name = normalize_name("first")
    last_name = normalize_name("last")
    records = (
        patients.filter(
            all_not_null("birthdate") & (first_name != "") & (last_name != "")
        )
        .select(
            "id", "birthdate", F.concat(first_name, F.lit(" "), last_name).alias("name")
        )
        .distinct()
        .withColumn("spelling", F.xxhash64("birthdate", "name"))
    )
    record_a = F.col("record_a")
    record_b = F.col("record_b")
    return (
        _candidate_pairs(materialize(records, "spelled-records"))
        .filter(record_a["birthdate"] == record_b["birthdate"])
        .select(
            F.least(record_a["id"], record_b["id"]).alias("patient_a"),
            F.greatest(record_a["id"], record_b["id"]).alias("patient_b"),
            record_a["birthdate"].alias("birthdate"),
            F.levenshtein(record_a["name"], record_b["name"], threshold=1)
            .cast("long")
            .alias("distance"),
        )
        .filter(F.col("distance") >= 0)
    )


def _candidate_pairs(records: DataFrame) -> DataFrame:
    """Return unique candidate pairs (`record_a`, `record_b`) with identical or similar spellings."""
    spellings = records.select("spelling", "birthdate", "name").distinct()
    fuzzy_matches = one_edit_candidates(
        spellings, F.col("spelling"), F.col("name"), F.col("birthdate")
    )
    # Salt the records of frequent spellings into tiles to spread pair generation across tasks.
    spelling_counts = materialize(
        records.groupBy(F.col("spelling").alias("b")).agg(F.count("*").alias("size")),
        "spellings",
    )
    num_tiles = F.ceil(F.col("size") / _RECORDS_PER_TILE)
    matches = fuzzy_matches.join(spelling_counts, "b").unionByName(
        spelling_counts.filter(F.col("size") > 1).withColumn("a", F.col("b"))
    )
    # The size of each collected list is bounded by the alphabet size and the name length.
    neighbours = matches.groupBy("a").agg(
        F.collect_list(F.struct("b", "size")).alias("neighbours")
    )

    def select_join_side(side: str) -> DataFrame:
        record = F.struct("id", "birthdate", "name").alias(f"record_{side}")
        return records.select(F.col("spelling").alias(side), record)

    # Pin the partition count: Spark would coalesce these small inputs without accounting for the join fan-out.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (
        lookup_join(select_join_side("a"), materialize(neighbours, "neighbours"), ["a"])
        .repartition(num_partitions, "record_a.id")
        .select("a", "record_a", F.inline("neighbours"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    )
    right = lookup_join(select_join_side("b"), spelling_counts, ["b"]).withColumn(
        "tile", F.pmod(F.xxhash64("record_b.id"), num_tiles)
    )
    return (
        left.repartition(num_partitions, "b", "tile")
        .join(right.repartition(num_partitions, "b", "tile"), ["b", "tile"])
        .filter(
            (F.col("a") != F.col("b")) | (F.col("record_a.id") < F.col("record_b.id"))
        )
    )
