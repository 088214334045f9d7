"""Publish a visit table for external analysts, with pseudonymized patients and rare quasi-identifiers suppressed."""

import hashlib
import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.people import age_band, patient_age
from wardtally.functions.times import year_of
from wardtally.functions.visits import is_admission, stay_hours
from wardtally.operators.dimensions import visits_with_patient
from wardtally.operators.skew import lookup_join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import ENCOUNTERS, PATIENTS
from wardtally.sources.scratch import Materializer, workspace
from wardtally.sources.stored_table import VersionedTable

SECRET_ENV_VAR = "WARDTALLY_PSEUDONYM_SECRET"

_QUASI_IDENTIFIERS = ["age_group", "gender", "race"]
_SCHEMA = """patient_key string, age_group string, gender string, race string, masked bigint, year bigint,
    encounterclass string, is_admission boolean, stay_hours bigint, total_claim_cost decimal(18,2),
    payer_coverage decimal(18,2)"""


def publish_research_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    k: int = 11,
    secret: str | None = None,
) -> DataFrame:
    """Write the visits of known patients without IDs, names, dates or descriptions, and return the stored table.

    Race is suppressed in (age band, gender, race) groups of fewer than `k` patients (`masked` = 1). If the resulting
    group is still too small, all three are suppressed (`masked` = 2). Pseudonyms are deterministic for a given
    `secret`, which defaults to the `WARDTALLY_PSEUDONYM_SECRET` environment variable. The secret is not stored, but
    Spark's query plans and event log expose it, so restrict access to them.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        raise ValueError(f"Pseudonyms need a secret; pass one or set {SECRET_ENV_VAR}")
    encounters, patients = read_tables(spark, source, ENCOUNTERS, PATIENTS)
    table = VersionedTable(
        spark,
        register_output(spark, output, "research-extract"),
        _SCHEMA,
        split_by="year",
    )
    derived_columns = {
        "year": year_of("start"),
        "is_admission": is_admission(),
        "stay_hours": stay_hours(),
    }
    visits = encounters.withColumns(derived_columns).drop(
        "start", "stop", "payer", "description"
    )
    with workspace() as materializer:
        masked_patients = materializer(
            _mask_patients(encounters, patients, as_of, k, materializer),
            "masked-people",
        )
        check_k_anonymity(masked_patients, k)
        extract = visits_with_patient(
            visits, masked_patients, *_QUASI_IDENTIFIERS, "masked"
        )
        table.replace(
            extract.withColumn("patient_key", pseudonymize(F.col("patient"), secret))
        )
    return table.read()


def pseudonymize(value: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of `value`."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, value.cast("binary")), 256))
        ),
        256,
    )


def check_k_anonymity(masked_patients: DataFrame, k: int) -> None:
    """Raise if any group that is not fully suppressed has fewer than `k` rows."""
    if (
        not masked_patients.filter(F.col("masked") < 2)
        .groupBy("masked", *_QUASI_IDENTIFIERS)
        .count()
        .filter(F.col("count") < k)
        .isEmpty()
    ):
        raise RuntimeError(f"The extract would show a group of fewer than {k} patients")


def _mask_patients(
    encounters: DataFrame,
    patients: DataFrame,
    as_of: date | None,
    k: int,
    materializer: Materializer,
) -> DataFrame:
    patient_ids = encounters.select(F.col("patient").alias("id")).distinct()
    quasi_identifiers = F.struct(
        age_band(patient_age(as_of)).alias("age_group"), "gender", "race"
    ).alias("kind")
    demographics = materializer(
        patients.select("id", quasi_identifiers)
        .dropDuplicates(["id"])
        .join(patient_ids, "id"),
        "visitors",
    )
    group_size = F.col("count")
    pooled_size = F.sum(F.when(group_size < k, group_size)).over(
        Window.partitionBy("kind.age_group", "kind.gender")
    )
    mask_level = (
        F.when(group_size >= k, 0)
        .when(pooled_size >= k, 1)
        .otherwise(2)
        .alias("masked")
    )
    group_mask_levels = materializer(
        demographics.groupBy("kind").count().select("kind", mask_level), "patient-kinds"
    )
    suppression_levels = {"age_group": 2, "gender": 2, "race": 1}
    masked_columns = (
        F.when(F.col("masked") < level, F.col("kind")[name]).alias(name)
        for name, level in suppression_levels.items()
    )
    return lookup_join(demographics, group_mask_levels, ["kind"]).select(
        "id", "masked", *masked_columns
    )
