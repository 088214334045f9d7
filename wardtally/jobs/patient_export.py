"""Export each patient's full record as JSON, for the patient or for another system.

Records are paginated, with one JSON Lines document per page. This bounds both document size and the rows a task holds,
even for the placeholder patient that accounts for a large share of all visits.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.times import epoch_micros
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.procedures import procedure_counts
from wardtally.operators.skew import Spread, lookup_join, deduplicate_hot_keys
from wardtally.operators.timeline import Timeline
from wardtally.sources.editions import SnapshotStore
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import (
    PATIENTS,
    PAYERS,
    RECORDED_ENCOUNTERS_SCHEMA,
    RECORDED_PROCEDURES_SCHEMA,
    VISIT_DDL,
)
from wardtally.sources.scratch import Materializer, materialize, workspace

_VISIT_STRUCT = f"""struct<{VISIT_DDL}, recorded_at timestamp_ntz, payer_name string,
    procedures array<struct<description string, times bigint>>>"""
_DOCUMENT_SCHEMA = f"patient {PATIENTS.schema.simpleString()}, page bigint, visits array<{_VISIT_STRUCT}>"

# By default, Spark omits null fields and writes timestamps with millisecond precision.
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}

# Sentinel page numbers for visits with a null patient and for procedures whose visit does not exist.
_NO_PATIENT, _NO_VISIT = 0, -1
_PAGE_KEY = ["patient", "page"]


class PatientExport:
    """The latest published export in a directory, including its documents and unmatched rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._editions = SnapshotStore(spark, path)

    def replace(
        self,
        patients: DataFrame,
        encounters: DataFrame,
        payers: DataFrame,
        procedures: DataFrame,
        page_size: int,
    ) -> DataFrame:
        """Write a new export, read it back and return a summary of each page.

        The export replaces the previous snapshot only if its visit and procedure counts reconcile.
        """
        if page_size < 1:
            raise ValueError(f"A page must hold at least one visit, not {page_size}")
        staging_path = self._editions.draft()
        spark = self._editions.spark
        with workspace() as materializer:
            overflow_pages = _assign_overflow_pages(encounters, page_size, materializer)
            pages = materializer(
                _build_pages(
                    encounters,
                    _build_page_headers(patients, overflow_pages, materializer),
                    payers,
                    procedures,
                    overflow_pages,
                ),
                "pages",
            )
            matched_pages = pages.filter("person IS NOT NULL")
            unmatched_pages = pages.filter("person IS NULL")
            _build_documents(matched_pages).write.options(**_JSON_OPTIONS).json(
                join(staging_path, "documents")
            )
            _visits(unmatched_pages).select(*encounters.columns).write.parquet(
                join(staging_path, "unmatched_visits.parquet")
            )
            unmatched_visit_ids = materializer(
                unmatched_pages.select(F.explode("visits.id").alias("encounter")),
                "stray-visits",
            )
            num_procedure = _write_unmatched_procedures(
                procedures,
                unmatched_visit_ids,
                join(staging_path, "unmatched_procedures.parquet"),
            )
            expected_counts = [_visits(pages).count(), num_procedure]
        summaries = materialize(
            _summarize_documents(self._read(staging_path)), "page-summaries"
        )
        exported_counts = (
            summaries.groupBy().sum("num_encounter", "num_procedure").first()
        )
        unmatched_dfs = (
            spark.read.parquet(join(staging_path, f"unmatched_{name}.parquet"))
            for name in ("visits", "procedures")
        )
        if (
            actual_counts := [
                (count or 0) + df.count()
                for count, df in zip(exported_counts, unmatched_dfs)
            ]
        ) != expected_counts:
            raise RuntimeError(
                f"The export has {actual_counts} visits and procedures, not {expected_counts}"
            )
        self._editions.publish(staging_path, page_size=page_size)
        return summaries

    def folder(self) -> str:
        """Return the directory containing the JSON files."""
        return join(self._editions.current(), "documents")

    def documents(self) -> DataFrame:
        """Return one row per `patient` and `page`, with sorted `visits` and their nested `procedures`."""
        return self._read(self._editions.current())

    def unmatched_visits(self) -> DataFrame:
        """Return the deduplicated visits that have no matching patient."""
        return self._editions.read("unmatched_visits")

    def unmatched_procedures(self) -> DataFrame:
        """Return the procedure rows that do not match an exported visit."""
        return self._editions.read("unmatched_procedures")

    def _read(self, snapshot_path: str) -> DataFrame:
        return (
            self._editions.spark.read.schema(_DOCUMENT_SCHEMA)
            .options(**_JSON_OPTIONS)
            .json(join(snapshot_path, "documents"))
        )


def export_patient_records(
    spark: SparkSession, source: str, output: str | None = None, page_size: int = 100
) -> DataFrame:
    """Export every patient's record as JSON pages of `page_size` visits, and return a summary of each stored page.

    Visits are sorted by start time (nulls first), then by ID. A patient without visits gets one empty page. Duplicate
    procedure rows are all counted; other rows are deduplicated. A rerun replaces the export.
    """
    export = PatientExport(spark, register_output(spark, output, "patient-export"))
    tables = read_tables(
        spark,
        source,
        PATIENTS,
        RECORDED_ENCOUNTERS_SCHEMA,
        PAYERS,
        RECORDED_PROCEDURES_SCHEMA,
    )
    return export.replace(*tables, page_size)


def _build_patient_structs(patients: DataFrame) -> DataFrame:
    return select_dimension(
        patients, "patient", F.struct(*PATIENTS.schema.names).alias("person")
    )


def _assign_overflow_pages(
    encounters: DataFrame, page_size: int, materializer: Materializer
) -> DataFrame:
    """Return `id`, `patient` and `page` for visits after page 1. Only the keys of multi-page records are sorted."""
    multi_page_patients = (
        encounters.groupBy("patient")
        .count()
        .filter(F.col("count") > page_size)
        .select("patient")
    )
    sort_columns = {
        "has_start": F.isnotnull("start"),
        "moment": F.zeroifnull(epoch_micros("start")),
    }
    keys = encounters.withColumns(sort_columns).select("patient", *sort_columns, "id")
    keys = materializer(
        lookup_join(
            keys,
            materializer(multi_page_patients, "long-records"),
            ["patient"],
            "left_semi",
        ),
        "visit-keys",
    )
    numbered = (
        Timeline.of(keys, ["patient"], [*sort_columns, "id"])
        .running_total(nth=F.lit(1))
        .rows()
    )
    paginated = numbered.select(
        "id", "patient", F.expr(f"(nth - 1) div {page_size} + 1").alias("page")
    )
    return materializer(paginated.filter("page > 1"), "later-pages")


def _build_page_headers(
    patients: DataFrame, overflow_pages: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the `person` struct per known `patient` and `page`. Every patient gets page 1, possibly duplicated."""
    patient_structs = _build_patient_structs(patients)
    overflow_keys = materializer(
        overflow_pages.select(*_PAGE_KEY).distinct(), "page-keys"
    )
    return patient_structs.withColumn("page", F.lit(1)).unionByName(
        lookup_join(overflow_keys, patient_structs, ["patient"])
    )


def _build_pages(
    encounters: DataFrame,
    headers: DataFrame,
    payers: DataFrame,
    procedures: DataFrame,
    overflow_pages: DataFrame,
) -> DataFrame:
    """Group `visits` by `page`, adding `person` if known. Visits are shuffled by ID to join procedures, then by page."""
    partitioner = Spread.of(encounters, procedures, apart=[])
    procedure_array = F.sort_array(
        F.collect_list(F.struct("description", "times"))
    ).alias("procedures")
    procedures_by_visit = (
        partitioner.by_key(procedure_counts(procedures), ["id"])
        .groupBy("id")
        .agg(procedure_array)
    )
    visits = deduplicate_hot_keys(encounters, ["id"])
    visits, overflow_pages = (
        partitioner.by_key(df, ["id"]).dropDuplicates(["id"])
        for df in (visits, overflow_pages)
    )
    overflow_pages = overflow_pages.withColumnRenamed("patient", "record")
    page = (
        F.when(F.isnull("patient"), _NO_PATIENT)
        .when(F.expr("patient = record"), F.col("page"))
        .otherwise(1)
    )
    visits = (
        visits.join(overflow_pages, "id", "left")
        .withColumn("page", page)
        .join(procedures_by_visit, "id", "full")
    )
    # Partition rows with a null patient by visit ID so they don't all land in one task.
    partition_key = F.coalesce("patient", "id")
    page = F.coalesce("page", F.lit(_NO_VISIT))
    visits = visits.withColumns({"patient": partition_key, "page": page})
    payer_dim = select_dimension(payers, "payer", F.col("name").alias("payer_name"))
    visits = lookup_join(visits, payer_dim, ["payer"], "left", like=encounters)

    patient = F.when(F.col("page") > _NO_PATIENT, F.col("patient")).alias("patient")
    columns = (patient if name == "patient" else name for name in encounters.columns)
    visit = F.struct(
        *columns, "payer_name", F.coalesce("procedures", F.array()).alias("procedures")
    )
    sorted_visits = F.sort_array(
        F.collect_list(F.struct("start", "id", visit.alias("visit")))
    )["visit"]
    # Unlike a patient, a page is never a hot key. Handling hot keys separately would recompute the visits per branch.
    visits_by_page = (
        partitioner.by_key(visits, _PAGE_KEY)
        .groupBy(*_PAGE_KEY)
        .agg(sorted_visits.alias("visits"))
    )
    version = F.row_number().over(Window.partitionBy(*_PAGE_KEY).orderBy("person"))
    pages = visits_by_page.join(
        partitioner.by_key(headers, _PAGE_KEY)
        .distinct()
        .withColumn("version", version),
        _PAGE_KEY,
        "full",
    )
    # Export each visit only once, even if conflicting patient rows share an ID.
    should_export = F.when(F.isnull("visits"), F.col("page") == 1).otherwise(
        F.coalesce("version", F.lit(1)) == 1
    )
    return pages.filter(should_export).select(
        *_PAGE_KEY, "person", F.coalesce("visits", F.array()).alias("visits")
    )


def _visits(pages: DataFrame) -> DataFrame:
    return (
        pages.filter(F.col("page") != _NO_VISIT)
        .select(F.explode("visits").alias("visit"))
        .select("visit.*")
    )


def _build_documents(pages: DataFrame) -> DataFrame:
    fields = [*RECORDED_ENCOUNTERS_SCHEMA.schema.names, "payer_name", "procedures"]
    visits = F.transform(
        "visits", lambda visit: F.struct(*(visit[name].alias(name) for name in fields))
    )
    return pages.select(
        F.col("person").alias("patient"), "page", visits.alias("visits")
    )


def _write_unmatched_procedures(
    procedures: DataFrame, unmatched_visit_ids: DataFrame, path: str
) -> int:
    """Write procedures with a null or unmatched visit ID. Return the input row count, observed in the same pass."""
    observation = Observation()
    flagged = lookup_join(
        procedures,
        unmatched_visit_ids.withColumn("is_stray", F.lit(True)),
        ["encounter"],
        "left",
    )
    unmatched = flagged.observe(observation, F.count("*").alias("rows")).filter(
        "is_stray OR encounter IS NULL"
    )
    unmatched.drop("is_stray").write.parquet(path)
    return observation.get["rows"]


def _summarize_documents(documents: DataFrame) -> DataFrame:
    def sum_array(values: Column, data_type: str) -> Column:
        return F.aggregate(
            F.array_compact(values),
            F.lit(0).cast(data_type),
            lambda acc, x: (acc + x).cast(data_type),
        )

    return documents.select(
        F.col("patient.id").alias("patient"),
        "page",
        F.try_element_at("visits.id", F.lit(1)).alias("first_visit"),
        F.try_element_at("visits.id", F.lit(-1)).alias("last_visit"),
        F.size("visits").cast("long").alias("num_encounter"),
        F.size(F.array_distinct(F.array_compact("visits.payer_name")))
        .cast("long")
        .alias("num_payer"),
        sum_array(F.flatten("visits.procedures")["times"], "long").alias(
            "num_procedure"
        ),
        sum_array(F.col("visits.total_claim_cost"), "decimal(30,2)")
        .cast("double")
        .alias("cost"),
    )
