"""Report entry points that take a Spark session and a source, for schedulers, notebooks and the CLI.

Each function reads its input tables from `source` (see `wardtally.sources.readers`) and delegates to the
function of the same name in `wardtally.plans` or `wardtally.models`, which documents the business rules.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardtally.models import arrival, forecast, readmission_risk, segments
from wardtally.period import FORECAST_FROM, OUTCOMES_KNOWN_BEFORE, TEST_FROM
from wardtally.plans.billing import anomalies, bundles, checks
from wardtally.plans.coverage import members, payers, recovery, shares, spells
from wardtally.plans.demographics import ages, costs
from wardtally.plans.identity import duplicates, links
from wardtally.plans.readmissions import (
    every_discharge,
    first_discharge,
    outcomes,
    people,
)
from wardtally.plans.revenue import burden, summaries, trends
from wardtally.plans.utilization import pathways, reasons, stays, volume
from wardtally.sources.readers import read_table, read_tables
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    ENCOUNTERS,
    PATIENT_LINKS_SCHEMA,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    RECORDED_ENCOUNTERS_SCHEMA,
)

# Utilization


def patients_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct patients by year."""
    return volume.patients_per_year(read_table(spark, source, ENCOUNTERS))


def distinct_patients(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct patients with at least one visit."""
    return volume.distinct_patients(read_table(spark, source, ENCOUNTERS))


def visit_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count visits by description."""
    return volume.visit_reasons(read_table(spark, source, ENCOUNTERS))


def approx_patients_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct patient counts by year and encounter class."""
    return volume.approx_patients_per_year(read_table(spark, source, ENCOUNTERS))


def patient_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly patient retention by first-visit cohort."""
    return volume.patient_retention(read_table(spark, source, ENCOUNTERS))


def visit_reason_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each visit description to its canonical reason."""
    return reasons.visit_reason_groups(read_table(spark, source, ENCOUNTERS))


def length_of_stay(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean length of stay in hours for all visits, admissions and non-admissions."""
    return stays.length_of_stay(read_table(spark, source, ENCOUNTERS))


def length_of_stay_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median and upper percentiles of length of stay in hours, by year."""
    return stays.length_of_stay_distribution(read_table(spark, source, ENCOUNTERS))


def daily_inpatient_census(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily admissions, discharges and bed occupancy."""
    return stays.daily_inpatient_census(read_table(spark, source, ENCOUNTERS))


def care_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize transitions between encounter classes and the time between visits."""
    return pathways.care_transitions(read_table(spark, source, ENCOUNTERS))


def care_episodes(spark: SparkSession, source: str, gap_days: int = 30) -> DataFrame:
    """Group admissions into episodes of care."""
    return pathways.care_episodes(read_table(spark, source, ENCOUNTERS), gap_days)


def frequent_emergency_patients(
    spark: SparkSession, source: str, min_visits: int = 4, days: int = 365
) -> DataFrame:
    """Find patients with frequent emergency department visits."""
    return pathways.frequent_emergency_patients(
        read_table(spark, source, ENCOUNTERS), min_visits, days
    )


def emergency_return_visits(
    spark: SparkSession, source: str, days: int = 3
) -> DataFrame:
    """Compute the monthly emergency return rate, within 72 hours by default."""
    return pathways.emergency_return_visits(read_table(spark, source, ENCOUNTERS), days)


# Revenue


def revenue_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Summarize revenue and its payer/patient split by encounter class."""
    return summaries.revenue_by_class(read_table(spark, source, ENCOUNTERS))


def revenue_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute total revenue and its payer/patient split."""
    return summaries.revenue_totals(read_table(spark, source, ENCOUNTERS))


def revenue_by_description(spark: SparkSession, source: str) -> DataFrame:
    """Summarize revenue and its payer/patient split by description, for billed visits."""
    return summaries.revenue_by_description(read_table(spark, source, ENCOUNTERS))


def revenue_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Summarize revenue and its payer/patient split by canonical visit reason."""
    return reasons.revenue_by_reason(read_table(spark, source, ENCOUNTERS))


def average_visit_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean claim cost."""
    return summaries.average_visit_cost(read_table(spark, source, ENCOUNTERS))


def average_cost_by_description(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean claim cost and mean payer coverage by description."""
    return summaries.average_cost_by_description(read_table(spark, source, ENCOUNTERS))


def revenue_at_every_grain(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate revenue by year, encounter class and payer, with all subtotals."""
    return summaries.revenue_at_every_grain(read_table(spark, source, ENCOUNTERS))


def revenue_by_procedure(spark: SparkSession, source: str) -> DataFrame:
    """Allocate revenue across the procedures performed."""
    return summaries.revenue_by_procedure(
        *read_tables(spark, source, ENCOUNTERS, PROCEDURES)
    )


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly revenue by encounter class, with running totals and growth."""
    return trends.monthly_revenue_trend(read_table(spark, source, ENCOUNTERS))


def revenue_change_breakdown(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Decompose each encounter class's year-over-year revenue change into volume, price and mix."""
    return trends.revenue_change_breakdown(read_table(spark, source, ENCOUNTERS), as_of)


def unrecorded_revenue_estimate(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Estimate final monthly revenue, accounting for late-arriving records."""
    return trends.unrecorded_revenue_estimate(
        read_table(spark, source, RECORDED_ENCOUNTERS_SCHEMA), as_of
    )


def cost_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of total cost attributable to the highest-cost patients."""
    return burden.cost_concentration(read_table(spark, source, ENCOUNTERS))


def top_out_of_pocket_patients(
    spark: SparkSession, source: str, k: int = 100
) -> DataFrame:
    """Return the patients with the highest out-of-pocket costs in each year."""
    return burden.top_out_of_pocket_patients(read_table(spark, source, ENCOUNTERS), k)


# Coverage


def coverage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count covered and uncovered visits."""
    return shares.coverage_counts(read_table(spark, source, ENCOUNTERS))


def coverage_by_procedure(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often visits were covered, by procedure."""
    return shares.coverage_by_procedure(
        *read_tables(spark, source, ENCOUNTERS, PROCEDURES)
    )


def overall_coverage_percent(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of the total billed amount covered by payers."""
    return shares.overall_coverage_percent(read_table(spark, source, ENCOUNTERS))


def coverage_rate_by_payer(spark: SparkSession, source: str) -> DataFrame:
    """Compute the covered share of the billed amount, by payer."""
    return payers.coverage_rate_by_payer(
        *read_tables(spark, source, ENCOUNTERS, PAYERS)
    )


def covered_encounters_by_payer(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of visits that were at least partly covered, by payer."""
    return payers.covered_encounters_by_payer(
        *read_tables(spark, source, ENCOUNTERS, PAYERS)
    )


def approx_cost_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim cost by payer."""
    return payers.approx_cost_percentiles(
        *read_tables(spark, source, ENCOUNTERS, PAYERS)
    )


def payer_cost_on_common_population(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payer's mean claim cost, standardized to a common patient population."""
    return payers.payer_cost_on_common_population(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS, PAYERS)
    )


def payer_spells(spark: SparkSession, source: str) -> DataFrame:
    """Group each patient's consecutive visits with the same payer into coverage periods."""
    return spells.payer_spells(read_table(spark, source, ENCOUNTERS))


def cost_per_member_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-member-per-month (PMPM) cost by payer and year, including months with no visits."""
    return members.cost_per_member_month(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS)
    )


def uncovered_claim_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Summarize recoveries of initially uncovered claims by payer: count, amount and time to payment."""
    return recovery.uncovered_claim_recovery(
        *read_tables(
            spark, source, RECORDED_ENCOUNTERS_SCHEMA, ENCOUNTER_CHANGES_SCHEMA
        )
    )


# Demographics


def cost_by_patient(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute age and mean costs by patient name."""
    return costs.cost_by_patient(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), as_of
    )


def cost_by_age_group(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute patient counts, mean costs and coverage by age group."""
    return costs.cost_by_age_group(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), as_of
    )


def age_group_drilldown(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    age_group: str = "31-40",
) -> DataFrame:
    """Compute patient counts, mean costs and coverage by description for one age group."""
    return costs.age_group_drilldown(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), as_of, age_group
    )


def cost_by_race(spark: SparkSession, source: str) -> DataFrame:
    """Compute patient counts and mean costs by race."""
    return costs.cost_by_race(*read_tables(spark, source, ENCOUNTERS, PATIENTS))


def cost_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Compute patient counts and mean costs by gender."""
    return costs.cost_by_gender(*read_tables(spark, source, ENCOUNTERS, PATIENTS))


def patient_profiles(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each patient's cleaned name, age and age group."""
    return ages.patient_profiles(read_table(spark, source, PATIENTS), as_of)


def cost_by_age_at_visit(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly patient counts, visit counts and mean costs by age at the time of the visit."""
    return ages.cost_by_age_at_visit(*read_tables(spark, source, ENCOUNTERS, PATIENTS))


def age_adjusted_cost_by_demographic(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the mean claim cost by race and gender, standardized to the hospital's age distribution."""
    return ages.age_adjusted_cost_by_demographic(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), as_of
    )


def top_procedures_by_age_group(
    spark: SparkSession, source: str, as_of: date | None = None, k: int = 10
) -> DataFrame:
    """Return the top procedures by patient count in each age group."""
    tables = read_tables(spark, source, ENCOUNTERS, PATIENTS, PROCEDURES)
    return ages.top_procedures_by_age_group(*tables, as_of, k)


# Readmissions


def admissions_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count patients with a single admission and with multiple admissions, by year."""
    return first_discharge.admissions_per_year(read_table(spark, source, ENCOUNTERS))


def readmission_rate(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Compute the readmission rate based on each patient's first discharge."""
    return first_discharge.readmission_rate(read_table(spark, source, ENCOUNTERS), days)


def readmission_rate_by_person(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Each person's readmissions over all their linked records, and how many one record alone misses."""
    return people.readmission_rate_by_person(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS, PATIENT_LINKS_SCHEMA), days
    )


def readmission_rate_by_age(
    spark: SparkSession, source: str, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Compute the share of patients readmitted after their first discharge, by age group."""
    tables = read_tables(spark, source, ENCOUNTERS, PATIENTS)
    return first_discharge.readmission_rate_by_age(*tables, as_of, days)


def readmissions_per_patient(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Each patient's first discharge and the readmissions after it."""
    return first_discharge.readmissions_per_patient(
        read_table(spark, source, ENCOUNTERS), days
    )


def readmission_pairs(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Return the discharge/readmission pairs underlying the readmission rate."""
    return first_discharge.readmission_pairs(
        read_table(spark, source, ENCOUNTERS), days
    )


def readmission_after_every_discharge(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Pair each discharge with the patient's next admission."""
    return every_discharge.readmission_after_every_discharge(
        read_table(spark, source, ENCOUNTERS), days
    )


def readmission_rate_by_payer(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Observed and expected readmissions per insurer."""
    return every_discharge.readmission_rate_by_payer(
        *read_tables(spark, source, ENCOUNTERS, PAYERS), days
    )


def readmission_rate_by_procedure(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Compute the readmission rate by procedure performed during the stay."""
    tables = read_tables(spark, source, ENCOUNTERS, PROCEDURES)
    return every_discharge.readmission_rate_by_procedure(*tables, days)


def follow_up_after_discharge(spark: SparkSession, source: str) -> DataFrame:
    """Summarize discharges with a routine follow-up visit within 7, 14 and 30 days, by month."""
    return every_discharge.follow_up_after_discharge(
        read_table(spark, source, ENCOUNTERS)
    )


def time_to_readmission_curve(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the readmission survival curve: the share of patients not yet readmitted, by day."""
    return outcomes.time_to_readmission_curve(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), as_of
    )


def mortality_after_admission(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Compute short-term mortality after admission, by description."""
    return outcomes.mortality_after_admission(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), days
    )


# Billing


def claim_outliers(spark: SparkSession, source: str, factor: float = 5) -> DataFrame:
    """Find claims far above the median for their description and year."""
    return checks.claim_outliers(read_table(spark, source, ENCOUNTERS), factor)


def double_billing_suspects(spark: SparkSession, source: str) -> DataFrame:
    """Find visits with suspected duplicate billing."""
    return checks.double_billing_suspects(read_table(spark, source, ENCOUNTERS))


def overlapping_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find billed admissions that overlap an earlier one for the same patient."""
    return checks.overlapping_stays(read_table(spark, source, ENCOUNTERS))


def claim_audit_sample(
    spark: SparkSession, source: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted random sample of claims per payer."""
    return checks.claim_audit_sample(read_table(spark, source, ENCOUNTERS), size, seed)


def procedure_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of procedures frequently performed in the same visit."""
    return bundles.procedure_bundles(read_table(spark, source, PROCEDURES))


def unusual_billing_patterns(
    spark: SparkSession, source: str, flag_from: float = 4.0
) -> DataFrame:
    """Rank all visits by anomaly score relative to their peer group."""
    return anomalies.unusual_billing_patterns(
        *read_tables(spark, source, ENCOUNTERS, PROCEDURES), flag_from
    )


# Identity


def duplicate_patient_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of patient records with the same birthdate and nearly identical names."""
    return duplicates.duplicate_patient_candidates(read_table(spark, source, PATIENTS))


def resolve_patient_identities(spark: SparkSession, source: str) -> DataFrame:
    """Assign one person ID to each connected component of linked patient records."""
    return links.resolve_patient_identities(
        *read_tables(spark, source, PATIENT_LINKS_SCHEMA, PATIENTS, ENCOUNTERS)
    )


# Models


def readmission_risk_model(
    spark: SparkSession,
    source: str,
    test_from: date = TEST_FROM,
    known_before: date = OUTCOMES_KNOWN_BEFORE,
) -> DataFrame:
    """Predict the 30-day readmission risk for each discharge."""
    tables = read_tables(spark, source, ENCOUNTERS, PATIENTS)
    return readmission_risk.readmission_risk_model(*tables, test_from, known_before)


def visit_cost_model(
    spark: SparkSession, source: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each billed visit's claim cost from features available on arrival."""
    return arrival.visit_cost_model(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), test_from
    )


def length_of_stay_model(
    spark: SparkSession, source: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each admission's length of stay in hours from features available on arrival."""
    return arrival.length_of_stay_model(
        *read_tables(spark, source, ENCOUNTERS, PATIENTS), test_from
    )


def uncovered_visit_model(
    spark: SparkSession, source: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability that each billed visit receives no payer coverage."""
    return arrival.uncovered_visit_model(
        read_table(spark, source, ENCOUNTERS), test_from
    )


def patient_segments(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Cluster patients by utilization, cost and lack of coverage."""
    return segments.patient_segments(read_table(spark, source, ENCOUNTERS), k)


def monthly_visit_forecast(
    spark: SparkSession, source: str, first_month: date = FORECAST_FROM
) -> DataFrame:
    """Forecast twelve months of visits by encounter class, alongside the actual counts."""
    return forecast.monthly_visit_forecast(
        read_table(spark, source, ENCOUNTERS), first_month
    )
