"""Monitor data drift in coding, payers, amounts and null rates that would distort reports and models.

Each month's newly recorded visits (the load) are compared with those of the previous twelve months (the baseline).
Visits are aggregated once into counts per month and value. Later steps use exact integer arithmetic on these counts.

Amount columns have nearly one distinct value per visit, and each value is used in thirteen comparisons. They are
therefore compared by bucket first, and by value only in buckets that may contain the maximum CDF difference.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.times import month_index
from wardtally.operators.skew import Spread, lookup_join, deduplicate_hot_keys
from wardtally.operators.timeline import Timeline
from wardtally.sources.editions import SnapshotStore
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import RECORDED_ENCOUNTERS_SCHEMA
from wardtally.sources.scratch import Materializer, materialize, workspace

_CATEGORICAL_COLUMNS = ["encounterclass", "description", "payer"]
_AMOUNT_COLUMNS = ["total_claim_cost", "payer_coverage"]
_BASELINE_MONTHS = 12
_GROUP_KEYS = ["month", "column_name"]


def monitor_visit_drift(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    distance_limit: float = 0.2,
    null_share_limit: float = 0.05,
) -> DataFrame:
    """Store and return per-column drift metrics comparing each month's recorded visits with the previous twelve months.

    Stores an alert for each metric above its threshold; see `read_drift_alerts`. A rerun replaces metrics and alerts.
    """
    snapshots = SnapshotStore(spark, register_output(spark, output, "visit-drift"))
    metrics = compute_drift_metrics(
        read_table(spark, source, RECORDED_ENCOUNTERS_SCHEMA)
    )
    staging_path = snapshots.draft()
    alert_conditions = {
        "distance": F.col("distance") > distance_limit,
        "null_share": F.abs(F.col("null_share") - F.col("baseline_null_share"))
        > null_share_limit,
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in alert_conditions.items())
    )
    metrics.write.parquet(join(staging_path, "measures.parquet"))
    metrics.withColumn("reasons", reasons).filter("reasons != ''").write.parquet(
        join(staging_path, "alerts.parquet")
    )
    snapshots.publish(
        staging_path, distance_limit=distance_limit, null_share_limit=null_share_limit
    )
    return snapshots.read("measures")


def read_drift_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored metrics that exceeded a threshold, with the alert `reasons`."""
    return SnapshotStore(spark, output).read("alerts")


def compute_drift_metrics(encounters: DataFrame) -> DataFrame:
    """Compute load and baseline visit counts, null rates and `distance` per column for each month with visits.

    The distance compares non-null values and is null if either side has none. It is the total variation distance for
    raw categorical values and the Kolmogorov-Smirnov (KS) statistic for amounts. Duplicate rows are counted once.
    """
    with workspace() as materializer:
        counts = materializer(_count_values(encounters), "value-counts")
        totals = materializer(_compute_totals(counts), "monthly-totals")
        distances = _compute_categorical_distances(counts, totals).union(
            _compute_amount_distances(counts, totals, materializer)
        )
        metrics = totals.join(distances, _GROUP_KEYS, "left").select(
            F.make_date(
                F.floor(F.col("month") / 12), F.pmod("month", 12) + 1, F.lit(1)
            ).alias("month"),
            "column_name",
            "num_encounter",
            "num_baseline",
            F.expr("(num_encounter - values) / num_encounter").alias("null_share"),
            F.expr("try_divide(num_baseline - baseline_values, num_baseline)").alias(
                "baseline_null_share"
            ),
            F.try_divide(
                F.col("gap").cast("double"),
                _multiply_counts("values", "baseline_values"),
            ).alias("distance"),
        )
        return materialize(metrics, "drift-measures")


def _multiply_counts(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as decimals, since the product could overflow a long."""
    return F.col(left_col).cast("decimal(18,0)") * F.col(right_col).cast(
        "decimal(18,0)"
    )


def _sum_over_baseline(count_col: str, *partition_keys: str) -> Column:
    """Sum a count over the baseline months. Window partition size is bounded by the number of months."""
    baseline_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("month")
        .rangeBetween(-_BASELINE_MONTHS, -1)
    )
    return F.zeroifnull(F.sum(count_col).over(baseline_window))


def _count_values(encounters: DataFrame) -> DataFrame:
    def build_value_struct(name: str) -> Column:
        text, cents = (
            (F.col(name), F.lit(None))
            if name in _CATEGORICAL_COLUMNS
            else (F.lit(None), F.col(name) * 100)
        )
        fields = {
            "column_name": F.lit(name),
            "text": text.cast("string"),
            "cents": cents.cast("long"),
        }
        return F.struct(
            *(field.alias(field_name) for field_name, field in fields.items())
        )

    unpivoted = _visits(encounters).select(
        "month",
        F.inline(
            F.array(*map(build_value_struct, _CATEGORICAL_COLUMNS + _AMOUNT_COLUMNS))
        ),
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("load"))


def _visits(encounters: DataFrame) -> DataFrame:
    """Deduplicate visits. Each task deduplicates in memory, so larger tables use more partitions."""
    visits = encounters.select(
        "id",
        month_index("recorded_at").alias("month"),
        *_CATEGORICAL_COLUMNS,
        *_AMOUNT_COLUMNS
    )
    partitioning = Spread.of(visits, apart=[])
    if partitioning.tasks:
        visits = deduplicate_hot_keys(visits, ["id"])
    return partitioning.by_key(visits, ["id"]).distinct()


def _compute_totals(counts: DataFrame) -> DataFrame:
    has_value = F.isnotnull("text") | F.isnotnull("cents")
    totals = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("load").alias("num_encounter"),
        F.sum(F.when(has_value, F.col("load")).otherwise(0)).alias("values"),
    )
    baseline_cols = {"num_baseline": "num_encounter", "baseline_values": "values"}
    return totals.withColumns(
        {
            name: _sum_over_baseline(count_col, "column_name")
            for name, count_col in baseline_cols.items()
        }
    )


def _compute_categorical_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute `gap`, the total variation distance multiplied by both sample sizes.

    The distance is one minus the overlap of the distributions, so only values present in the load are needed.
    """
    category_counts = counts.dropna(subset="text")
    with_baseline = lookup_join(
        category_counts.withColumn(
            "baseline", _sum_over_baseline("load", "column_name", "text")
        ),
        totals,
        _GROUP_KEYS,
        like=category_counts,
    )
    overlap = F.sum(
        F.least(
            _multiply_counts("load", "baseline_values"),
            _multiply_counts("baseline", "values"),
        )
    )
    return with_baseline.groupBy(*_GROUP_KEYS).agg(
        (F.max(_multiply_counts("values", "baseline_values")) - overlap).alias("gap")
    )


def _compute_amount_distances(
    counts: DataFrame, totals: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute `gap`, the KS statistic multiplied by both sample sizes.

    Each month's cumulative counts are computed in amount order, split across as many partitions as needed.
    """
    amounts = counts.dropna(subset="cents").withColumn("band", _amount_bucket(totals))
    cdf_steps = materializer(
        _compute_cdf_steps(
            amounts, materializer(_summarize_buckets(amounts, totals), "amount-bands")
        ),
        "amount-steps",
    )
    cumulative_counts = (
        Timeline.of(cdf_steps, _GROUP_KEYS, ["cents"])
        .running_total(load=F.col("now"), baseline=F.col("then"))
        .rows()
    )
    return (
        lookup_join(cumulative_counts, totals, _GROUP_KEYS, like=cdf_steps)
        .groupBy(*_GROUP_KEYS)
        .agg(F.max(F.abs(_scaled_cdf_difference())).alias("gap"))
    )


def _scaled_cdf_difference() -> Column:
    """Return the `load` CDF minus the `baseline` CDF, multiplied by both sample sizes."""
    return _multiply_counts("load", "baseline_values") - _multiply_counts(
        "baseline", "values"
    )


def _explode_month_lags() -> Column:
    """Generate one row per month lag between a load and the comparisons that use it."""
    return F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_MONTHS)))


def _current_and_baseline_counts() -> list[Column]:
    """Return aggregate expressions for the current month's visit count (`now`) and the baseline's (`then`)."""
    month_lag = F.col("age")
    visit_count = F.col("load")
    period_conditions = {"now": month_lag == 0, "then": month_lag > 0}
    return [
        F.sum(F.when(condition, visit_count).otherwise(0)).alias(name)
        for name, condition in period_conditions.items()
    ]


def _amount_bucket(totals: DataFrame) -> Column:
    """Map `cents` to ordered logarithmic buckets. Bucket width affects performance only, not results.

    Sampling noise puts a load of n visits about 1 / sqrt(n) from its baseline, so bucket width shrinks at that rate.
    """
    resolution = math.sqrt(totals.agg(F.max("num_encounter")).first()[0] or 1)
    return (F.signum("cents") * F.ceil(F.log1p(F.abs("cents")) * resolution)).cast(
        "long"
    )


def _summarize_buckets(amounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return current (`now`) and baseline (`then`) counts and the maximum `cents` per month, column and bucket.

    `may_peak` flags buckets whose interior may contain the maximum CDF difference.
    """
    bounds = [F.min("lowest").alias("lowest"), F.max("cents").alias("cents")]
    monthly_buckets = amounts.withColumn("lowest", F.col("cents")).groupBy(
        *_GROUP_KEYS, "band"
    )
    monthly_buckets = monthly_buckets.agg(F.sum("load").alias("load"), *bounds)
    # Co-locate all months of a bucket so its thirteen exploded copies are aggregated without another shuffle.
    lagged = monthly_buckets.repartition("column_name", "band").withColumn(
        "age", _explode_month_lags()
    )
    buckets = lagged.groupBy(
        (F.col("month") + F.col("age")).alias("month"), "column_name", "band"
    )
    buckets = lookup_join(
        buckets.agg(*_current_and_baseline_counts(), *bounds),
        totals,
        _GROUP_KEYS,
        like=amounts,
    )

    month_window = Window.partitionBy(*_GROUP_KEYS)
    cumulative_window = month_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    buckets = buckets.withColumns(
        {
            "load": F.sum("now").over(cumulative_window),
            "baseline": F.sum("then").over(cumulative_window),
        }
    )
    # Within a bucket, the CDF difference is largest when all values of one sample precede those of the other.
    upper_bound = F.greatest(
        _scaled_cdf_difference() + _multiply_counts("then", "values"),
        _multiply_counts("now", "baseline_values") - _scaled_cdf_difference(),
    )
    may_contain_max = (F.col("lowest") < F.col("cents")) & (
        upper_bound > F.max(F.abs(_scaled_cdf_difference())).over(month_window)
    )
    return buckets.select(
        *_GROUP_KEYS, "band", "cents", "now", "then", may_contain_max.alias("may_peak")
    )


def _compute_cdf_steps(amounts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return `now` and `then` counts per amount in `may_peak` buckets, and a single CDF step for each other bucket."""
    candidate_buckets = buckets.filter("may_peak").select(
        *_GROUP_KEYS, "band", _explode_month_lags().alias("age")
    )
    candidate_buckets = candidate_buckets.withColumn(
        "loaded", F.col("month") - F.col("age")
    )
    candidate_amounts = amounts.withColumnRenamed("month", "loaded").join(
        candidate_buckets, ["loaded", "column_name", "band"]
    )
    cdf_steps = candidate_amounts.groupBy(*_GROUP_KEYS, "cents").agg(
        *_current_and_baseline_counts()
    )
    return cdf_steps.union(buckets.filter("NOT may_peak").select(*cdf_steps.columns))
