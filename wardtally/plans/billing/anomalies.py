"""Detect visits that are anomalous compared with others made for the same reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.times import elapsed
from wardtally.functions.visits import visit_class
from wardtally.functions.wording import normalize_whitespace
from wardtally.operators.procedures import procedure_counts
from wardtally.operators.skew import lookup_join
from wardtally.operators.timeline import Timeline
from wardtally.plans.utilization.reasons import NO_REASON, visit_reason_groups
from wardtally.sources.scratch import Materializer, materialize, workspace

# Minimum spread per signal, so that small changes are not flagged in a group billed at a single list price.
_MIN_SPREAD = {
    "claim": 0.25,
    "stay": 0.5,
    "coverage": 0.1,
    "procedure_count": 0.4,
    "procedure_mix": 1.0,
}

# The 5th and 95th percentile of a normal distribution lie this many standard deviations from its median.
_PERCENTS, _TAIL = (5, 50, 95), 1.645

# Prior weight, in visits, for shrinking a group's percentiles toward those of its parent group.
_PRIOR_VISITS = 5

_PEER_GROUP_KEYS = ["visit_class", "reason"]


def unusual_billing_patterns(
    encounters: DataFrame, procedures: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Rank visits by descending anomaly score in `place`, with the underlying signals. Duplicate rows count once.

    Peers share a class and a reason from `visit_reason_groups`. Small groups are shrunk toward their class, and small
    classes toward the hospital. Five signals (claim, length of stay, covered share, procedure count, and rarity of the
    rarest procedure among peers) are measured as robust z-scores around the peer median. `score` is their
    Euclidean norm, `main_signal` is the largest, and a visit is `flagged` if its score is at least `threshold`.

    Refunds, free visits and stays of zero or negative length are easy to detect by rule. They are listed in
    `plain_findings`, and the deviations they explain are reported but not scored, so they do not mask overbilling.
    """
    with workspace() as store:
        visits = materialize(
            _compute_visit_signals(encounters, procedures, store), "billing-signals"
        )
        peer_percentiles = materialize(
            _compute_peer_percentiles(visits, store), "usual-ranges"
        )
    abs_z_scores = {
        name: F.when(_is_explained(name), 0.0).otherwise(F.abs(f"{name}_deviation"))
        for name in _MIN_SPREAD
    }
    top_signal = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("name"))
            for name, z in abs_z_scores.items()
        )
    )
    deviations = {f"{name}_deviation": _deviation(name) for name in _MIN_SPREAD}
    scored_df = (
        lookup_join(visits, peer_percentiles, _PEER_GROUP_KEYS)
        .withColumns(deviations)
        .withColumn(
            "score", F.round(F.sqrt(sum(z**2 for z in abs_z_scores.values())), 3)
        )
        .select(
            "*",
            (-F.col("score")).alias("descending"),
            top_signal["name"].alias("main_signal"),
        )
    )
    ranked_df = (
        Timeline.of(scored_df, [], ["descending", "id"])
        .running_total(place=F.lit(1))
        .rows()
    )
    detail_cols = (
        name for name in visits.columns if name != "id" and name not in _MIN_SPREAD
    )
    is_flagged = (F.col("score") >= threshold).alias("flagged")
    return ranked_df.select(
        "place",
        "id",
        "score",
        is_flagged,
        "main_signal",
        *detail_cols,
        "num_peers",
        *deviations,
    )


def _compute_visit_signals(
    encounters: DataFrame, procedures: DataFrame, store: Materializer
) -> DataFrame:
    """Return one row per visit with its signals, quantized to hundredths so that quantiles are cheap to compute."""
    reasons = store(
        visit_reason_groups(encounters).select("description", "reason"), "visit-reasons"
    )
    claim = F.col("total_claim_cost")
    minutes = F.col("stay_minutes")
    visits = lookup_join(encounters, reasons, ["description"], "left").select(
        "id",
        "patient",
        F.coalesce(visit_class(), F.lit("")).alias("visit_class"),
        F.coalesce("reason", F.lit(NO_REASON)).alias("reason"),
        claim,
        "payer_coverage",
        elapsed("start", "stop", "minute").alias("stay_minutes"),
    )
    visits = visits.dropDuplicates(["id"])
    signals = {
        "claim": _signed_log(claim),
        "stay": _signed_log(minutes),
        "coverage": _signed_log(F.try_divide("payer_coverage", claim)),
        "procedure_count": F.log1p("num_procedure"),
        "procedure_mix": -F.log("rarest.share"),
    }
    rules = {
        "refund": claim < 0,
        "free": claim == 0,
        "reversed_stay": minutes < 0,
        "no_stay": minutes == 0,
    }
    return (
        visits.join(_procedure_mixes(procedures, visits, store), "id", "left")
        .fillna({"num_procedure": 0})
        .withColumn("rarest_procedure", F.col("rarest.description"))
        .withColumn(
            "plain_findings",
            F.concat_ws(
                ",", *(F.when(condition, name) for name, condition in rules.items())
            ),
        )
        .withColumns(
            {name: F.floor(value * 100 + 0.5) for name, value in signals.items()}
        )
        .drop("rarest")
    )


def _procedure_mixes(
    procedures: DataFrame, visits: DataFrame, store: Materializer
) -> DataFrame:
    """Return each visit's procedure count and its rarest procedure, by relative frequency within the visit reason."""
    counts = procedure_counts(
        procedures.withColumn(
            "description", F.coalesce(F.lower(normalize_whitespace()), F.lit(""))
        )
    )
    peer_procedures = store(
        counts.join(visits.select("id", "reason"), "id"), "peer-procedures"
    )
    usage = store(
        peer_procedures.groupBy("reason", "description").agg(
            F.count("*").alias("visits")
        ),
        "procedure-usage",
    )
    totals = usage.groupBy("reason").agg(F.sum("visits").alias("total"))
    return (
        lookup_join(
            lookup_join(peer_procedures, usage, ["reason", "description"]),
            totals,
            ["reason"],
            like=peer_procedures,
        )
        .withColumn("share", F.col("visits") / F.col("total"))
        .groupBy("id")
        .agg(
            F.sum("times").alias("num_procedure"),
            F.min(F.struct("share", "description")).alias("rarest"),
        )
    )


def _compute_peer_percentiles(visits: DataFrame, store: Materializer) -> DataFrame:
    """Return each peer group's size and the percentile columns SIGNAL_5, SIGNAL_50 and SIGNAL_95."""
    signal_values = [F.when(~_is_explained(name), F.col(name)) for name in _MIN_SPREAD]
    signal_map = F.map_from_arrays(F.lit(list(_MIN_SPREAD)), F.array(*signal_values))
    # Quantization bounds the rows per group, so the window partitions below do not grow with the visit count.
    counts = visits.select(
        *_PEER_GROUP_KEYS, F.explode(signal_map).alias("signal", "value")
    ).groupBy(*_PEER_GROUP_KEYS, "signal", "value")
    grains = [
        [*_PEER_GROUP_KEYS[:depth], "signal", "value"]
        for depth in range(len(_PEER_GROUP_KEYS) + 1)
    ]
    counts = (
        counts.agg(F.count("value").alias("n"))
        .groupingSets(grains, *grains[-1])
        .agg(F.sum("n").alias("n"))
    )
    window = Window.partitionBy(*_PEER_GROUP_KEYS, "signal")
    cumulative_percent = F.try_divide(
        100 * F.sum("n").over(window.orderBy("value")), F.sum("n").over(window)
    )
    percentiles = (
        F.min(F.when(F.col("reached") >= percent, F.col("value")))
        for percent in _PERCENTS
    )
    stats = counts.withColumn("reached", cumulative_percent).groupBy(
        *_PEER_GROUP_KEYS, "signal"
    )
    stats = store(
        stats.agg(
            F.sum("n").alias("n"),
            F.array(*percentiles).cast("array<double>").alias("marks"),
        ),
        "quantiles",
    )

    def select_level(depth: int, name: str) -> DataFrame:
        level_df = stats.filter(
            sum(F.col(key).isNotNull().cast("int") for key in _PEER_GROUP_KEYS) == depth
        )
        return level_df.select(
            *_PEER_GROUP_KEYS[:depth], "signal", F.struct("n", "marks").alias(name)
        )

    def shrink_toward(group: Column, priors: Column) -> Column:
        weight = group["n"] / (group["n"] + _PRIOR_VISITS)
        return F.zip_with(
            group["marks"],
            priors,
            lambda x, prior: weight * F.zeroifnull(x) + (1 - weight) * prior,
        )

    peer_percentiles = lookup_join(
        select_level(2, "peers"), select_level(1, "class"), ["visit_class", "signal"]
    )
    peer_percentiles = lookup_join(
        peer_percentiles, select_level(0, "hospital"), ["signal"]
    ).withColumn(
        "marks",
        shrink_toward(
            F.col("peers"), shrink_toward(F.col("class"), F.col("hospital.marks"))
        ),
    )
    percentile_cols = (
        F.max(F.when(F.col("signal") == name, F.col("marks")[index])).alias(
            f"{name}_{percent}"
        )
        for name in _MIN_SPREAD
        for index, percent in enumerate(_PERCENTS)
    )
    return peer_percentiles.groupBy(*_PEER_GROUP_KEYS).agg(
        F.max("peers.n").alias("num_peers"), *percentile_cols
    )


def _is_explained(signal: str) -> Column:
    """Return whether a rule-based finding accounts for a signal."""
    column = {
        "claim": "total_claim_cost",
        "coverage": "total_claim_cost",
        "stay": "stay_minutes",
    }.get(signal)
    return F.coalesce(F.col(column) <= 0, F.lit(False)) if column else F.lit(False)


def _deviation(signal: str) -> Column:
    """Return the robust z-score, scaled by the spread on the value's side of the median, or 0 for a null signal."""
    value = F.col(signal)
    median = F.col(f"{signal}_50")
    tail_percentile = F.when(value > median, F.col(f"{signal}_95")).otherwise(
        F.col(f"{signal}_5")
    )
    spread = F.greatest(
        F.abs(tail_percentile - median) / _TAIL, F.lit(100 * _MIN_SPREAD[signal])
    )
    return F.coalesce(F.round((value - median) / spread, 2), F.lit(0.0))


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
