"""Segment patients by hospital utilization, cost and lack of coverage."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.visits import is_admission
from wardtally.sources.scratch import materialize

# Grid steps per standard deviation. Centroids are fitted to weighted grid cells rather than individual patients.
_GRID_STEPS = 20


def patient_segments(encounters: DataFrame, k: int = 5, num_runs: int = 3) -> DataFrame:
    """Return each patient's utilization and k-means `segment`, numbered from lowest to highest cost.

    The features are log visits, log admissions, log cost and the fraction of uncovered visits, each standardized.
    K-means can converge to a poor local optimum, so it is run with `num_runs` seeds and the best fit is kept.
    """
    usage = materialize(patient_usage(encounters), "patient-usage")
    features = [
        F.log1p("cost"),
        F.log1p("num_encounter"),
        F.log1p("num_admission"),
        F.col("num_uncovered") / F.col("num_encounter"),
    ]
    stats = usage.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / std
        for feature, (mean, std) in zip(features, stats)
        if (std or 0) > 1e-12
    ]
    if not scaled_features:
        return usage.withColumn("segment", F.lit(0).cast("long"))
    distances = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid)),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(
            _fit_centroids(usage, scaled_features, k, num_runs)
        )
    ]
    return usage.withColumn(
        "segment", F.array_min(F.array(*distances))["segment"].cast("long")
    )


def patient_usage(encounters: DataFrame) -> DataFrame:
    """Aggregate visits, admissions, uncovered visits and positive claim costs per patient, ignoring duplicate rows."""
    claim_cost = F.col("total_claim_cost")
    return (
        encounters.filter(all_not_null("patient"))
        .select(
            "id",
            "patient",
            claim_cost,
            is_admission().alias("admitted"),
            "payer_coverage",
        )
        .distinct()
        .groupBy("patient")
        .agg(
            F.count("*").alias("num_encounter"),
            F.count_if("admitted").alias("num_admission"),
            F.count_if(F.col("payer_coverage") == 0).alias("num_uncovered"),
            F.sum(F.when(claim_cost > 0, claim_cost).otherwise(0))
            .cast("double")
            .alias("cost"),
        )
    )


def _fit_centroids(
    usage: DataFrame, features: list[Column], k: int, num_runs: int
) -> list[list[float]]:
    grid_cells = materialize(
        usage.groupBy(*(F.floor(feature * _GRID_STEPS) for feature in features))
        .agg(
            F.count("*").alias("weight"),
            F.array(*(F.avg(feature) for feature in features)).alias("mean"),
        )
        .select("weight", array_to_vector(F.col("mean")).alias("features")),
        "patient-cells",
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=50, tol=0.01).fit(
            grid_cells
        )
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    with ThreadPoolExecutor(num_runs) as pool:
        return min(
            pool.map(
                inheritable_thread_target(usage.sparkSession)(fit_kmeans),
                range(num_runs),
            )
        )[1]
