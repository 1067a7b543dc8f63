"""Segment referrers by referral volume, success rate and recency."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from rewardlens.functions.clock import to_local_date
from rewardlens.plans.entities import STATUS_ID, current_referrals, with_status_flag
from rewardlens.programme import PERIOD_CLOSE, SUCCESSFUL, resolve_audit_date
from rewardlens.session import run_concurrently
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Source, Tables, open_tables

# k-means converges to a local optimum, so run it with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_FEATURE_COLUMNS = ("referrals", "success_rate", "idle_days")


def build_referrer_features(tables: Tables, as_of: date) -> DataFrame:
    """Compute each referrer's referral count, success rate and days since their last referral."""
    idle_days = datediff(lit(as_of), to_local_date(F.max("referral_at")))
    return (
        current_referrals(tables, "referral_at", "referrer_id", STATUS_ID)
        .dropna(subset=["referral_at", "referrer_id"])
        .transform(with_status_flag, tables, SUCCESSFUL, "successful")
        .groupBy("referrer_id")
        .agg(
            count("*").alias("referrals"),
            (count_if("successful") / count("*")).alias("success_rate"),
            greatest(idle_days, lit(0)).alias("idle_days"),
        )
    )


def referrer_segments(
    spark: SparkSession,
    source: Source,
    as_of: date | None = PERIOD_CLOSE,
    segments: int = 5,
) -> DataFrame:
    """Cluster referrers on standardised features, numbering segments from least to most active."""
    feature_exprs = {
        "volume": log1p("referrals"),
        "success": col("success_rate"),
        "idleness": log1p("idle_days"),
    }
    feature_table = ScratchTable(
        build_referrer_features(open_tables(spark, source), resolve_audit_date(as_of)),
        referrers=count("*"),
        **{f"{name}_mean": avg(expr) for name, expr in feature_exprs.items()},
        **{f"{name}_spread": stddev_pop(expr) for name, expr in feature_exprs.items()},
    )
    if not feature_table.seen["referrers"]:
        return feature_table.rows.withColumn("segment", lit(0))

    def standardise(name: str):
        mean = feature_table.seen[f"{name}_mean"]
        stddev = feature_table.seen[f"{name}_spread"]
        return (feature_exprs[name] - mean) / stddev if stddev > 1e-12 else lit(0.0)

    features = array_to_vector(array(*map(standardise, feature_exprs)))
    # Collapse referrers with identical features into one weighted point to shrink the input.
    points_df = (
        feature_table.rows.groupBy(*_FEATURE_COLUMNS)
        .count()
        .withColumn("features", features)
    )
    with ScratchTable(points_df) as points_table:
        # Use the row solver: the block solver fails when there are fewer points than segments.
        estimators = [
            KMeans(k=segments, weightCol="count", maxIter=100, solver="row", seed=seed)
            for seed in _SEEDS
        ]
        models = run_concurrently(
            spark,
            [partial(estimator.fit, points_table.rows) for estimator in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered_df = best_model.transform(
        feature_table.rows.withColumn("features", features)
    )
    return clustered_df.select(
        "referrer_id",
        *_FEATURE_COLUMNS,
        get(segment_ids, "prediction").alias("segment"),
    )
