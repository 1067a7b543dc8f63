"""A linear model on categorical factors, plus a regularised offset for each referrer.

There are too many referrers for a coefficient vector, so their offsets are fitted afterwards in a
single aggregation over the residuals, stored as a table and applied with a join. The factors are
fitted on rows pre-aggregated by combination of values, so the cost of an optimiser iteration does
not grow with the row count.
"""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    hour,
    isnotnull,
    lit,
    weekday,
    zeroifnull,
)

from rewardlens.functions.clock import to_local_time
from rewardlens.operators.joins import lookup
from rewardlens.operators.stacking import union_by_name
from rewardlens.plans.entities import with_current_profile
from rewardlens.sources import folders
from rewardlens.sources.scratch import ScratchTable
from rewardlens.sources.tables import Tables

# Referrals created before this cutoff are used for training; the rest are scored.
TRAINING_END = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Features available for every referral at creation time.
ENTRY_FACTORS = ("referral_source", "homeclub", "entry_hour", "entry_weekday")

_NUM_HASH_FEATURES = 2**14
# Precisions of the zero-mean priors, which shrink rare values and new referrers towards the mean.
_FACTOR_PRECISION = 10.0
_REFERRER_PRECISION = 4.0
_OFFSETS_SCHEMA = "referrer_id string, offset double"


def with_entry_factors(referrals: DataFrame, tables: Tables) -> DataFrame:
    """Add the referrer's club and the local hour and weekday of the referral."""
    local_time = to_local_time("referral_at")
    return with_current_profile(referrals, tables, "homeclub").withColumns(
        {"entry_hour": hour(local_time), "entry_weekday": weekday(local_time)}
    )


@dataclass(frozen=True)
class EffectsModel:
    """A model specification: logistic regression on a 0/1 label if ``binary``, else least squares.

    Unseen or null factor values and unseen referrers contribute nothing to a prediction.
    """

    factors: tuple[str, ...]
    label: str
    binary: bool

    def fit(self, df: DataFrame, model_path: str) -> None:
        """Train on the rows with a non-null label and save the model to a new directory."""
        labelled_df = df.filter(isnotnull(self.label))
        labelled_df = labelled_df.withColumn("_label", col(self.label).cast("double"))
        with ScratchTable(
            self._cells(labelled_df), weight=F.sum("_weight")
        ) as train_table:
            estimator = (LogisticRegression if self.binary else LinearRegression)(
                labelCol="_label",
                weightCol="_weight",
                regParam=_FACTOR_PRECISION / train_table.seen["weight"],
                standardization=False,
                tol=1e-5,
            )
            estimator.fit(self._hashed(train_table.rows)).save(
                folders.child(model_path, "factors")
            )

        # Estimate the offsets with one Newton step from zero, which is exact for least squares.
        prediction = self._expectation(col("_score"))
        hessian = prediction * (1 - prediction) if self.binary else lit(1.0)
        offset = F.sum(col("_label") - prediction) / (
            F.sum(hessian) + _REFERRER_PRECISION
        )
        scored_df = self._scored(
            labelled_df.filter(isnotnull("referrer_id")), model_path
        )
        offsets_df = scored_df.groupBy("referrer_id").agg(offset.alias("offset"))
        offsets_df.write.parquet(folders.child(model_path, "offsets"))

    def predict(self, df: DataFrame, model_path: str, output_col: str) -> DataFrame:
        """Add a saved model's prediction as ``output_col``; for a 0/1 label it is a probability."""
        reader = df.sparkSession.read.schema(_OFFSETS_SCHEMA)
        offsets_df = reader.parquet(folders.child(model_path, "offsets"))
        scored_df = lookup(
            self._scored(df, model_path),
            offsets_df,
            ["referrer_id"],
            spread_by=["referral_id"],
        )
        prediction = self._expectation(col("_score") + zeroifnull("offset"))
        return scored_df.select(*df.columns, prediction.alias(output_col))

    def _cells(self, labelled_df: DataFrame) -> DataFrame:
        weight = count("*").alias("_weight")
        if self.binary:
            aggregated_df = labelled_df.groupBy(*self.factors, "_label").agg(weight)
        else:
            aggregated_df = labelled_df.groupBy(*self.factors).agg(
                avg("_label").alias("_label"), weight
            )
        # Two low-weight rows with null factors keep the fit defined on single-class or empty data.
        dummy_df = labelled_df.sparkSession.range(0, 2, numPartitions=1)
        return union_by_name(
            [
                aggregated_df,
                dummy_df.selectExpr("double(id) AS _label", "0.01D AS _weight"),
            ]
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        factor_cols = list(self.factors)
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=factor_cols,
            categoricalCols=factor_cols,
            outputCol="features",
        )
        return hasher.transform(df)

    def _scored(self, df: DataFrame, model_path: str) -> DataFrame:
        model_cls = LogisticRegressionModel if self.binary else LinearRegressionModel
        score = (
            vector_to_array(col("rawPrediction"))[1]
            if self.binary
            else col("prediction")
        )
        predictions_df = model_cls.load(folders.child(model_path, "factors")).transform(
            self._hashed(df)
        )
        return predictions_df.select(*df.columns, score.alias("_score"))

    def _expectation(self, score: Column) -> Column:
        return 1 / (1 + exp(-score)) if self.binary else score
