"""A learned 30-day failure-risk model, as an alternative to the fixed health formula.

Each (asset, day) of the daily series becomes one example: the features are
the day's relative drift of every signal from the asset's own baseline (its
first ten days of data), and the label says whether a corrective order was
opened for the asset within the following ``horizon_days``.  A logistic
regression (Spark ML, trained in parallel over all examples) then scores every
monitored asset on its latest day.

The label needs the next corrective-order day after each day.  Orders are first
reduced to one row per asset and day, so the per-asset window that finds it
holds at most one row per calendar day whatever the order volume.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.columns import utc_day
from plantpulse.functions.vocab import SIGNAL_NAMES
from plantpulse.session import checkpoint_root
from plantpulse.sources.tables import current_orders

FEATURES = [f"drift_{s}" for s in SIGNAL_NAMES]
BASELINE_DAYS = 10


def examples(daily: DataFrame, orders: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row per asset and day: signal drifts from the asset's baseline and the failure label."""
    first = daily.groupBy("asset_id").agg(F.min("day").alias("_d0"))
    base = (
        daily.join(first, "asset_id")
        .where(F.col("day") < F.date_add("_d0", BASELINE_DAYS))
        .groupBy("asset_id")
        .agg(*[F.avg(s).alias(f"_b_{s}") for s in SIGNAL_NAMES])
    )
    feats = daily.join(base, "asset_id").select(
        "asset_id", "day",
        *[F.coalesce(F.try_divide(F.col(s), F.col(f"_b_{s}")) - 1, F.lit(0.0)).alias(f"drift_{s}") for s in SIGNAL_NAMES],
    )
    fails = (
        current_orders(orders).where(F.col("kind") == "CORRECTIVE")
        .select("asset_id", utc_day("opened_at").alias("day")).distinct()
        .withColumn("_fail", F.lit(True))
    )
    both = feats.join(fails, ["asset_id", "day"], "full_outer")
    ahead = Window.partitionBy("asset_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("_fail"), F.col("day"))).over(ahead)
    labelled = both.withColumn("_next", nxt).where(F.col(FEATURES[0]).isNotNull())
    label = F.coalesce(F.datediff("_next", "day") <= horizon_days, F.lit(False)).cast("double")
    return labelled.select("asset_id", "day", *FEATURES, label.alias("label"))


def fit(train: DataFrame, reg: float = 0.01, iterations: int = 50) -> LogisticRegressionModel:
    """Fit the logistic model on examples."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    return LogisticRegression(maxIter=iterations, regParam=reg, featuresCol="features", labelCol="label").fit(vec)


def score(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with ``failure_prob_30d`` from the model."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    prob = F.get(vector_to_array("probability"), 1)
    return model.transform(vec).withColumn("failure_prob_30d", F.round(prob, 3)).drop("features", "rawPrediction", "probability", "prediction")


def auc(model: LogisticRegressionModel, rows: DataFrame) -> float:
    """Area under the ROC curve of the model on labelled rows."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(ev.evaluate(model.transform(vec)))


def learned_failure_risk(daily: DataFrame, orders: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Model-predicted 30-day failure probability per asset on its latest day."""
    checkpoint_root(daily.sparkSession)
    # Training and scoring read the daily series many times; it is small, but making it shuffles all readings.
    ex = examples(daily.checkpoint(eager=True), orders, horizon_days)
    model = fit(ex)
    latest = ex.groupBy("asset_id").agg(F.max("day").alias("day"))
    return score(model, ex.join(latest, ["asset_id", "day"], "left_semi")).select(
        "asset_id", "day", *FEATURES, "failure_prob_30d")
